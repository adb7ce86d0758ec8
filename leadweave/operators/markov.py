"""Removal effects for the states of an absorbing Markov chain.

Results derive from the fundamental matrix N = (I - Q)^-1, the expected visits over paths of any
length. The probability of reaching the goal via state s is N[start, s] * N[s, goal] / N[s, s].

N is dense, so it is never materialized. Instead, states are eliminated in minimum-degree order,
replacing the paths through each state with direct edges between its neighbours. Back substitution
then gives N[b, a] for every edge from a to b, which are the only entries needed (Takahashi, Fagan
and Chen, 1973). Edges (``links``) are DataFrames of ``origin``, ``target`` and ``weight``.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.operators.joins import lookup_join
from leadweave.operators.rows import literal_rows, union_by_name
from leadweave.sources.scratch import Scratch, materialize

STATES_PER_TASK = 2_000

_INITIAL_GROUPS = 8
_EDGE_KEY = ["origin", "target"]


def reach_without(
    transitions: DataFrame,
    start: str,
    goal: str,
    states_per_task: int = STATES_PER_TASK,
) -> DataFrame:
    """Return the probability of reaching the goal before and after removing each ``state``.

    The results are in ``reach`` and ``reach_without``. ``transitions`` holds the ``count`` of each
    transition from ``origin`` to ``target``; a null target ends a path in failure. Each iteration
    partitions the states into groups that run elimination in parallel, using fewer groups as the
    number of states shrinks.
    """
    terminals = [start, goal]
    is_inner_self_loop = (F.col("origin") == F.col("target")) & ~F.col("origin").isin(
        terminals
    )
    with Scratch(transitions.sparkSession) as scratch:
        links = scratch.keep(_build_edges(scratch.keep(transitions), start, goal))
        iterations, groups = [], _INITIAL_GROUPS
        while num_states := links.filter(is_inner_self_loop).count():
            groups = max(groups, math.ceil(num_states / states_per_task))
            grouped = scratch.keep(
                _assign_elimination_groups(
                    links, terminals, groups, len(iterations), scratch
                )
            )
            assigned = grouped.filter(F.isnotnull("group"))
            shortcuts = scratch.keep(_eliminate_states(assigned))
            iterations.append((assigned, shortcuts))
            links = scratch.keep(
                _sum_edge_weights(grouped.filter(F.isnull("group")), shortcuts)
            )
            groups //= 4

        is_start_to_goal = (F.col("origin") == start) & (F.col("target") == goal)
        reach = links.filter(is_start_to_goal).agg(F.sum("weight")).first()[0] or 0.0
        base_visits = [
            (start, start, 1.0),
            (start, goal, 0.0),
            (goal, start, reach),
            (goal, goal, 1.0),
        ]
        rows = [dict(zip([*_EDGE_KEY, "back"], entry)) for entry in base_visits]
        visits = literal_rows(
            transitions.sparkSession, rows, "origin string, target string, back double"
        )
        for assigned, shortcuts in reversed(iterations):
            solved = lookup_join(shortcuts.drop("weight"), visits, _EDGE_KEY)
            visits = visits.union(
                scratch.keep(_back_substitute(union_by_name([assigned, solved])))
            )
        return materialize(_reach_after_removal(visits, start, goal, reach))


def _build_edges(transitions: DataFrame, start: str, goal: str) -> DataFrame:
    """Build transition edges, plus zero-weight edges for the three N entries each state needs."""
    totals = transitions.groupBy("origin").agg(F.sum("count").alias("total"))
    probabilities = lookup_join(
        transitions.dropna(subset=["target"]), totals, ["origin"]
    ).select(*_EDGE_KEY, (F.col("count") / F.col("total")).alias("weight"))
    states = totals.filter(F.col("origin") != start)
    placeholder_edges = [
        states.select(*endpoints, F.lit(0.0)).toDF(*probabilities.columns)
        for endpoints in [
            ("origin", "origin"),
            ("origin", F.lit(start)),
            (F.lit(goal), "origin"),
        ]
    ]
    return _sum_edge_weights(probabilities, *placeholder_edges)


def _sum_edge_weights(*links: DataFrame) -> DataFrame:
    return union_by_name(links).groupBy(*_EDGE_KEY).agg(F.sum("weight").alias("weight"))


def _assign_elimination_groups(
    links: DataFrame, terminals: list[str], groups: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Flag the endpoints to eliminate and assign each edge to their ``group``, if any.

    When neighbours are in different groups, only the lower-degree one may be eliminated. No edge
    therefore belongs to two groups, and high-degree states are eliminated after their neighbours.
    """

    def state_hash(state: str) -> Column:
        return F.xxhash64(F.lit(seed), state)

    def group_id(state: str) -> Column:
        return F.pmod(state_hash(state), F.lit(groups))

    def sort_key(degree: Column, state: str) -> Column:
        return F.struct(
            degree.alias("links"),
            state_hash(state).alias("draw"),
            F.col(state).alias("id"),
        )

    adjacency = (
        links.select(*_EDGE_KEY)
        .union(links.select(*_EDGE_KEY[::-1]))
        .toDF("state", "other")
    )
    degrees = adjacency.groupBy("other").count()
    is_cross_group = (group_id("state") != group_id("other")) & ~F.col("other").isin(
        terminals
    )
    min_neighbour_key = F.min(F.when(is_cross_group, sort_key(F.col("count"), "other")))
    to_eliminate = scratch.keep(
        lookup_join(
            adjacency.filter(~F.col("state").isin(terminals)), degrees, ["other"]
        )
        .groupBy("state")
        .agg(F.count("*").alias("degree"), min_neighbour_key.alias("rival"))
        .filter(
            F.isnull("rival") | (sort_key(F.col("degree"), "state") < F.col("rival"))
        )
        .select("state", F.lit(True).alias("goes"))
    )
    for end in _EDGE_KEY:
        links = lookup_join(links, to_eliminate.toDF(end, f"{end}_goes"), [end]).fillna(
            False
        )
    edge_group = F.coalesce(
        *[F.when(F.col(f"{end}_goes"), group_id(end)) for end in _EDGE_KEY]
    )
    return links.withColumn("group", edge_group)


def _eliminate_states(assigned_edges: DataFrame) -> DataFrame:
    def eliminate_group(links: pa.Table) -> pa.Table:
        matrix = _FrontalMatrix(links)
        matrix.eliminate()
        indices = np.nonzero(matrix.is_link)
        table = matrix.named(*indices).append_column(
            "weight", [matrix.weights[indices]]
        )
        return table.append_column(
            "group", [np.full(len(table), links["group"][0].as_py())]
        )

    schema = "origin string, target string, weight double, group bigint"
    return assigned_edges.groupBy("group").applyInArrow(eliminate_group, schema)


def _back_substitute(edges_and_visits: DataFrame) -> DataFrame:
    """Compute N[target, origin] as ``back`` for each group's edges from its solved shortcuts."""

    def compute_visits(table: pa.Table) -> pa.Table:
        links, solved = (
            table.filter(table[name].is_valid()) for name in ("weight", "back")
        )
        matrix = _FrontalMatrix(links)
        visits = np.zeros_like(matrix.weights)
        visits[matrix.places(solved)] = solved["back"].to_numpy()
        for step in reversed(matrix.eliminate()):
            neighbour_visits = visits[np.ix_(step.before, step.after)]
            visits[step.state, step.after] = step.stays * (
                step.inward @ neighbour_visits
            )
            visits[step.before, step.state] = step.stays * (
                neighbour_visits @ step.outward
            )
            return_visits = step.outward @ visits[step.state, step.after]
            visits[step.state, step.state] = step.stays * (1 + return_visits)
        return links.select(_EDGE_KEY).append_column(
            "back", [visits[matrix.places(links)]]
        )

    schema = "origin string, target string, back double"
    return edges_and_visits.groupBy("group").applyInArrow(compute_visits, schema)


def _reach_after_removal(
    visits: DataFrame, start: str, goal: str, reach: float
) -> DataFrame:
    origin, target = map(F.col, _EDGE_KEY)
    state = F.when((target == start) | (target == origin), origin).when(
        origin == goal, target
    )
    from_start, to_goal, self_visits = (
        F.max(F.when(condition, F.col("back")))
        for condition in (target == start, origin == goal, target == origin)
    )
    return (
        visits.filter(~state.isin(start, goal))
        .groupBy(state.alias("state"))
        .agg(
            F.greatest(reach - from_start * to_goal / self_visits, F.lit(0.0)).alias(
                "reach_without"
            )
        )
        .withColumn("reach", F.lit(reach))
    )


class _EliminationStep(NamedTuple):
    """A state and its edges at the time of elimination, recorded for back substitution.

    ``before`` and ``after`` are its predecessors and successors, ``inward`` and ``outward`` are
    the corresponding edge weights, and ``stays`` is the expected number of visits per arrival.
    """

    state: int
    before: np.ndarray
    inward: np.ndarray
    after: np.ndarray
    outward: np.ndarray
    stays: float


class _FrontalMatrix:
    """Dense adjacency matrix over one group's states and their neighbours."""

    def __init__(self, links: pa.Table):
        endpoints = pa.chunked_array(links["origin"].chunks + links["target"].chunks)
        self._names = endpoints.unique().sort()
        indices = self.places(links)
        size = len(self._names)
        self.weights = np.zeros((size, size))
        self.is_link = np.zeros((size, size), bool)
        self.weights[indices], self.is_link[indices] = links["weight"].to_numpy(), True
        elimination_masks = [links[f"{end}_goes"].to_numpy() for end in _EDGE_KEY]
        self._going = np.union1d(
            *[states[mask] for states, mask in zip(indices, elimination_masks)]
        )

    def places(self, links: pa.Table) -> tuple[np.ndarray, ...]:
        return tuple(
            pc.index_in(links[end], self._names).to_numpy() for end in _EDGE_KEY
        )

    def named(self, origins: np.ndarray, targets: np.ndarray) -> pa.Table:
        return pa.table(
            [self._names.take(origins), self._names.take(targets)], _EDGE_KEY
        )

    def eliminate(self) -> list[_EliminationStep]:
        """Eliminate the group's states in minimum-degree order and return the steps."""
        remaining = self._going
        degrees = self.is_link.sum(axis=0) + self.is_link.sum(axis=1)
        steps = []
        while len(remaining):
            state = remaining[degrees[remaining].argmin()]
            remaining = remaining[remaining != state]
            self.is_link[state, state] = False
            predecessors, successors = map(
                np.flatnonzero, (self.is_link[:, state], self.is_link[state])
            )
            in_weights = self.weights[predecessors, state]
            out_weights = self.weights[state, successors]
            visits_per_arrival = 1 / (1 - self.weights[state, state])
            neighbour_idx = np.ix_(predecessors, successors)
            is_fill_in = ~self.is_link[neighbour_idx]
            degrees[predecessors] += is_fill_in.sum(axis=1) - 1
            degrees[successors] += is_fill_in.sum(axis=0) - 1
            self.weights[neighbour_idx] += np.outer(
                visits_per_arrival * in_weights, out_weights
            )
            self.is_link[neighbour_idx] = True
            self.is_link[predecessors, state] = self.is_link[state, successors] = False
            steps.append(
                _EliminationStep(
                    state,
                    predecessors,
                    in_weights,
                    successors,
                    out_weights,
                    visits_per_arrival,
                )
            )
        return steps
