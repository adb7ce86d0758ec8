"""Pack conversations into prefix trees so that shared leading turns are stored and trained on once.

Sorting conversations by their turns lists the leaves of the table's global prefix tree in
depth-first order. Each task splits a range partition of that order into trees of bounded size, so
even a prefix shared by a third of all conversations is simply repeated across many trees. A
conversation with a unique first turn forms its own tree and skips the sort.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from leadweave.llm.arrays import SLICE_BYTES, Ragged, concat_ranges, slices_by_weight
from leadweave.llm.bloom import split_by_bloom_filter
from leadweave.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    parse_turns,
    format_role_header,
    unescape,
)
from leadweave.llm.tokenizing import TextDecoder, TextEncoder, read_tokenizer
from leadweave.operators.joins import lookup_join
from leadweave.sources.scratch import Scratch, materialize

_CONVERSATIONS_PER_TREE = 4_096
_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_TYPE = pa.struct(
    {
        **_INTERVAL_FIELDS,
        "parent": pa.int32(),
        "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
    }
)
_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_weights": pa.list_(pa.int16()),
        "nodes": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "node": pa.int32()})
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "tree_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


def build_chat_trees(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    tree_tokens: int = 8_192,
    trained_role: str = "assistant",
) -> DataFrame:
    """Build one training sequence per tree from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    - ``token_ids``: each turn once, in depth-first order, formatted with :mod:`chat_template`.
    - ``position_ids``: each token's position within its own conversations.
    - ``loss_weights``: for ``trained_role`` text, the number of conversations sharing it, else 0.
    - ``nodes``: each turn's ``start``, ``end`` and ``parent``, and the intervals of its
      ``ancestors``. A token attends to those intervals and to earlier tokens in its own turn.
    - ``conversations``: each ``conv_id`` with its final ``node``. The first ID is the ``tree_id``.

    Conversations are added to a tree while it stays within ``tree_tokens``. A longer conversation
    gets its own tree and is never truncated. Each is a single record and must fit in one task.

    Null roles and texts become empty strings. Every row is a turn, including duplicates, ordered
    by ``turn`` (nulls last), then by role and text. Rows with a null ``conv_id`` and extra columns
    are ignored. Empty input produces no trees.
    """
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    turns = turns.select(F.col("conv_id").cast("bigint"), "turn", *content_cols).dropna(
        subset="conv_id"
    )
    shared_prefix_ids = _find_shared_prefix_conversations(turns)
    candidates, singletons = split_by_bloom_filter(turns, shared_prefix_ids, "conv_id")
    singletons = _collect_turns(
        singletons.union(candidates.join(shared_prefix_ids, "conv_id", "anti"))
    )
    shared = (
        _collect_turns(candidates.join(shared_prefix_ids, "conv_id", "semi"))
        .withColumn(
            "path",
            F.zip_with("role", "text", lambda role, text: F.xxhash64(role, text)),
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    build_trees = partial(
        _build_tree_batches,
        definition=_add_turn_markers(tokenizer_file),
        tree_tokens=tree_tokens,
        trained_role=trained_role,
    )
    schema = from_arrow_schema(_TREE_SCHEMA)
    return shared.mapInArrow(build_trees, schema).union(
        singletons.mapInArrow(build_trees, schema)
    )


def read_chat_trees(trees: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens its last turn attends to.

    Returns ``conv_id``, ``tree_id``, the ``formatted`` text, the ``turns`` parsed from it, and
    ``loss_text``, the unescaped text of the tokens with a positive loss weight.
    """
    decode = partial(_decode_trees, definition=_add_turn_markers(tokenizer_file))
    projected = trees.select(
        "tree_id", "token_ids", "loss_weights", "nodes", "conversations"
    )
    return projected.mapInArrow(decode, from_arrow_schema(_CONVERSATION_SCHEMA))


def _find_shared_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Return each ``conv_id`` that shares its first turn. Only hashes of the texts are shuffled.

    When turns tie for first, ordering by hash may select a different one than ordering by text.
    This can miss an opportunity to share tokens, but never changes a conversation.
    """
    first_turn = F.min(_turn_sort_key())
    prefix_hash = F.xxhash64(first_turn["role"], first_turn["text"]).alias("opening")
    hashed = turns.withColumn("text", F.xxhash64("text"))
    with Scratch(turns.sparkSession) as scratch:
        prefixes = scratch.keep(hashed.groupBy("conv_id").agg(prefix_hash))
        shared_prefixes = prefixes.groupBy("opening").count().where(F.col("count") > 1)
        return materialize(
            lookup_join(prefixes, shared_prefixes, ["opening"], "semi").select(
                "conv_id"
            )
        )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect ``role`` and ``text`` into arrays for each ``conv_id``, in turn order."""
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(_turn_sort_key())).alias("turns")
    )
    return grouped.select("conv_id", "turns.role", "turns.text")


def _turn_sort_key() -> Column:
    return F.struct(F.isnull("turn"), "turn", "role", "text")


class _Turn(NamedTuple):
    """A formatted turn's token IDs and the slice that contributes to the loss."""

    ids: np.ndarray
    trained: slice


@dataclass
class _Tree:
    """A prefix tree built in depth-first order. ``path`` holds the latest conversation's nodes."""

    turns: list[_Turn] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    users: list[int] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    size: int = 0

    def accepts(self, turns: list[_Turn], tree_tokens: int) -> bool:
        prefix_length = self._shared(turns)
        new_tokens = sum(len(turn.ids) for turn in turns[prefix_length:])
        has_capacity = new_tokens == 0 or self.size + new_tokens <= tree_tokens
        return (
            prefix_length > 0
            and has_capacity
            and len(self.conversations) < _CONVERSATIONS_PER_TREE
        )

    def add(self, conv_id: int, turns: list[_Turn]) -> None:
        del self.path[self._shared(turns) :]
        for turn in turns[len(self.path) :]:
            parent = self.path[-1] if self.path else None
            ancestors = (
                [] if parent is None else _get_attention_intervals(self.nodes[parent])
            )
            span = {"start": self.size, "end": self.size + len(turn.ids)}
            self.path.append(len(self.nodes))
            self.nodes.append(span | {"parent": parent, "ancestors": ancestors})
            self.turns.append(turn)
            self.users.append(0)
            self.size = span["end"]
        for node in self.path:
            self.users[node] += 1
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1]})

    def to_row(self) -> dict:
        positions = np.arange(self.size, dtype=np.int32)
        weights = np.zeros(self.size, np.int16)
        for node, turn, num_conversations in zip(self.nodes, self.turns, self.users):
            span = slice(node["start"], node["end"])
            prefix_tokens = sum(
                interval["end"] - interval["start"] for interval in node["ancestors"]
            )
            positions[span] += prefix_tokens - node["start"]
            weights[span][turn.trained] = num_conversations
        return {
            "tree_id": self.conversations[0]["conv_id"],
            "token_ids": np.concatenate([turn.ids for turn in self.turns]),
            "position_ids": positions,
            "loss_weights": weights,
            "nodes": self.nodes,
            "conversations": self.conversations,
        }

    def _shared(self, turns: list[_Turn]) -> int:
        for depth, (node, turn) in enumerate(zip(self.path, turns)):
            if not np.array_equal(self.turns[node].ids, turn.ids):
                return depth
        return min(len(self.path), len(turns))


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    *ancestors, current = [
        *node["ancestors"],
        {"start": node["start"], "end": node["end"]},
    ]
    if ancestors and ancestors[-1]["end"] == current["start"]:
        return [
            *ancestors[:-1],
            {"start": ancestors[-1]["start"], "end": current["end"]},
        ]
    return [*ancestors, current]


def _add_turn_markers(tokenizer_file: str | None) -> str:
    """Return the tokenizer definition, assigning the next free IDs to any missing turn markers."""
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    return tokenizer.to_str()


def _build_tree_batches(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    tree_tokens: int,
    trained_role: str,
) -> Iterator[pa.RecordBatch]:
    tree, encoder = _Tree(), None
    for batch in batches:
        encoder = encoder or TextEncoder(definition, specials_as_text=True)
        turn_bytes = pc.binary_length(pc.list_flatten(batch["text"]))
        row_bytes = np.bincount(
            pc.list_parent_indices(batch["text"]), turn_bytes
        ).astype(np.int64)
        for row_slice in slices_by_weight(row_bytes, SLICE_BYTES):
            completed_trees = []
            for conv_id, turns in _encode_turns(
                batch[row_slice], encoder, trained_role
            ):
                if tree.size and not tree.accepts(turns, tree_tokens):
                    completed_trees.append(tree.to_row())
                    tree = _Tree()
                tree.add(conv_id, turns)
            yield pa.RecordBatch.from_pylist(completed_trees, _TREE_SCHEMA)
    if tree.size:
        yield pa.RecordBatch.from_pylist([tree.to_row()], _TREE_SCHEMA)


def _encode_turns(
    batch: pa.RecordBatch, encoder: TextEncoder, trained_role: str
) -> Iterator[tuple[int, list[_Turn]]]:
    conversations = batch.select(["conv_id", "role"]).to_pylist()
    header_texts = [
        format_role_header(role)
        for conversation in conversations
        for role in conversation["role"]
    ]
    body_texts = [escape(text) for text in pc.list_flatten(batch["text"]).to_pylist()]
    headers, bodies = (
        iter(encoder.encode(pa.array(texts))) for texts in (header_texts, body_texts)
    )
    start_id, end_id = map(encoder.tokenizer.token_to_id, (TURN_START, TURN_END))
    suffix_ids = [end_id, *encoder.encode(pa.array(["\n"])).values]

    def build_next_turn(role: str) -> _Turn:
        header, body = next(headers), next(bodies)
        ids = np.concatenate([[start_id], header, body, suffix_ids]).astype(np.int32)
        body_start = 1 + len(header)
        return _Turn(
            ids,
            slice(
                body_start,
                body_start + len(body) if role == trained_role else body_start,
            ),
        )

    for conversation in conversations:
        yield conversation["conv_id"], [
            build_next_turn(role) for role in conversation["role"]
        ]


def _decode_trees(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    decoder = None
    for batch in batches:
        decoder = decoder or TextDecoder(definition)
        rows, size = [], 0
        for tree in batch.to_struct_array():
            for row in _decode_tree(tree, decoder):
                rows.append(row)
                size += len(row["formatted"])
                if size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _CONVERSATION_SCHEMA)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CONVERSATION_SCHEMA)


def _decode_tree(tree: pa.StructScalar, decoder: TextDecoder) -> Iterator[dict]:
    token_ids, weights = (
        tree[name].values.to_numpy() for name in ("token_ids", "loss_weights")
    )
    for conversation in tree["conversations"].as_py():
        intervals = _get_attention_intervals(
            tree["nodes"][conversation["node"]].as_py()
        )
        starts, ends = np.array(
            [(interval["start"], interval["end"]) for interval in intervals]
        ).T
        token_indices = concat_ranges(starts, ends - starts)
        loss_mask = weights[token_indices] > 0
        # The start marker never contributes to the loss, so the odd-indexed segments do.
        boundaries = np.flatnonzero(loss_mask[1:] != loss_mask[:-1]) + 1
        segments = decoder.decode(
            Ragged(
                token_ids[token_indices], np.array([0, *boundaries, len(token_indices)])
            )
        )
        formatted = "".join(segments)
        yield {
            "conv_id": conversation["conv_id"],
            "tree_id": tree["tree_id"].as_py(),
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": "".join(map(unescape, segments[1::2])),
        }
