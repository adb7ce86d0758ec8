"""Brute-force reference implementations of logic that can't be expressed in SQL."""

from collections import Counter


def one_edit_apart(left: str, right: str) -> bool:
    """Return whether the strings differ by exactly one insertion, deletion or substitution."""
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reach_probability(
    transition_counts: dict[tuple, int], avoiding: object = "nothing"
) -> float:
    """Iterate a Markov chain to compute the probability of reaching 'goal' from 'start'."""
    outgoing_counts = Counter()
    for (origin, _), count in transition_counts.items():
        outgoing_counts[origin] += count
    state_probs, goal_prob = Counter(start=1.0), 0.0
    while state_probs.total() > 1e-15:
        next_probs = Counter()
        for (origin, target), count in transition_counts.items():
            if target != avoiding:
                next_probs[target] += (
                    state_probs[origin] * count / outgoing_counts[origin]
                )
        state_probs = next_probs
        goal_prob = goal_prob + next_probs["goal"]
    return goal_prob
