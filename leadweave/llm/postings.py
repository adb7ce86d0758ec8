"""Find the hash keys shared by multiple documents when the vast majority of keys are unique."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadweave.llm.arrays import Ragged, run_offsets, rebatch_by_text_size

_POSTINGS_PER_BUCKET = 1_500_000
_HOT_KEY_THRESHOLD = 16
_FOLLOWER, _ANCHOR, _STAND_IN = range(3)


class Postings(NamedTuple):
    """Parallel arrays holding each posting's 64-bit key, anchor flag and additional fields."""

    keys: np.ndarray
    is_anchor: np.ndarray
    fields: dict[str, np.ndarray]


def find_shared_postings(
    docs: DataFrame,
    postings_of: Callable[[pa.RecordBatch], Postings],
    field_types: dict[str, str],
    expected_count: float,
) -> DataFrame:
    """Return the ``key`` and fields of each posting whose key has an anchor and multiple postings.

    Postings are packed into arrays for the shuffle, with the number of buckets derived from
    ``expected_count``. Keys are truncated, which can cause a few false positives but no false
    negatives. A key that is frequent within one batch is already known to be shared. To avoid skew,
    the postings of such a hot key bypass its bucket, which receives a single placeholder instead.
    """
    pack = partial(
        _pack_postings,
        postings_of=postings_of,
        buckets=1 + int(expected_count / _POSTINGS_PER_BUCKET),
    )
    packed_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in field_types.items()
    )
    flat_schema = ", ".join(f"{name} {dtype}" for name, dtype in field_types.items())
    header_schema = (
        "place bigint, bucket bigint, short_key array<int>, role array<tinyint>"
    )
    # Sort so that a retried task builds the same batches and routes its postings the same way.
    return (
        docs.sortWithinPartitions("doc_id")
        .mapInArrow(pack, f"{header_schema}, {packed_schema}")
        .groupBy("place")
        .applyInArrow(
            lambda table: _filter_shared_postings(table, list(field_types)),
            f"key bigint, {flat_schema}",
        )
    )


def _pack_postings(
    batches: Iterator[pa.RecordBatch],
    postings_of: Callable[[pa.RecordBatch], Postings],
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        keys, is_anchor, fields = postings_of(batch)
        sorted_keys = np.sort(keys)
        shifted_keys = sorted_keys[_HOT_KEY_THRESHOLD:]
        hot_keys = pa.array(
            shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
        ).unique()
        hot_idx = (
            pc.indices_nonzero(pc.is_in(keys, hot_keys)).to_numpy().astype(np.int64)
        )
        placeholder_idx = hot_idx[np.unique(keys[hot_idx], return_index=True)[1]]

        posting_idx = np.r_[np.arange(len(keys)), placeholder_idx]
        role = np.r_[
            np.where(is_anchor, _ANCHOR, _FOLLOWER),
            np.full(len(placeholder_idx), _STAND_IN),
        ]
        route = ((keys[posting_idx] >> 32) * buckets >> 32).astype(np.int64)
        route[hot_idx] += buckets
        order = np.argsort(route.astype(np.min_scalar_type(2 * buckets)), kind="stable")
        posting_idx, offsets = posting_idx[order], run_offsets(route[order])
        is_bypass, bucket = np.divmod(route[order[offsets[:-1]]], buckets)

        bypass_group_key = -1 - abs(hash(batch["doc_id"][0].as_py()))
        columns = {
            "short_key": keys[posting_idx].astype(np.int32),
            "role": role[order].astype(np.int8),
            **{name: values[posting_idx] for name, values in fields.items()},
        }
        yield pa.record_batch(
            {"place": np.where(is_bypass, bypass_group_key, bucket), "bucket": bucket}
            | {
                name: Ragged(values, offsets).to_lists()
                for name, values in columns.items()
            }
        )


def _filter_shared_postings(table: pa.Table, fields: list[str]) -> pa.Table:
    buckets = np.repeat(
        table["bucket"].to_numpy(), pc.list_value_length(table["role"]).to_numpy()
    )
    keys = buckets << 32 | pc.list_flatten(table["short_key"]).to_numpy().view(
        np.uint32
    )
    keep_mask = np.ones(len(keys), bool)
    if table["place"][0].as_py() >= 0:
        roles = pc.list_flatten(table["role"]).to_numpy()
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        has_anchor = np.maximum.reduceat(roles[order], runs[:-1]) != _FOLLOWER
        keep_mask[order] = np.repeat(has_anchor & (np.diff(runs) > 1), np.diff(runs))
        keep_mask &= roles != _STAND_IN
    postings = pa.table(
        {"key": keys} | {name: pc.list_flatten(table[name]) for name in fields}
    )
    return postings.filter(keep_mask)
