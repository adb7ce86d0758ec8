"""Compression-based text quality classifier.

Separate Zstandard dictionaries are trained on texts labelled good and bad. A text is compressed
with each, and logistic calibration converts the normalised size difference into a probability.
The same difference is less informative for very short or highly compressible texts, so the
calibration also accounts for length and compressibility.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.llm.records import bounded_sample

_LEVEL = 3
# Compress in chunks, since a dictionary only helps until the compressor builds its own history.
_CHUNK_BYTES = 4_096
_FRAME_BYTES = 20
_RIDGE = 0.1


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model with (bad, good) ``dictionaries`` and a calibration of size differences."""

    dictionaries: list[tuple[bytes, bytes]]
    calibration: "_Logistic"

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 from the full text. Null or empty text scores 0."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            scores = self.calibration.predict(
                _extract_features(self.dictionaries, encoded)
            )
            return pa.array(scores * np.fromiter(map(bool, encoded), bool))

        return quality(text)

    def keep_good(self, docs: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Keep rows whose ``text`` scores at least ``min_score``, preserving columns and duplicates."""
        return docs.filter(self.score(F.col("text")) >= min_score)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8_000,
    sample_bytes: int = 32 << 20,
    dictionary_bytes: Sequence[int] = (4_096, 16_384),
) -> CompressionClassifier:
    """Fit on documents (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``label`` 0 or 1).

    Training uses at most ``sample_rows`` full texts, totalling at most ``sample_bytes``, sampled
    by ID hash. Half of each class trains one pair of dictionaries per size in
    ``dictionary_bytes``, and the other half is held out for calibration.

    Null IDs, null labels, empty texts and IDs with conflicting labels are excluded. Duplicate IDs
    resolve to the maximum text. Extra columns are ignored. If either class has fewer than two
    texts, as with empty input, the model predicts the smoothed fraction of good texts.
    """
    bad_texts, good_texts = _sample_texts(docs, labels, sample_rows, sample_bytes)
    if min(len(bad_texts), len(good_texts)) < 2:
        prior_log_odds = np.log([(len(good_texts) + 1) / (len(bad_texts) + 1)])
        return CompressionClassifier(
            [], _Logistic(np.empty(0), np.empty(0), prior_log_odds)
        )
    dictionaries = [
        (
            _train_dictionary(bad_texts[::2], size),
            _train_dictionary(good_texts[::2], size),
        )
        for size in dictionary_bytes
    ]
    features = _extract_features(dictionaries, bad_texts[1::2] + good_texts[1::2])
    is_good = np.arange(len(features)) >= len(bad_texts[1::2])
    return CompressionClassifier(dictionaries, _Logistic.fit(features, is_good))


@dataclass(frozen=True)
class _Logistic:
    """Logistic regression that clips features to their training range to avoid extrapolation."""

    lowest: np.ndarray
    highest: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "_Logistic":
        """Fit by Newton's method. A small ridge penalty keeps weights finite on separable data."""
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 1e-9
        design = np.c_[np.ones(len(features)), (features - mean) / std]
        weights = np.zeros(design.shape[1])
        for _ in range(100):
            probs = _sigmoid(design @ weights)
            hessian = design.T * (probs * (1 - probs)) @ design + _RIDGE * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - _RIDGE * weights
            )
            weights += step / max(np.abs(step).max(), 1)
        coefficients = weights[1:] / std
        bounds = features.min(axis=0), features.max(axis=0)
        return cls(*bounds, np.r_[weights[0] - coefficients @ mean, coefficients])

    def predict(self, features: np.ndarray) -> np.ndarray:
        clipped = features.clip(self.lowest, self.highest)
        return _sigmoid(self.weights[0] + clipped @ self.weights[1:])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _sample_texts(
    docs: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> list[list[bytes]]:
    """Sample texts for labels 0 and 1, applying the size limits before collecting any text."""
    consistent_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sizes = docs.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size"))
    eligible = consistent_labels.join(sizes, "doc_id").filter(
        F.col("size").between(1, sample_bytes // 32)
    )
    num_labelled = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "semi"
    ).count()
    sample = bounded_sample(eligible, "doc_id", num_labelled, sample_rows).collect()
    cumulative_sizes = accumulate(row.size for row in sample)
    sample = [
        row
        for row, total_bytes in zip(sample, cumulative_sizes)
        if total_bytes <= sample_bytes
    ]

    ids = pa.table({"doc_id": pa.array([row.doc_id for row in sample], pa.int64())})
    sampled_docs = docs.join(
        F.broadcast(docs.sparkSession.createDataFrame(ids)), "doc_id", "semi"
    )
    text_by_id = dict(
        sampled_docs.groupBy("doc_id").agg(F.max("text").cast("binary")).collect()
    )
    return [
        [bytes(text_by_id[row.doc_id]) for row in sample if row.label == label]
        for label in (0, 1)
    ]


def _pieces(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    offsets = [len(text) * i // num_chunks for i in range(num_chunks)]
    return [text[start:end] for start, end in pairwise([*offsets, len(text)])]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(chunks)[-size:]


def _extract_features(
    dictionaries: list[tuple[bytes, bytes]], texts: list[bytes]
) -> np.ndarray:
    """Build one feature row per text.

    The features are the normalised size difference for each dictionary pair, those differences
    multiplied by the log length, the log length itself, and the compression ratio.
    """
    if not dictionaries:
        return np.empty((len(texts), 0))
    frame_options = {"write_dict_id": False, "write_content_size": False}
    compressors = [
        zstandard.ZstdCompressor(
            _LEVEL, zstandard.ZstdCompressionDict(dictionary), **frame_options
        )
        for pair in dictionaries
        for dictionary in pair
    ]
    sizes = np.ones((len(texts), len(compressors)))
    for row, chunks in enumerate(map(_pieces, texts)):
        sizes[row] += [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in compressors
        ]

    bad_sizes = sizes[:, ::2]
    good_sizes = sizes[:, 1::2]
    differences = (bad_sizes - good_sizes) / (bad_sizes + good_sizes)
    lengths = np.fromiter(map(len, texts), np.float64, len(texts))[:, None]
    compression_ratios = sizes.min(axis=1, keepdims=True) / (lengths + _FRAME_BYTES)
    log_lengths = np.log1p(lengths)
    return np.hstack(
        [differences, differences * log_lengths, log_lengths, compression_ratios]
    )
