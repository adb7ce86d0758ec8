"""Tests that token stores preserve the tokenizer's IDs and encode document offsets compactly."""

import math
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadweave.llm.arrays import Ragged
from leadweave.llm.elias_fano import EliasFano, encode_sequence
from leadweave.llm.jobs import export_token_ids
from leadweave.llm.token_store import (
    Shard,
    sort_by_doc_id,
    read_token_store,
    write_token_store,
)
from leadweave.llm.tokenizing import TextDecoder, TextEncoder, read_tokenizer
from tests.llm.support import documents, prose, sample_rows
from tests.support import make_df, rows_of, sample_dir

FRAGMENTS = [
    *[
        "a",
        "the",
        "Z9",
        "'s",
        "'",
        "é",
        "×",
        "語",
        "😀",
        "﻿",
        "<|endoftext|>",
        "<|",
        "\0",
    ],
    *[" ", " ", "\n", "\t", "\r", " ", "\u0085", " ", "　", "\x1c", ".", "!?", "-"],
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8)
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_decoder_matches_tokenizer_for_all_token_ids(name):
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}.json")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = np.random.default_rng(0)
    vocab_size = tokenizer.get_vocab_size()
    rows = Ragged(
        rng.permutation(vocab_size),
        np.sort([0, *rng.integers(vocab_size, size=9_000), vocab_size]),
    )
    expected = [
        tokenizer.decode(row.tolist(), skip_special_tokens=False) for row in rows
    ]
    assert TextDecoder(tokenizer_json).decode(rows) == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    text = "It's   one.\nTwo, three"
    (ids,) = TextEncoder(tokenizer_json).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, database=None)
@given(st.integers(1, 1_100), st.sampled_from([1, 2, 900, 1 << 45]), st.data())
def test_elias_fano_decodes_any_slice(count, gap, data):
    values = np.random.default_rng(count).integers(gap, size=count).cumsum()
    start = data.draw(st.integers(0, count - 1))
    stop = data.draw(st.integers(start + 1, count))
    assert (
        EliasFano(encode_sequence(values)).between(start, stop) == values[start:stop]
    ).all()


def test_elias_fano_encoded_size_is_near_optimal():
    values = np.random.default_rng(0).geometric(1 / 1_300, 50_000).cumsum()
    assert 8 * len(encode_sequence(values)) / len(values) < math.log2(1_300) + 2.2


def test_job_output_matches_tokenizer(spark, ids_of):
    expected, offset = [], 0
    for doc in sorted(
        sample_rows("documents", "sf0.001"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*ids_of(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows_of(export_token_ids(spark, sample_dir("sf0.001"))) == expected


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["two bytes", "four bytes"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, ids_of, tmp_path, end_id):
    rows = [
        (-(2**63), None),
        (1, ""),
        *[(2, "twice")] * 2,
        (3, prose(0, 300_000)),
        (None, "last"),
    ]
    write_token_store(
        sort_by_doc_id(documents(spark, rows[::-1])), str(tmp_path), end_id
    )
    token_ids = [[*ids_of(text), end_id] for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert rows_of(read_token_store(spark, str(tmp_path))) == expected


def test_shards_roll_over_preserve_order_and_open_without_spark(
    spark, ids_of, tmp_path
):
    rows = [(9, prose(9, 400_000)), (4, "short"), (7, "last one")]
    docs = make_df(spark, "doc_id long, text string", rows).coalesce(1)
    write_token_store(docs, str(tmp_path), end_id=2, shard_tokens=1_000)
    _, second_shard = (
        Shard(file.with_suffix("").as_uri())
        for file in sorted(tmp_path.glob("*.tokens"))
    )
    assert second_shard.doc_ids().to_pylist() == [4, 7]
    assert second_shard.documents(1, 2)[0].tolist() == [*ids_of("last one"), 2]


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_token_store(sort_by_doc_id(documents(spark, [])), str(tmp_path), end_id=2)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, [(1, "more")]), str(tmp_path), end_id=2)


def test_adjacent_texts_are_encoded_independently(encoder, ids_of):
    texts = ["\n\n", "a", "b  ", "", "c", ""]
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))
