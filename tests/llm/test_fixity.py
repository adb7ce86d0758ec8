"""Tests for WARC round trips and for locating each type of corruption with the fixity audit."""

import gzip
import shutil
from datetime import datetime

import pytest

from leadweave.llm.fixity import TREE_LEVELS, audit, audit_archives, build_merkle_trees
from leadweave.llm.jobs import audit_replicas
from leadweave.llm.warc import read_warc, write_warc
from leadweave.operators.rows import union_with_label
from leadweave.sources.scratch import materialize
from tests.llm.support import prose, with_clashing_columns
from tests.support import assert_same_rows, make_df, rows_of

# Synthetic pages.
PAGES = [
    *[(n, f"https://example.com/{n}", f"<p>{prose(n, 900)}</p>") for n in range(200)],
    *[(200, "https://example.com/same", "é\r\n\r\n")] * 2,
    (201, None, None),
    (None, "https://example.com/empty", ""),
    (202, "https://example.com/long", prose(0, 1_200_000)),
]
FIRST_FILE = "pages-000000-0000.warc.gz"


def write_archive(spark, folder, rows):
    pages = with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    return write_warc(
        pages.coalesce(1), str(folder), datetime(2025, 1, 1), 200_000
    ).collect()


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "100% original"
    assert len(write_archive(spark, folder, PAGES)) == 2
    return folder


@pytest.fixture(scope="module")
def records(spark, original):
    return (
        read_warc(spark, str(original))
        .filter(f"file = '{FIRST_FILE}'")
        .sort("offset")
        .collect()
    )


@pytest.fixture
def replicas(original, tmp_path):
    return {
        name: shutil.copytree(original, tmp_path / name) / FIRST_FILE for name in "abcd"
    }


def findings(spark, base_dir, replica_names):
    report = audit_archives(
        {name: read_warc(spark, str(base_dir / name)) for name in replica_names}
    )
    return rows_of(report, "replica", "offset", "finding")


@pytest.mark.parametrize("gzipped", [True, False])
def test_pages_round_trip_across_split_boundaries(
    spark, original, tmp_path, monkeypatch, gzipped
):
    monkeypatch.setattr("leadweave.llm.warc._BLOCK_BYTES", 5_003)
    for file in original.iterdir():
        (tmp_path / file.stem).write_bytes(gzip.decompress(file.read_bytes()))
    folder = original if gzipped else tmp_path
    rows = read_warc(spark, str(folder), split_bytes=150_001).collect()
    expected = [(url, (html or "").encode(), True) for _, url, html in PAGES]
    assert_same_rows(
        [(row.target_uri, bytes(row.content), row.is_intact) for row in rows], expected
    )
    assert sum(row.length for row in rows) == sum(
        file.stat().st_size for file in folder.iterdir()
    )


def test_write_fails_if_archive_exists(spark, original):
    with pytest.raises(FileExistsError):
        write_archive(spark, original, PAGES[:1])


def test_escapes_url_to_prevent_header_injection(spark, tmp_path):
    write_archive(
        spark, tmp_path, [(1, "https://example.com/\r\nContent-Length: 0", "text")]
    )
    (row,) = read_warc(spark, str(tmp_path)).collect()
    assert row.target_uri == "https://example.com/%0D%0AContent-Length:%200"
    assert row.content == b"text"


def test_audit_locates_each_corruption_type(spark, records, replicas, tmp_path):
    # Simulate corruption: bit flips (a), truncation (b) and inserted bytes (c).
    data = replicas["a"].read_bytes()
    corrupted = bytearray(data)
    corrupted[records[5].offset + 700] ^= 1
    corrupted[records[70].offset] ^= 1
    replicas["a"].write_bytes(corrupted)
    replicas["b"].write_bytes(data[: records[-2].offset + 400])
    replicas["c"].write_bytes(
        data[: records[40].offset] + b"junk" + data[records[40].offset :]
    )
    assert findings(spark, tmp_path, "abcd") == [
        *[("a", records[n].offset, "altered") for n in (5, 70)],
        *[("b", records[-2].offset, "altered"), ("b", records[-1].offset, "missing")],
        *[
            ("c", records[40].offset, "altered"),
            ("c", records[40].offset + 4, "unexpected"),
        ],
        *[("c", record.offset, "moved") for record in records[41:]],
    ]


def test_two_replicas_resolve_conflict_only_if_one_is_unreadable(
    spark, records, replicas, tmp_path
):
    data = replicas["a"].read_bytes()
    last_offset = records[-1].offset
    tampered = gzip.compress(
        gzip.decompress(data[last_offset:]).replace(b"<p>", b"<b>")
    )
    replicas["a"].write_bytes(bytes(9) + data[9:last_offset] + tampered)
    assert findings(spark, tmp_path, "ab") == [
        ("a", 0, "altered"),
        *[(name, last_offset, "disputed") for name in "ab"],
    ]


def test_reports_each_record_of_deleted_file_as_missing(
    spark, records, replicas, tmp_path
):
    replicas["b"].unlink()
    intact_dir, incomplete_dir = (str(tmp_path / name) for name in "ab")
    report = audit_replicas(spark, f"{intact_dir},{incomplete_dir}")
    expected = [
        (incomplete_dir, record.record_id, "missing", intact_dir) for record in records
    ]
    assert_same_rows(
        rows_of(report, "replica", "record_id", "finding", "repair_from"), expected
    )


def test_audit_skips_subtrees_with_matching_hashes(spark, original):
    records = read_warc(spark, str(original), with_content=False)
    trees = materialize(
        build_merkle_trees(union_with_label("replica", dict.fromkeys("ab", records)))
    )
    assert audit(
        trees.filter(f"replica = 'a' OR level < {len(TREE_LEVELS)}"), ["a", "b"]
    ).isEmpty()


def test_empty_input_writes_empty_archive_with_no_findings(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
    assert write_archive(spark, tmp_path / "a", []) == []
    assert findings(spark, tmp_path, "ab") == []
