"""Read and parse CSV exports of leads and conversions: a header, then one record per line.

The file name identifies the table: by default ``leads_*`` or ``conversions_*``. Values are kept as
written. A line is rejected only if it has the wrong number of fields or an id that is not a 64-bit
integer; unparseable dates and premiums are handled in staging.
"""

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadweave.functions.numbers import parse_integer
from leadweave.sources.scratch import Scratch
from leadweave.sources.tables import COLUMN_TYPES
from leadweave.sources.warehouse import Transaction

log = logging.getLogger(__name__)

EXPORTED_TABLES = ("leads", "conversions")
FILE_NAMES = "{table}_*"
WRONG_FIELD_COUNT = "field_count"
BAD_ID = "bad_id"

_MALFORMED = "_malformed"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _MALFORMED,
}
# A scan partition holds at most a few dozen file blocks, and each adds one small row to broadcast.
_MAX_PARTITIONS_TO_BROADCAST = 20_000


class ParsedExport(NamedTuple):
    """The typed records of an export, and its rejected lines with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def load_exports(
    txn: Transaction,
    folder: str,
    tables: Sequence[str] = EXPORTED_TABLES,
    file_names: str = FILE_NAMES,
    *,
    required: bool = False,
) -> None:
    """Overwrite ``raw_<table>`` and its quarantine table ``rejected_<table>`` from CSV files.

    ``file_names`` is a glob with a ``{table}`` placeholder. If no file matches, the load fails when
    ``required`` is set or existing rows would be lost, and logs a warning otherwise.
    """
    with Scratch(txn.spark) as scratch:
        loaded = {}
        for table in tables:
            raw_table, file_glob = f"raw_{table}", file_names.replace("{table}", table)
            if not _read_text_files(txn.spark, [folder], file_glob).inputFiles():
                if required or (raw_table in txn and not txn[raw_table].isEmpty()):
                    raise FileNotFoundError(
                        f"No file named {file_glob} under {folder}."
                    )
                log.warning(
                    "No file named %s under %s, so %s is empty.",
                    file_glob,
                    folder,
                    raw_table,
                )
            lines = read_lines(txn.spark, [folder], file_glob, scratch)
            accepted, rejected = parse_lines(lines, table)
            loaded |= {
                raw_table: accepted.drop("line_no"),
                f"rejected_{table}": rejected,
            }
        txn.replace(**loaded)


def filter_table_lines(lines: DataFrame, table: str) -> DataFrame:
    """Return only the lines from files named ``<table>_*``."""
    return lines.filter(F.col("file_name").startswith(f"{table}_"))


def parse_lines(lines: DataFrame, table: str) -> ParsedExport:
    """Parse a table's lines with its declared schema, keeping ``file_name`` and ``line_no``."""
    types = COLUMN_TYPES[table]
    ids = {
        name: parse_integer(F.col(name))
        for name, dtype in types.items()
        if dtype == "bigint"
    }
    reason = F.when(~has_all_fields(), WRONG_FIELD_COUNT)
    for name, parsed_id in ids.items():
        reason = reason.when(F.col(name).isNotNull() & parsed_id.isNull(), BAD_ID)

    def validate(df: DataFrame) -> DataFrame:
        return split_lines(df, list(types)).withColumn("reason", reason)

    # Most lines are clearly valid, so prefilter by regex to avoid parsing them again for rejects.
    valid_pattern = ",".join(
        "[0-9]{0,18}" if name in ids else '[^",]*' for name in types
    )
    suspect_lines = lines.filter(~F.col("line_text").rlike(rf"\A{valid_pattern}\z"))
    location_cols = ["file_name", "line_no"]
    return ParsedExport(
        validate(lines)
        .filter(F.isnull("reason"))
        .withColumns(ids)
        .select(*location_cols, *types),
        validate(suspect_lines)
        .filter(F.isnotnull("reason"))
        .select(*location_cols, "line_text", "reason"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name`` and ``path`` of non-empty files under ``folder`` without reading them."""
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return listing.select(
        _decode_file_name(F.col("_metadata.file_name")).alias("file_name"), "path"
    )


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    file_glob: str = "*",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Read files at or under ``paths`` as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    ``file_glob`` filters by file name. Large files are read in parallel blocks, and each block's
    line numbers are offset by the line counts of the preceding blocks. Block boundaries depend on
    the current parallelism, so the files are scanned only once and materialized in ``scratch``.
    """
    text_df = _read_text_files(spark, paths, file_glob)
    block_keys = ["file_path", "file_block_start"]
    lines = (scratch or Scratch(spark)).keep(
        text_df.select(
            *[f"_metadata.{name}" for name in block_keys],
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("shift", cumulative_lines - F.col("last_serial"))
        .withColumn(
            "file_name", _decode_file_name(F.substring_index("file_path", "/", -1))
        )
    )
    if text_df.rdd.getNumPartitions() <= _MAX_PARTITIONS_TO_BROADCAST:
        block_offsets = F.broadcast(block_offsets)
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lines.join(block_offsets, block_keys).select(
        "file_name", line_no, "line_text"
    )


def split_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split lines into string columns, skipping headers and blank lines. Empty fields are null."""
    schema = ", ".join(f"{name} string" for name in [*columns, _MALFORMED])
    # Use a generator so that Spark doesn't repeat the parse in every filter on its fields.
    fields = F.inline(F.array(F.from_csv("line_text", schema, _CSV_OPTIONS)))
    # Spark treats an opening quote as data if the line is truncated right after it.
    last_field = F.col(columns[-1])
    has_dangling_quote = F.col("line_text").endswith(',"') & last_field.eqNullSafe('"')
    parsed_df = lines.filter(
        (F.col("line_no") > 1) & (F.trim("line_text") != "")
    ).select("*", fields)
    return parsed_df.withColumn(columns[-1], F.when(~has_dangling_quote, last_field))


def has_all_fields() -> Column:
    """Return whether a line parsed by :func:`split_lines` has exactly the expected field count."""
    return F.col(_MALFORMED).isNull()


def _read_text_files(
    spark: SparkSession, paths: Sequence[str], file_glob: str
) -> DataFrame:
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return spark.read.text(
        escaped_paths, pathGlobFilter=file_glob, recursiveFileLookup=True
    )


def _decode_file_name(name: Column) -> Column:
    """Decode a percent-encoded file name reported by Spark, preserving literal plus signs."""
    return F.url_decode(F.regexp_replace(name, "[+]", "%2B"))
