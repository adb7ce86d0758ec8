"""Reports on the premiums of staged conversions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.text import text_shape
from leadweave.operators.ordered import exact_quantiles
from leadweave.operators.rows import cross_join_totals


def profile_premium_formats(staged: DataFrame) -> DataFrame:
    """Return the row count, parsed count and an example for each raw premium format."""
    return staged.groupBy(text_shape(F.col("premium_raw")).alias("shape")).agg(
        F.count("*").alias("row_count"),
        F.count("premium").alias("parsed_count"),
        F.min("premium_raw").alias("example"),
    )


def numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a column's exact count, mean, sample stddev, quartiles and range."""
    stats = df.agg(
        F.count(column).alias("value_count"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std_dev"),
        F.min(column).alias("minimum"),
        F.max(column).alias("maximum"),
    )
    quartiles = exact_quantiles(df, column, q25=0.25, q50=0.5, q75=0.75)
    return cross_join_totals(stats, quartiles).select(
        "value_count", "mean", "std_dev", "minimum", *quartiles.columns, "maximum"
    )


def flag_negative_premiums(staged: DataFrame) -> DataFrame:
    """Add ``has_negative_premium``. Negative amounts may be refunds, so they are left unchanged."""
    return staged.withColumn(
        "has_negative_premium", (F.col("premium") < 0).eqNullSafe(True)
    )


def negative_premium_rows(flagged: DataFrame) -> DataFrame:
    """Return rows with a negative premium, including the raw values needed for business review."""
    negative_df = flagged.filter("has_negative_premium")
    return negative_df.select("conversion_id", "premium_raw", "premium", "status_raw")
