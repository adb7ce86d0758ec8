"""Type inference per CSV file, used to detect schema drift between deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import is_decimal_numeral, parse_integer
from leadweave.sources.exports import has_all_fields, split_lines

_KINDS = ("empty", "integer", "decimal", "text")


def infer_column_types(lines: DataFrame, field_count: int = 6) -> DataFrame:
    """Count values by type and infer a common type for each file and column position.

    Uses every line with ``field_count`` fields, without assuming any column names or types.
    """
    field_names = [f"field_{index}" for index in range(field_count)]
    fields = (
        split_lines(lines, field_names)
        .filter(has_all_fields())
        .select(
            "file_name", F.posexplode(F.array(*field_names)).alias("position", "field")
        )
    )
    field = F.col("field")
    value_type = (
        F.when(field.isNull(), "empty")
        .when(parse_integer(field).isNotNull(), "integer")
        .when(is_decimal_numeral(field), "decimal")
        .otherwise("text")
    )
    inferred_type = (
        F.when(F.col("text_count") > 0, "string")
        .when(F.col("decimal_count") > 0, "double")
        .when(F.col("integer_count") > 0, "bigint")
        .otherwise("string")
    )
    return (
        fields.withColumn("kind", value_type)
        .groupBy("file_name", (F.col("position") + 1).alias("column_no"))
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"{name}_count")
                for name in _KINDS
            ]
        )
        .withColumn("inferred_type", inferred_type)
    )
