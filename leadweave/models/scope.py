"""Data isolation between subsidiaries.

Rows may have a non-null ``subsidiary`` column. If so, every model and check processes each
subsidiary independently, so ids and emails never match across companies.
"""

from pyspark.sql import DataFrame

SUBSIDIARY = "subsidiary"


def scoped_columns(df: DataFrame, *columns: str) -> list[str]:
    """Return ``columns``, prepending ``subsidiary`` if the DataFrame has that column."""
    return [SUBSIDIARY, *columns] if SUBSIDIARY in df.columns else list(columns)
