"""Row ordering for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_row_number(
    df: DataFrame, *order_by: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` column, since stored tables do not preserve row order.

    Each ``within`` partition is sorted by a single task, so use this only on aggregated or limited data.
    """
    return df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )


def get_top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows with row numbers. Scales to any size, as each task keeps only its local top ``n``."""
    return with_row_number(df.orderBy(*order_by).limit(n), *order_by)
