"""Top-k and row numbering operators that avoid shuffling a whole group to a single task.

A sort order is a list of column names, prefixed with ``-`` for descending. Nulls always sort last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr, row_number

from reelvotes.workspace import materialize


def sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order to Spark sort expressions."""
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order_by
    ]


def top_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows, with ``rank`` as the first column. Each task emits at most ``k`` rows."""
    sort_exprs = sort_columns(order_by)
    rank = row_number().over(Window.orderBy(*sort_exprs))
    return df.orderBy(*sort_exprs).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark applies the limit in every task before the shuffle, so skewed groups are reduced map-side.
    """
    rank = row_number().over(
        Window.partitionBy(*group_by).orderBy(*sort_columns(order_by))
    )
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_by, order_by, 1).drop("rank")


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, for groups of any size.

    Rows are range-partitioned, sorted and numbered within each partition. Only the per-partition row
    counts go through a window, to compute each partition's offset within the group.
    """
    sorted_df = materialize(
        df.orderBy(*sort_columns([*group_by, *order_by])).selectExpr(
            "*",
            "spark_partition_id() AS range_id",
            "monotonically_increasing_id() AS row_id",
        )
    )
    window = Window.partitionBy(*group_by).orderBy("range_id")
    offsets = (
        sorted_df.groupBy(*group_by, "range_id")
        .agg(expr("count(*) AS size"), expr("min(row_id) AS first_row_id"))
        .select(
            *group_by,
            "range_id",
            (F.sum("size").over(window) - expr("size + first_row_id")).alias("shift"),
        )
    )
    return sorted_df.join(offsets, [*group_by, "range_id"]).selectExpr(
        *df.columns, "row_id + shift AS position"
    )
