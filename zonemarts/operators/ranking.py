"""Ranking and median operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.functions.columns import ColumnOrName
from zonemarts.sources.scratch import materialize

# Resolution of the median histogram: values in a bucket differ by at most one part in this many.
_BUCKETS_PER_E_FOLD = 1024


def top_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a skewed group sends
    only ``limit`` rows per partition to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def number_rows(
    df: DataFrame,
    block_exprs: list[Column],
    order_by: list[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a global row number starting at 1, ordered by ``block_exprs`` and then by ``order_by``.

    Each block is numbered independently and offset by the size of the preceding blocks, so only the
    per-block counts pass through a single task.
    """
    with_block = df.withColumn(
        "block", F.struct(*(b.alias(f"b{i}") for i, b in enumerate(block_exprs)))
    )
    preceding_count = F.sum("count").over(Window.orderBy("block")) - F.col("count")
    offsets = (
        with_block.groupBy("block")
        .count()
        .select("block", preceding_count.alias("offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("block").orderBy(*order_by)
    )
    numbered = with_block.withColumn(output_col, block_row_number).join(
        offsets, "block"
    )
    return numbered.withColumn(output_col, F.expr(f"int(offset + {output_col})")).drop(
        "block", "offset"
    )


def median_per_group(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-negative column for each group.

    The median is the mean of the middle one or two values. The built-in aggregate collects all of a
    group's values in one task. Here a log-scale histogram first finds the buckets containing the
    middle values, and only those are sorted. ``df`` is read twice.
    """
    bucketed = df.select(
        *group_cols,
        value_col,
        F.floor(F.log1p(value_col) * _BUCKETS_PER_E_FOLD).alias("bucket"),
    )
    group_window = Window.partitionBy(group_cols)
    contains_median = "2 * below <= total AND 2 * (below + count) >= total"
    median_buckets = (
        bucketed.groupBy(*group_cols, "bucket")
        .count()
        .withColumn(
            "below",
            F.sum("count").over(group_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn("total", F.sum("count").over(group_window))
        .filter(contains_median)
        .drop("count")
    )
    bucket_window = Window.partitionBy(*group_cols, "bucket").orderBy(value_col)
    return (
        bucketed.join(materialize(median_buckets), [*group_cols, "bucket"])
        .groupBy(*group_cols, "bucket", "below", "total", value_col)
        .count()
        .withColumn(
            "below",
            F.col("below") + F.sum("count").over(bucket_window) - F.col("count"),
        )
        .filter(contains_median)
        .groupBy(group_cols)
        .agg(F.avg(value_col).alias("median"))
    )
