"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.operators.joins import broadcast_if_small
from zonemarts.sources.scratch import materialize_and_count


def document_key() -> Column:
    """Return a surrogate key that tolerates null or duplicate ids. Identical rows share a key."""
    return F.xxhash64("doc_id", "text")


def evaluate_once(column: Column) -> Column:
    """Prevent codegen from recomputing an expensive column for each element of a later explode."""
    return F.explode(F.array(column))


def pack(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    columns = [column.alias(name) for name, column in temp_cols.items()]
    return df.select(F.struct("*").alias("row"), *columns)


def unpack(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and add ``results``, replacing any column with the same name."""
    columns = [
        results.pop(name.lower(), F.col("row").getField(name)).alias(name)
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(
        *columns, *(column.alias(name) for name, column in results.items())
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for a join: broadcast if small, otherwise splittable."""
    return broadcast_if_small(*materialize_and_count(df))


def with_offsets(
    df: DataFrame, group: str, chunk: str, order_by: list, size: str
) -> DataFrame:
    """Add ``offset``, the cumulative sum of ``size`` over preceding rows in the same ``group``.

    Rows are ordered by ``chunk``, which must not be null, and then by ``order_by``. Each chunk is
    summed separately and offset by the totals of earlier chunks, so no task has to process a whole
    group. Null is treated as a regular group key. ``df`` is read twice.
    """
    prior_total = F.sum("total").over(Window.partitionBy(group).orderBy(chunk)) - F.col(
        "total"
    )
    chunk_offsets = (
        df.groupBy(group, chunk)
        .agg(F.sum(size).alias("total"))
        .select(group, chunk, prior_total)
        .toDF("shift_group", "shift_chunk", "shift")
        .filter("shift > 0")
    )
    window = Window.partitionBy(group, chunk).orderBy(*order_by)
    local_offset = F.sum(size).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(size)
    join_condition = F.expr(f"{group} <=> shift_group AND {chunk} = shift_chunk")
    return (
        df.withColumn("offset", local_offset)
        .join(materialize_lookup(chunk_offsets), join_condition, "left")
        .selectExpr(*df.columns, "offset + coalesce(shift, 0) AS offset")
    )
