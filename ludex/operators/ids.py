"""Deterministic, consecutive ids for new rows, without a single-task window.

A global ``row_number()`` pulls every row into one task, and
``monotonically_increasing_id`` depends on partitioning.  Instead rows are
range-partitioned by the ordering key (so each partition is a contiguous
run of the order), numbered within their partition, and shifted by the
running total of the sizes of earlier partitions.  The per-partition size
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.  The resulting ids depend only on the
order, never on how the data was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_ids(
    df: DataFrame,
    order: list[str],
    id_col: str,
    start_after: int,
    partitions: int | None = None,
    counted: Column | None = None,
) -> DataFrame:
    """Number ``df`` rows ``start_after + 1, +2, ...`` in ``order`` (which must be unique).

    With ``counted``, a row for which it is false gets the number of the counted row before it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialise the range partitioning once, so sizes and local numbers
    # see the same partitions (and lineage is cut for recovery).
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    step = F.lit(1) if counted is None else F.when(counted, 1).otherwise(0)
    sizes = ranged.groupBy("_part").agg(F.sum(step).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.sum(step).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part", "inner")
        .withColumn(id_col, (F.lit(start_after) + F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def max_id(df: DataFrame, column: str) -> int:
    """The largest stored id (0 for an empty table): one scalar from a global aggregate."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def first_by_id(df: DataFrame, id_col: str, value_col: str):
    """``value_col`` of the row with the smallest ``id_col`` (a top-1 read of two columns), or None."""
    row = df.where(F.col(id_col).isNotNull()).orderBy(id_col).select(value_col).first()
    return None if row is None else row[0]
