"""Feed health: arrival batches, re-deliveries, lateness and rejection causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATE_AFTER_MICROS = 86_400_000_000
SUMMARY_COLUMNS = ("batch_id", "records", "redelivered", "late_records", "new_games", "patches", "max_delay_seconds")


def delay_micros(received: Column, changed: Column) -> Column:
    """Microseconds from event time to arrival."""
    return F.unix_micros(received) - F.unix_micros(changed)


def per_record(feed: DataFrame) -> DataFrame:
    """One row per (batch, record) with its number of copies; copies are pre-combined."""
    return feed.groupBy("batch_id", "record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("game_id", ignorenulls=True).alias("game_id"),
        F.max(delay_micros(F.col("received_at"), F.col("changed_at"))).alias("delay"),
    )


def summarise_batches(records: DataFrame) -> DataFrame:
    """Batch summary from per-record rows (batch_id, record_id, copies, game_id, delay)."""
    return records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count(F.when(F.col("delay") > LATE_AFTER_MICROS, 1)).alias("late_records"),
        F.count(F.when(F.col("game_id").isNull(), 1)).alias("new_games"),
        F.count(F.when(F.col("game_id").isNotNull(), 1)).alias("patches"),
        F.floor(F.max("delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    ).select(*SUMMARY_COLUMNS)


def intake_batch_summary(feed: DataFrame) -> DataFrame:
    """Per arrival batch: distinct records, re-delivered copies, late records, new vs patch, worst delay."""
    return summarise_batches(per_record(feed))


def rejection_summary(validated: DataFrame) -> DataFrame:
    """Rejected new-game records per rule name, and their share of all new-game records."""
    total = validated.agg(F.count(F.lit(1)).alias("_total"))
    per_rule = (
        validated.where(F.size("violations") > 0)
        .select("record_id", F.explode("violations").alias("rule"))
        .groupBy("rule")
        .agg(F.count_distinct("record_id").alias("records"))
    )
    # ``total`` is a single row; joining on a constant key keeps the plan a broadcast.
    return (
        per_rule.withColumn("_one", F.lit(1))
        .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one", "inner")
        .select("rule", "records", (F.col("records") / F.col("_total")).cast("double").alias("share"))
    )
