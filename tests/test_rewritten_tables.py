"""Tables that are rewritten between two calls, late records, and labels with very many values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ludex import jobs
from ludex.operators import monitoring
from ludex.sources.catalog import SchemaMismatch, scan_table


def test_rewritten_table_is_checked_again(spark, small, tmp_path):
    studios = spark.read.parquet(f"{small}/developer.parquet")
    path = str(tmp_path / "developer.parquet")
    studios.write.parquet(path)
    scan_table(spark, str(tmp_path), "developer").count()
    studios.withColumn("team_size", F.col("team_size").cast("long") + 2**40).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_table(spark, str(tmp_path), "developer")


def test_reports_see_new_rows(spark, small, tmp_path):
    for table in ("developer", "publisher", "game_engine", "platform", "genre", "game", "game_genre", "listing", "dlc"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    before = jobs.game_roi(spark, str(tmp_path)).count()
    more = spark.read.parquet(f"{small}/game.parquet").withColumn("game_id", F.col("game_id") + 1_000_000)
    more.write.mode("append").parquet(str(tmp_path / "game.parquet"))
    assert jobs.game_roi(spark, str(tmp_path)).count() == 2 * before


def test_late_means_more_than_a_day_to_the_microsecond(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("b", k, None, start, start + dt.timedelta(seconds=s)) for k, s in enumerate((86_400.0, 86_400.5, 5.0))]
    feed = spark.createDataFrame(rows, "batch_id string, record_id long, game_id long, changed_at timestamp, received_at timestamp")
    row = monitoring.intake_batch_summary(feed).first()
    assert (row["late_records"], row["max_delay_seconds"]) == (1, 86_400)
