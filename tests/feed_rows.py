"""Feed records for the tests: small made-up ones, and parts of the stored feeds."""

import datetime as dt

from pyspark.sql import functions as F

from ludex import schema as S

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def game_record(spark_rows: list, record_id: int, game_id=None, fields=None, changed=T0, received=None, batch="b1", **values):
    """One change-feed row; columns not given are NULL and, unless listed, omitted."""
    row = {f.name: None for f in S.GAME_INTAKE_SCHEMA.fields}
    row.update(values)
    row.update(
        record_id=record_id,
        batch_id=batch,
        changed_at=changed,
        received_at=received or changed,
        game_id=game_id,
        fields=list(fields if fields is not None else values.keys()),
    )
    spark_rows.append(tuple(row[f.name] for f in S.GAME_INTAKE_SCHEMA.fields))


def listing_record(rows: list, record_id: int, game_id, platform_id, price=None, changed=T0, **values):
    row = {f.name: None for f in S.LISTING_INTAKE_SCHEMA.fields}
    row.update(values)
    row.update(record_id=record_id, game_id=game_id, platform_id=platform_id, price_usd=price,
               changed_at=changed, received_at=changed)
    rows.append(tuple(row[f.name] for f in S.LISTING_INTAKE_SCHEMA.fields))


def add_feed_records(spark, small, folder, half):
    """Append one half of every stored feed to the feeds in ``folder``."""
    for feed in S.FEEDS:
        key = "request_id" if feed == "registration_request" else "record_id"
        records = spark.read.parquet(f"{small}/{feed}.parquet").where(F.pmod(key, F.lit(2)) == half)
        records.write.mode("append").parquet(str(folder / f"{feed}.parquet"))
