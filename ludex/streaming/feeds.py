"""Structured Streaming jobs over the raw feeds.

Feeds land as Parquet files in a folder.  Each job reads the folder as a
stream (``maxFilesPerTrigger`` bounds a micro-batch) and keeps two kinds
of durable state under its output folder:

* Spark's own checkpoint (source offsets and operator state), so a
  restart resumes exactly after the last committed micro-batch;
* per-epoch output parts written by ``foreachBatch`` with overwrite, plus
  one commit marker per epoch written last.  A micro-batch that is
  re-run after a failure rewrites the same epoch folder, so nothing is
  lost or doubled, and readers only ever see epochs whose marker exists.

Re-delivered copies are exact copies.  Each micro-batch keeps one of them
and leaves out ids that a committed part has answered already, so a record
counts once however late, and in whatever file order, its copies arrive.

Results that must hold "after the whole feed" (merged tables, final
listing state) are order-independent merges of the committed parts, so
events that arrive late still count by their event time.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex import schema as S
from ludex.operators import ingest, monitoring
from ludex.operators.ids import max_id, sequence_ids
from ludex.operators.quality import conform_listing_records, listing_reference_flags, sorted_rules, validate_game_records
from ludex.sources.catalog import Catalog
from ludex.sources import store
from ludex.sources.store import hadoop_fs


def read_feed(spark: SparkSession, feed_dir: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """A feed folder as an unbounded stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir)


class EpochSink:
    """Idempotent per-epoch output parts with commit markers under ``out``."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def part(self, table: str, epoch: int) -> str:
        return os.path.join(self.out, table, f"epoch={epoch}")

    def write(self, epoch: int, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.part(name, epoch))
        fs, marker = hadoop_fs(self.spark, os.path.join(self.out, "_committed", f"{epoch:012d}"))
        if not fs.exists(marker):
            fs.create(marker, False).close()

    def committed(self) -> list[int]:
        fs, folder = hadoop_fs(self.spark, os.path.join(self.out, "_committed"))
        if not fs.exists(folder):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(folder))

    def ids_used_before(self, epoch: int) -> int:
        """Ids handed out by committed micro-batches before ``epoch`` (a running total)."""
        earlier = [e for e in self.committed() if e < epoch]
        if not earlier:
            return 0
        row = self.spark.read.schema(USED_SCHEMA).parquet(self.part("ids_used", earlier[-1])).first()
        return int(row["used"]) if row is not None else 0

    def snapshot(self) -> tuple[int, dict[str, list[str]]] | None:
        """The latest published snapshot: (last micro-batch it covers, its tables)."""
        root = os.path.join(self.out, "tables")
        version = store.current_version(self.spark, root)
        if version is None:
            return None
        return int(version.split("-", 1)[1]), store.manifest(self.spark, root, version)

    def read(self, table: str, schema: T.StructType, before: int | None = None, after: int | None = None) -> DataFrame:
        """Committed parts of ``table``, optionally only epochs before ``before`` / after ``after``."""
        epochs = [
            e for e in self.committed() if (before is None or e < before) and (after is None or e > after)
        ]
        paths = [self.part(table, e) for e in epochs]
        fs_paths = [p for p in paths if hadoop_fs(self.spark, p)[0].exists(hadoop_fs(self.spark, p)[1])]
        if not fs_paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*fs_paths)


def first_copies(batch: DataFrame, sink: "EpochSink", epoch: int, key: str, schema: T.StructType) -> DataFrame:
    """One copy of every record of the micro-batch that no earlier one has given a ``status``."""
    answered = sink.read("status", schema, before=epoch).select(F.col(key).alias("_answered"))
    return batch.dropDuplicates([key]).join(answered, F.col(key).eqNullSafe(F.col("_answered")), "left_anti")


def since_snapshot(sink: "EpochSink", table: str, schema: T.StructType) -> DataFrame:
    """Rows of ``table`` in the latest snapshot plus the parts committed after it.

    Each publish stores compacted tables, so rebuilding the current state
    reads one snapshot and the recent parts, not every part ever written.
    """
    snap = sink.snapshot()
    if snap is None or table not in snap[1]:
        return sink.read(table, schema)
    epoch, tables = snap
    return sink.spark.read.schema(schema).parquet(*tables[table]).unionByName(sink.read(table, schema, after=epoch))


def publish_tables(sink: "EpochSink", build: Callable[[], dict[str, DataFrame]]) -> None:
    """Commit the current tables as one version of ``<out>/tables``, named after the last micro-batch.

    Readers of the store see whole tables that include every committed
    micro-batch; re-running after a stop rewrites the same version.
    """
    committed = sink.committed()
    if not committed:
        return
    root = os.path.join(sink.out, "tables")
    version = f"epoch-{committed[-1]:012d}"
    if not store.is_published(sink.spark, root, version):
        store.commit_version(sink.spark, root, version, build(), {})


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop (restartable)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- change-feed monitor

PER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("copies", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("delay", T.LongType()),
    ]
)


def monitor_intake(spark: SparkSession, feed_dir: str, out: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the change feed and return the per-batch summary over everything processed.

    Every micro-batch stores its rows pre-combined per (batch, record); the
    summary re-combines them, so a copy arriving in a later micro-batch
    still counts once as a record and otherwise as re-delivered.
    """
    sink = EpochSink(spark, out)

    def handle(batch: DataFrame, epoch: int) -> None:
        sink.write(epoch, {"records": monitoring.per_record(batch)})

    run_until_drained(read_feed(spark, feed_dir, S.GAME_INTAKE_SCHEMA, files_per_trigger), handle, os.path.join(out, "_checkpoint"))
    parts = sink.read("records", PER_RECORD_SCHEMA)
    combined = parts.groupBy("batch_id", "record_id").agg(
        F.sum("copies").alias("copies"), F.first("game_id", ignorenulls=True).alias("game_id"), F.max("delay").alias("delay")
    )
    return monitoring.summarise_batches(combined)


# ---------------------------------------------------------------- change-feed apply

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("violations", T.ArrayType(T.StringType())),
    ]
)
USED_SCHEMA = T.StructType([T.StructField("used", T.LongType())])


def _used_after(accepted: DataFrame, used_before: int) -> DataFrame:
    """One row: the running total of ids handed out, including this micro-batch."""
    return accepted.agg((F.count(F.lit(1)) + F.lit(used_before)).cast("bigint").alias("used"))


def _patch_schema() -> T.StructType:
    fields = [T.StructField("game_id", T.LongType()), T.StructField("record_id", T.LongType()),
              T.StructField("changed_at", T.TimestampType()), T.StructField("fields", T.ArrayType(T.StringType()))]
    fields += [T.StructField(c, S.GAME.type_of(c)) for c in S.GAME_FEED_COLUMNS]
    return T.StructType(fields)


def apply_game_intake(spark: SparkSession, db: Catalog, feed_dir: str, out: str, files_per_trigger: int = 1) -> DataFrame:
    """Continuously register new games and merge patches from the change feed.

    New games get ids above the stored maximum, continuing from the ids
    used by earlier committed micro-batches.  Returns one status row per
    distinct record processed so far; :func:`current_games` gives the table.
    """
    sink = EpochSink(spark, out)
    stored_max = max_id(db.game, "game_id")

    def handle(batch: DataFrame, epoch: int) -> None:
        used = sink.ids_used_before(epoch)
        batch = first_copies(batch, sink, epoch, "record_id", STATUS_SCHEMA).persist()
        # Validated once per micro-batch; every output below reads the cached rows.
        new = ingest.validated_new_games(batch.where(F.col("game_id").isNull()), db).persist()
        patches = validate_game_records(batch.where(F.col("game_id").isNotNull()), db).persist()
        try:
            accepted = sequence_ids(
                new.where(F.size("violations") == 0).drop("game_id"), ingest.EVENT_ORDER, "game_id", stored_max + used
            )
            new_status = new.select("record_id", "violations").join(
                accepted.select("record_id", F.col("game_id").alias("_gid")), "record_id", "left"
            ).select(
                "record_id",
                F.when(F.size("violations") == 0, F.lit(ingest.ACCEPTED)).otherwise(F.lit(ingest.REJECTED)).alias("status"),
                F.col("_gid").alias("game_id"),
                "violations",
            )
            patch_status = patches.select(
                "record_id",
                F.when(F.size("violations") == 0, F.lit(ingest.ACCEPTED)).otherwise(F.lit(ingest.REJECTED)).alias("status"),
                "game_id",
                "violations",
            )
            sink.write(
                epoch,
                {
                    "status": new_status.unionByName(patch_status),
                    "new_games": ingest.game_rows(accepted),
                    "patches": patches.where(F.size("violations") == 0).select(*ingest.PATCH_COLUMNS),
                    "ids_used": _used_after(accepted, used),
                },
            )
        finally:
            new.unpersist()
            patches.unpersist()
            batch.unpersist()

    stream = read_feed(spark, feed_dir, S.GAME_INTAKE_SCHEMA, files_per_trigger)
    run_until_drained(stream, handle, os.path.join(out, "_checkpoint"))

    def snapshot_tables() -> dict[str, DataFrame]:
        winners = ingest.compact_patches(since_snapshot(sink, "patches", _patch_schema())).checkpoint()
        new_games = since_snapshot(sink, "new_games", S.GAME.schema).checkpoint()
        return {
            "game": ingest.apply_patches(db.game, winners).unionByName(new_games),
            "patches": winners,
            "new_games": new_games,
        }

    publish_tables(sink, snapshot_tables)
    return sink.read("status", STATUS_SCHEMA)


def current_games(spark: SparkSession, db: Catalog, out: str) -> DataFrame:
    """Stored games with every committed valid patch merged, plus committed new games."""
    sink = EpochSink(spark, out)
    merged = ingest.apply_patches(db.game, since_snapshot(sink, "patches", _patch_schema()))
    return merged.unionByName(since_snapshot(sink, "new_games", S.GAME.schema))


# ---------------------------------------------------------------- storefront prices

LISTING_STATE_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("platform_id", T.LongType()),
        T.StructField("latest", T.StructType([
            T.StructField("price_usd", S.PRICE),
            T.StructField("is_exclusive", T.BooleanType()),
            T.StructField("subscription_included", T.BooleanType()),
            T.StructField("platform_release_date", T.DateType()),
            T.StructField("changed_at", T.TimestampType()),
        ])),
    ]
)


def valid_listing_updates(records: DataFrame, db: Catalog) -> DataFrame:
    """Storefront records that pass every check but uniqueness (negative prices only for new pairs)."""
    recs = listing_reference_flags(conform_listing_records(records), db)
    stored = db.listing.select("game_id", "platform_id").withColumn("_stored", F.lit(True))
    recs = recs.join(stored, ["game_id", "platform_id"], "left")
    failures = sorted_rules(
        F.col("type_violations"),
        F.col("required_violations"),
        F.col("reference_violations"),
        (F.col("negative_price") & F.col("_stored").isNull(), S.MSG_NEGATIVE_PRICE),
    )
    return recs.where(F.size(failures) == 0)


def sync_listing_prices(spark: SparkSession, db: Catalog, feed_dir: str, out: str, files_per_trigger: int = 1) -> DataFrame:
    """Keep the latest valid storefront values per (game, platform) as stream state.

    A streaming aggregation holds, per pair, the record with the latest
    ``changed_at`` (ties: larger ``record_id``); each micro-batch emits the
    pairs it changed.  Copies and late records need no special handling:
    the maximum is the same whatever the order or repetition.
    """
    sink = EpochSink(spark, out)
    stream = read_feed(spark, feed_dir, S.LISTING_INTAKE_SCHEMA, files_per_trigger)
    valid = valid_listing_updates(stream, db)
    latest = valid.groupBy("game_id", "platform_id").agg(
        F.max_by(
            F.struct(
                F.col("price").alias("price_usd"),
                F.coalesce("is_exclusive", F.lit(False)).alias("is_exclusive"),
                F.coalesce("subscription_included", F.lit(False)).alias("subscription_included"),
                F.col("release").alias("platform_release_date"),
                F.col("changed_at"),
            ),
            F.struct("changed_at", "record_id"),
        ).alias("latest")
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        sink.write(epoch, {"state": batch.withColumn("epoch", F.lit(epoch))})

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(out, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    publish_tables(
        sink,
        lambda: {"state": newest_state(sink).checkpoint(), "listing": current_listings(spark, db, out)},
    )
    return current_listings(spark, db, out)


EMITTED_STATE_SCHEMA = T.StructType(LISTING_STATE_SCHEMA.fields + [T.StructField("epoch", T.IntegerType())])


def newest_state(sink: "EpochSink") -> DataFrame:
    """Per pair, the state emitted by the latest micro-batch (snapshot plus newer parts)."""
    emitted = since_snapshot(sink, "state", EMITTED_STATE_SCHEMA)
    return emitted.groupBy("game_id", "platform_id").agg(
        F.max_by("latest", "epoch").alias("latest"), F.max("epoch").alias("epoch")
    )


def current_listings(spark: SparkSession, db: Catalog, out: str) -> DataFrame:
    """Stored listings overlaid with the newest emitted state of every pair."""
    newest = newest_state(EpochSink(spark, out)).drop("epoch")
    stored = db.listing.select(
        "game_id", "platform_id", "price_usd", "is_exclusive", "subscription_included", "platform_release_date"
    )
    joined = stored.join(newest, ["game_id", "platform_id"], "full")
    hit = F.col("latest").isNotNull()
    return joined.select(
        "game_id",
        "platform_id",
        *[F.when(hit, F.col(f"latest.{c}")).otherwise(F.col(c)).alias(c)
          for c in ("price_usd", "is_exclusive", "subscription_included", "platform_release_date")],
        F.col("latest.changed_at").alias("last_changed_at"),
    )


# ---------------------------------------------------------------- registrations

REGISTRATION_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("registered_game_id", T.LongType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)


def serve_registrations(spark: SparkSession, db: Catalog, feed_dir: str, out: str, files_per_trigger: int = 1) -> DataFrame:
    """Serve registration requests as a stream, each all-or-nothing.

    A micro-batch writes its statuses, games, genre links and listings and
    then its commit marker, so a request's three rows become visible
    together or not at all.
    """
    sink = EpochSink(spark, out)
    game_max = max_id(db.game, "game_id")
    listing_max = max_id(db.listing, "listing_id")

    def handle(batch: DataFrame, epoch: int) -> None:
        used = sink.ids_used_before(epoch)
        batch = first_copies(batch, sink, epoch, "request_id", REGISTRATION_STATUS_SCHEMA).persist()
        checked = ingest.validated_requests(db, batch).persist()
        start = game_max + used
        accepted = sequence_ids(
            checked.where(F.size("reasons") == 0), ["requested_at", "request_id"], "registered_game_id", start
        ).withColumn("_seq", F.col("registered_game_id") - F.lit(start))
        games, links, listings = ingest.registration_rows(accepted, listing_max + used)
        status = checked.select("request_id", "reasons").join(
            accepted.select("request_id", F.col("registered_game_id").alias("_gid")), "request_id", "left"
        ).select(
            "request_id",
            F.when(F.size("reasons") == 0, F.lit(ingest.SUCCESS)).otherwise(F.lit(ingest.FAILED)).alias("status"),
            F.col("_gid").alias("registered_game_id"),
            "reasons",
        )
        sink.write(
            epoch,
            {
                "status": status,
                "game": games,
                "game_genre": links,
                "listing": listings,
                "ids_used": _used_after(accepted, used),
            },
        )
        checked.unpersist()
        batch.unpersist()

    stream = read_feed(spark, feed_dir, S.REGISTRATION_REQUEST_SCHEMA, files_per_trigger)
    run_until_drained(stream, handle, os.path.join(out, "_checkpoint"))
    publish_tables(
        sink,
        lambda: {
            "game": db.game.unionByName(sink.read("game", S.GAME.schema)),
            "game_genre": db.game_genre.unionByName(sink.read("game_genre", S.GAME_GENRE.schema)),
            "listing": db.listing.unionByName(sink.read("listing", S.LISTING.schema)),
        },
    )
    return sink.read("status", REGISTRATION_STATUS_SCHEMA)
