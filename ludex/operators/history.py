"""How games change over time: their versions, their storefront prices and their releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex import schema as S
from ludex.functions.exact import exact_ratio
from ludex.operators.ingest import patch_records, price_records
from ludex.operators.quality import given, validate_game_records
from ludex.sources.catalog import Catalog

COLUMNS = S.GAME_FEED_COLUMNS


def game_history(db: Catalog, feed: DataFrame) -> DataFrame:
    """Versions of every stored game as the valid patches of ``feed`` changed it.

    The stored row is version 1, without ``valid_from``.  Patches apply by
    ``changed_at``, then ``record_id``, whenever they arrived; those of one
    moment are one step.  A step that changes no value starts no version.

    One game may have a large part of all patches.  Its time line is cut into
    hours: each hour is summed up first, the sums give the state at the start
    of every hour, and then hours are worked through side by side.
    """
    valid = validate_game_records(patch_records(feed), db).where(F.size("violations") == 0)
    # A value in a struct tells an explicit NULL from a column that was not given.
    latest = [
        F.max_by(F.struct(F.col(c).cast(S.GAME.type_of(c)).alias("v")), F.when(given(c), F.col("record_id"))).alias(c)
        for c in COLUMNS
    ]
    steps = valid.groupBy("game_id", "changed_at").agg(*latest)
    stored = db.game.select("game_id", F.lit(None).cast("timestamp").alias("changed_at"), *[F.struct(F.col(c).alias("v")).alias(c) for c in COLUMNS])
    known = db.game.select("game_id")
    rows = stored.unionByName(steps.join(known, "game_id", "left_semi"))
    # The stored row comes before all times.
    rows = rows.withColumn("hour", F.coalesce(F.unix_timestamp(F.date_trunc("hour", "changed_at")), F.lit(-(1 << 62)))).checkpoint()

    moment = F.coalesce(F.unix_micros("changed_at"), F.lit(-(1 << 62)))
    sums = rows.groupBy("game_id", "hour").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), moment)).alias(c) for c in COLUMNS])
    earlier = Window.partitionBy("game_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    begin = sums.select("game_id", "hour", F.struct(*[F.last(c, True).over(earlier).alias(c) for c in COLUMNS]).alias("begin"))

    within = Window.partitionBy("game_id", "hour").orderBy("changed_at")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    state = F.struct(*[F.coalesce(F.last(c, True).over(so_far), F.col(f"begin.{c}")).alias(c) for c in COLUMNS])
    states = rows.join(begin, ["game_id", "hour"]).select("game_id", "hour", "changed_at", "begin", state.alias("state"))
    before = F.coalesce(F.lag("state").over(within), F.col("begin"))
    versions = (
        states.withColumn("before", before)
        .where(F.col("changed_at").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
        .select("game_id", "hour", F.col("changed_at").alias("valid_from"), "state")
        .checkpoint()
    )
    return _numbered(versions).select("game_id", "version", "valid_from", "valid_to", *[F.col(f"state.{c}.v").alias(c) for c in COLUMNS])


def _numbered(versions: DataFrame) -> DataFrame:
    """Add ``version``, counting from 1 for each game, and ``valid_to``, the start of the next version."""
    hours = versions.groupBy("game_id", "hour").agg(F.count("*").alias("n"), F.min("valid_from").alias("start"))
    by_hour = Window.partitionBy("game_id").orderBy("hour")
    earlier: Column = F.sum("n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(
        "game_id", "hour", F.coalesce(earlier, F.lit(0)).alias("earlier"), F.lead("start").over(by_hour).alias("next_hour")
    )
    within = Window.partitionBy("game_id", "hour").orderBy("valid_from")
    return (
        versions.join(hours, ["game_id", "hour"])
        .withColumn("version", (F.col("earlier") + F.row_number().over(within)).cast("int"))
        .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(within), F.col("next_hour")))
    )


def listing_price_drift(db: Catalog, feed: DataFrame) -> DataFrame:
    """Per game and month, how far its storefront prices are from its base price.

    A platform's price stands until a later record replaces it.  Every record
    becomes a change of the game's totals in its month; running totals over the
    months then give each month without looking at all platforms again.  Months
    without records repeat the month before, up to the last month of the feed.
    """
    based = db.game.where("base_price_usd is not null").select("game_id", "base_price_usd")
    months = (
        price_records(db, feed)
        .groupBy("game_id", "platform_id", F.trunc("changed_at", "month").alias("month"))
        .agg(F.max_by("price", F.struct("changed_at", "record_id")).alias("price"))
        .join(based, "game_id")
        .withColumn("gap", F.col("price") - F.col("base_price_usd"))
        .checkpoint()
    )
    last = months.agg(F.max("month")).first()[0]
    before = F.lag("gap").over(Window.partitionBy("game_id", "platform_id").orderBy("month"))
    changes = months.withColumn("before", before).groupBy("game_id", "month").agg(
        F.sum(F.col("before").isNull().cast("long")).alias("listings"),
        F.sum((F.col("gap") != 0).cast("long") - F.coalesce(F.col("before") != 0, F.lit(False)).cast("long")).alias("off_base"),
        F.sum(F.col("gap") - F.coalesce("before", F.lit(0))).alias("gap"),
    )
    by_month = Window.partitionBy("game_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last))
    totals = {c: F.sum(c).over(by_month) for c in ("listings", "off_base", "gap")}
    return changes.withColumn("until", until).withColumns(totals).select(
        "game_id",
        F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("month"),
        "listings",
        "off_base",
        exact_ratio(F.col("gap"), F.col("listings"), 2).alias("avg_gap"),
    )


def game_lifecycle(db: Catalog) -> DataFrame:
    """Per game: platforms, add-ons, first and last release, and the longest time between two releases.

    Releases are those of the game, its listings and its add-ons.  Each table
    is reduced to distinct dates per game before they meet, so a game with very
    many add-ons brings no more rows than days.
    """
    dates = [
        db.game.select("game_id", F.col("release_date").alias("day")),
        db.listing.select("game_id", F.col("platform_release_date").alias("day")),
        db.dlc.select("game_id", F.col("release_date").alias("day")),
    ]
    days = dates[0].union(dates[1]).union(dates[2]).where("day is not null").distinct()
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("game_id").orderBy("day")))
    spans = days.withColumn("gap", gap).groupBy("game_id").agg(
        F.min("day").alias("first_release"), F.max("day").alias("last_release"), F.max("gap").alias("longest_gap_days")
    )
    platforms = db.listing.select("game_id", "platform_id").distinct().groupBy("game_id").agg(F.count("platform_id").alias("platforms"))
    addons = db.dlc.groupBy("game_id").agg(F.count("*").alias("addons"))
    return (
        db.game.select("game_id")
        .join(platforms, "game_id", "left")
        .join(addons, "game_id", "left")
        .join(spans, "game_id", "left")
        .select(
            "game_id",
            F.coalesce("platforms", F.lit(0)).alias("platforms"),
            F.coalesce("addons", F.lit(0)).alias("addons"),
            "first_release",
            "last_release",
            F.date_diff("last_release", "first_release").alias("active_days"),
            "longest_gap_days",
        )
    )
