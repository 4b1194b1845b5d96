"""Loading the feeds into the catalogue: validate, number, derive, write.

Every load follows one pipeline: keep one copy per record, fill defaults,
convert types, check rules, split accepted from rejected, give accepted
rows consecutive ids in event order, and derive the new tables from that
one numbered set.  The functions here only build DataFrames; the jobs in
:mod:`ludex.plans.loads` write them as a new catalogue version and switch
readers to it once every table is written.

Insert-time rules of the catalogue become set operations:

* free-to-play: a zero price on insert sets ``is_free_to_play``;
* day-one subscription: a new subscription listing sets the game's flag.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex import schema as S
from ludex.operators.ids import max_id, sequence_ids
from ludex.operators.quality import (
    check_references,
    conform_listing_records,
    distinct_records,
    existing_keys,
    failing_optional_columns,
    fill_defaults,
    first_in_pair,
    given,
    listing_reference_flags,
    parse_decimal,
    sorted_rules,
    validate_game_records,
)
from ludex.sources.catalog import Catalog

ACCEPTED, REJECTED = "ACCEPTED", "REJECTED"
SUCCESS, FAILED = "SUCCESS", "FAILED"
EVENT_ORDER = ["changed_at", "record_id"]


def _no_violations(column: str = "violations") -> Column:
    return F.size(column) == 0


def game_rows(df: DataFrame, id_col: str = "game_id") -> DataFrame:
    """Project typed record columns onto the game table's schema."""
    cols = [F.col(id_col).cast("bigint").alias("game_id")]
    for f in S.GAME.schema.fields[1:]:
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def flag_free_to_play(games: DataFrame) -> DataFrame:
    """A zero base price sets ``is_free_to_play``; otherwise the flag is kept (idempotent)."""
    return games.withColumn(
        "is_free_to_play",
        F.when(F.col("base_price_usd") == F.lit(Decimal("0.00")), F.lit(True)).otherwise(F.col("is_free_to_play")),
    )


def propagate_subscription(games: DataFrame, listings: DataFrame) -> DataFrame:
    """Set ``on_subscription_day1`` for games with any subscription listing; never clear it."""
    hits = (
        listings.where(F.col("subscription_included"))
        .select("game_id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        games.join(hits, "game_id", "left")
        .withColumn("on_subscription_day1", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("on_subscription_day1")))
        .drop("_hit")
        .select(*games.columns)
    )


def rejected_records(feed: DataFrame, checked: DataFrame) -> DataFrame:
    """The records that broke a rule, with every field as delivered, so that they can be mended and loaded again.

    Copies are looked for among these records only, not in the whole feed.
    """
    rejected = checked.where(~_no_violations()).select("record_id", "violations")
    return distinct_records(feed.join(rejected, "record_id"))


# ---------------------------------------------------------------- game change feed

def new_game_records(feed: DataFrame) -> DataFrame:
    return distinct_records(feed).where(F.col("game_id").isNull())


def patch_records(feed: DataFrame) -> DataFrame:
    return distinct_records(feed).where(F.col("game_id").isNotNull())


def assign_ids(feed: DataFrame, games: DataFrame) -> DataFrame:
    """New-game records numbered above the largest stored game id, by (changed_at, record_id)."""
    recs = new_game_records(feed).select("record_id", "changed_at")
    return sequence_ids(recs, EVENT_ORDER, "game_id", max_id(games, "game_id")).select("record_id", "game_id")


@dataclass(frozen=True)
class GameIntake:
    """Outcome of loading new games: per-record status, the new game table, rejects."""

    status: DataFrame
    games: DataFrame
    quarantine: DataFrame
    new_games: DataFrame | None = None


def validated_new_games(feed: DataFrame, db: Catalog) -> DataFrame:
    """New-game records with defaults, typed values, the free-to-play rule and violations."""
    checked = validate_game_records(new_game_records(feed), db, defaults=True)
    return flag_free_to_play(checked)


def ingest_game_intake(db: Catalog, feed: DataFrame) -> GameIntake:
    """Validate new-game records, number the accepted ones and append them to ``game``."""
    checked = validated_new_games(feed, db).checkpoint()
    accepted = sequence_ids(
        checked.where(_no_violations()).drop("game_id"), EVENT_ORDER, "game_id", max_id(db.game, "game_id")
    )
    ids = accepted.select("record_id", F.col("game_id").alias("_new_id"))
    status = checked.select("record_id", "violations").join(ids, "record_id", "left").select(
        "record_id",
        F.when(_no_violations(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        F.col("_new_id").alias("game_id"),
        "violations",
    )
    quarantine = rejected_records(feed, checked)
    new_games = game_rows(accepted)
    return GameIntake(status, db.game.unionByName(new_games), quarantine, new_games)


def reload_rejected_games(db: Catalog, records: DataFrame) -> GameIntake:
    """Load rejected new-game records again without the optional values that broke a rule.

    Those values become explicit NULLs, so they take no default.  ``status``
    also names the columns that were ``cleared``; ``quarantine`` holds the
    records that still fail, as delivered.
    """
    failing = check_references(records, db).withColumn("cleared", failing_optional_columns()).select("record_id", "cleared")
    marked = records.drop("violations").join(failing, "record_id").checkpoint()
    mended = marked.withColumns(
        {c: F.when(~F.array_contains("cleared", c), F.col(c)) for c in S.GAME_FEED_COLUMNS}
    )
    result = ingest_game_intake(db, mended.drop("cleared"))
    status = result.status.join(marked.select("record_id", "cleared"), "record_id").select(
        "record_id", "status", "game_id", "cleared", "violations"
    )
    still = result.quarantine.select("record_id", "violations")
    return GameIntake(status, result.games, marked.drop("cleared").join(still, "record_id"), result.new_games)


def merge_game_patches(db: Catalog, feed: DataFrame, answers: DataFrame | None = None) -> GameIntake:
    """Upsert valid patches: per game and column, the latest valid change wins.

    "Latest" is by ``changed_at`` then ``record_id``, so arrival order and
    lateness do not matter.  One aggregation per game computes every
    column's winner (``max_by`` over a conditional ordering), combining a
    hot game's patches map-side.  A patch with any violation changes nothing.

    ``answers`` (``record_id``, ``status``) names patches that ``db`` already
    went through.  They are not applied again, but a late patch still loses
    to a newer one among them.
    """
    checked = validate_game_records(patch_records(feed), db)
    if answers is None:
        # Games, answers and rejects all build on the checked patches.
        checked = checked.checkpoint()
        valid = checked.where(_no_violations())
    else:
        earlier = answers.select("record_id", F.col("status").alias("_earlier"))
        known = checked.join(earlier, "record_id", "left").checkpoint()
        checked = known.where(F.col("_earlier").isNull()).drop("_earlier")
        in_force = known.where(F.coalesce(F.col("_earlier") == ACCEPTED, _no_violations()))
        valid = compact_patches(in_force).checkpoint().join(earlier, "record_id", "left_anti")
    merged = apply_patches(db.game, valid)
    status = checked.select(
        "record_id",
        F.when(_no_violations(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        "game_id",
        "violations",
    )
    quarantine = rejected_records(feed, checked)
    return GameIntake(status, merged, quarantine)


def apply_patches(games: DataFrame, valid: DataFrame) -> DataFrame:
    """Overlay valid typed patches on ``games``: per game and column the latest named value wins."""
    order = F.struct("changed_at", "record_id")
    winners = valid.groupBy("game_id").agg(
        *[
            F.max_by(F.struct(F.col(c).alias("v")), F.when(given(c), order)).alias(f"_w_{c}")
            for c in S.GAME_FEED_COLUMNS
        ]
    )
    return games.join(winners, "game_id", "left").select(
        "game_id",
        *[
            F.when(F.col(f"_w_{c}").isNotNull(), F.col(f"_w_{c}.v").cast(S.GAME.type_of(c)))
            .otherwise(F.col(c))
            .alias(c)
            for c in S.GAME_FEED_COLUMNS
        ],
    )


PATCH_COLUMNS = ("game_id", "record_id", "changed_at", "fields") + S.GAME_FEED_COLUMNS


def compact_patches(valid: DataFrame) -> DataFrame:
    """Only the patches that win some column, each naming just the columns it wins.

    ``apply_patches`` over the compacted rows plus any later patches gives
    the same table as over all rows, because each (game, column) keeps its
    winner with its ordering; so a long-running stream can fold old patches
    into a snapshot of bounded size (one row per game and winning record).
    """
    claims = valid.select("game_id", "record_id", "changed_at", F.explode("fields").alias("_column")).where(
        F.col("_column").isin(*S.GAME_FEED_COLUMNS)
    )
    winners = claims.groupBy("game_id", "_column").agg(F.max(F.struct("changed_at", "record_id")).alias("_w"))
    won = (
        winners.select("game_id", "_column", F.col("_w.record_id").alias("record_id"))
        .groupBy("game_id", "record_id")
        .agg(F.array_sort(F.collect_list("_column")).alias("_won"))
    )
    return valid.join(won, ["game_id", "record_id"], "inner").withColumn("fields", F.col("_won")).select(*PATCH_COLUMNS)


# ---------------------------------------------------------------- storefront feed

@dataclass(frozen=True)
class ListingIntake:
    status: DataFrame
    listings: DataFrame
    games: DataFrame
    quarantine: DataFrame
    new_listings: DataFrame


def validated_listing_records(feed: DataFrame, db: Catalog) -> DataFrame:
    """Storefront records with typed values and every rule, duplicates included."""
    recs = conform_listing_records(distinct_records(feed))
    recs = listing_reference_flags(recs, db)
    others = sorted_rules(
        F.col("type_violations"),
        F.col("required_violations"),
        F.col("reference_violations"),
        (F.col("negative_price"), S.MSG_NEGATIVE_PRICE),
    )
    recs = recs.withColumn("_others", others)
    first_valid = first_in_pair(recs, F.size("_others") == 0)
    stored = existing_keys(recs, ["game_id", "platform_id"], db.listing).withColumn("_stored", F.lit(True))
    keyed = F.col("game_id").isNotNull() & F.col("platform_id").isNotNull()
    dup = keyed & (F.col("_stored").isNotNull() | (F.struct("changed_at", "record_id") > F.col("_first")))
    return (
        recs.join(first_valid, ["game_id", "platform_id"], "left")
        .join(stored, ["game_id", "platform_id"], "left")
        .withColumn("violations", sorted_rules(F.col("_others"), (dup, S.RULE_DUPLICATE_KEY)))
        .drop("_others", "_first", "_stored")
    )


def ingest_listing_intake(db: Catalog, feed: DataFrame) -> ListingIntake:
    """Append valid new listings with fresh ids and flag games gaining a subscription."""
    checked = validated_listing_records(feed, db).checkpoint()
    accepted = sequence_ids(
        checked.where(_no_violations()), EVENT_ORDER, "listing_id", max_id(db.listing, "listing_id")
    )
    new_listings = accepted.select(
        "listing_id",
        "game_id",
        "platform_id",
        F.col("price").alias("price_usd"),
        F.coalesce("is_exclusive", F.lit(False)).alias("is_exclusive"),
        F.coalesce("subscription_included", F.lit(False)).alias("subscription_included"),
        F.col("release").alias("platform_release_date"),
    )
    ids = accepted.select("record_id", F.col("listing_id").alias("_lid"))
    status = checked.select("record_id", "violations").join(ids, "record_id", "left").select(
        "record_id",
        F.when(_no_violations(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        F.col("_lid").alias("listing_id"),
        "violations",
    )
    quarantine = rejected_records(feed, checked)
    return ListingIntake(
        status,
        db.listing.unionByName(new_listings),
        propagate_subscription(db.game, new_listings),
        quarantine,
        new_listings,
    )


def price_records(db: Catalog, feed: DataFrame) -> DataFrame:
    """Storefront records of known games and platforms with a valid ``price`` that is not negative."""
    recs = listing_reference_flags(conform_listing_records(distinct_records(feed)), db)
    return recs.where(
        (F.size("required_violations") == 0)
        & (F.size("reference_violations") == 0)
        & F.col("price").isNotNull()
        & ~F.col("negative_price")
    )


def listing_price_history(db: Catalog, feed: DataFrame) -> DataFrame:
    """Per (game, platform): valid non-negative feed prices, first/last by event time, min/max."""
    order = F.struct("changed_at", "record_id")
    return price_records(db, feed).groupBy("game_id", "platform_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


# ---------------------------------------------------------------- registrations

@dataclass(frozen=True)
class Registration:
    status: DataFrame
    games: DataFrame
    game_genre: DataFrame
    listings: DataFrame
    new_games: DataFrame
    new_links: DataFrame
    new_listings: DataFrame


def validated_requests(db: Catalog, requests: DataFrame) -> DataFrame:
    """Registration requests with the typed price and their sorted failure reasons."""
    recs = distinct_records(requests, "request_id")
    price, bad_number, out_of_range = parse_decimal(F.col("price_usd"), 6, 2)
    recs = recs.withColumn("price", price)
    unknown = []
    for column, parent in (
        ("developer_id", db.developer),
        ("publisher_id", db.publisher),
        ("genre_id", db.genre),
        ("platform_id", db.platform),
    ):
        keys = existing_keys(recs, [column], parent).withColumn(f"_k_{column}", F.lit(True))
        recs = recs.join(keys, column, "left")
        unknown.append(F.col(column).isNotNull() & F.col(f"_k_{column}").isNull())
    required = F.lit(False)
    for c in ("title", "developer_id", "publisher_id", "genre_id", "platform_id"):
        required = required | F.col(c).isNull()
    any_unknown = unknown[0]
    for u in unknown[1:]:
        any_unknown = any_unknown | u
    reasons = sorted_rules(
        (required, S.RULE_REQUIRED),
        (F.char_length("title") > S.GAME.max_length["title"], S.RULE_TOO_LONG),
        (any_unknown, S.RULE_UNKNOWN_REFERENCE),
        (bad_number, S.RULE_BAD_NUMBER),
        (out_of_range, S.RULE_OUT_OF_RANGE),
        (F.coalesce(F.col("price") < 0, F.lit(False)), S.MSG_NEGATIVE_PRICE),
    )
    return recs.withColumn("reasons", reasons).drop(*[f"_k_{c}" for c in ("developer_id", "publisher_id", "genre_id", "platform_id")])


def registration_rows(accepted: DataFrame, listing_start: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The game, primary genre link and listing of numbered successful requests.

    ``accepted`` holds ``registered_game_id`` and ``_seq`` (1-based position).
    """
    defaults = {c: F.lit(v) for c, v in S.GAME.defaults.items()}
    price = F.col("price")
    game_cols = {f.name: F.lit(None).cast(f.dataType) for f in S.GAME.schema.fields}
    game_cols.update({c: v.cast(S.GAME.type_of(c)) for c, v in defaults.items()})
    game_cols.update(
        {
            "game_id": F.col("registered_game_id"),
            "title": F.col("title"),
            "developer_id": F.col("developer_id"),
            "publisher_id": F.col("publisher_id"),
            "base_price_usd": price,
            "is_free_to_play": F.coalesce(price == F.lit(Decimal("0.00")), F.lit(False)),
        }
    )
    games = accepted.select(*[game_cols[f.name].cast(f.dataType).alias(f.name) for f in S.GAME.schema.fields])
    links = accepted.select(
        F.col("registered_game_id").alias("game_id"), "genre_id", F.lit(True).alias("is_primary")
    )
    listings = accepted.select(
        (F.lit(listing_start) + F.col("_seq")).cast("bigint").alias("listing_id"),
        F.col("registered_game_id").alias("game_id"),
        "platform_id",
        price.alias("price_usd"),
        F.lit(False).alias("is_exclusive"),
        F.lit(False).alias("subscription_included"),
        F.lit(None).cast("date").alias("platform_release_date"),
    )
    return games, links, listings


def register_games(db: Catalog, requests: DataFrame) -> Registration:
    """All-or-nothing registration: each valid request adds a game, a primary link and a listing."""
    checked = validated_requests(db, requests).checkpoint()
    game_start = max_id(db.game, "game_id")
    accepted = sequence_ids(
        checked.where(_no_violations("reasons")), ["requested_at", "request_id"], "registered_game_id", game_start
    ).withColumn("_seq", F.col("registered_game_id") - F.lit(game_start))
    games, links, listings = registration_rows(accepted, max_id(db.listing, "listing_id"))
    ids = accepted.select("request_id", F.col("registered_game_id").alias("_gid"))
    status = checked.select("request_id", "reasons").join(ids, "request_id", "left").select(
        "request_id",
        F.when(_no_violations("reasons"), F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.col("_gid").alias("registered_game_id"),
        "reasons",
    )
    return Registration(
        status,
        db.game.unionByName(games),
        db.game_genre.unionByName(links),
        db.listing.unionByName(listings),
        games,
        links,
        listings,
    )


# ---------------------------------------------------------------- updates

class RuleViolation(ValueError):
    """A write was refused because a catalogue rule failed; nothing was changed."""


def update_where(games: DataFrame, match: Column, values: dict[str, object]) -> DataFrame:
    """Set columns on every matching game, re-checking the rules on the new values.

    Values are literals; a value that breaks the score range, a length limit
    or a label set refuses the whole update.  The free-to-play flag is not
    re-derived (updates do not fire the insert rule).
    """
    for column, value in values.items():
        if value is None:
            continue
        if column in S.GAME.score_range:
            lo, hi = S.GAME.score_range[column]
            if not lo <= value <= hi:
                raise RuleViolation(S.MSG_SCORE_RANGE)
        if column in S.GAME.max_length and len(str(value)) > S.GAME.max_length[column]:
            raise RuleViolation(S.RULE_TOO_LONG)
        if column in S.GAME.labels and value not in S.GAME.labels[column]:
            raise RuleViolation(S.RULE_BAD_LABEL)
    for column in S.GAME.required:
        if column in values and values[column] is None:
            raise RuleViolation(S.RULE_REQUIRED)
    hit = F.coalesce(match, F.lit(False))
    return games.withColumns(
        {c: F.when(hit, F.lit(v).cast(S.GAME.type_of(c))).otherwise(F.col(c)) for c, v in values.items()}
    )
