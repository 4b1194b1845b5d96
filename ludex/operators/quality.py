"""Validation of the raw feeds against the catalogue's declared rules.

The catalogue enforces its constraints row by row on insert.  Here each
rule is a whole-table job that turns a feed into typed values plus a list
of violated rule names; callers split accepted from rejected rows, so one
bad record never stops a batch.  Rules fail only when definitely false:
NULL passes every rule except *required*.

Records arrive re-delivered as exact copies; every job first keeps one
row per ``record_id`` (one shuffle on the record key).
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex import schema as S
from ludex.sources.catalog import Catalog

# An optional sign, digits with an optional fraction (or a bare fraction),
# an optional exponent, optional surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# Change-feed columns that must fit a 32-bit integer.
INT32_COLUMNS = tuple(c for c in S.GAME_FEED_COLUMNS if S.GAME.type_of(c) == S.INT)
NEW_GAME_REQUIRED = ("developer_id", "publisher_id", "title")


def per_application(build: Callable[[], object]) -> Callable[[], object]:
    """Cache expressions built from column names for the life of the Spark application.

    Building a rule set takes hundreds of JVM calls; the resulting Columns
    are unresolved and can be reused on any DataFrame with those columns.
    """
    cache: dict[str, object] = {}

    @functools.wraps(build)
    def get():
        from pyspark import SparkContext

        sc = SparkContext._active_spark_context
        key = sc.applicationId if sc is not None else ""
        if key not in cache:
            cache.clear()
            cache[key] = build()
        return cache[key]

    return get


def distinct_records(feed: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record key; re-delivered copies are identical, so any copy will do."""
    return feed.dropDuplicates([key])


def given(column: str) -> Column:
    """True when a change-feed record supplies ``column`` (named in ``fields``)."""
    return F.coalesce(F.array_contains("fields", column), F.lit(False))


def sorted_rules(*flags: tuple[Column, str] | Column) -> Column:
    """Sorted, distinct array of rule names whose condition holds.

    Accepts ``(condition, name)`` pairs or array columns of names.
    """
    parts = []
    for item in flags:
        if isinstance(item, tuple):
            cond, name = item
            parts.append(F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(name))).otherwise(F.array().cast("array<string>")))
        else:
            parts.append(F.coalesce(item, F.array().cast("array<string>")))
    return F.sort_array(F.array_distinct(F.concat(*parts)))


# ---------------------------------------------------------------- conversions

def parse_decimal(text: Column, precision: int, scale: int) -> tuple[Column, Column, Column]:
    """Convert text to ``decimal(precision, scale)``, rounding half away from zero.

    Returns ``(value, bad_number, out_of_range)``; the value is NULL when
    the text is NULL or fails.  Conversion to a wide decimal rounds exactly
    once, at ``scale``.
    """
    looks_numeric = text.rlike(DECIMAL_TEXT)
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    wide = F.when(looks_numeric, trimmed.try_cast(T.DecimalType(38, scale)))
    limit = Decimal(10) ** (precision - scale)
    fits = wide.isNotNull() & (F.abs(wide) < F.lit(limit))
    bad_number = text.isNotNull() & ~looks_numeric
    out_of_range = text.isNotNull() & looks_numeric & ~fits
    value = F.when(fits, wide.cast(T.DecimalType(precision, scale)))
    return value, bad_number, out_of_range


def parse_date(text: Column) -> tuple[Column, Column]:
    """Convert ``YYYY-MM-DD`` text to a date; returns ``(value, bad_date)``."""
    value = F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    return value, text.isNotNull() & value.isNull()


def fits_int32(c: Column) -> Column:
    return c.between(INT32_MIN, INT32_MAX)


# ---------------------------------------------------------------- change feed of games

def fill_defaults(records: DataFrame) -> DataFrame:
    """Give omitted game columns their declared default; explicit NULLs stay NULL.

    Defaulted columns are added to ``fields`` so later steps treat them as
    supplied.  ``base_price_usd`` stays text here ('0.00' when omitted).
    """
    return records.withColumns(_default_exprs())


@per_application
def _default_exprs() -> dict[str, Column]:
    exprs = {}
    for column, default in S.GAME.defaults.items():
        literal = F.lit(str(default)) if column == "base_price_usd" else F.lit(default)
        exprs[column] = F.when(given(column), F.col(column)).otherwise(literal.cast(S.GAME_INTAKE_SCHEMA[column].dataType))
    omitted = [F.when(~given(c), F.lit(c)) for c in S.GAME.defaults]
    exprs["fields"] = F.array_union("fields", F.array_compact(F.array(*omitted)))
    return exprs


def conform_types(records: DataFrame) -> DataFrame:
    """Convert supplied feed values to the catalogue's types and flag what does not fit.

    Adds typed ``release_date``, ``base_price_usd``, ``user_review_pct``
    (NULL when omitted, NULL or failing), 32-bit integer columns, and
    ``type_violations`` (sorted rule names).
    """
    violations, typed = _conform_exprs()
    return records.withColumn("type_violations", violations).withColumns(typed)


@per_application
def _conform_exprs() -> tuple[Column, dict[str, Column]]:
    date_v, bad_date = parse_date(F.col("release_date"))
    price_v, price_bad, price_oor = parse_decimal(F.col("base_price_usd"), 6, 2)
    review_v, review_bad, review_oor = parse_decimal(F.col("user_review_pct"), 5, 2)
    flags = [
        (given("title") & (F.char_length("title") > S.GAME.max_length["title"]), S.RULE_TOO_LONG),
        (given("release_date") & bad_date, S.RULE_BAD_DATE),
        (given("base_price_usd") & price_bad, S.RULE_BAD_NUMBER),
        (given("base_price_usd") & price_oor, S.RULE_OUT_OF_RANGE),
        (given("user_review_pct") & review_bad, S.RULE_BAD_NUMBER),
        (given("user_review_pct") & review_oor, S.RULE_OUT_OF_RANGE),
    ]
    flags += [(given(c) & ~fits_int32(F.col(c)), S.RULE_OUT_OF_RANGE) for c in INT32_COLUMNS]
    typed = {
        "release_date": F.when(given("release_date"), date_v),
        "base_price_usd": F.when(given("base_price_usd"), price_v),
        "user_review_pct": F.when(given("user_review_pct"), review_v),
    }
    typed.update({c: F.when(given(c) & fits_int32(F.col(c)), F.col(c).cast("int")) for c in INT32_COLUMNS})
    return sorted_rules(*flags), typed


def label_of(value: Column, labels: Iterable[str]) -> Column:
    """The declared label equal to ``value`` ignoring case, else NULL."""
    up = F.upper(value)
    out = None
    for label in labels:
        out = F.when(up == label.upper(), F.lit(label)) if out is None else out.when(up == label.upper(), F.lit(label))
    return out


def check_enum(records: DataFrame) -> DataFrame:
    """Normalise rating, funding and monetization labels; flag values that match none.

    Adds ``bad_columns`` (sorted) and ``enum_violations``; a bad value becomes NULL.
    """
    bad_cols, violations, normalised = _enum_exprs()
    return (
        records.withColumn("bad_columns", bad_cols)
        .withColumn("enum_violations", violations)
        .withColumns(normalised)
    )


@per_application
def _enum_exprs() -> tuple[Column, Column, dict[str, Column]]:
    bad = []
    normalised = {}
    for column, labels in S.GAME.labels.items():
        label = label_of(F.col(column), labels)
        bad.append(F.when(F.col(column).isNotNull() & label.isNull(), F.lit(column)))
        normalised[column] = label
    bad_cols = F.sort_array(F.array_compact(F.array(*bad)))
    return bad_cols, sorted_rules((F.size("bad_columns") > 0, S.RULE_BAD_LABEL)), normalised


def check_required(records: DataFrame) -> DataFrame:
    """Flag required game columns that are NULL.

    New games (``game_id`` NULL) need title, developer and publisher; a
    patch fails only for a required column it names with a NULL value.
    """
    missing, violations = _required_exprs()
    return records.withColumn("missing", missing).withColumn("required_violations", violations)


@per_application
def _required_exprs() -> tuple[Column, Column]:
    new_game = F.col("game_id").isNull()
    missing = [
        F.when(F.col(c).isNull() & (new_game | given(c)), F.lit(c)) for c in sorted(NEW_GAME_REQUIRED)
    ]
    return F.array_compact(F.array(*missing)), sorted_rules((F.size("missing") > 0, S.RULE_REQUIRED))


def existing_keys(df: DataFrame, columns: list[str], parent: DataFrame, parent_columns: list[str] | None = None) -> DataFrame:
    """The distinct non-NULL key values of ``df`` that also occur in ``parent``.

    The records' distinct keys are inner-joined with the parent's key
    column(s), so Spark may broadcast whichever side is small (a
    micro-batch's ids against a large table, or a small dimension against a
    large feed); the parent is never de-duplicated or shuffled as a whole
    just to test membership.
    """
    parent_columns = parent_columns or columns
    probe = df.select(*columns).where(F.lit(True) if not columns else _all_not_null(columns)).distinct()
    stored = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_columns, columns)])
    return probe.join(stored, columns, "inner").distinct()


def _all_not_null(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _flag_unknown(df: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Mark non-NULL values of ``column`` that match no ``parent_key`` in ``parent``.

    On a streaming DataFrame the parent's keys (unique by the catalogue's
    rules) are joined directly, as a stream-static join.
    """
    if df.isStreaming:
        found = parent.select(F.col(parent_key).alias(column)).withColumn(flag, F.lit(True))
    else:
        found = existing_keys(df, [column], parent, [parent_key]).withColumn(flag, F.lit(True))
    return df.join(found, column, "left").withColumn(
        flag, F.col(column).isNotNull() & F.col(flag).isNull()
    )


REFERENCE_CHECKS = (
    ("developer_id", "developer", "developer_id"),
    ("engine_id", "game_engine", "engine_id"),
    ("game_id", "game", "game_id"),
    ("publisher_id", "publisher", "publisher_id"),
)


def check_references(records: DataFrame, db: Catalog) -> DataFrame:
    """Flag ids that point at no stored studio, publisher, engine or (for patches) game.

    Adds ``unknown`` (sorted column names) and ``reference_violations``.
    The records' ids become (column, id) pairs that are checked with one
    join against the union of the parents' keys, so all four lookups share
    one probe and one join back; Spark may broadcast the distinct probes.
    """
    if records.isStreaming:
        return _check_references_per_column(records, db)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("id")) for c, _, _ in REFERENCE_CHECKS])
    )
    probe = records.select("record_id", pairs.alias("_r")).select("record_id", "_r.column", "_r.id").where(
        F.col("id").isNotNull()
    )
    parents = None
    for column, table, key in REFERENCE_CHECKS:
        keys = db.table(table).select(F.lit(column).alias("column"), F.col(key).alias("id"))
        parents = keys if parents is None else parents.unionByName(keys)
    found = existing_keys(probe, ["column", "id"], parents).withColumn("_found", F.lit(True))
    unknown = (
        probe.join(found, ["column", "id"], "left")
        .where(F.col("_found").isNull())
        .groupBy("record_id")
        .agg(F.sort_array(F.collect_set("column")).alias("_unknown"))
    )
    return (
        records.join(unknown, "record_id", "left")
        .withColumn("unknown", F.coalesce("_unknown", F.array().cast("array<string>")))
        .drop("_unknown")
        .withColumn("reference_violations", sorted_rules((F.size("unknown") > 0, S.RULE_UNKNOWN_REFERENCE)))
    )


def _check_references_per_column(records: DataFrame, db: Catalog) -> DataFrame:
    """Stream-static form: one left join per referenced table."""
    out = records
    for column, table, key in REFERENCE_CHECKS:
        out = _flag_unknown(out, column, db.table(table), key, f"_unknown_{column}")
    names = [F.when(F.col(f"_unknown_{c}"), F.lit(c)) for c, _, _ in REFERENCE_CHECKS]
    return (
        out.withColumn("unknown", F.array_compact(F.array(*names)))
        .withColumn("reference_violations", sorted_rules((F.size("unknown") > 0, S.RULE_UNKNOWN_REFERENCE)))
        .drop(*[f"_unknown_{c}" for c, _, _ in REFERENCE_CHECKS])
    )


def failing_optional_columns() -> Column:
    """Sorted names of the optional game columns whose supplied value breaks a rule.

    For change-feed records as delivered that went through :func:`check_references`.
    """
    _, bad_date = parse_date(F.col("release_date"))
    failed = {"release_date": bad_date, "engine_id": F.array_contains("unknown", "engine_id")}
    for column, precision in (("base_price_usd", 6), ("user_review_pct", 5)):
        _, bad_number, out_of_range = parse_decimal(F.col(column), precision, 2)
        failed[column] = bad_number | out_of_range
    failed |= {c: ~fits_int32(F.col(c)) for c in INT32_COLUMNS}
    failed |= {c: F.col(c).isNotNull() & label_of(F.col(c), labels).isNull() for c, labels in S.GAME.labels.items()}
    failed["metacritic_score"] = score_out_of_range(F.col("metacritic_score"))
    return F.array_compact(F.array(*[F.when(given(c) & failed[c], F.lit(c)) for c in sorted(failed)]))


def score_out_of_range(score: Column) -> Column:
    lo, hi = S.GAME.score_range["metacritic_score"]
    return score.isNotNull() & ~score.between(lo, hi)


def check_score_range(records: DataFrame) -> DataFrame:
    """Adds ``score_violations``: the catalogue's message when a supplied critic score is outside 0-100."""
    return records.withColumn(
        "score_violations", sorted_rules((score_out_of_range(F.col("metacritic_score")), S.MSG_SCORE_RANGE))
    )


def validate_game_records(records: DataFrame, db: Catalog, defaults: bool = False) -> DataFrame:
    """All game-feed rules in one pass: references, defaults, conversions, labels, required, score.

    References are checked first, on the raw records (conversions do not
    touch ids), so the lookups join a small plan.  With ``defaults`` the
    omitted columns of new-game records get their declared defaults
    before conversion.  The score rule sees the value as supplied (before
    the 32-bit check).  Adds ``violations``, the sorted distinct union of
    every rule name.
    """
    checked = check_references(records, db)
    if defaults:
        checked = fill_defaults(checked)
    checked = check_score_range(checked)
    checked = conform_types(checked)
    checked = check_enum(checked)
    checked = check_required(checked)
    return checked.withColumn("violations", _all_violations())


@per_application
def _all_violations() -> Column:
    return sorted_rules(
        F.col("type_violations"),
        F.col("enum_violations"),
        F.col("required_violations"),
        F.col("reference_violations"),
        F.col("score_violations"),
    )


# ---------------------------------------------------------------- storefront feed

def conform_listing_records(records: DataFrame) -> DataFrame:
    """Typed price and date for storefront records, with per-rule flags.

    Adds ``price`` (decimal(6,2)), ``release`` (date), ``negative_price`` and
    ``type_violations``.
    """
    price_v, price_bad, price_oor = parse_decimal(F.col("price_usd"), 6, 2)
    date_v, bad_date = parse_date(F.col("platform_release_date"))
    return records.withColumns(
        {
            "price": price_v,
            "release": date_v,
            "negative_price": F.coalesce(price_v < 0, F.lit(False)),
            "type_violations": sorted_rules(
                (price_bad, S.RULE_BAD_NUMBER), (price_oor, S.RULE_OUT_OF_RANGE), (bad_date, S.RULE_BAD_DATE)
            ),
        }
    )


def check_listing_price(records: DataFrame) -> DataFrame:
    """Records whose price converts to a negative value, with the catalogue's message."""
    return (
        conform_listing_records(records)
        .where(F.col("negative_price"))
        .select("record_id", F.col("price").alias("price_usd"), F.lit(S.MSG_NEGATIVE_PRICE).alias("message"))
    )


def listing_reference_flags(records: DataFrame, db: Catalog) -> DataFrame:
    """Adds ``required_violations`` and ``reference_violations`` for storefront records."""
    out = _flag_unknown(records, "game_id", db.game, "game_id", "_ug")
    out = _flag_unknown(out, "platform_id", db.platform, "platform_id", "_up")
    return out.withColumns(
        {
            "required_violations": sorted_rules(
                (F.col("game_id").isNull() | F.col("platform_id").isNull(), S.RULE_REQUIRED)
            ),
            "reference_violations": sorted_rules((F.col("_ug") | F.col("_up"), S.RULE_UNKNOWN_REFERENCE)),
        }
    ).drop("_ug", "_up")


def first_in_pair(records: DataFrame, eligible: Column | None = None) -> DataFrame:
    """Per (game_id, platform_id): the earliest eligible record by (changed_at, record_id)."""
    rows = records if eligible is None else records.where(eligible)
    return rows.groupBy("game_id", "platform_id").agg(
        F.min(F.struct("changed_at", "record_id")).alias("_first")
    )


def check_unique(records: DataFrame, stored: DataFrame) -> DataFrame:
    """One listing per game and platform: flag stored pairs and later records of a pair."""
    keyed = records.where(F.col("game_id").isNotNull() & F.col("platform_id").isNotNull())
    stored_pairs = existing_keys(keyed, ["game_id", "platform_id"], stored).withColumn("_stored", F.lit(True))
    out = (
        keyed.join(first_in_pair(keyed), ["game_id", "platform_id"], "left")
        .join(stored_pairs, ["game_id", "platform_id"], "left")
        .withColumn(
            "is_duplicate",
            F.col("_stored").isNotNull() | (F.struct("changed_at", "record_id") > F.col("_first")),
        )
    )
    return out.select(
        "record_id", "game_id", "platform_id", "is_duplicate",
        sorted_rules((F.col("is_duplicate"), S.RULE_DUPLICATE_KEY)).alias("violations"),
    )
