"""Every rule that the catalogue declares for a table, applied to whole batches of rows.

A row is checked by itself (required columns, types, text lengths, labels, years,
critic scores, listing prices), then against the tables that it refers to, then
against rows with the same key.  Inserts also have effects: a free game is marked
as free-to-play, and a subscription listing marks its game.

:func:`append_rows` refuses a whole batch for one bad row.  :func:`restore_catalog`
takes in nine exported tables and sets bad rows aside together with everything
that depends on them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex import schema as S
from ludex.operators.ingest import RuleViolation, flag_free_to_play, propagate_subscription
from ludex.operators.quality import existing_keys, label_of
from ludex.sources.catalog import Catalog


#: Up to this many keys are broadcast.
BROADCAST_KEYS = 500_000


def valid() -> Column:
    return F.size("violations") == 0


def _conversion_rule(source: T.DataType, target: T.DataType) -> str:
    if isinstance(target, T.DateType):
        return S.RULE_BAD_DATE
    return S.RULE_OUT_OF_RANGE if isinstance(source, T.NumericType) else S.RULE_BAD_NUMBER


def check_rows(table: str, batch: DataFrame, *more: Column) -> DataFrame:
    """The batch as full rows of ``table`` with the ``violations`` that each row has by itself.

    Omitted columns get their default; explicit NULLs stay.  Values are
    converted to the declared types and labels take their declared spelling.
    Columns that the table does not have are an error.  ``more`` columns of the
    batch are carried along.
    """
    spec = S.CATALOG[table]
    if unknown := sorted({*batch.columns} - {*spec.columns}):
        raise RuleViolation(f"{table} has no column {', '.join(unknown)}")
    values, problems = [], []
    for f in spec.schema.fields:
        if f.name not in batch.columns:
            values.append(F.lit(spec.defaults.get(f.name)).cast(f.dataType).alias(f.name))
            problems.append((F.lit(f.name in spec.required), f"{S.RULE_REQUIRED}:{f.name}"))
            continue
        given, source = F.col(f.name), batch.schema[f.name].dataType
        value = given
        if f.name in spec.required:
            problems.append((given.isNull(), f"{S.RULE_REQUIRED}:{f.name}"))
        if source != f.dataType:
            value = given.try_cast(f.dataType)
            problems.append((given.isNotNull() & value.isNull(), f"{_conversion_rule(source, f.dataType)}:{f.name}"))
        if f.name in spec.labels:
            value = label_of(given, spec.labels[f.name])
            problems.append((given.isNotNull() & value.isNull(), f"{S.RULE_BAD_LABEL}:{f.name}"))
        if f.name in spec.max_length:
            problems.append((F.char_length(given) > spec.max_length[f.name], f"{S.RULE_TOO_LONG}:{f.name}"))
        if f.name in spec.years:
            problems.append(((value != 0) & ~value.between(*S.YEARS), f"{S.RULE_OUT_OF_RANGE}:{f.name}"))
        if f.name in spec.score_range:
            problems.append((~value.between(*spec.score_range[f.name]), S.MSG_SCORE_RANGE))
        if f.name in spec.not_negative:
            problems.append((value < 0, S.MSG_NEGATIVE_PRICE))
        values.append(value.alias(f.name))
    violations = F.array_compact(F.array(*[F.when(failed, F.lit(rule)) for failed, rule in problems]))
    return batch.select(*values, violations.alias("violations"), *more)


def _add_violation(rows: DataFrame, failed: Column, rule: str) -> DataFrame:
    more = F.when(failed, F.array(F.lit(rule))).otherwise(F.array().cast("array<string>"))
    return rows.withColumn("violations", F.concat("violations", more))


def _settled(keys: DataFrame) -> tuple[DataFrame, int]:
    """Keys computed once, and their number; few enough are sent to the rows instead of shuffling whole rows."""
    keys = keys.checkpoint()
    n = keys.count()
    return (F.broadcast(keys) if n <= BROADCAST_KEYS else keys), n


def flag_unknown(rows: DataFrame, column: str, parents: DataFrame, key: str) -> DataFrame:
    """Add a violation to rows whose ``column`` names no row of ``parents``.

    Only the values without a parent, usually few, are joined back to the rows.
    """
    used = rows.select(column).where(F.col(column).isNotNull()).distinct()
    unknown, n = _settled(used.join(parents.select(F.col(key).alias(column)), column, "left_anti"))
    if n == 0:
        return rows
    joined = rows.join(unknown.withColumn("_unknown", F.lit(True)), column, "left")
    return _add_violation(joined, F.col("_unknown").isNotNull(), f"{S.RULE_UNKNOWN_REFERENCE}:{column}").drop("_unknown")


def flag_repeats(rows: DataFrame, unique: tuple[str, ...], order: list[str]) -> DataFrame:
    """Of otherwise valid rows that are equal in ``unique``, add a violation to all but the first in ``order``.

    Only rows that share their key with another one, usually few, are put in order.
    """
    counts = rows.where(valid()).groupBy(*[F.col(c).alias(f"_key_{c}") for c in unique]).count()
    repeated, n = _settled(counts.where("count > 1").drop("count"))
    if n == 0:
        return rows
    same_key = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in unique], valid())
    placed = rows.join(repeated, same_key, "left_semi").withColumn(
        "_place", F.row_number().over(Window.partitionBy(*unique).orderBy(*order))
    )
    checked = _add_violation(placed, F.col("_place") > 1, f"{S.RULE_DUPLICATE_KEY}:{','.join(unique)}").drop("_place")
    return rows.join(repeated, same_key, "left_anti").unionByName(checked)


def without_known_parent(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Keys of rows that refer to a row outside the table, directly or through other rows.

    Each round looks twice as far up as the one before, so a chain of depth D
    takes about log2(D) rounds.  Rows that refer to each other in a ring stay.
    """
    state = rows.select(F.col(key).alias("id"), F.col(parent).alias("up"), F.lit(False).alias("lost"))
    before = 0
    while True:
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("lost").alias("above_lost"))
        lost = F.col("lost") | (F.col("up").isNotNull() & F.coalesce("above_lost", F.lit(True)))
        state = state.join(above, "up", "left").select("id", F.col("next").alias("up"), lost.alias("lost")).checkpoint()
        found = state.where("lost").count()
        if found == before:
            return state.where("lost").select(F.col("id").alias(key))
        before = found


# ---------------------------------------------------------------- appends

@dataclass(frozen=True)
class Appended:
    """Rows to add to the table, and the game table if the insert changes it as well."""

    rows: DataFrame
    games: DataFrame | None = None


def append_rows(table: str, stored: dict[str, DataFrame], batch: DataFrame) -> Appended:
    """Check a batch against every rule of ``table``; one bad row refuses it all (``RuleViolation``).

    ``stored`` holds the present tables by name.  A table that is missing there
    counts as empty, so ``table`` itself may be new.  Genres may refer to
    genres of the same batch.
    """
    spec = S.CATALOG[table]
    rows = check_rows(table, batch)
    for column, parent, key in spec.references:
        known = rows.select(key) if parent == table else rows.select(F.col(column).alias(key)).limit(0)
        if parent in stored:
            known = known.union(stored[parent].select(key))
        rows = flag_unknown(rows, column, known, key)
    for unique in (spec.key, *spec.unique):
        rows = flag_repeats(rows, unique, spec.columns)
    rows = rows.checkpoint()
    refused = rows.where(~valid()).first()
    if refused is not None:
        raise RuleViolation(", ".join(refused["violations"]))
    rows = rows.select(*spec.columns)
    for unique in (spec.key, *spec.unique):
        if table in stored and not existing_keys(rows, [*unique], stored[table]).isEmpty():
            raise RuleViolation(f"{S.RULE_DUPLICATE_KEY}:{','.join(unique)} already stored")
    if table == "game":
        rows = flag_free_to_play(rows)
    if table == "listing" and not rows.where("subscription_included").isEmpty():
        return Appended(rows, propagate_subscription(stored["game"], rows))
    return Appended(rows)


# ---------------------------------------------------------------- whole catalogues

@dataclass(frozen=True)
class Restored:
    """Accepted rows of every table, rejected rows with their reasons, and counts for each table."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame
    report: DataFrame


def restore_catalog(export: Catalog) -> Restored:
    """Take in a full export as if all its rows were inserted into an empty catalogue.

    Tables are checked in the order in which they refer to each other, and a
    row whose parent was rejected is rejected too.  Of rows with the same key,
    or listings of the same game on the same platform, the first valid one
    stays.  The insert effects are applied to what was accepted.

    ``quarantine`` holds ``table_name``, ``record`` (all exported values as JSON)
    and ``violations``.  ``report`` counts, for each table, rows read, accepted,
    rejected, and accepted with a value unlike the exported one.
    """
    checked: dict[str, DataFrame] = {}
    for table, spec in S.CATALOG.items():
        # Only labels are rewritten here, so only they are kept as exported.
        rows = check_rows(table, export.table(table), *[F.col(c).alias(f"_given_{c}") for c in spec.labels])
        for column, parent, key in spec.references:
            if parent != table:
                rows = flag_unknown(rows, column, checked[parent].where(valid()), key)
        for unique in (spec.key, *spec.unique):
            rows = flag_repeats(rows, unique, spec.columns)
        for column, parent, key in spec.references:
            if parent == table:
                rows = rows.checkpoint()
                lost = without_known_parent(rows.where(valid()), key, column).withColumn("_lost", F.lit(True))
                failed = valid() & F.col("_lost").isNotNull()
                rows = _add_violation(rows.join(lost, key, "left"), failed, f"{S.RULE_UNKNOWN_REFERENCE}:{column}").drop("_lost")
        checked[table] = rows.checkpoint()

    accepted = {table: rows.where(valid()).drop("violations") for table, rows in checked.items()}
    before = accepted["game"].withColumns({f"_given_{c}": F.col(c) for c in ("is_free_to_play", "on_subscription_day1")})
    accepted["game"] = propagate_subscription(flag_free_to_play(before), accepted["listing"]).checkpoint()

    quarantine, outcomes = [], []
    for table, spec in S.CATALOG.items():
        rejected = checked[table].where(~valid())
        original = [F.col(f"_given_{c}" if c in spec.labels else c).alias(c) for c in spec.columns]
        record = F.to_json(F.struct(*original), {"ignoreNullFields": "false"})
        quarantine.append(rejected.select(F.lit(table).alias("table_name"), record.alias("record"), "violations"))
        given = [c for c in accepted[table].columns if c.startswith("_given_")]
        differs = [~F.col(c).eqNullSafe(F.col(c.removeprefix("_given_"))) for c in given]
        changed = F.array_contains(F.array(F.lit(False), *differs), True)
        outcomes.append(accepted[table].select(F.lit(table).alias("table_name"), F.lit(True).alias("kept"), changed.alias("changed")))
        outcomes.append(rejected.select(F.lit(table), F.lit(False), F.lit(False)))
    counts = reduce(DataFrame.union, outcomes).groupBy("table_name").agg(
        F.count("*").alias("rows_read"),
        F.count_if("kept").alias("accepted"),
        F.count_if(~F.col("kept")).alias("rejected"),
        F.count_if("changed").alias("changed"),
    )
    names = export.game.sparkSession.createDataFrame([(table,) for table in S.CATALOG], "table_name string")
    return Restored(
        {table: rows.select(*S.CATALOG[table].columns) for table, rows in accepted.items()},
        reduce(DataFrame.union, quarantine),
        names.join(counts, "table_name", "left").fillna(0),
    )
