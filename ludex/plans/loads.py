"""Jobs that write: loads, updates, published views and report refreshes.

Each writing job commits its output as a new version in a store
(:mod:`ludex.sources.store`): changed tables are written first, then a
manifest of the whole set, then one marker that switches readers over.

With a store named by the caller (``out``), loads build on each other: each
starts from the tables that the store shows at that time, or from the given
folder if it is still empty, and handles only feed records without an answer
so far.  Without one, each call starts from the given folder, and its version
goes to a store under the session's ``spark.checkpoint.dir``.

The version name is a digest of the job, its parameters and the state of the
files that it starts from.  So a rerun after a stop writes the same ids into
the same folder and publishes once, and changed files are never mistaken for
those of an earlier run.
"""

from __future__ import annotations

import functools
import hashlib
import os
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ludex
from ludex import schema as S
from ludex.functions.exact import register_sql_functions
from ludex.operators import constraints, history, ingest, reports, scoring
from ludex.operators.ids import first_by_id
from ludex.session import checkpoint_root
from ludex.sources import store
from ludex.sources.catalog import Catalog, read_catalog, scan_feed, stored_version, table_path


def default_store(spark: SparkSession) -> str:
    return os.path.join(checkpoint_root(spark), "ludex", "store")


@functools.cache
def code_fingerprint() -> str:
    """Digest of the library's source, so results of changed code never reuse an old version."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1(ludex.__version__.encode("utf-8"))
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as handle:
                digest.update(name.encode("utf-8"))
                digest.update(handle.read())
    return digest.hexdigest()[:12]


def version_name(*parts: object) -> str:
    """Deterministic version name of a job's output: job, inputs, parameters and code."""
    text = "\x1f".join(map(str, (*parts, code_fingerprint())))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:20]


def _base_tables(root: str) -> dict[str, list[str]]:
    return {t: [table_path(root, t)] for t in S.CATALOG_TABLES}


def _paths(root: str) -> list[str]:
    """All stored tables and feeds of a catalogue folder."""
    return [table_path(root, name) for name in (*S.CATALOG_TABLES, *S.FEEDS)]


def state_of(spark: SparkSession, *paths: str) -> list[tuple]:
    """Names and states of stored tables; differs once one of them is rewritten or grows."""
    return [(path, stored_version(spark, path)) for path in paths]


@dataclass(frozen=True)
class Start:
    """What a load builds on: the folders of every table, and a name for their state."""

    tables: dict[str, list[str]]
    state: object
    db: Catalog


def published_catalog(spark: SparkSession, out: str) -> Catalog:
    """The catalogue that the store ``out`` shows at present."""
    tables = store.manifest(spark, out, store.current_version(spark, out))
    return Catalog(**{t: read_table(spark, tables, t) for t in S.CATALOG_TABLES})


def starting_point(spark: SparkSession, root: str, out: str | None) -> Start:
    """Current tables of the named store, or those of ``root`` if there is no store or it is empty."""
    version = out and store.current_version(spark, out)
    if version:
        return Start(store.manifest(spark, out, version), version, published_catalog(spark, out))
    tables = _base_tables(root)
    return Start(tables, state_of(spark, *(path for paths in tables.values() for path in paths)), read_catalog(spark, root))


def _commit(spark: SparkSession, out: str, version: str, base: dict[str, list[str]], build) -> dict[str, list[str]]:
    """Build and commit ``version``, or show it again if it was published before; return its manifest.

    ``build`` returns ``(replaced tables, appended rows)``.
    """
    checkpoint_root(spark)
    if store.is_published(spark, out, version):
        store.publish(spark, out, version)
    else:
        written, appended = build()
        store.commit_version(spark, out, version, written, base, appended)
    return store.manifest(spark, out, version)


def _load_feed(
    spark: SparkSession, root: str, out: str | None, feed: str, status: str, key: str, build, handled: str = "true"
) -> dict[str, list[str]]:
    """Handle the records of ``feed`` that table ``status`` does not answer yet; return the resulting tables.

    ``handled`` is a condition for the records that the load is meant for.
    ``build`` takes the catalogue, the feed and the earlier answers (None at
    first) and returns ``(replaced tables, appended rows)``.
    """
    start = starting_point(spark, root, out)
    records = scan_feed(spark, root, feed).where(handled)
    answers = read_table(spark, start.tables, status) if status in start.tables else None
    if answers is not None and records.join(answers, key, "left_anti").isEmpty():
        return start.tables
    version = version_name(status, start.state, state_of(spark, table_path(root, feed)))
    return _commit(
        spark, out or default_store(spark), version, start.tables, lambda: build(start.db, records, answers)
    )


def unanswered(records: DataFrame, answers: DataFrame | None, key: str) -> DataFrame:
    return records if answers is None else records.join(answers, key, "left_anti")


def read_table(spark: SparkSession, tables: dict[str, list[str]], name: str) -> DataFrame:
    """Read one table of a committed set (all of its folders)."""
    if name in S.CATALOG:
        return spark.read.schema(S.CATALOG[name].schema).parquet(*tables[name])
    return spark.read.parquet(*tables[name])


# ---------------------------------------------------------------- loads

def ingest_game_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append accepted new games, quarantine the rest; returns the per-record status."""

    def build(db, feed, answers):
        result = ingest.ingest_game_intake(db, unanswered(feed, answers, "record_id"))
        return {}, {
            "game": result.new_games,
            "game_intake_status": result.status,
            "game_intake_quarantine": result.quarantine,
        }

    tables = _load_feed(
        spark, root, out, "game_intake", "game_intake_status", "record_id", build, "game_id is null"
    )
    return read_table(spark, tables, "game_intake_status")


def reload_rejected_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load new games, then rescue rejected ones by clearing optional values that broke a rule.

    Returns what became of every record that the first load rejected.  Only
    records without such an answer are taken up, so repeating the job adds
    nothing.  What still fails goes to table ``game_reload_quarantine``.
    """
    out = out or os.path.join(default_store(spark), "reload", version_name(state_of(spark, *_paths(root))))
    ingest_game_intake(spark, root, out)
    start = starting_point(spark, root, out)
    answers = read_table(spark, start.tables, "game_reload_status") if "game_reload_status" in start.tables else None
    records = unanswered(read_table(spark, start.tables, "game_intake_quarantine"), answers, "record_id")
    tables = start.tables
    if answers is None or not records.isEmpty():

        def build():
            result = ingest.reload_rejected_games(start.db, records)
            return {}, {
                "game": result.new_games,
                "game_reload_status": result.status,
                "game_reload_quarantine": result.quarantine,
            }

        tables = _commit(spark, out, version_name("reload_rejected_games", start.state), tables, build)
    return read_table(spark, tables, "game_reload_status")


def merge_game_patches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the game table with valid patches applied; returns the merged games."""

    def build(db, feed, answers):
        result = ingest.merge_game_patches(db, feed, answers)
        return {"game": result.games}, {"game_patch_status": result.status, "game_patch_quarantine": result.quarantine}

    tables = _load_feed(
        spark, root, out, "game_intake", "game_patch_status", "record_id", build, "game_id is not null"
    )
    return read_table(spark, tables, "game")


def game_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every version of each game under the change feed's patches as table ``game_history``, and return it.

    The history starts from the games in ``root``, to which no patch was applied yet.
    """
    out = out or os.path.join(default_store(spark), "history")
    version = version_name("game_history", state_of(spark, *_paths(root)))

    def build():
        return {"game_history": history.game_history(read_catalog(spark, root), scan_feed(spark, root, "game_intake"))}, {}

    return read_table(spark, _commit(spark, out, version, {}, build), "game_history")


def ingest_listing_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append accepted storefront listings and flag subscription games; returns the status."""

    def build(db, feed, answers):
        result = ingest.ingest_listing_intake(db, unanswered(feed, answers, "record_id"))
        # New listings are appended; the day-one subscription flag changes
        # existing game rows, so the game table is rewritten.
        return {"game": result.games}, {
            "listing": result.new_listings,
            "listing_intake_status": result.status,
            "listing_intake_quarantine": result.quarantine,
        }

    tables = _load_feed(spark, root, out, "listing_intake", "listing_intake_status", "record_id", build)
    return read_table(spark, tables, "listing_intake_status")


def register_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Register games all-or-nothing per request; returns the per-request outcome."""

    def build(db, feed, answers):
        result = ingest.register_games(db, unanswered(feed, answers, "request_id"))
        return {}, {
            "game": result.new_games,
            "game_genre": result.new_links,
            "listing": result.new_listings,
            "registration_status": result.status,
        }

    tables = _load_feed(spark, root, out, "registration_request", "registration_status", "request_id", build)
    return read_table(spark, tables, "registration_status")


def update_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take up all feeds in one run: registrations, new games, patches, then storefront listings.

    The loads build on each other in a store of their own.  Readers of ``out``
    see nothing until the last one is complete and the reports over the new
    tables are written; then one version shows everything.  A run that was
    stopped goes on where it was, and a run without new records changes nothing.

    Returns one row per game: where it came from, its main values, how many
    platforms list it, and its tier.
    """
    target = out or os.path.join(default_store(spark), "update", version_name(state_of(spark, *_paths(root))))
    start = starting_point(spark, root, target)
    version = version_name("update_catalog", start.state, state_of(spark, *(table_path(root, feed) for feed in S.FEEDS)))
    steps = os.path.join(target, "steps", version)
    if store.current_version(spark, steps) is None:
        store.commit_version(spark, steps, version, {}, start.tables)
    for load in (register_games, ingest_game_intake, merge_game_patches, ingest_listing_intake):
        load(spark, root, steps)
    loaded = store.manifest(spark, steps, store.current_version(spark, steps))
    if loaded != start.tables:
        db = published_catalog(spark, steps)
        loaded = _commit(spark, target, version, loaded, lambda: ({name: fn(db) for name, fn in REFRESHED_REPORTS.items()}, {}))
    return _games_after_update(spark, loaded)


def _games_after_update(spark: SparkSession, tables: dict[str, list[str]]) -> DataFrame:
    registered = read_table(spark, tables, "registration_status").where("registered_game_id is not null")
    ingested = read_table(spark, tables, "game_intake_status").where("game_id is not null")
    added = registered.select(F.col("registered_game_id").alias("game_id"), F.lit("REGISTERED").alias("source")).union(
        ingested.select("game_id", F.lit("INGESTED"))
    )
    listings = read_table(spark, tables, "listing").groupBy("game_id").agg(F.count("*").alias("listings"))
    return (
        read_table(spark, tables, "game")
        .join(added, "game_id", "left")
        .join(listings, "game_id", "left")
        .join(read_table(spark, tables, "classify_tier").select("game_id", "tier"), "game_id", "left")
        .select(
            "game_id",
            F.coalesce("source", F.lit("STORED")).alias("source"),
            "title",
            "base_price_usd",
            "metacritic_score",
            "is_free_to_play",
            "on_subscription_day1",
            F.coalesce("listings", F.lit(0)).alias("listings"),
            "tier",
        )
    )


def update_games_by_title(
    spark: SparkSession, root: str, title: str | None, values: dict[str, object], out: str | None = None
) -> DataFrame:
    """Set columns on every game whose title matches (ignoring case and accents).

    ``title=None`` means the title of the game with the smallest id.  A
    rule failure raises before anything is written.
    """
    from ludex.functions.names import fold_key, fold_literal

    start = starting_point(spark, root, out)
    games = start.db.game
    version = version_name("update_where", start.state, title, sorted(values.items()))
    if title is None:
        title = first_by_id(games, "game_id", "title")
    match = fold_key("title") == fold_literal(title)
    updated = ingest.update_where(games, match, values).select(*S.GAME.columns)
    tables = _commit(spark, out or default_store(spark), version, start.tables, lambda: ({"game": updated}, {}))
    return read_table(spark, tables, "game")


def append_rows(spark: SparkSession, root: str | None, table: str, batch: DataFrame, out: str | None = None) -> DataFrame:
    """Append ``batch`` to ``table`` all-or-nothing and return the resulting table.

    ``root=None`` (or a root without the table) creates the table.  The rows
    of ``batch`` are evaluated once, so what was checked is what is written.
    New subscription listings also mark their games.  A batch that a named store
    took in before is not added again.
    """
    checkpoint_root(spark)
    batch = batch.checkpoint()
    content = batch.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(*))"), F.expr("sum(crc32(to_json(struct(*))))")).first()

    def version_after(state: object) -> str:
        return version_name("append_rows", root, state, table, batch.columns, tuple(content))

    folders = {} if root is None else {t: p for t, p in _base_tables(root).items() if _exists(spark, p[0])}
    stored = state_of(spark, *(path for paths in folders.values() for path in paths))
    published = store.published_versions(spark, out) if out else []
    if {version_after(state) for state in (stored, *published)} & {*published}:
        return read_table(spark, store.manifest(spark, out, published[-1]), table)
    base = store.manifest(spark, out, published[-1]) if published else folders

    def build():
        added = constraints.append_rows(table, {t: read_table(spark, base, t) for t in base if t in S.CATALOG}, batch)
        return {} if added.games is None else {"game": added.games}, {table: added.rows}

    version = version_after(published[-1] if published else stored)
    return read_table(spark, _commit(spark, out or default_store(spark), version, base, build), table)


def restore_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild a catalogue from the export in ``root``; returns how many rows of each table were taken in.

    Rejected rows go to table ``restore_quarantine`` of the same version.
    """
    tables = _base_tables(root)
    version = version_name("restore_catalog", state_of(spark, *(path for paths in tables.values() for path in paths)))

    def build():
        restored = constraints.restore_catalog(read_catalog(spark, root))
        return restored.tables | {"restore_quarantine": restored.quarantine, "restore_report": restored.report}, {}

    return read_table(spark, _commit(spark, out or default_store(spark), version, {}, build), "restore_report")


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = store.hadoop_fs(spark, path)
    return bool(fs.exists(p))


# ---------------------------------------------------------------- catalogue audit and views

def _count_flagged(rows: DataFrame, key: list[str], found: DataFrame | Column) -> DataFrame:
    """Rows of ``rows`` that are flagged as ``_bad`` already, or whose ``key`` is; one row per key is shuffled.

    ``found`` tells bad keys: a condition on a key and its number of rows ``_n``,
    or the table of known keys, of which a key without NULLs must be one.
    """
    groups = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.count_if("_bad").alias("_flagged"))
    if isinstance(found, DataFrame):
        groups = groups.join(found.withColumn("_known", F.lit(True)), key, "left")
        found = F.col("_known").isNull() & F.col(key[0]).isNotNull()
    return groups.agg(F.coalesce(F.sum(F.when(found, F.col("_n")).otherwise(F.col("_flagged"))), F.lit(0)).alias("_rows"))


def key_violations(df: DataFrame, keys: list[list[str]]) -> DataFrame:
    """One value: rows with a NULL in one of ``keys``, or with a key that another row has too."""

    def bad(key: list[str]) -> Column:
        return reduce(Column.__or__, [F.col(c).isNull() for c in key], F.coalesce(F.col("_n"), F.lit(1)) > 1)

    rows = df.select(*dict.fromkeys(c for key in keys for c in key), F.lit(False).alias("_bad"))
    for i, key in enumerate(keys[:-1]):
        repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        later = dict.fromkeys(c for k in keys[i + 1 :] for c in k)
        rows = rows.join(repeated, key, "left").select(*later, (F.col("_bad") | bad(key)).alias("_bad"))
    return _count_flagged(rows, keys[-1], bad(keys[-1])).withColumnRenamed("_rows", "key_violations")


def reference_violations(df: DataFrame, references: list[tuple[str, DataFrame]]) -> DataFrame:
    """One value: rows with a reference that is in none of the known keys (a table of one column of the same name)."""
    columns = [column for column, _ in references]
    rows = df.select(*columns, F.lit(False).alias("_bad"))
    for i, (column, known) in enumerate(references[:-1]):
        missing = F.col(column).isNotNull() & F.col("_known").isNull()
        rows = rows.join(known.withColumn("_known", F.lit(True)), column, "left").select(
            *columns[i + 1 :], (F.col("_bad") | missing).alias("_bad")
        )
    return _count_flagged(rows, [columns[-1]], references[-1][1]).withColumnRenamed("_rows", "reference_violations")


def audit_table(db: Catalog, table: str) -> DataFrame:
    """One row: row count and key, reference and rule violation counts of a stored table.

    Rules need no other row, so texts and labels are never shuffled, only keys are.
    """
    spec = S.CATALOG[table]
    df = db.table(table)
    rules = [F.col(c).isNull() for c in spec.required]
    rules += [F.char_length(c) > n for c, n in spec.max_length.items()]
    rules += [F.col(c).isNotNull() & ~F.col(c).isin(*labels) for c, labels in spec.labels.items()]
    rules += [F.col(c).isNotNull() & ~F.col(c).between(lo, hi) for c, (lo, hi) in spec.score_range.items()]
    broken = reduce(Column.__or__, [F.coalesce(rule, F.lit(False)) for rule in rules], F.lit(False))
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(broken).alias("rule_violations"))
    counts = counts.crossJoin(key_violations(df, [[*key] for key in (spec.key, *spec.unique)]))
    if spec.references:
        known = [(c, db.table(parent).select(F.col(key).alias(c)).distinct()) for c, parent, key in spec.references]
        counts = counts.crossJoin(reference_violations(df, known))
    else:
        counts = counts.withColumn("reference_violations", F.lit(0).cast("long"))
    return counts.select(
        F.lit(table).alias("table_name"), "row_count", "key_violations", "reference_violations", "rule_violations"
    )


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Read the nine tables with their schemas, publish them as views, audit their rules."""
    db = read_catalog(spark, root)
    register_sql_functions(spark)
    for name, df in db.items():
        df.createOrReplaceTempView(name)
    audits = [audit_table(db, t) for t in S.CATALOG_TABLES]
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the six reports as temporary views (replacing earlier ones) with row counts.

    The SQL functions ``ludex_roi`` and ``ludex_fold_key`` are registered too,
    so SQL users can query the views with the library's semantics.
    """
    db = read_catalog(spark, root)
    register_sql_functions(spark)
    counts = []
    for name, report in reports.REPORTS.items():
        report(db).createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


REFRESHED_REPORTS = dict(reports.REPORTS, classify_tier=scoring.classify_tier)


def refresh_reports(
    spark: SparkSession, root: str, out: str | None = None, catalogue: str | None = None
) -> DataFrame:
    """Recompute the six reports and tier scores, write each to its folder, switch all at once.

    ``catalogue`` names a store whose current tables are reported instead of those in ``root``.
    """
    out = out or os.path.join(checkpoint_root(spark), "ludex", "reports")
    start = starting_point(spark, root, catalogue)
    version = version_name("refresh_reports", start.state)
    tables = _commit(
        spark, out, version, {}, lambda: ({name: fn(start.db) for name, fn in REFRESHED_REPORTS.items()}, {})
    )
    counts = [
        read_table(spark, tables, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count"
        )
        for name in REFRESHED_REPORTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


DEFAULT_UPDATE = {"base_price_usd": Decimal("0.00"), "metacritic_score": 88}


def update_where(spark: SparkSession, root: str, title: str | None = None, values: dict | None = None) -> DataFrame:
    """Reprice and rescore the games matching a title (default: the first game's title)."""
    games = update_games_by_title(spark, root, title, dict(values or DEFAULT_UPDATE))
    return games.select("game_id", "title", "base_price_usd", "metacritic_score", "is_free_to_play")
