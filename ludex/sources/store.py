"""Versioned table sets with an all-at-once switch for readers.

Parquet folders have no transactions.  A job that changes several tables
(or several reports) writes each into a fresh version folder and then
publishes the version by creating one small marker file.  Readers follow
the newest marker, so they see either the previous complete set or the
new complete set, never a mix.  Creating a file is atomic on HDFS and on
object stores alike; nothing is renamed or overwritten in place.

Layout under ``root``::

    versions/<version>/<table>.parquet    tables (or appended rows) written by this version
    versions/<version>/_manifest.json     every table of the set -> its folders
    published/<sequence>-<version>        one marker per publish

Unchanged tables are not copied: the manifest points at their folders in
the set the version was derived from.  Appending rows writes only the new
rows and adds their folder to the table's list, so an append costs the
size of the delta, not of the table.
"""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import DataFrame, SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def version_path(root: str, version: str, table: str | None = None) -> str:
    base = os.path.join(root, "versions", version)
    return base if table is None else os.path.join(base, f"{table}.parquet")


def write_version(root: str, version: str, tables: dict[str, DataFrame]) -> None:
    """Write every table of one version (overwriting a partial earlier attempt)."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(version_path(root, version, name))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, p = hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_manifest(spark: SparkSession, root: str, version: str, tables: dict[str, list[str]]) -> None:
    """Record the folder of every table in the set (written last, before publishing)."""
    _write_text(spark, os.path.join(version_path(root, version), "_manifest.json"), json.dumps(tables, sort_keys=True))


def manifest(spark: SparkSession, root: str, version: str) -> dict[str, list[str]]:
    """Table name -> the folders that together hold its rows in ``version``.

    Manifests written with one folder per table (a plain string) are read
    as one-element lists.
    """
    raw = json.loads(_read_text(spark, os.path.join(version_path(root, version), "_manifest.json")))
    return {name: [paths] if isinstance(paths, str) else list(paths) for name, paths in raw.items()}


def commit_version(
    spark: SparkSession,
    root: str,
    version: str,
    written: dict[str, DataFrame],
    base: dict[str, list[str]],
    appended: dict[str, DataFrame] | None = None,
) -> dict[str, list[str]]:
    """Write replaced tables and appended rows, record the whole set, then switch readers to it."""
    appended = appended or {}
    write_version(root, version, written)
    write_version(root, version, {f"{name}.append": df for name, df in appended.items()})
    tables = {name: list(paths) for name, paths in base.items()}
    tables.update({name: [version_path(root, version, name)] for name in written})
    for name in appended:
        tables[name] = tables.get(name, []) + [version_path(root, version, f"{name}.append")]
    write_manifest(spark, root, version, tables)
    publish(spark, root, version)
    return tables


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Published versions, oldest first."""
    fs, marker_dir = hadoop_fs(spark, os.path.join(root, "published"))
    if not fs.exists(marker_dir):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(marker_dir))
    return [n.split("-", 1)[1] for n in names if "-" in n]


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return versions[-1] if versions else None


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the one readers see, by creating its marker file."""
    if current_version(spark, root) == version:
        return
    sequence = f"{time.time_ns():020d}"
    fs, marker = hadoop_fs(spark, os.path.join(root, "published", f"{sequence}-{version}"))
    fs.create(marker, False).close()


def is_published(spark: SparkSession, root: str, version: str) -> bool:
    return version in published_versions(spark, root)


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of the set readers currently see."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(*manifest(spark, root, version)[table])
