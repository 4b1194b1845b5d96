"""Reading the catalogue and the raw feeds.

A catalogue lives in one folder holding ``<table>.parquet`` per table.
Tables are read with their declared schema; a stored column whose
physical type cannot be read as the declared one fails the read up front
(from the Parquet footers, before any data is scanned).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ludex import schema as S


class SchemaMismatch(ValueError):
    """A stored column does not fit its declared type."""


def table_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    # Parquet stores short integers as INT32 with a logical annotation; widen only.
    ints = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if stored in ints and declared in ints:
        return ints.index(stored) <= ints.index(declared)
    if isinstance(stored, T.TimestampNTZType) and isinstance(declared, T.TimestampType):
        return False
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _readable_as(stored.elementType, declared.elementType)
    return False


_VERIFIED: set[tuple] = set()


def stored_version(spark: SparkSession, path: str) -> tuple:
    """Time of the last change, bytes and number of files of a stored table; differs once it is rewritten."""
    # Naming the class directly saves asking the JVM for each part of its name, which takes longer than the rest.
    location = JavaClass("org.apache.hadoop.fs.Path", spark.sparkContext._gateway._gateway_client)(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = files.getContentSummary(location)
    return files.getFileStatus(location).getModificationTime(), content.getLength(), content.getFileCount()


def check_stored_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when a declared column is missing or has an incompatible stored type.

    Each session checks a table once, and again after it was rewritten.
    """
    memo = (spark.sparkContext.applicationId, path, stored_version(spark, path), declared.json())
    if memo in _VERIFIED:
        return
    stored = spark.read.parquet(path).schema
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"{f.name}: missing")
        elif not _readable_as(by_name[f.name], f.dataType):
            problems.append(f"{f.name}: stored {by_name[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    _VERIFIED.add(memo)


def scan_table(spark: SparkSession, root: str, table: str, verify: bool = True) -> DataFrame:
    """Read one stored catalogue table with its declared schema."""
    spec = S.CATALOG[table]
    path = table_path(root, table)
    if verify:
        check_stored_schema(spark, path, spec.schema)
    return spark.read.schema(spec.schema).parquet(path)


def scan_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read one raw feed (game_intake, listing_intake, registration_request)."""
    declared = S.FEEDS[feed]
    path = table_path(root, feed)
    check_stored_schema(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Catalog:
    """The nine stored tables, as lazy DataFrames."""

    developer: DataFrame
    publisher: DataFrame
    game_engine: DataFrame
    platform: DataFrame
    genre: DataFrame
    game: DataFrame
    game_genre: DataFrame
    listing: DataFrame
    dlc: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Catalog":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        return Catalog(**current)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def read_catalog(spark: SparkSession, root: str, verify: bool = True) -> Catalog:
    """Read all nine catalogue tables under ``root``."""
    return Catalog(**{t: scan_table(spark, root, t, verify) for t in S.CATALOG_TABLES})
