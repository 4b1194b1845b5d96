"""Dealing documents into shards of equal bytes by histogram sort.

Every document has a sort key.  Rather than sorting first, the splitters
between shards are searched for: all partitions count the bytes between
candidate keys, the counts narrow the range in which each splitter must lie,
and the search ends when every splitter is close enough to its target.  Only
then do the documents move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.components import cut_lineage

PROBES = 16
CELL_BYTES = 16 << 20
_HALF = 1 << 63
_TOP = 1 << 128

#: A key is a pair of signed 64-bit hashes: of the text, then of the document.
Key = tuple[int, int]


def _as_number(key: Key) -> int:
    return (key[0] + _HALF) << 64 | (key[1] + _HALF)


def _as_key(number: int) -> Key:
    return (number >> 64) - _HALF, (number & (2 * _HALF - 1)) - _HALF


def count_cells(keys: DataFrame, probes: list[int]) -> dict[int, tuple[int, int, int]]:
    """Bytes between neighbouring probes, with the smallest and largest key there.

    Cell k holds the keys from probe k-1 up to, but not including, probe k.
    Every task sends one row per cell, however many documents it has read.
    """
    first, second = (np.array(column, dtype=np.int64) for column in zip(*map(_as_key, probes)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            a, b, size = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            cell = np.searchsorted(first, a, side="left")
            while True:
                at = np.minimum(cell, len(first) - 1)
                beyond = (cell < len(first)) & (first[at] == a) & (second[at] <= b)
                if not beyond.any():
                    break
                cell[beyond] += 1
            order = np.lexsort((b, a, cell))
            for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
                if len(rows):
                    low, high = ((int(a[r]), int(b[r])) for r in (rows[0], rows[-1]))
                    total = totals.setdefault(int(cell[rows[0]]), [0, low, high])
                    total[0] += int(size[rows].sum())
                    total[1], total[2] = min(total[1], low), max(total[2], high)
        out = [(cell, size, *low, *high) for cell, (size, low, high) in totals.items()]
        if out:
            names = ["cell", "bytes", "low_a", "low_b", "high_a", "high_b"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    counted = keys.select("a", "b", "size").mapInArrow(
        count, "cell long, bytes long, low_a long, low_b long, high_a long, high_b long"
    )
    rows = counted.groupBy("cell").agg(
        F.sum("bytes").alias("bytes"),
        F.min(F.struct("low_a", "low_b")).alias("low"),
        F.max(F.struct("high_a", "high_b")).alias("high"),
    )
    return {r["cell"]: (r["bytes"], _as_number(tuple(r["low"])), _as_number(tuple(r["high"]))) for r in rows.collect()}


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> tuple[list[Key], int]:
    """The keys at which shards 1, 2, ... begin, and the bytes of all documents.

    Searches for each splitter within the range of keys that really occur
    there, so a text with very many copies is cut only if no shard can hold
    all of them, and then between documents.
    """
    total = sum(size for size, _, _ in count_cells(keys, [_TOP // 2]).values())
    targets = [total * k / shards for k in range(1, shards)]
    # Per splitter: the range it lies in, the bytes below the range, and the best key so far.
    spans = [(0, _TOP - 1, 0)] * len(targets)
    best = [(abs(target), 0) for target in targets]
    allowed = tolerance * total / shards
    while True:
        probes = set()
        for (low, high, _), (error, _) in zip(spans, best):
            if error > allowed and high > low:
                for k in range(1, PROBES + 1):
                    probe = low + (high - low) * k // PROBES
                    # While texts differ, keep copies of one text together.
                    whole = (probe >> 64) << 64
                    probes.add(whole if whole > low else probe)
        probes = sorted(p for p in probes if p > 0)
        if not probes:
            return [_as_key(key) for _, key in best], total
        cells = count_cells(keys, probes)
        below = 0
        for cell in range(len(probes) + 1):
            size, first, last = cells.get(cell, (0, 0, 0))
            for k, target in enumerate(targets):
                if cell and abs(below - target) < best[k][0]:
                    best[k] = (abs(below - target), probes[cell - 1])
                low, high, _ = spans[k]
                if size and below <= target < below + size:
                    # A splitter at `first` leaves nothing of the cell below it; `last` is the last to try.
                    narrowed = (max(low, first), min(high, last), below)
                    if abs(below - target) < best[k][0]:
                        best[k] = (abs(below - target), first)
                    done = narrowed[:2] == (low, high) and high - low <= 1
                    spans[k] = (high, high, below) if done else narrowed
            below += size


def _shard(splitters: list[Key]) -> Column:
    """How many splitters a row's key has reached."""
    reached = [
        F.when((F.col("a") > a) | ((F.col("a") == a) & (F.col("b") >= b)), 1).otherwise(0) for a, b in splitters
    ]
    return sum(reached, F.lit(0))


def deal_into_shards(docs: DataFrame, shards: int = 16, tolerance: float = 0.002) -> DataFrame:
    """Give every document a shard from 0 to ``shards - 1`` and a slot in it, with nearly equal bytes per shard.

    A document weighs the UTF-8 bytes of ``text`` plus one (null: none plus
    one).  Shards miss an equal share by at most ``tolerance`` of it, or by one
    document if that is longer.  Equal texts share a shard unless their group
    spans a boundary by itself.  Slots count from 0 without gaps.  Rows may
    lack a ``doc_id`` or repeat; rows equal in id and text stay together.

    Returns the columns of ``docs`` with ``size``, ``shard`` and ``slot``;
    columns of these names are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    own = docs.columns
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long") + 1
    a, b = F.xxhash64("text"), F.xxhash64("doc_id", F.lit(1))
    keys = cut_lineage(docs.select(a.alias("a"), b.alias("b"), size.alias("size")))
    splitters, total = find_splitters(keys, shards, tolerance)

    bins = max(4, -(-total // (shards * CELL_BYTES)))
    bin_of = F.pmod("b", F.lit(bins)).alias("__bin")
    counts = keys.select(_shard(splitters).alias("shard"), bin_of).groupBy("shard", "__bin").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "__bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__base"))
    within = Window.partitionBy("shard", "__bin").orderBy("a", "b")
    return (
        docs.select("*", size.alias("size"), a.alias("a"), b.alias("b"))
        .select(*own, "size", "a", "b", _shard(splitters).alias("shard"), bin_of)
        .withColumn("__at", F.row_number().over(within) - 1)
        .join(F.broadcast(bases), ["shard", "__bin"])
        .select(*own, "size", F.col("shard").cast("int"), (F.col("__base") + F.col("__at")).alias("slot"))
    )
