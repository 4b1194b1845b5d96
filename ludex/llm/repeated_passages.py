"""Removing long passages that occur more than once in a corpus.

A byte goes if a string of 400 bytes that covers it also starts somewhere else.
A full suffix array would need a row per byte, most of them for strings that
occur once.  So every string first chooses the window inside it with the
smallest hash; equal strings choose equal windows, and neighbouring strings
mostly the same one.  Only strings whose window was chosen at several places can repeat.

Around these a difference cover samples positions of every text so that any two places have a common
distance, below the cover's period, at which both are sampled.  Equal strings therefore meet in two sampled suffixes.  These are named by hashes of the part
that all strings through them share and of all that such strings can reach, and
sorted by their names.  Neighbours in that order tell which strings are surely
repeated, and which surely not; only the starts in between, at the edges of
repeated passages, are merged in one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.components import cut_lineage
from ludex.llm.text_kernels import RangeHasher, mix, text_chunks

LENGTH = 400
#: Every distance from 0 to 90 is the difference of two of these positions, modulo 91.
PERIOD = 91
COVER = (0, 1, 3, 9, 27, 49, 56, 61, 77, 81)
#: How far before a sampled position the strings start that meet others there.
BACK = PERIOD - 1
#: Bytes from a sampled position on that all those strings hold.
CORE = LENGTH - BACK
#: Bytes of the window that a string chooses: longer ones repeat less often by chance, but change more often.
WINDOW = 200

SURE, OPEN = 1, 2


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    blocks = np.concatenate((values, np.full(-len(values) % width, values.max(initial=0)))).reshape(-1, width)
    # Any run of this width is the end of one block and the beginning of the next.
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_begin = np.minimum.accumulate(blocks, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(to_end[:count], from_begin[width - 1 : width - 1 + count])


def chosen_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The window that every string of full length chooses, once for neighbours that choose alike.

    Gives row, first and last start, the window's hash, and at how many places
    these strings found it.  Equal strings that start at different places find it at different places.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    if not len(row):
        return row, row, row, row.astype(np.uint64), row
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[row] + place
    begin = np.arange(len(data) - WINDOW + 1)
    windows = RangeHasher(data)(begin, begin + WINDOW)
    chosen, own = smallest_ahead(windows, LENGTH - WINDOW + 1)[at], windows[at]
    differs = np.concatenate(([True], (row[1:] != row[:-1]) | (chosen[1:] != chosen[:-1])))
    # The string before began with the chosen window, so this one found the same window further on.
    moved = differs | np.concatenate(([False], own[:-1] == chosen[:-1]))
    heads = np.flatnonzero(differs)
    last = np.concatenate((heads[1:], [len(row)])) - 1
    return row[heads], place[heads], place[last], chosen[heads], np.add.reduceat(moved.astype(np.int64), heads)


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, position, core name and whole name of the sampled suffixes among the ``wanted`` bytes."""
    covered = np.zeros(PERIOD, dtype=bool)
    covered[list(COVER)] = True
    at = np.flatnonzero(wanted)
    row = np.searchsorted(offsets, at, side="right") - 1
    place = at - offsets[row]
    chosen = covered[place % PERIOD]
    row, place, at = row[chosen], place[chosen], at[chosen]
    hasher = RangeHasher(data)
    before = np.minimum(place, BACK)
    whole = hasher(at - before, np.minimum(at + LENGTH, offsets[row + 1]))
    # Windows cut short by the start of a text are alike only if cut at the same distance.
    return row, place, hasher(at, at + CORE), mix(whole + before.astype(np.uint64))


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark sorted suffixes that share a name with the one before or after them.

    ``SURE``: a neighbour has the same whole name, so all strings through here
    are repeated.  ``OPEN``: a neighbour shares the core only, so the strings
    have to be compared.  One neighbour of the first and last suffix of a
    partition is out of sight; they count as open, which is always safe.
    """

    def marked(key, place, core, whole, same_core, same_whole):
        differs = same_core & ~same_whole
        flags = SURE * (same_whole[:-1] | same_whole[1:]) + OPEN * (differs[:-1] | differs[1:])
        found = np.flatnonzero(flags)
        return pa.RecordBatch.from_arrays(
            [pa.array(key[found]), pa.array(place[found] * 4 + flags[found])], names=["key", "mark"]
        )

    held = None
    unseen = (np.array([True]), np.array([False]))
    link = unseen
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        core, whole = columns[2:]
        same_core = np.concatenate((link[0], core[1:] == core[:-1]))
        same_whole = np.concatenate((link[1], same_core[1:] & (whole[1:] == whole[:-1])))
        # The last suffix waits for its neighbour in the next batch.
        yield marked(*(column[:-1] for column in columns), same_core, same_whole)
        held, link = [column[-1:] for column in columns], (same_core[-1:], same_whole[-1:])
    if held is not None:
        yield marked(*held, *(np.concatenate(pair) for pair in zip(link, unseen)))


def _covered(first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the closed intervals."""
    change = np.bincount(first, minlength=n + 1) - np.bincount(last + 1, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def starts_through(marks: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the strings that meet others at each marked position of texts from ``begin`` to ``end``."""
    at = begin + (marks >> 2)
    return np.maximum(at - BACK, begin), np.minimum(at, end - LENGTH)


def listed(column: pa.Array, row: int, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a chunk's lists of numbers, and the chunk's row that each belongs to."""
    lists = column.slice(row, len(offsets) - 1)
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return lists.flatten().to_numpy(zero_copy_only=False), owner


def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chosen window: the text's key, the range of strings that chose it, its hash, and its number of places."""
    for batch in batches:
        for first_row, data, offsets in text_chunks(batch.column(1)):
            row, first, last, window, times = chosen_windows(data, offsets)
            columns = [pa.array(column) for column in (first << 32 | last, window.view(np.int64), times)]
            key = batch.column(0).take(pa.array(row + first_row))
            yield pa.RecordBatch.from_arrays([key, *columns], names=["key", "strings", "window", "times"])


def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, position and names of the sampled suffixes through which strings that may repeat can meet."""
    for batch in batches:
        for first_row, data, offsets in text_chunks(batch.column(1)):
            strings, owner = listed(batch.column(2), first_row, offsets)
            first = offsets[owner] + (strings >> 32)
            last = np.minimum(offsets[owner] + (strings & 0xFFFFFFFF) + BACK, offsets[owner + 1] - CORE)
            row, place, core, whole = sampled_suffixes(data, offsets, _covered(first, last, len(data)))
            key = batch.column(0).take(pa.array(row + first_row))
            names = [pa.array(name.view(np.int64)) for name in (core, whole)]
            yield pa.RecordBatch.from_arrays([key, pa.array(place), *names], names=["key", "place", "core", "whole"])


def open_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, start and 96-bit name of every string that its text's marks leave open."""
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            marks, owner = listed(batch.column(3), row, offsets)
            wanted = (marks & OPEN) > 0
            marks, owner = marks[wanted], owner[wanted]
            first, last = starts_through(marks, offsets[owner], offsets[owner + 1])
            at = np.flatnonzero(_covered(first, last, len(data)))
            owner = np.searchsorted(offsets, at, side="right") - 1
            name, more = (RangeHasher(data, family)(at, at + LENGTH) for family in (0, 1))
            names = [pa.array(name.view(np.int64)), pa.array((more >> np.uint64(32)).astype(np.uint32).view(np.int32))]
            key = batch.column(0).take(pa.array(owner + row))
            yield pa.RecordBatch.from_arrays([key, pa.array(at - offsets[owner]), *names], names=["key", "start", "name", "more"])


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of intervals as maximal runs; touching ones join."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    gap = np.flatnonzero(starts[1:] > reach[:-1])
    return starts[np.concatenate(([0], gap + 1))], reach[np.concatenate((gap, [len(reach) - 1]))]


def repeated_runs(n_bytes: int, marks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of a text that repeated strings cover, from its marks and single repeated starts."""
    first, last = starts_through(marks[(marks & SURE) > 0], np.int64(0), np.int64(n_bytes))
    first, last = np.concatenate((first, starts)), np.concatenate((last, starts))
    return merged(first, last + LENGTH) if len(first) else (first, last)


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 400-byte string that also starts elsewhere in the corpus.

    Texts count as UTF-8 bytes, strings never cross documents, occurrences in
    the same document and overlapping ones count, and all strings are judged on
    the input.  So every copy of a repeated passage goes, the first included.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Null and short
    texts lose nothing.  Every row is returned, also those that repeat an id or
    have none.  Equal texts are searched once, however many rows hold them.  A
    text is searched whole in one task, whose memory grows with the longest one.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256``, and with ``keep_text`` the remaining bytes
    as ``kept``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # A key that cannot be null adds no filters to joins, which would keep them from sharing one shuffle of the texts.
    key = F.coalesce(F.unhex(F.md5(text.cast("binary"))), F.lit(b""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"), key.alias("key"))
    texts = (
        docs.where(F.octet_length("text") >= LENGTH)
        .groupBy("key")
        .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    )

    windows = texts.select("key", "text").mapInArrow(name_windows, "key binary, strings long, window long, times long")
    common = windows.groupBy("window").agg(F.sum("times").alias("times")).where("times > 1").select("window")
    strings = windows.join(common, "window").groupBy("key").agg(F.collect_list("strings").alias("strings"))
    suffixes = (
        texts.join(strings, "key")
        .select("key", "text", "strings")
        .mapInArrow(sample_suffixes, "key binary, place long, core long, whole long")
    )
    # Ranges over all columns also split a name that very many suffixes share.
    order = ["core", "whole", "key", "place"]
    marks = (
        suffixes.select("key", "place", "core", "whole")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(compare_neighbours, "key binary, mark long")
        .groupBy("key")
        .agg(F.collect_list("mark").alias("marks"))
    )
    marks = cut_lineage(marks)

    marked = texts.join(marks, "key", "left").where("copies > 1 or marks is not null")
    # The same columns as in the last join, so that both share one shuffle of the texts.
    opened = marked.select("key", "text", "copies", "marks").mapInArrow(
        open_strings, "key binary, start long, name long, more int"
    )
    again = opened.groupBy("name", "more").agg(F.count("*").alias("n")).where("n > 1").select("name", "more")
    starts = opened.join(again, ["name", "more"]).groupBy("key").agg(F.collect_list("start").alias("starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        for batch in batches:
            out = []
            for text, copies, *found in zip(*batch.columns[1:]):
                raw = text.as_py().encode()
                marks, starts = (f.values.to_numpy(zero_copy_only=False) if f.is_valid else none for f in found)
                if copies.as_py() > 1:
                    starts = np.arange(len(raw) - LENGTH + 1)
                low, high = repeated_runs(len(raw), marks, starts)
                edges = [0, *np.column_stack([low, high]).ravel().tolist(), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(raw) - len(kept), len(low), hashlib.sha256(kept).hexdigest(), kept))
            if out:
                columns = [batch.column(0), *(pa.array(column) for column in zip(*out))]
                yield pa.RecordBatch.from_arrays(columns[: len(names)], names=names)

    schema = "key binary, n_removed long, n_spans long, rest_sha256 string" + (", rest binary" if keep_text else "")
    names = [field.split()[0] for field in schema.split(", ")]
    removed = marked.join(starts, "key", "left").select("key", "text", "copies", "marks", "starts").mapInArrow(remove, schema)
    whole = F.col("text").cast("binary")
    columns = ["doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(whole, 256).alias("sha256")]
    kept = [F.coalesce("rest", "whole").alias("kept")] if keep_text else []
    return (
        docs.select(*columns, *([whole.alias("whole")] if keep_text else []))
        .join(removed, "key", "left")
        .select(
            "doc_id",
            "n_bytes",
            F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
            F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
            F.coalesce("rest_sha256", "sha256").alias("kept_sha256"),
            *kept,
        )
    )
