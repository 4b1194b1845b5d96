"""Packing token sequences of documents into training sequences of fixed capacity.

Documents are cut into pieces no longer than a sequence.  Only the histogram of
piece lengths decides which lengths share a sequence, so planning costs the same
for a thousand documents and for a trillion; pieces then find their place by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.components import cut_lineage
from ludex.llm.pretokens import Pieces
from ludex.llm.text_kernels import text_chunks

CACHED_PIECES = 1_000_000
#: So many pieces go through the tokenizer in one call, which takes hundreds of bytes for each.
PIECES_IN_CALL = 8192


class TokenIds:
    """Token ids of whole batches of texts; a distinct piece seldom goes through the tokenizer twice.

    Known pieces lie in arrays, sorted by hash: some 30 bytes each, and found
    without a Python call per piece.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.begin, self.size = np.zeros((2, 0), dtype=np.int64)
        self.table = np.zeros(0, dtype="<u4")

    def _one_by_one(self, pieces: Pieces, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [pieces.text(code).decode() for code in codes.tolist()]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for each in ids for i in each], dtype="<u4"), np.array([*map(len, ids)], dtype=np.int64)

    def _as_lines(self, pieces: Pieces, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_one_by_one``, in one call: a line feed ends every piece and is a token of its own."""
        text = pieces.lines(codes).tobytes().decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        feeds = ids == self.line_feed[0]
        ends = np.flatnonzero(feeds)
        if len(self.line_feed) != 1 or len(ends) != len(codes):
            # A special token may take the white space around it.
            return self._one_by_one(pieces, codes)
        return ids[~feeds], np.diff(ends, prepend=-1) - 1

    def _learn(self, pieces: Pieces, codes: np.ndarray) -> None:
        blank = pieces.blank(codes)
        codes = np.concatenate((codes[~blank], codes[blank]))
        texts = len(codes) - np.count_nonzero(blank)
        calls = [self._as_lines(pieces, codes[k : min(k + PIECES_IN_CALL, texts)]) for k in range(0, texts, PIECES_IN_CALL)]
        ids, size = zip(*calls, self._one_by_one(pieces, codes[texts:]))
        size = np.concatenate(size)
        begin = len(self.table) + np.cumsum(size) - size
        self.table = np.concatenate((self.table, *ids))
        keys = np.concatenate((self.keys, pieces.keys[codes]))
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.begin = np.concatenate((self.begin, begin))[order]
        self.size = np.concatenate((self.size, size))[order]

    def _places(self, pieces: Pieces) -> np.ndarray:
        """Where each distinct piece lies among the known ones, after learning those that are new."""
        at = np.searchsorted(self.keys, pieces.keys)
        found = at < len(self.keys)
        found[found] = self.keys[at[found]] == pieces.keys[found]
        if found.all():
            return at
        new = np.flatnonzero(~found)
        if len(self.keys) + len(new) > CACHED_PIECES:
            self._forget()
            new = np.arange(len(pieces.keys))
        self._learn(pieces, new)
        return np.searchsorted(self.keys, pieces.keys)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Ids of each row, as the tokenizer gives them without special tokens of its own."""
        pieces = Pieces(data, offsets)
        known = self._places(pieces)[pieces.codes]
        each = self.size[known]
        ends = np.concatenate(([0], np.cumsum(each)))
        flat = self.table[np.repeat(self.begin[known] - ends[:-1], each) + np.arange(ends[-1])]
        whole = data.tobytes()
        special = any(s in whole for s in self.special)
        for row, (low, high) in enumerate(zip(ends[pieces.rows[:-1]].tolist(), ends[pieces.rows[1:]].tolist())):
            if special and any(s in (text := whole[offsets[row] : offsets[row + 1]]) for s in self.special):
                yield np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype="<u4")
            else:
                yield flat[low:high]


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece: its document, first token, length and checksum, and its place in the task's count.

    ``place`` numbers the pieces of equal length within one task, from 0.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenIds(tokenizer_json)
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                out: dict[str, list] = {name: [] for name in ("row", "start", "length", "total", "crc", "place", "ids")}
                for k, ids in enumerate(encode(data, offsets)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start : start + capacity]
                        length = len(piece)
                        out["row"].append(row + k)
                        out["start"].append(start)
                        out["length"].append(length)
                        out["total"].append(len(ids))
                        out["crc"].append(zlib.crc32(piece.tobytes()))
                        out["place"].append(seen[length])
                        if keep_ids:
                            out["ids"].append(piece.view("<i4"))
                        seen[length] += 1
                columns = {
                    "doc_id": batch.column(0).take(pa.array(out["row"], pa.int64())),
                    "start": pa.array(out["start"], pa.int64()),
                    "length": pa.array(out["length"], pa.int64()),
                    "doc_tokens": pa.array(out["total"], pa.int64()),
                    "ids_crc32": pa.array(out["crc"], pa.int64()),
                    "task": pa.array([task] * len(out["row"]), pa.int32()),
                    "place": pa.array(out["place"], pa.int64()),
                }
                if keep_ids:
                    columns["ids"] = pa.array(out["ids"], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, task int, place long"
    return docs.mapInArrow(cut, schema + (", ids array<int>" if keep_ids else ""))


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Choose packing patterns for a histogram of lengths: (how many sequences, the lengths in each).

    Lengths are placed longest first, each into the shortest packs that exist,
    so that room is spread evenly and small pieces close the gaps at the end.
    All packs of one pattern are updated together.
    """
    packs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    rooms: list[int] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not rooms or rooms[-1] < length:
                count, pattern, room = left, [], capacity
            else:
                room = rooms[-1]
                # An exact fit wastes nothing and comes before the shortest pack.
                exact = bisect_left(rooms, length)
                if rooms[exact] == length:
                    room = length
                count, pattern = packs[room].pop()
                if not packs[room]:
                    rooms.pop(bisect_left(rooms, room))
                if count > left:
                    if not packs[room]:
                        insort(rooms, room)
                    packs[room].append((count - left, pattern))
                    count = left
            rest = room - length
            if not packs[rest]:
                insort(rooms, rest)
            packs[rest].append((count, [*pattern, length]))
            left -= count
    return [pack for room in sorted(packs) for pack in packs[room]]


@dataclass
class Slots:
    """For one length: pieces ranked from ``first`` on lie in sequences from ``sequence`` on, at ``offset``."""

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def pack_slots(packs: list[tuple[int, list[int]]]) -> dict[int, Slots]:
    rows: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranked: dict[int, int] = defaultdict(int)
    sequence = 0
    for count, pattern in packs:
        offset = 0
        for length in pattern:
            rows[length].append((ranked[length], sequence, offset))
            ranked[length] += count
            offset += length
        sequence += count
    return {length: Slots(*np.array(found, dtype=np.int64).T) for length, found in rows.items()}


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens with little padding.

    A document is the token ids of ``text`` followed by ``end_id``; null and
    empty texts are the end token alone.  Documents longer than a sequence are
    cut; every id lies in exactly one piece.  Takes ``doc_id`` and ``text``,
    ignores other columns, and keeps rows that repeat or lack an id.

    Returns per piece ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    within the sequence, and with ``keep_ids`` the ``ids`` themselves.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = cut_lineage(cut_documents(docs, tokenizer_json, capacity, end_id, keep_ids))
    counts = cut_lineage(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    # At most `capacity` rows, whatever the number of documents.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = pack_slots(plan_packs(histogram, capacity))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["task", "length"]).withColumn("rank", F.col("base") + F.col("place"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else [])]

    # Only two numbers per piece go through Python, not its ids.
    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        sequence, offset = np.zeros(len(rank), dtype=np.int64), np.zeros(len(rank), dtype=np.int64)
        order = np.argsort(length, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
            if len(rows):
                slot = slots[int(length[rows[0]])]
                at = np.searchsorted(slot.first, rank[rows], side="right") - 1
                sequence[rows] = slot.sequence[at] + rank[rows] - slot.first[at]
                offset[rows] = slot.offset[at]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.select(*columns, place("length", "rank").alias("at")).select(*columns, "at.sequence_id", "at.offset")
