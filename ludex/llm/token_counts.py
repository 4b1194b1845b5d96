"""Exact token counts of a byte-level BPE vocabulary, without producing the tokens.

A text has as many tokens as it has bytes, less one for every merge.  Merges of
a piece are found with a heap of adjacent pairs over a linked list of symbols.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludex.llm.pretokens import Pieces
from ludex.llm.text_kernels import text_chunks

CACHED_PIECES = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of single pieces under the merge ranks of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.symbols = [vocab[s] for s in byte_symbols()]
        #: Symbols a, b (as a << 32 | b) -> (rank, merged symbol).
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
        self.special = [t["content"].encode() for t in spec.get("added_tokens", [])]

    def __call__(self, piece: bytes) -> int:
        merges = self.merges
        symbol = [self.symbols[b] for b in piece]
        n = len(symbol)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            found = merges.get(symbol[i] << 32 | symbol[i + 1])
            if found:
                heap.append((found[0], i, symbol[i], symbol[i + 1], found[1]))
        heapify(heap)
        merged = 0
        while heap:
            _, i, left, right, joined = heappop(heap)
            j = after[i]
            # An entry is stale once either of its symbols has been merged away.
            if j >= n or symbol[i] != left or symbol[j] != right:
                continue
            symbol[i], symbol[j] = joined, -1
            after[i] = k = after[j]
            merged += 1
            if k < n:
                before[k] = i
                found = merges.get(joined << 32 | symbol[k])
                if found:
                    heappush(heap, (found[0], i, joined, symbol[k], found[1]))
            h = before[i]
            if h >= 0:
                found = merges.get(symbol[h] << 32 | joined)
                if found:
                    heappush(heap, (found[0], h, symbol[h], joined, found[1]))
        return n - merged


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to ``docs``: sizes of ``text`` in UTF-8 bytes and in tokens.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.  A
    special token that occurs in a text counts as one token, as the tokenizer
    library has it.  Null and empty texts have no tokens.  Existing columns
    ``n_bytes`` and ``n_tokens`` are replaced; rows are neither merged nor lost.
    """
    docs = docs.drop("n_bytes", "n_tokens")
    columns = docs.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = MergeCounter(tokenizer_json)
        known: dict[int, int] = {}
        for batch in batches:
            tokens = np.zeros(batch.num_rows, dtype=np.int64)
            sizes = np.zeros(batch.num_rows, dtype=np.int64)
            for row, data, offsets in text_chunks(batch.column(columns.index("text"))):
                rows = slice(row, row + len(offsets) - 1)
                sizes[rows] = np.diff(offsets)
                data, offsets, specials = without_special(data, offsets, counter.special)
                pieces = Pieces(data, offsets)
                if len(known) > CACHED_PIECES:
                    known.clear()
                each = np.zeros(len(pieces.keys), dtype=np.int64)
                for code, key in enumerate(pieces.keys.tolist()):
                    n = known.get(key)
                    if n is None:
                        n = known[key] = counter(pieces.text(code))
                    each[code] = n
                total = np.concatenate(([0], np.cumsum(each[pieces.codes])))
                per_segment = np.diff(total[pieces.rows])
                tokens[rows] = np.bincount(specials.owner, per_segment, len(sizes[rows])).astype(np.int64)
                tokens[rows] += specials.count
            arrays = [*batch.columns, pa.array(sizes), pa.array(tokens)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "n_bytes", "n_tokens"])

    schema = StructType([*docs.schema.fields]).add("n_bytes", "long").add("n_tokens", "long")
    return docs.mapInArrow(count, schema)


class Specials:
    """Which row every segment between special tokens belongs to, and how many of them each row has."""

    def __init__(self, owner: np.ndarray, count: np.ndarray):
        self.owner, self.count = owner, count


def without_special(
    data: np.ndarray, offsets: np.ndarray, special: list[bytes]
) -> tuple[np.ndarray, np.ndarray, Specials]:
    """Cut rows at special tokens and leave these out; rows become one or more segments."""
    n = len(offsets) - 1
    whole = data.tobytes()
    if not any(s in whole for s in special):
        return data, offsets, Specials(np.arange(n), np.zeros(n, dtype=np.int64))
    pattern = re.compile(b"|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)))
    parts, owner, count = [], [], np.zeros(n, dtype=np.int64)
    for row in range(n):
        found = pattern.split(whole[offsets[row] : offsets[row + 1]])
        parts += found
        owner += [row] * len(found)
        count[row] = len(found) - 1
    ends = np.cumsum([0, *map(len, parts)])
    return np.frombuffer(b"".join(parts), dtype=np.uint8), ends, Specials(np.array(owner), count)


def document_token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and whether the document exceeds ``limit`` tokens."""
    counted = count_tokens(docs.select("doc_id", "text"), tokenizer_json)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
