"""Grouping of spelling variants: words that differ by one letter, and the form they go back to.

A word's letters form a multiset, seen as a binary vector with one place for
each letter and occurrence.  One inserted or deleted letter changes one place, a
replaced letter two.  The places are dealt into a few parts; vectors that differ
in so few places agree on all parts but one or two, so the letters outside each
choice of parts give exact signatures of which similar words share at least one.
One changed letter also leaves the first or the last half of a word as it was;
that half joins the signature and keeps the number of candidates low.  Words with
equal signatures are joined and verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.components import cut_lineage
from ludex.llm.text_kernels import RangeHasher, mix

PARTS = 4
LETTERS = "a-zÀ-ÿ"
#: A task passes its counts on when it holds so many different words.
WORDS_IN_TASK = 200_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, min_length: int, drop_one_in: int) -> DataFrame:
    """How often each run of letters of at least ``min_length`` code points occurs: ``word``, ``n``.

    ``drop_one_in`` deletes one letter from every run whose checksum it divides.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def flush(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                # On bytes, lower() changes A-Z alone.
                own = Counter(run.findall((text.as_py() or "").encode().lower().decode()))
                seed = zlib.crc32(f"{doc_id.as_py()}:".encode())
                for word, n in own.items():
                    checksum = zlib.crc32(word.encode(), seed)
                    if drop_one_in and checksum % drop_one_in == 0:
                        place = checksum % len(word)
                        word = word[:place] + word[place + 1 :]
                        if len(word) < min_length:
                            continue
                    counts[word] += n
                if len(counts) > WORDS_IN_TASK:
                    yield flush(counts)
        yield flush(counts)

    docs = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    return docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: list[str], parts: int = PARTS) -> np.ndarray:
    """All signatures of every word, one row each; words one letter apart have one in common."""
    encoded = [w.encode() for w in words]
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    length = np.array([len(w) for w in words], dtype=np.int64)
    ends = np.cumsum(length)
    starts = ends - length
    row = np.repeat(np.arange(len(words)), length)

    order = np.lexsort((codes, row))
    same = np.concatenate(([False], (np.diff(row[order]) == 0) & (np.diff(codes[order]) == 0)))
    position = np.arange(len(order))
    occurrence = np.zeros(len(order), dtype=np.uint64)
    occurrence[order] = position - np.maximum.accumulate(np.where(same, 0, position))
    place = mix(codes * _STEP + occurrence)
    part = (place >> np.uint64(20)) % np.uint64(parts)
    sums = np.zeros((len(words), parts), dtype=np.uint64)
    for k in range(parts):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.where(part == k, place, np.uint64(0)), dtype=np.uint64)))
        sums[:, k] = total[ends] - total[starts]

    byte_of = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    halves = RangeHasher(data)

    def half(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return halves(byte_of[starts], byte_of[starts + size]), halves(byte_of[ends - size], byte_of[ends])

    found = []
    # A replaced letter keeps the length; otherwise the shorter word's length is that of the pair.
    for missing, shorter in ((2, length), (1, length), (1, length - 1)):
        own = (length if missing == 2 else shorter + 1) // 2
        for side, kept in enumerate(half(own)):
            for left_out in combinations(range(parts), missing):
                tag = np.uint64(1 + side + 2 * sum(1 << k for k in left_out))
                letters = sums[:, [k for k in range(parts) if k not in left_out]].sum(axis=1, dtype=np.uint64)
                found.append(mix(mix(letters ^ tag) + kept + shorter.astype(np.uint64) * _STEP))
    return np.stack(found, axis=1)


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """All pairs of words that are one letter apart, in both orders: ``word``, ``n``, ``near``, ``near_n``."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = signatures(batch.column(0).to_pylist(), parts)
                repeated = pa.array(np.repeat(np.arange(len(batch)), keys.shape[1]))
                columns = [pa.array(keys.ravel().view(np.int64)), *(c.take(repeated) for c in batch.columns)]
                yield pa.RecordBatch.from_arrays(columns, names=["signature", "word", "n"])

    posts = cut_lineage(words.select("word", "n")).mapInArrow(post, "signature long, word string, n long")
    one_apart = (F.col("l.word") < F.col("r.word")) & (F.levenshtein("l.word", "r.word", 1) == 1)
    pairs = (
        posts.alias("l")
        .join(posts.alias("r"), (F.col("l.signature") == F.col("r.signature")) & one_apart)
        .select("l.word", "l.n", F.col("r.word").alias("near"), F.col("r.n").alias("near_n"))
        .distinct()
    )
    pairs = cut_lineage(pairs)
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def spelling_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, drop_one_in: int = 0
) -> DataFrame:
    """Find for every word the far more frequent word that it is probably a misspelling of.

    Words are maximal runs of Latin letters (A-Z, U+00C0 to U+00FF) of at least
    ``min_length`` code points with A-Z in lower case, and occur at least
    ``min_count`` times.  Near words differ by exactly one inserted, deleted or
    replaced code point.  A word's ``form`` is its most frequent near word (the
    first in code-point order, if several), provided that it is at least
    ``ratio`` times as frequent; ``root`` follows forms to the last one.

    ``drop_one_in`` makes up misspellings to measure with: one letter is deleted
    from each run whose CRC-32 together with its ``doc_id`` it divides.  Null and
    empty texts hold no words; repeated rows count each; rows without
    ``doc_id`` count like others; other columns are ignored.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.
    """
    words = cut_lineage(word_counts(docs, min_length, drop_one_in).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    forms = cut_lineage(
        words.join(found, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.word")).alias("form"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        )
    )
    return (
        forms.join(last_forms(forms.where("form is not null").select("word", "form")), "word", "left")
        .withColumn("root", F.coalesce("root", "word"))
        .select("word", "form", "root", "n", "n_near", "form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the end: ``word``, ``root``.  Each round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(steps.join(after, "root", "left").select("word", "root", "next"))
        if moved.where("next is not null").isEmpty():
            return moved.select("word", "root")
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
