"""Language identification by cross-parsing.

A sample of every language's text becomes a suffix automaton, which knows all
its substrings.  A document is cut from left to right into the longest phrases
that occur in the sample.  Text in the sample's language needs few, long
phrases; the language with the lowest cost for the document's length wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.text_kernels import text_chunks

#: Each language is learnt from at most so many texts, and so many characters of each.
SAMPLE_TEXTS = 64
SAMPLE_CHARS = 800
#: The most frequent characters of a language that its automaton tells apart.
ALPHABET = 46
#: Phrases end at multiples of so many characters, so that long texts are parsed side by side.
STRETCH = 1024
UNKNOWN = "und"


@cache
def folded_characters() -> np.ndarray:
    """For every code point its lower-case letter, or a blank if it is no letter."""
    table = np.full(0x110000, ord(" "), dtype=np.uint32)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def fold(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of joined texts, with one blank for any run of other characters.

    ``first`` holds where each text begins, and the end.  Blanks at the start of
    a text go.  Returns the letters and where each text begins among them.
    """
    folded = folded_characters()[codes]
    blank = folded == ord(" ")
    after_blank = np.concatenate(([True], blank[:-1]))
    after_blank[first[:-1][first[:-1] < len(codes)]] = True
    kept = ~(blank & after_blank)
    return folded[kept], np.concatenate(([0], np.cumsum(kept)))[first]


@dataclass
class Automaton:
    """Suffix automaton of one sample as a table with a row of ``ALPHABET + 2`` steps for every state.

    A step holds four times the next row's start plus the number of phrases that
    ended.  Column 0 stands for characters that the sample does not have.
    """

    letters: np.ndarray
    steps: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, text: str) -> Automaton:
        letters = np.zeros(0x110000, dtype=np.uint8)
        for k, (letter, _) in enumerate(Counter(text).most_common(ALPHABET + 1)):
            letters[ord(letter)] = k + 1
        width = ALPHABET + 2
        following, link, longest, last = [[-1] * width], [-1], [0], 0
        for letter in letters[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")].tolist():
            state = len(following)
            following.append([-1] * width)
            longest.append(longest[last] + 1)
            link.append(0)
            before, last = last, state
            while before >= 0 and following[before][letter] < 0:
                following[before][letter] = state
                before = link[before]
            if before < 0:
                continue
            target = following[before][letter]
            if longest[target] == longest[before] + 1:
                link[state] = target
                continue
            copy = len(following)
            following.append(following[target].copy())
            longest.append(longest[before] + 1)
            link.append(link[target])
            link[target] = link[state] = copy
            while before >= 0 and following[before][letter] == target:
                following[before][letter] = copy
                before = link[before]
        table = np.array(following, dtype=np.int32)
        table[:, 0] = -1
        # A phrase that cannot go on ends, and the next begins with this character;
        # a character that the sample lacks is a phrase of its own.
        start = np.where(table[0] >= 0, table[0] * width * 4 + 1, 2)
        steps = np.where(table >= 0, table * width * 4, start).astype(np.int32)
        steps[0, table[0] < 0] = 1
        return cls(letters, steps.ravel(), np.log2(len(text) + 2))

    def phrases(self, stretches: np.ndarray, active: list[int]) -> np.ndarray:
        """Phrases of every stretch; column k has a character k for the first ``active[k]`` stretches."""
        letters = self.letters[stretches]
        state = np.zeros(stretches.shape[1], dtype=np.int32)
        ended = np.ones(stretches.shape[1], dtype=np.int32)
        for k, n in enumerate(active):
            step = self.steps[state[:n] + letters[k, :n]]
            ended[:n] += step & 3
            state[:n] = step >> 2
        return ended


@lru_cache(maxsize=1)
def automata(samples: tuple[tuple[str, str], ...]) -> list[Automaton]:
    """Built once in each worker process and kept for its later tasks."""
    return [Automaton.of(text) for _, text in samples]


def cross_parse(models: list[Automaton], letters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Cost in bits (texts, languages) of naming all phrases of each text."""
    size = np.diff(first)
    count = -(-size // STRETCH)
    text = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = first[text] + nth * STRETCH
    length = np.minimum(first[text + 1] - start, STRETCH)
    order = np.argsort(-length, kind="stable")
    text, start, length = text[order], start[order], length[order]
    cost = np.zeros((len(size), len(models)))
    if not len(text):
        return cost
    steps = np.arange(length[0])
    at = np.minimum(start[None, :] + steps[:, None], len(letters) - 1)
    active = np.searchsorted(-length, -steps, side="left").tolist()
    for k, model in enumerate(models):
        cost[:, k] = np.bincount(text, model.phrases(letters[at], active), len(size)) * model.phrase_bits
    return cost


def sample_languages(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Up to ``texts`` excerpts of ``chars`` characters for every value of ``lang``.

    Texts fall into bins by their hash, and the smallest hash of each bin is
    taken.  Copies have one hash, so a text repeated a million times counts once.
    """
    hashed = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    chosen = hashed.groupBy("lang", F.pmod("hash", F.lit(texts)).alias("bin")).agg(F.min("hash").alias("hash"))
    begin = F.pmod("hash", F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    excerpts = (
        hashed.join(F.broadcast(chosen.drop("bin")), ["lang", "hash"], "left_semi")
        .select("lang", "hash", F.substring("text", begin, F.lit(chars)).alias("text"))
        .dropDuplicates(["lang", "hash"])
    )
    samples: dict[str, list[str]] = {}
    for row in excerpts.orderBy("lang", "hash").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: " ".join(found) for lang, found in samples.items()}


def _fold_text(text: str) -> str:
    codes = np.frombuffer(pc.utf8_normalize(pa.scalar(text), "NFC").as_py().encode("utf-32-le"), dtype="<u4")
    return fold(codes, np.array([0, len(codes)]))[0].tobytes().decode("utf-32-le")


def identify_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``doc_id`` and ``text``.

    Letter case, digits and punctuation do not count.  ``score`` is the winner's
    share of all weights, where a language's weight halves with every eight bits
    that it costs more than the winner.  Ties go to the first language by name.  Texts that are null or have no letter, and all texts if
    there is nothing to learn from, are ``und`` with score 0.  Each language
    takes some 20 MB in a worker, and a text is parsed whole.  Other columns are
    ignored.
    """
    folded = tuple((lang, text) for lang, raw in sorted(samples.items()) if (text := _fold_text(raw)).strip())
    names = np.array([lang for lang, _ in folded] + [UNKNOWN], dtype=object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = automata(folded)
        for batch in batches:
            normal = pc.utf8_normalize(batch.column(1), "NFC")
            for row, data, offsets in text_chunks(normal):
                codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4")
                place = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                letters, first = fold(codes, place[offsets])
                size = np.diff(first)
                best, score = np.full(len(size), len(models)), np.zeros(len(size))
                if models:
                    cost = cross_parse(models, letters, first)
                    known = size > 0
                    best[known] = cost[known].argmin(axis=1)
                    more = cost - cost.min(axis=1, keepdims=True)
                    score[known] = 1 / np.exp2(-more / 8).sum(axis=1)[known]
                columns = [batch.column(0).slice(row, len(size)), pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(identify, "doc_id long, lang_pred string, score double")
