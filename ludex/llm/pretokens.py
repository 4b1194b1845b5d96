"""Splitting text into the pieces that a byte-level tokenizer merges separately.

A byte-level BPE vocabulary first cuts text by a fixed pattern (contractions,
letters, digits, other marks, white space, each with one leading blank) and
never merges across a cut.  Finding the cuts with array operations lets every
distinct piece be tokenized once per batch of texts instead of once per use.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pandas as pd
import regex
from tokenizers.pre_tokenizers import ByteLevel

from ludex.llm.text_kernels import RangeHasher

SPACE, LETTER, DIGIT, MARK = 0, 1, 2, 3


@cache
def _classes() -> np.ndarray:
    """Class of every code point, as the tokenizer library has it.

    Unicode versions differ in their newest characters; for those that Python
    does not know yet, the library itself is asked.
    """
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = ord("!")
    every = points.tobytes().decode("utf-32-le")
    table = np.full(0x110000, MARK, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            table[m.start() : m.end()] = kind
    unsure = [c for c in np.flatnonzero(table != MARK).tolist() if unicodedata.category(chr(c)) == "Cn"]
    splitter = ByteLevel(add_prefix_space=False)
    table[unsure] = MARK
    for kind, example in ((LETTER, "a"), (DIGIT, "1")):
        cuts = {span[0] for _, span in splitter.pre_tokenize_str("\n".join(example + chr(c) for c in unsure))}
        table[[c for k, c in enumerate(unsure) if 3 * k + 1 not in cuts]] = kind
    return table


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte belongs to."""
    table = _classes()
    kinds = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = first & (0xFF >> (size + 1))
        for k in (1, 2, 3):
            more = size > k
            point[more] = (point[more] << 6) | (data[lead[more] + k] & 0x3F)
        kind = table[point]
        for k in (0, 1, 2, 3):
            more = size > k
            kinds[lead[more] + k] = kind[more]
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a piece begins; pieces cover all bytes and stay inside their row."""
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kinds = _byte_classes(data)
    row_start = np.zeros(n + 1, dtype=bool)
    row_start[offsets] = True
    cut = np.concatenate(([True], kinds[1:] != kinds[:-1], [True])) | row_start
    runs = np.flatnonzero(cut)
    starts, ends = runs[:-1], runs[1:]

    # Before other text, the last white-space character leaves its run: a blank
    # joins the text that follows, anything else stands alone.
    blank_run = np.flatnonzero((kinds[starts] == SPACE) & ~row_start[ends])
    last = ends[blank_run] - 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last[inner] -= 1
    cut[last] = True
    joins = data[last] == 0x20
    cut[ends[blank_run][joins]] = False

    # A lone apostrophe takes the ending of a contraction from the letters after it.
    mark = starts[(data[starts] == 0x27) & (ends - starts == 1) & cut[starts] & ~row_start[ends]]
    mark = mark[kinds[mark + 1] == LETTER]
    if len(mark):
        one = data[mark + 1]
        two = np.where(mark + 2 < n, data[np.minimum(mark + 2, n - 1)], 0)
        two = np.where(row_start[mark + 2], 0, two)
        single = np.isin(one, np.frombuffer(b"stmd", dtype=np.uint8))
        double = np.zeros(len(mark), dtype=bool)
        for a, b in (b"re", b"ve", b"ll"):
            double |= (one == a) & (two == b)
        short = mark[single | double]
        stop = short + np.where(single[single | double], 2, 3)
        cut[short + 1] = False
        # The rest of the letters, if any, is a piece of its own.
        cut[stop] = True
    return np.flatnonzero(cut[:n])


class Pieces:
    """The pieces of a run of rows: which distinct piece each one is, and where the rows begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        self.codes, self.keys = pd.factorize(RangeHasher(data)(starts, ends))
        example = np.zeros(len(self.keys), dtype=np.int64)
        example[self.codes[::-1]] = np.arange(len(starts))[::-1]
        self._data, self._starts, self._ends = data, starts[example], ends[example]
        self.rows = np.searchsorted(starts, offsets)

    def text(self, code: int) -> bytes:
        return self._data[self._starts[code] : self._ends[code]].tobytes()

    def blank(self, codes: np.ndarray) -> np.ndarray:
        """Which of these distinct pieces are white space only."""
        lines = self.lines(codes)
        last = np.cumsum(self._ends[codes] - self._starts[codes] + 1) - 2
        return _byte_classes(lines)[last] == SPACE

    def lines(self, codes: np.ndarray) -> np.ndarray:
        """The bytes of these distinct pieces, a line feed after each."""
        size = self._ends[codes] - self._starts[codes] + 1
        stops = np.cumsum(size)
        source = np.repeat(self._ends[codes] + 1 - stops, size) + np.arange(size.sum())
        source[stops - 1] = 0
        lines = self._data[source]
        lines[stops - 1] = 0x0A
        return lines
