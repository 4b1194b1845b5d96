"""Name matching that ignores case and accents but not spaces.

Studio, genre and game names are compared on a *folded key*: Unicode case
folding followed by canonical decomposition with every combining mark
removed.  Spaces and all other characters count, so ``"Puzzle "`` and
``"Puzzle"`` stay different while ``"ÉPIC"`` and ``"epic"`` match.

The key is a SQL function of the session (``ludex_fold_key``) whose body
is ``translate`` plus a few guarded ``replace`` calls; the analyzer inlines
it, so it runs inside whole-stage codegen with no Python worker.  The
character map is derived from the Unicode database at first use rather
than written out by hand.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Precomposed Hangul syllables decompose into conjoining jamo; folding them
# would only matter for text that mixes both forms, so they are kept whole.
_HANGUL = range(0xAC00, 0xD7A4)


def _fold_char(ch: str) -> str:
    if ord(ch) in _HANGUL:
        return ch
    folded = unicodedata.normalize("NFD", ch.casefold())
    return "".join(c for c in folded if not unicodedata.combining(c))


def fold_text(text: str) -> str:
    """Python mirror of :func:`fold_key`, for literals and tests."""
    return "".join(_fold_char(ch) for ch in text)


@functools.cache
def _fold_tables() -> tuple[str, str, str, tuple[tuple[str, str], ...]]:
    """Characters to translate, their targets, characters to drop, expansions."""
    source, target, dropped, expanded = [], [], [], []
    for cp in range(0x41, 0x30000):
        if 0xD800 <= cp <= 0xDFFF or cp in _HANGUL:
            continue
        ch = chr(cp)
        key = _fold_char(ch)
        if key == ch:
            continue
        if len(key) == 1:
            source.append(ch)
            target.append(key)
        elif not key:
            dropped.append(ch)
        else:
            expanded.append((ch, key))
    return "".join(source), "".join(target), "".join(dropped), tuple(expanded)


FUNCTION_NAME = "ludex_fold_key"


def _sql_text(text: str) -> str:
    """A Spark SQL string literal; every non-ASCII character written as a \\u escape."""
    out = []
    for ch in text:
        cp = ord(ch)
        if ch in "'\\":
            out.append("\\" + ch)
        elif cp < 0x80:
            out.append(ch)
        elif cp <= 0xFFFF:
            out.append(f"\\u{cp:04X}")
        else:
            hi, lo = divmod(cp - 0x10000, 0x400)
            out.append(f"\\u{0xD800 + hi:04X}\\u{0xDC00 + lo:04X}")
    return "'" + "".join(out) + "'"


@functools.cache
def fold_function_sql() -> str:
    """``CREATE TEMPORARY FUNCTION`` text of the folded key, built from the Unicode tables."""
    source, target, dropped, expanded = _fold_tables()
    # translate() maps source[i] -> target[i] and deletes the characters
    # past the end of the target string.
    key = f"translate(s, {_sql_text(source + dropped)}, {_sql_text(target)})"
    body = key
    if expanded:
        spelled = key
        for ch, repl in expanded:
            spelled = f"replace({spelled}, {_sql_text(ch)}, {_sql_text(repl)})"
        # Expansions are rare: a one-range test skips ASCII and most Latin
        # text, then a range class finds strings that hold an expansion.
        lowest = min(ord(ch) for ch, _ in expanded)
        maybe = f"regexp({key}, r'[\\x{{{lowest:X}}}-\\x{{10FFFF}}]')"
        holds = f"regexp({key}, r'{_char_class(ch for ch, _ in expanded)}')"
        body = f"CASE WHEN {maybe} AND {holds} THEN {spelled} ELSE {key} END"
    return f"CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION_NAME}(s STRING) RETURNS STRING RETURN {body}"


def register(spark: SparkSession) -> None:
    """Define the folded-key SQL function in this session (also usable from SQL)."""
    if not spark.catalog.functionExists(FUNCTION_NAME):
        spark.sql(fold_function_sql())


def fold_key(column: Column | str) -> Column:
    """Folded comparison key of a string column; NULL stays NULL.

    A SQL function inlined by the analyzer into plain ``translate`` /
    ``replace`` expressions, so it runs in whole-stage codegen.
    """
    register(SparkSession.getActiveSession())
    col = F.col(column) if isinstance(column, str) else column
    return F.call_function(FUNCTION_NAME, col)


def _char_class(chars) -> str:
    """A Java regex class of the given characters, as code-point ranges."""
    points = sorted({ord(c) for c in chars})
    ranges, start, prev = [], points[0], points[0]
    for p in points[1:]:
        if p != prev + 1:
            ranges.append((start, prev))
            start = p
        prev = p
    ranges.append((start, prev))
    parts = [f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges]
    return "[" + "".join(parts) + "]"


def fold_literal(text: str | None) -> Column:
    """Folded key of a Python string, as a literal column."""
    return F.lit(None).cast("string") if text is None else F.lit(fold_text(text))
