"""Finding credentials in text, and linking the parts of credentials that are split up.

Some parts give themselves away: assignments to telling names, access
identifiers, long hexadecimal runs.  Others, such as a bare forty-character key
or a service address, look like ordinary text and only count when they stand
near an access identifier.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "key", "endpoint")
BASE_KINDS = KINDS[:3]
#: Bytes on either side of an access identifier in which its other parts are sought.
SCOPE = 400

# The first pattern runs over text in lower case, which leaves positions as they are.
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_KEY = re.compile(rb"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_ENDPOINT = re.compile(rb"""https?://[^\s"'<>]+|\b[a-z0-9-]+(?:\.[a-z0-9-]+)+:[0-9]{2,5}\b""")

Span = tuple[int, int, int, int]
SPANS = ArrayType(
    StructType()
    .add("kind", StringType())
    .add("start", IntegerType())
    .add("end", IntegerType())
    .add("access", IntegerType())
)


def base_spans(text: bytes) -> list[tuple[int, int, int]]:
    """Byte spans (start, kind, end) of the parts that need no company."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text.lower()) if m.end() - m.start(1) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def link_parts(text: bytes, spans: list[tuple[int, int, int]]) -> list[Span]:
    """Add weak parts near access identifiers, and say which identifier each part belongs to.

    Access identifiers and other parts are joined where a part overlaps the
    identifier's scope; both are in order, so each part looks up its nearest
    identifier.  Weak parts are reported only if a key or secret and the
    identifier occur together.  Parts already found keep their place.
    """
    access = sorted((start, end) for start, kind, end in spans if kind == 1)
    if not access:
        return [(start, kind, end, -1) for start, kind, end in spans]
    starts, ends = [a[0] for a in access], [a[1] for a in access]

    def nearest(start: int, end: int) -> int:
        """Start of the closest identifier whose scope reaches the part, or -1."""
        after = bisect_left(starts, start)
        options = [(max(starts[k] - end, start - ends[k], 0), starts[k]) for k in (after - 1, after) if 0 <= k < len(starts)]
        distance, owner = min(options)
        return owner if distance <= SCOPE else -1

    taken = sorted((start, end) for start, _, end in spans)
    taken_starts = [t[0] for t in taken]

    def is_free(start: int, end: int) -> bool:
        before = bisect_right(taken_starts, start) - 1
        return (before < 0 or taken[before][1] <= start) and bisect_left(taken_starts, end) == before + 1

    linked = [(start, kind, end, start if kind == 1 else nearest(start, end)) for start, kind, end in spans]
    keys = [(m.start(), 3, m.end(), nearest(m.start(), m.end())) for m in _KEY.finditer(text) if is_free(*m.span())]
    linked += [key for key in keys if key[3] >= 0]
    # An assignment of the identifier itself is no second part.
    end_of = dict(access)
    complete = {owner for start, _, end, owner in linked if owner >= 0 and (end <= owner or start >= end_of[owner])}
    points = [(m.start(), 4, m.end(), nearest(m.start(), m.end())) for m in _ENDPOINT.finditer(text) if is_free(*m.span())]
    return linked + [point for point in points if point[3] in complete and point[3] >= 0]


def secret_spans(text: str | None) -> list[dict]:
    """All spans of one text in code points, ordered by start, then kind."""
    if not text:
        return []
    raw = text.encode()
    spans = sorted(link_parts(raw, found)) if (found := base_spans(raw)) else []
    if len(raw) != len(text):
        edges = sorted({e for span in spans for e in (span[0], span[2])})
        place, byte, point = {-1: -1}, 0, 0
        for edge in edges:
            point += len(raw[byte:edge].decode())
            place[edge], byte = point, edge
        spans = [(place[s], kind, place[e], place[owner]) for s, kind, e, owner in spans]
    return [
        {"kind": KINDS[kind], "start": s, "end": e, "access": None if owner < 0 else owner}
        for s, kind, e, owner in spans
    ]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to ``docs``: the spans of ``text`` that hold credentials.

    Every span has its ``kind``, ``start`` and ``end`` (characters, end
    exclusive) and the start of the ``access`` identifier it belongs to, if
    any.  Whole texts are scanned; null and empty ones have no spans.  A column
    ``secrets`` that exists already is replaced; no row is merged or lost.
    """
    docs = docs.drop("secrets")
    names = docs.columns
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("access", pa.int32())])
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text"))
            spans = pa.array([secret_spans(text.as_py()) for text in texts], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], names=[*names, "secrets"])

    schema = StructType([*docs.schema.fields]).add("secrets", SPANS)
    return docs.mapInArrow(scan, schema)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of these, and all spans as text.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    found = find_secrets(docs.select("doc_id", "text"))

    def listed(spans):
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        )

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def mask_secrets(docs: DataFrame, mark: str = "*") -> DataFrame:
    """Overwrite every character of a secret span in ``text`` with ``mark``; other columns stay."""
    found = find_secrets(docs)
    pieces = F.aggregate(
        "secrets",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.concat(
                done["text"],
                F.substring(F.col("text"), done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))),
                F.repeat(F.lit(mark), F.greatest(s["end"] - F.greatest(s["start"], done["at"]), F.lit(0))),
            ).alias("text"),
            F.greatest(s["end"], done["at"]).alias("at"),
        ),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))),
    )
    return found.withColumn("text", F.when(F.size("secrets") > 0, pieces).otherwise(F.col("text"))).drop("secrets")
