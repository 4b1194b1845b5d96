"""A text quality classifier made of compression dictionaries.

A compressor primed with good text writes more good text in fewer bytes, and
likewise for bad text.  The difference of the two sizes, relative to their sum,
tells which kind a document is closer to; a logistic curve fitted on labelled
documents that neither dictionary contains turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludex.llm.components import cut_lineage
from ludex.llm.text_kernels import text_chunks

#: Texts are compressed in blocks, so that the dictionary keeps its influence to the end.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 1 << 20
#: Labelled documents drawn per class; two thirds feed the dictionaries, one third the curve.
SAMPLE_PER_CLASS = 9000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the logistic curve; small enough to send to every task."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()


class Sizer:
    """Measures rows with compressors that are built once per task."""

    FRAME_BYTES = 6

    def __init__(self, model: QualityModel):
        self.compressors = []
        for content in (model.good, model.bad):
            primed = zstandard.ZstdCompressionDict(content or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per row: bytes with the good dictionary, bytes with the bad one, and bytes before."""
        good, bad = (c.compress for c in self.compressors)
        whole = data.tobytes()
        out = np.zeros((len(offsets) - 1, 3))
        for row, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            a = b = 0
            for at in range(low, high, BLOCK_BYTES):
                block = whole[at : min(at + BLOCK_BYTES, high)]
                a += len(good(block)) - self.FRAME_BYTES
                b += len(bad(block)) - self.FRAME_BYTES
            out[row] = a, b, high - low
        return out


def features(sizes: np.ndarray) -> np.ndarray:
    """Intercept, normalised size difference, and how far the text can be compressed at all."""
    good, bad, raw = sizes.T
    difference = (bad - good) / (good + bad + 16)
    density = np.minimum(good, bad) / (raw + 16)
    return np.column_stack([np.ones(len(sizes)), difference, density, density**2])


def fit_curve(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a touch of ridge for separable labels."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - label)) + 1e-2 * w
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return w


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 1 for good, 0 for bad) what good text looks like.

    At most ``SAMPLE_PER_CLASS`` labelled documents of each class are used,
    drawn by a hash of their id; class weights restore the true proportions.
    Equal texts fall on the same side of the split between dictionaries and
    curve.  Labels other than 0 and 1 and labels without a document are
    ignored.  Without usable labels every text scores one half.
    """
    labels = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
    totals = {r["quality"]: r["n"] for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    drawn = [
        labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        for q in (0, 1)
    ]
    texts = docs.select("doc_id", F.col("text").cast("string"))
    sample = cut_lineage(
        texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select(
            "text", "quality", (F.pmod(F.xxhash64("text"), F.lit(3)) > 0).alias("for_dictionary")
        )
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0)):
                cuts = [
                    (row + k, data[at : min(at + BLOCK_BYTES, high)].tobytes())
                    for k, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
                    for at in range(low, high, BLOCK_BYTES)
                ]
                rows = pa.array([c[0] for c in cuts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c[1] for c in cuts], pa.binary()), batch.column(1).take(rows)], names=["block", "quality"]
                )

    cut = sample.where("for_dictionary").select("text", F.col("quality").cast("int"))
    pieces = cut.mapInArrow(blocks, "block binary, quality int")

    def dictionary(quality: int) -> bytes:
        wanted = pieces.where(F.col("quality") == quality).select("block").distinct()
        rows = wanted.orderBy(F.xxhash64("block"), "block").limit(DICTIONARY_BYTES // BLOCK_BYTES).collect()
        return b"".join(bytes(r["block"]) for r in rows)

    model = QualityModel(dictionary(1), dictionary(0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizer = Sizer(model)
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0)):
                sizes = sizer(data, offsets)
                labelled = batch.column(1).slice(row, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(column) for column in sizes.T), labelled], names=["good", "bad", "raw", "quality"]
                )

    held = sample.where("not for_dictionary").select("text", F.col("quality").cast("int"))
    measured = held.mapInArrow(measure, "good double, bad double, raw double, quality int").collect()
    if not measured:
        return QualityModel(model.good, model.bad, (0.0, 0.0, 0.0, 0.0))
    rows = np.array([tuple(r) for r in measured])
    label = rows[:, 3]
    weight = np.ones(len(rows))
    for quality, total in totals.items():
        here = label == quality
        weight[here] = total / sum(totals.values()) * len(rows) / max(here.sum(), 1)
    return QualityModel(model.good, model.bad, tuple(fit_curve(features(rows[:, :3]), label, weight).tolist()))


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the probability that ``text`` is good.

    Only the text decides.  Whole texts are measured; null and empty ones get
    the curve's value for a text without bytes.  A column of that name is replaced.
    """
    docs = docs.drop(column)
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sizer = Sizer(model)
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, data, offsets in text_chunks(batch.column(names.index("text"))):
                x = features(sizer(data, offsets))
                scores[row : row + len(x)] = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*names, column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add(column, "double"))
