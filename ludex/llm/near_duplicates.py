"""Near-duplicate detection with one-permutation MinHash.

Every document becomes a set of hashed word shingles.  One hash per shingle
fills all bins of the signature at once (the hash space is split into bins and
each bin keeps its minimum); empty bins borrow from a randomly chosen filled
one, so that two signatures still agree in a bin with the probability of their
Jaccard similarity.  Bands of bins name buckets; within a bucket only star
edges from a hub are tried, and links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ludex.llm.components import connected_components, cut_lineage, settle
from ludex.llm.text_kernels import mix, shingle_sets, text_chunks

BINS = 512
BANDS = 26
BAND_ROWS = 5
SKETCH_WORDS = BINS // 64
HUB_GROWTH = 64
#: A task compares two blocks of a bucket at a time, of about so many sets and hashes each.
BLOCK_SETS = 64
BLOCK_SHINGLES = 1 << 21


def densify(signature: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill empty bins from filled ones of the same row, chosen by a hash of bin and attempt.

    Each empty bin probes its own random sequence of bins until it meets a
    filled one.  Equal sets probe alike, and different empty bins probe
    independently, which keeps the variance of the estimate at its minimum.
    """
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        probe = mix(bins.astype(np.uint64) * np.uint64(0x100000001B3) + np.uint64(attempt))
        source = (probe % np.uint64(signature.shape[1])).astype(np.int64)
        found = filled[rows, source]
        signature[rows[found], bins[found]] = signature[rows[found], source[found]]
        rows, bins = rows[~found], bins[~found]
    return signature


def signatures(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One-permutation signature of each ascending array of 64-bit hashes; rows of empty sets are zero."""
    signature = np.zeros((len(sets), bins), dtype=np.uint64)
    filled = np.zeros((len(sets), bins), dtype=bool)
    for row, hashes in enumerate(sets):
        place = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(place, prepend=np.uint64(bins)))
        signature[row, place[first]] = hashes[first]
        filled[row, place[first]] = True
    return densify(signature, filled)


def parities(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One bit for every bin of each array of hashes: whether an odd number of them falls into it."""
    odd = np.zeros((len(sets), bins), dtype=np.uint8)
    for row, hashes in enumerate(sets):
        place = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        odd[row] = np.bincount(place.astype(np.int64), minlength=bins) & 1
    return np.packbits(odd, axis=1).view(np.uint64)


def _long_lists(values: np.ndarray) -> pa.Array:
    """A two-dimensional array as an Arrow column of equally long lists."""
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel().view(np.int64)))


def _set_key(hashes: np.ndarray) -> int:
    total = mix(hashes ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64) + np.uint64(len(hashes))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, a key equal for equal sets, band buckets, and the parity of every bin."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                sets = list(shingle_sets(data, offsets, width))
                signature = signatures(sets)
                banded = mix(signature[:, : BANDS * BAND_ROWS].reshape(len(sets), BANDS, BAND_ROWS))
                buckets = np.zeros((len(sets), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    buckets = mix(buckets * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_key(s) for s in sets], pa.int64()),
                        _long_lists(buckets),
                        _long_lists(parities(sets)),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "buckets", "bits"],
                )

    schema = StructType([docs.schema["doc_id"]]).add("n_shingles", "long").add("set_key", "long")
    return docs.mapInArrow(sketch, schema.add("buckets", ArrayType(LongType())).add("bits", ArrayType(LongType())))


def shingle_table(docs: DataFrame, width: int) -> DataFrame:
    """Per document: the set's key and its hashed shingles."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                rows = list(shingle_sets(data, offsets, width))
                ends = np.cumsum([0, *map(len, rows)], dtype=np.int64).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(rows)),
                        pa.array([_set_key(s) for s in rows], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows).view(np.int64))),
                    ],
                    names=["doc_id", "set_key", "shingles"],
                )

    schema = StructType([docs.schema["doc_id"]]).add("set_key", "long").add("shingles", ArrayType(LongType()))
    return docs.mapInArrow(sets, schema)


def _sketches_agree(percent: int) -> Column:
    """Whether the parities of two sets leave room for the wanted similarity.

    Every shingle that only one set holds turns the parity of one bin, so at
    least as many shingles differ as parities do.  No similar pair is rejected.
    """
    differing = sum((F.bit_count(F.expr(f"l.bits[{k}] ^ h.bits[{k}]")) for k in range(SKETCH_WORDS)), F.lit(0))
    return differing * (100 + percent) <= (F.col("l.n") + F.col("h.n")) * (100 - percent)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose word shingle sets are alike.

    Words are runs of non-blank characters with A-Z in lower case; a document
    is the set of its distinct ``width``-word shingles, or its whole word
    sequence if it is shorter.  Two documents are linked when their
    intersection holds at least ``percent`` per cent of their union.

    Copies with equal sets are merged first.  In every bucket the member that
    shares most buckets with others becomes the hub and is compared with the
    rest.  Buckets whose members still lie in several groups get more hubs,
    many more each round, until every such pair has been tried, so
    no link is given up for speed.

    Takes ``doc_id``, of any type that has an order, and ``text``; other
    columns are ignored.  Null and blank texts have ``n_shingles`` 0 and stay
    alone.  Rows without ``doc_id`` form no group of their own: their component
    is the smallest id of an equal or linked text, else null, and they are kept
    only then.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    sketches = cut_lineage(sketch_documents(docs, width))
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n"),
            F.first("buckets").alias("buckets"),
            F.first("bits").alias("bits"),
        )
    )
    posts = nodes.select(F.col("set_key").alias("node"), F.posexplode("buckets").alias("band", "bucket"))
    shared = posts.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(posts.join(shared, "bucket"))
    degrees = members.groupBy("node").agg(F.sum("size").alias("degree"))
    facts = cut_lineage(
        nodes.join(degrees, F.col("set_key") == F.col("node")).select(
            "node",
            "degree",
            "first_id",
            "n",
            "bits",
            # Half of each bucket key is enough to tell whether two documents share it.
            F.transform("buckets", lambda key: key.bitwiseAND(0x7FFFFFFF).cast("int")).alias("keys"),
        )
    )
    groups = _linked_groups(docs, members, facts, width, percent)
    named = (
        nodes.join(groups, F.col("set_key") == F.col("node"), "left")
        .where("copies > 1 or component is not null")
        .select("set_key", "first_id", F.coalesce("component", "set_key").alias("component"))
    )
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(ids, "component").select("set_key", "component_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(labels, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _similar_pairs(rows: list[pa.RecordBatch], percent: int) -> list[tuple[int, int]]:
    """Pairs of one cell whose sets are similar; every row names a node, its set and whom to compare it with."""
    nodes = [node for part in rows for node in part.column("node").to_pylist()]
    partners = [others for part in rows for others in part.column("partners").to_pylist()]
    lists = [part.column("shingles") for part in rows]
    sizes = np.concatenate([np.diff(column.offsets) for column in lists])
    # Small consecutive numbers stand for the hashes within the cell.
    _, codes = np.unique(np.concatenate([column.flatten() for column in lists]), return_inverse=True)
    sets = dict(zip(nodes, np.split(codes, np.cumsum(sizes)[:-1])))
    own, found = np.zeros(codes.max(initial=0) + 1, dtype=bool), []
    for node, others in zip(nodes, partners):
        own[sets[node]] = True
        for other in others:
            common = np.count_nonzero(own[sets[other]])
            if common * 100 >= (len(sets[node]) + len(sets[other]) - common) * percent:
                found.append((node, other))
        own[sets[node]] = False
    return found


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``, ``cell``) whose full sets are similar.

    A cell holds all pairs between two blocks of one bucket.  Each set is sent
    once to every cell that needs it, however many pairs the cell has.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
            columns = np.array(found, dtype=np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["a", "b"])

        # The last cell of a batch may go on in the next one.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            found: list[tuple[int, int]] = []
            cells = batch.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if held and held[0].column("cell")[0].as_py() != cells[low]:
                    found += _similar_pairs(held, percent)
                    held = []
                held.append(batch.slice(low, high - low))
            yield batch_of(found)
        if held:
            yield batch_of(_similar_pairs(held, percent))

    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), "b"), F.struct(F.col("b").alias("node"), F.lit(None).cast("long").alias("b"))))
    wanted = pairs.select("cell", ends.alias("end")).groupBy("cell", "end.node").agg(F.collect_list("end.b").alias("partners"))
    rows = wanted.join(sets, "node").select("cell", "node", "partners", "shingles")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def _cell() -> Column:
    """The cell in which ``l`` and ``h`` are compared: their bucket, and the block of either one in it."""

    def block(side: str) -> list[Column]:
        room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_SETS), F.lit(BLOCK_SHINGLES) / F.col(f"{side}.n"))).cast("long")
        blocks = F.ceil(F.col("l.size") / room)
        return [blocks, F.pmod(F.xxhash64(f"{side}.node"), blocks)]

    return F.xxhash64("l.bucket", *block("l"), *block("h"))


def _linked_groups(docs: DataFrame, members: DataFrame, facts: DataFrame, width: int, percent: int) -> DataFrame:
    """Which ``component`` each linked ``node`` belongs to, after as many comparisons as settle it."""
    spark = docs.sparkSession
    wanted = facts.select(F.col("first_id").alias("doc_id"), F.col("node").alias("set_key"))
    sources = wanted.select(F.col("doc_id").alias("source")).distinct()
    sets = shingle_table(docs.join(sources, F.col("doc_id").eqNullSafe(F.col("source")), "left_semi"), width)
    sets = cut_lineage(
        sets.join(wanted.select("set_key"), "set_key", "left_semi")
        .groupBy("set_key")
        .agg(F.first("shingles").alias("shingles"))
        .select(F.col("set_key").alias("node"), "shingles")
    )
    links = spark.createDataFrame([], "a long, b long")
    open_rows = members.withColumn("component", F.col("node"))
    close = (F.col("l.n") * 100 >= F.col("h.n") * percent) & (F.col("h.n") * 100 >= F.col("l.n") * percent)
    behind = (F.col("l.degree") < F.col("h.degree")) | (
        (F.col("l.degree") == F.col("h.degree")) & (F.col("l.node") > F.col("h.node"))
    )
    # A pair that shares several buckets is tried in the first of them only.
    first_shared = reduce(
        Column.__and__, [F.expr(f"l.band <= {k} or l.keys[{k}] <> h.keys[{k}]") for k in range(BANDS - 1)]
    )
    done, hubs, groups = 0, 1, None
    while True:
        full = open_rows.join(facts, "node")
        by_rank = Window.partitionBy("bucket").orderBy(F.desc("degree"), "node")
        ranked = full.withColumn("place", F.row_number().over(by_rank)).where(F.col("place") <= hubs)
        pairs = (
            full.alias("l")
            .join(
                ranked.where(F.col("place") > done).alias("h"),
                (F.col("l.bucket") == F.col("h.bucket"))
                & (F.col("l.component") != F.col("h.component"))
                & behind
                & close
                & _sketches_agree(percent)
                & first_shared,
            )
            .select(F.col("l.node").alias("a"), F.col("h.node").alias("b"), _cell().alias("cell"))
        )
        new = cut_lineage(_similar(pairs, sets, percent))
        done, hubs = hubs, hubs * HUB_GROWTH
        if groups is None or not new.isEmpty():
            links, _ = settle(links.union(new))
            groups = connected_components(links)
        rows = members.join(groups, "node", "left").select(
            "node", "bucket", "band", "size", F.coalesce("component", "node").alias("component")
        )
        open_buckets = (
            rows.groupBy("bucket")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n_members"))
            .where((F.col("low") != F.col("high")) & (F.col("n_members") > done))
            .select("bucket")
        )
        # Buckets only ever close, so the next round looks at what is still open.
        open_rows, left = settle(rows.join(open_buckets, "bucket", "left_semi"))
        members = open_rows.drop("component")
        if not left:
            return groups
