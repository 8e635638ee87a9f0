"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle space gives two signature values, the least
and the greatest image of the set, so a signature costs half the hash
evaluations of plain MinHash. Documents that agree on a whole band of values
are candidates; a candidate pair counts only after its full shingle sets have
been compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.components import connected_components
from txnflow.llm.kernels import mix, shingle_sets
from txnflow.session import materialize

# 40 bands of 6 values: a pair of similarity 0.8 shares a band with probability
# 1 - (1 - 0.8^6)^40 = 0.999995, one of similarity 0.3 with 0.03.
BANDS = 40
ROWS = 6
# Documents of a group that a block takes in one go.
BLOCK_ROWS = 800
PERMUTATIONS = BANDS * ROWS // 2

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**63, (PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, (PERMUTATIONS, 1), dtype=np.uint64)


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """The band hashes of a non-empty shingle set."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    greatest = np.zeros(PERMUTATIONS, np.uint64)
    for k in range(0, len(shingles), 2048):
        images = shingles[k : k + 2048] * _FACTORS
        images += _SHIFTS
        np.minimum(least, images.min(axis=1), out=least)
        np.maximum(greatest, images.max(axis=1), out=greatest)
    # A band holds minima only or maxima only, so its values are independent.
    values = np.concatenate([least, greatest]).reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out + values[:, k])
    return out.view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands = [], [], []
            for found in shingle_sets(batch["text"], size):
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(min_max_bands(found) if len(found) else np.empty(0, np.int64))
            offsets = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.int64), *bands])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, flat)],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.tobytes() for found in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["left"], batch["right"]):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch["u"], batch["v"]], ["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return run


def _compare(percent: int):
    def run(block: pa.Table) -> pa.Table:
        """Links between documents of different components, from the products
        of their rows in the 0/1 table of documents and shingles."""
        ids, component, part = (block[c].to_numpy() for c in ("id", "component", "part"))
        sets = [np.frombuffer(x, np.uint64) for x in block["shingles"].to_pylist()]
        sizes = np.array(list(map(len, sets)))
        _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rows, several = np.repeat(np.arange(len(sets)), sizes), counts[columns] > 1
        columns, rows = (np.cumsum(counts > 1) - 1)[columns[several]], rows[several]
        order = np.argsort(columns, kind="stable")
        columns, rows = columns[order], rows[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int((counts > 1).sum()), 4096):
            a, b = np.searchsorted(columns, [first, first + 4096])
            table = np.zeros((len(sets), 4096), np.float32)
            table[rows[a:b], columns[a:b] - first] = 1
            shared += table @ table.T
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        linked &= component[:, None] != component
        if block["a"][0] != block["b"][0]:
            linked &= part[:, None] != part
        u, v = np.nonzero(np.triu(linked, 1))
        return pa.table({"u": ids[u], "v": ids[v]})

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose shingle sets are similar enough."""
    texts = pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("left")), "u")
    texts = texts.join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("right")), "v")
    return texts.select("u", "v", "left", "right").mapInArrow(_confirm(percent), "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets of Jaccard similarity
    ``percent`` / 100 or more: (doc_id, n_shingles, component_id, kept).

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    A document's group is named by the smallest doc_id that links lead to, and
    that document is the one kept. Null and empty texts, and texts without a
    word, have no shingles and stand alone; so do rows without a doc_id. Rows
    that repeat a doc_id and text get the same answer.

    Documents with equal sets form one class, and only its smallest doc_id is
    compared further. In every bucket of documents that share a band, all are
    first compared with the smallest one. That joins large groups of copies
    into one component at a cost linear in their size; afterwards buckets that
    still hold several components are compared in blocks of bounded size, so
    that no link is missed.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    classes = signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("least"))
    first = signed.join(classes.select(F.col("least").alias("doc_id"), F.col("digest").alias("own")), "doc_id", "left_semi").where("digest is not null")
    banded = first.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("other")).where("pivot < other").select("band", "pivot")
    buckets = materialize(banded.join(shared, "band").select("band", "pivot", "doc_id", "n_shingles"), "buckets")

    members = buckets.select("doc_id").distinct()
    sets = materialize(docs.join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_sets(shingle_words), "id long, shingles binary"), "shingles")
    stars = buckets.where("doc_id <> pivot").select(F.col("pivot").alias("u"), F.col("doc_id").alias("v")).distinct()
    near = materialize(_links(stars, sets, percent), "links")

    # What still lies in different components of a bucket is compared in blocks.
    labels = connected_components(near).select(F.col("node").alias("doc_id"), "component")
    placed = buckets.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = placed.join(labels.select(F.col("doc_id").alias("pivot"), F.col("component").alias("group")), "pivot", "left")
    placed = materialize(placed.select("band", "doc_id", "component", F.coalesce("group", "pivot").alias("group")), "placed")
    open_bands = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("band")
    rest = materialize(placed.join(open_bands, "band", "left_semi").select("group", "doc_id", "component").distinct(), "unlinked")
    parts = rest.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    rest = rest.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    blocks = rest.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = blocks.select("group", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "component", F.col("doc_id").alias("id")).join(sets, "id")
    more = materialize(blocks.groupBy("group", "a", "b").applyInArrow(_compare(percent), "u long, v long"), "links")
    labels = connected_components(near.union(more))

    named = classes.join(labels.withColumnRenamed("node", "least"), "least", "left").select("digest", F.coalesce("component", "least").alias("component"))
    result = signed.join(named, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_first(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, all columns. Of rows
    that repeat a doc_id and text, one stays."""
    judged = materialize(near_duplicates(docs, shingle_words, percent).where("doc_id is not null").groupBy(F.col("doc_id").alias("__id")).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "judged")
    same = F.col("doc_id") == F.col("__id")
    repeated = judged.where("kept and n > 1")
    if repeated.isEmpty():
        return docs.join(judged, same, "left_anti")
    # Only the repeated rows are compared by their texts.
    return docs.join(judged, same, "left_anti").union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
