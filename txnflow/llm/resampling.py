"""Importance resampling: draws the documents that look most like a target set.

Words are hashed into buckets, and a bucket's gain says how much more frequent
it is in the target than in the corpus. A document's weight is the sum of the
gains of its words; with Gumbel noise added, the highest scores are a sample
without replacement in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.kernels import LOWER, slices, text_bytes, words
from txnflow.llm.ordering import kth_largest, with_position
from txnflow.session import materialize

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024

# ASCII characters that are neither letters nor digits part words; capitals are
# lower-cased before.
BREAKS = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])


def word_buckets(column: pa.Array, buckets: int) -> Iterator[np.ndarray]:
    """For each row the buckets of its words, in order."""
    data, offsets = text_bytes(column)
    for first, end in slices(offsets):
        own = offsets[first : end + 1] - offsets[first]
        text = LOWER[data[offsets[first] : offsets[end]]]
        hashes, rows, starts = words(text, own, BREAKS)
        # A word ends at the next break or where its row ends.
        stops = np.union1d(np.flatnonzero(BREAKS[text]), own[1:])
        ends = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
        # Each distinct word is digested once.
        _, places, which = np.unique(hashes, return_index=True, return_inverse=True)
        raw = text.tobytes()
        found = [crc32(raw[a:b]) % buckets for a, b in zip(starts[places].tolist(), ends[places].tolist())]
        found = np.array(found, np.uint16)[which]
        yield from np.split(found, np.searchsorted(rows, np.arange(1, end - first)))


def _features(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(word_buckets(batch["text"], buckets))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, found), pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                ["doc_id", "n_features", "buckets"],
            )

    return run


def _flat(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16)


def _histogram(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(_flat(batch["buckets"]), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    return run


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs: one number per bucket, whatever the corpus."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select("buckets").mapInArrow(_histogram(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())
    ])


def gumbel_noise(doc_id: int, seed: int) -> int:
    """Thousandths of a Gumbel variable, fixed by the document and the seed."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def _scores(gains: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.r_[0, np.cumsum(gains[_flat(batch["buckets"])])]
            weights = np.diff(sums[np.r_[0, np.cumsum(batch["n_features"].to_numpy())]])
            noise = [None if doc_id is None else gumbel_noise(doc_id, seed) for doc_id in batch["doc_id"].to_pylist()]
            scores = [None if x is None else w + x for w, x in zip(weights.tolist(), noise)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_features"], pa.array(weights, pa.int64()), pa.array(scores, pa.int64())],
                ["doc_id", "n_features", "weight", "score"],
            )

    return run


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """Score and rank of every document: (doc_id, n_features, weight, score, rank).

    ``docs`` has doc_id (integer) and text, ``target`` has text; other columns
    are ignored. Of the documents with ``least_words`` words or more, the
    ``percent`` with the highest scores are drawn, rounded down; equal scores go
    to the smaller doc_id. ``rank`` counts the drawn from 1 and is null for all
    others. Null and empty texts have no words and weight 0. A row without a
    doc_id has no score and is never drawn, though its words count in the
    corpus; rows that repeat a doc_id are drawn one by one. ``buckets`` is at
    most 65,536.

    Texts are read once; their buckets are stored, and all later steps work on
    those. The score that separates the drawn documents is bracketed by quantile
    sketches, so that only the drawn ones are sorted.
    """
    schema = "doc_id long, n_features long, buckets binary"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = materialize(docs.mapInArrow(_features(buckets), schema), "features")
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(_features(buckets), schema)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    scored = materialize(features.mapInArrow(_scores(gains, seed), "doc_id long, n_features long, weight long, score long"), "scores")

    ranked = F.lit(None).cast("long").alias("rank")
    eligible = scored.where((F.col("n_features") >= least_words) & F.col("score").isNotNull())
    drawn = eligible.count() * percent // 100
    if not drawn:
        return scored.select("*", ranked)
    cut, above = kth_largest(eligible.select("score"), drawn)
    # Of the documents at the cut, those with the smallest ids.
    last = -kth_largest(eligible.where(F.col("score") == cut).select(-F.col("doc_id")), drawn - above)[0]
    taken = (F.col("score") > cut) | ((F.col("score") == cut) & (F.col("doc_id") <= last))
    taken = F.coalesce(taken & (F.col("n_features") >= least_words), F.lit(False))
    order = with_position(scored.where(taken), F.desc("score"), F.asc("doc_id"))
    # Rows that repeat the last document may be too many.
    rank = F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank")
    return order.select(*scored.columns, rank).union(scored.where(~taken).select("*", ranked))


def document_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of ``documents``, drawn towards the texts of ``benchmark``."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
