"""Packing of texts into padded batches with the least padding.

Dynamic programming over the histogram of all text lengths chooses the length
limits of the buckets; inside a bucket, batches fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm.encoding import encode_texts
from txnflow.session import materialize

BUCKETS = 16
BATCH_TOKENS = 65_536
# Lengths are rounded up to this many steps between powers of two (below 1 %),
# which bounds the histogram whatever the corpus.
STEPS = 128
# Rows that are numbered by one task.
SLICE_ROWS = 100_000

# Words, numbers and single other characters.
TOKENS = r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]"


def bucket_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The greatest lengths of at most ``buckets`` buckets that need the least
    padding, for distinct ``lengths`` in rising order and how often each
    occurs."""
    n = len(lengths)
    texts, limits = np.r_[0, np.cumsum(counts)].astype(float), lengths.astype(float)
    # Padded size of the lengths up to each one; their true size is the same in any case.
    cost = np.r_[0.0, limits * texts[1:]]
    cuts = []
    for _ in range(1, min(buckets, n)):
        best, cut = np.zeros(n + 1), np.zeros(n + 1, int)
        for end in range(1, n + 1):
            padded = cost[:end] + limits[end - 1] * (texts[end] - texts[:end])
            cut[end] = padded.argmin()
            best[end] = padded[cut[end]]
        cost = best
        cuts.append(cut)
    out, end = [], n
    for cut in [*reversed(cuts), np.zeros(n + 1, int)]:
        if end:
            out.append(int(lengths[end - 1]))
            end = cut[end]
    return out[::-1]


def pack_texts(
    docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Bucket and batch of every document: (doc_id, n_tokens, bucket_length,
    batch, padding), and the columns named in ``carry``.

    ``docs`` has doc_id and text; ``length`` is the number of tokens, by
    default of words, numbers and other characters. All texts of a batch are
    padded to ``bucket_length``, and a batch holds as many as ``batch_tokens``
    allows; a longer text has a batch of its own and is never cut. ``batch``
    counts from 0 within its bucket. Null texts and texts without a token are
    not packed: their bucket and batch are null. Each input row gives one row.
    """
    length = F.regexp_count("text", F.lit(TOKENS)) if length is None else length
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"), *carry)
    step = F.when(F.col("n_tokens") < 2 * STEPS, 1).otherwise(F.pow(2.0, F.floor(F.log2("n_tokens"))) / STEPS)
    sized = materialize(sized.withColumn("rounded", (F.ceil(F.col("n_tokens") / step) * step).cast("long")), "text-lengths")
    histogram = sized.where("n_tokens > 0").groupBy("rounded").count().orderBy("rounded").toPandas()
    limits = bucket_limits(histogram["rounded"].to_numpy(), histogram["count"].to_numpy(), buckets) if len(histogram) else []
    bucket = F.array_min(F.filter(F.array(*map(F.lit, limits)).cast("array<long>"), lambda x: x >= F.col("rounded")))
    slices = int(-(-histogram["count"].sum() // SLICE_ROWS)) or 1
    placed = sized.withColumn("bucket_length", F.when(F.col("n_tokens") > 0, bucket)).withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))
    # A text's number in its bucket: those of earlier slices, then those before it in its own.
    before = Window.partitionBy("bucket_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.where("n_tokens > 0").groupBy("bucket_length", "slice").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    own = F.row_number().over(Window.partitionBy("bucket_length", "slice").orderBy("n_tokens", "doc_id")) - 1
    numbered = placed.where("n_tokens > 0").withColumn("own", own).join(offsets, ["bucket_length", "slice"])
    held = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    packed = numbered.select("doc_id", "n_tokens", "bucket_length", F.floor((F.col("own") + F.col("before")) / held).alias("batch"), (F.col("bucket_length") - F.col("n_tokens")).alias("padding"), *carry)
    empty = placed.where("n_tokens <= 0").select("doc_id", "n_tokens", "bucket_length", F.lit(None).cast("long").alias("batch"), F.lit(None).cast("long").alias("padding"), *carry)
    return packed.union(empty)


def training_batches(docs: DataFrame, tokenizer_path: str, pad_id: int = 0, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Padded batches of token ids, a row for each document: the columns of
    ``pack_texts`` and ``ids``.

    Texts are encoded by ``encode_texts``, and the lengths that are packed are
    those of the ids. ``ids`` is filled up to ``bucket_length`` with ``pad_id``;
    its first ``n_tokens`` are the text. Texts without a token are in no batch
    and have no ids.
    """
    packed = pack_texts(encode_texts(docs, tokenizer_path), F.size("ids"), buckets, batch_tokens, carry=("ids",))
    filling = F.array_repeat(F.lit(pad_id), F.coalesce("padding", F.lit(0)).cast("int"))
    return packed.withColumn("ids", F.concat("ids", filling))


def document_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded batches of all ``documents``."""
    return pack_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
