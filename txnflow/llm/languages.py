"""Language identification with averaged hashed subword embeddings.

A text's vector is the mean of the embeddings of its hashed byte n-grams; a
linear softmax on it gives the language. Both are trained together by
stochastic gradient descent on a bounded sample of labelled rows. A
temperature fitted on rows held back makes the score a probability.

Softmax scores are high for unknown languages as well. What tells those is the
evidence, the best score before the softmax: few of their n-grams speak for any
language. Texts with far less evidence than usual for theirs are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.kernels import LOWER, slices, text_bytes

BUCKETS = 1 << 14
SIZES = (1, 2, 3, 4)
DIMENSIONS = 16
# The sample holds about this many rows of each language.
SAMPLE_ROWS = 600
# Texts need this share of the evidence that is usual for the language found.
# With each language left out in turn, it rejects nearly all of its texts and
# under 2 % of the others.
LEAST_EVIDENCE = 0.6


def subword_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """For each row, how often each bucket of hashed n-grams occurs. Letters
    A-Z are lower-cased; all else in ASCII counts as spaces."""
    plain = np.where(np.arange(256) < 128, 32, LOWER).astype(np.uint8)
    plain[65:91] = plain[97:123] = np.arange(97, 123)
    data, offsets = text_bytes(column)
    for first, end in slices(offsets):
        codes = plain[data[offsets[first] : offsets[end]]].astype(np.uint32)
        grams, run = [], np.zeros(len(codes), np.uint32)
        for n in range(1, max(SIZES) + 1):
            run = run[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
            if n in SIZES:
                grams.append((n, ((run * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int64)))
        for a, b in zip((offsets[first:end] - offsets[first]).tolist(), (offsets[first + 1 : end + 1] - offsets[first]).tolist()):
            yield np.bincount(np.concatenate([g[a : max(a, b - n + 1)] for n, g in grams]), minlength=BUCKETS)


@dataclass
class LanguageModel:
    """``weights``: each bucket's contribution to the score of each language.
    ``evidence``: the score that a text in each language has at least."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    evidence: np.ndarray | None = None

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.weights / max(1, counts.sum()) + self.bias

    def known(self, logits: np.ndarray) -> np.ndarray:
        return self.evidence is None or logits.max(axis=-1) >= self.evidence[logits.argmax(axis=-1)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 8, rate: float = 1.0) -> LanguageModel:
    """Fit a model on (language, bucket numbers, their shares) rows; every
    fifth row is held back for the temperature and the limit for rejection."""
    languages = sorted({r[0] for r in rows})
    random = np.random.default_rng(1)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    linear, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    rows = [(languages.index(name), ids, shares) for name, ids, shares in rows if len(ids)]
    order = random.permutation(len(rows))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(used):
            label, ids, shares = rows[k]
            hidden = shares @ embeddings[ids]
            error = _softmax(hidden @ linear + bias)
            error[label] -= 1
            back = linear @ error
            linear -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            # The mean dilutes each n-gram's gradient; its length makes up for it.
            embeddings[ids] -= step * np.outer(shares * min(len(ids), 50), back)
    model = LanguageModel(languages, embeddings @ linear, bias)
    if len(held):
        logits = np.array([rows[k][2] @ model.weights[rows[k][1]] + bias for k in held])
        labels = np.array([rows[k][0] for k in held])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), labels] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
        found = [logits[logits.argmax(axis=1) == k].max(axis=1) for k in range(len(languages))]
        model.evidence = np.array([LEAST_EVIDENCE * np.median(x) if len(x) else -np.inf for x in found])
    return model


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(ids := np.flatnonzero(c), c[ids] / c.sum()) for c in subword_counts(batch["text"])]
        columns = [pa.array([part[k].astype(kind).tobytes() for part in found], pa.binary()) for k, kind in enumerate((np.uint16, np.float32))]
        yield pa.RecordBatch.from_arrays([batch["lang"], *columns], ["lang", "ids", "shares"])


def fit(labelled: DataFrame) -> LanguageModel | None:
    """Train on a sample of ``labelled`` (doc_id, text, lang) of about
    SAMPLE_ROWS rows a language, chosen by a hash of doc_id; None if no row has
    both text and language."""
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1_000_000, SAMPLE_ROWS * 1_000_000 // n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < share[F.col("lang")])
    rows = chosen.select("lang", "text").mapInArrow(_sparse, "lang string, ids binary, shares binary").orderBy(F.xxhash64("lang", "ids", "shares")).toArrow()
    return train([(lang.as_py(), np.frombuffer(ids.as_buffer(), np.uint16), np.frombuffer(shares.as_buffer(), np.float32)) for lang, ids, shares in zip(*rows.columns)])


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.array([model.logits(c) for c in subword_counts(batch["text"])]).reshape(-1, len(model.languages))
            names = pa.array([model.languages[k] for k in logits.argmax(axis=1)], pa.string())
            scores = _softmax(logits / model.temperature).max(axis=1)
            columns = [batch["doc_id"], batch["held_out"], batch["spoken"], names, pa.array(scores), pa.array(np.broadcast_to(model.known(logits), len(logits)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "spoken", "lang_pred", "score", "known"])

    return run


def _accepted(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([bool(model.known(model.logits(c))) for c in subword_counts(batch["text"])], pa.bool_()))

    return run


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``identify_languages`` accepts, all columns."""
    model = fit(docs)
    spoken = docs.where(F.col("text").rlike(r"\p{L}"))
    return spoken.limit(0) if model is None else spoken.mapInArrow(_accepted(model), docs.schema)


def identify_languages(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Language of every whole text: (doc_id, held_out, lang_pred, score,
    accepted).

    ``docs`` has doc_id, text and lang; rows for which ``held_out`` holds, by
    default none, teach the model nothing. ``lang_pred`` is a language that the
    model has learned, or ``und`` with score 0 for null texts and texts without
    a letter; without any labelled row all are ``und``. ``accepted`` is false
    for ``und`` and for texts that look like none of the learned languages. Each input row
    gives one row.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", held_out.alias("held_out"))
    model = fit(docs.where(~F.col("held_out")))
    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spoken")
    if model is None:
        return docs.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    found = docs.select("doc_id", "held_out", spoken, "text").mapInArrow(_predict(model), "doc_id long, held_out boolean, spoken boolean, lang_pred string, score double, known boolean")
    return found.select(
        "doc_id",
        "held_out",
        F.when(F.col("spoken"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("spoken"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("spoken") & F.col("known")).alias("accepted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``; a quarter of them, by a checksum of
    doc_id, is held out of training to measure accuracy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_languages(docs, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
