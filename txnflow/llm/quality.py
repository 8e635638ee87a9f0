"""Quality rules: text statistics and a learned decision list.

Sequential covering grows conjunctions of thresholds from labelled statistics,
prunes each on rows held back, and stops when no conjunction is precise
enough. The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txnflow.llm.kernels import LINE_FEED, SPACE, mix, slices, text_bytes, windows, words
from txnflow.session import materialize

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MARKS = np.isin(np.arange(256), list(b".,;:!?"))
DIGITS = np.isin(np.arange(256), list(b"0123456789"))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_marks", "n_digits", "n_capitals"]

# What the rules may test: shares of the words or of their characters.
FEATURES = {
    "words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}

# The learner reads about this many labelled rows, chosen by a hash of doc_id.
SAMPLE_ROWS = 20_000


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of values that belong to rows: which occur in their row before, and
    which occur there twice or more."""
    keys = mix(hashes + mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return again, several


def text_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """COUNTS of every row, one column each."""
    n = len(offsets) - 1
    hashes, rows, starts = words(data, offsets)
    per_row = lambda r, weights=None: np.bincount(r, weights, n).astype(np.int64)
    total = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][offsets])
    lines, line_rows, line_starts = words(data, offsets, LINE_FEED)
    spoken = np.diff(np.searchsorted(starts, np.r_[line_starts, len(data)])) > 0
    lines, line_rows = lines[spoken], line_rows[spoken]
    runs = windows(hashes, 5)
    whole = np.flatnonzero(rows[: len(runs)] == rows[4:]) if len(runs) else np.empty(0, np.int64)
    found = whole[_repeats(runs[whole], rows[whole])[1]]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + 5, -1)
    covered = np.cumsum(cover)[:-1] > 0
    return np.stack([
        per_row(rows),
        total(~SPACE[data] & ((data & 0xC0) != 0x80)),
        total(SYMBOLS[data]),
        per_row(line_rows[_repeats(lines, line_rows)[0]]),
        per_row(rows[covered]),
        per_row(line_rows),
        per_row(rows) - per_row(rows[_repeats(hashes, rows)[0]]),
        total(MARKS[data]),
        total(DIGITS[data]),
        total(CAPITALS[data]),
    ], axis=1)


def _counts(column: pa.Array) -> list[pa.Array]:
    data, offsets = text_bytes(column)
    parts = [text_counts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)]
    counts = np.concatenate([np.empty((0, len(COUNTS)), np.int64), *parts])
    return [pa.array(counts[:, k]) for k in range(len(COUNTS))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *_counts(batch["text"])], ["doc_id", *COUNTS])


def _append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("__counts", pa.StructArray.from_arrays(_counts(batch["text"]), COUNTS))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every row's whole text; all 0 for null."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


Condition = tuple[str, str, float]


def _holds(rows: pd.DataFrame, rule: list[Condition]) -> np.ndarray:
    tests = [rows[name] >= limit if sign == ">=" else rows[name] <= limit for name, sign, limit in rule]
    return reduce(np.logical_and, [t.to_numpy() for t in tests], np.ones(len(rows), bool))


def _grow(rows: pd.DataFrame, bad: np.ndarray, length: int) -> list[Condition]:
    """Add the condition of greatest information gain until none gains."""
    rule: list[Condition] = []
    inside = np.ones(len(rows), bool)
    while len(rule) < length and (~bad & inside).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        best, gain = None, 1e-9
        for name in FEATURES:
            values = rows[name].to_numpy()
            for limit in np.unique(np.quantile(values[bad & inside], np.linspace(0, 1, 33))):
                for sign in (">=", "<="):
                    hit = inside & (values >= limit if sign == ">=" else values <= limit)
                    a, b = (bad & hit).sum(), (~bad & hit).sum()
                    if a and (now := a * (np.log2(a / (a + b)) - np.log2(p / (p + n)))) > gain:
                        best, gain = (name, sign, float(limit)), now
        if best is None:
            break
        rule.append(best)
        inside = _holds(rows, rule)
    return rule


def learn_rules(rows: pd.DataFrame, precision: float = 0.98, least: int = 10, length: int = 4) -> list[list[Condition]]:
    """An ordered list of rules for rows whose ``bad`` is true.

    Two thirds of the rows grow a rule, the rest prune it: conditions go from
    the end while that doesn't lower the rule's worth there. A rule must cover
    ``least`` bad rows with ``precision`` on all rows that no earlier rule
    covers; learning ends with the first that doesn't.
    """
    rules: list[list[Condition]] = []
    while len(rows) and rows["bad"].sum() >= least:
        held = rows["fold"].to_numpy() == 0
        grow, prune = rows[~held], rows[held]
        if not grow["bad"].any():
            break
        rule = _grow(grow, grow["bad"].to_numpy(), length)

        def worth(r: list[Condition]) -> float:
            hit = prune["bad"].to_numpy()[_holds(prune, r)]
            return (2 * hit.sum() - len(hit)) / len(hit) if len(hit) else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _holds(rows, rule)
        bad = rows["bad"].to_numpy()[hit]
        if not rule or bad.sum() < least or bad.mean() < precision:
            break
        rules.append(rule)
        rows = rows[~hit]
    return rules


def rules_column(rules: list[list[Condition]]) -> Column:
    """The number (from 1) of the first rule that holds, else null."""
    test = lambda c: F.expr(FEATURES[c[0]]) >= c[2] if c[1] == ">=" else F.expr(FEATURES[c[0]]) <= c[2]
    found = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(reduce(Column.__and__, map(test, rule)), F.lit(k)).otherwise(found)
    return found


BASE_FAILED = "(n_words < 10 or 100 * n_repeat_words > 20 * n_words)"


def fit_rules(counts: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Rules learned from ``counts`` (text_statistics) and ``labels`` (doc_id,
    quality; 0 is bad, nulls are ignored), for what the base rule lets pass.
    Without labels of both kinds there are none."""
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.min("quality") == 0).alias("bad"))
    share = int(min(1.0, SAMPLE_ROWS / max(1, known.count())) * 1_000_000)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3)).alias("fold")
    rows = counts.where(f"not {BASE_FAILED}").join(chosen, "doc_id").select("doc_id", "bad", fold, *(F.expr(e).alias(n) for n, e in FEATURES.items())).toPandas()
    return learn_rules(rows.sort_values("doc_id")) if rows["bad"].nunique() == 2 else []


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: doc_id, COUNTS, base_failed,
    rule and kept.

    A document fails the base rule with fewer than 10 words, or when over a
    fifth of its words lie in five-word runs that the text repeats; null and
    empty texts therefore fail. ``rule`` is the number of the first learned
    rule that holds. Each input row gives one row.
    """
    counts = materialize(text_statistics(docs), "text-statistics")
    rule = rules_column(fit_rules(counts, labels))
    return counts.select("*", F.expr(BASE_FAILED).alias("base_failed"), rule.alias("rule")).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, all columns."""
    rule = rules_column(fit_rules(materialize(text_statistics(docs), "text-statistics"), labels))
    counted = docs.mapInArrow(_append, StructType([*docs.schema.fields, StructField("__counts", StructType([StructField(c, LongType()) for c in COUNTS]))]))
    judged = counted.select(F.struct(*docs.columns).alias("doc"), "__counts.*").where(f"not {BASE_FAILED}").where(rule.isNull())
    return judged.select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdicts of all ``documents``."""
    return quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
