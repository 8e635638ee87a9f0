"""Importance resampling and the order it rests on, against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnflow.llm import resampling
from txnflow.llm.ordering import kth_largest, with_position

LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def buckets(text):
    return [zlib.crc32(w.encode()) % 10_000 for w in re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").translate(LOWER))]


def plain_resample(docs, target, least_words, percent):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(buckets(text))
    for text in target:
        wanted.update(buckets(text))
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + 10_000) / ((corpus[b] + 1) * (all_wanted + 10_000))))

    rows = []
    for doc_id, text in docs:
        found = buckets(text)
        weight = sum(map(gain, found))
        drawn = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    eligible = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(eligible[: len(eligible) * percent // 100])}
    return sorted((*r, ranks.get(r[0])) for r in rows)


def test_resampling_equals_the_plain_version(spark):
    rng = random.Random(5)
    words = ["Sun", "moon", "ÄRA", "été", "x1", "42", "tide", "漢字", "a_b", "it's"]
    docs = [(k, " ".join(rng.choices(words, k=rng.randrange(40)))) for k in range(200)]
    docs += [(900, None), (901, ""), (902, "..."), (903, "word" * 50_000), (904, "tide\n" * 3000)]
    target = ["moon tide Moon", None, "x1"]
    # Another column called score must not disturb the result.
    found = resampling.resample(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"), spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=5)
    assert sorted(map(tuple, found.collect())) == plain_resample(docs, target, 5, 30)


def test_resampling_of_missing_ids_repeated_rows_and_nothing(spark):
    schema = "doc_id long, text string"
    target = spark.createDataFrame([("a",)], "text string")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "a b"), (None, "a b")], schema)
    rows = resampling.resample(docs, target, percent=70, least_words=1).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 0, 1, 2]
    assert [r["score"] for r in rows if r["doc_id"] is None] == [None]
    assert resampling.resample(docs.limit(0), target).count() == 0


@pytest.mark.parametrize("sorted_rows", [1, 10, 1000])
def test_kth_largest_with_ties(spark, sorted_rows):
    rng = random.Random(sorted_rows)
    values = [rng.choice([5, 5, 5, 6, -3, rng.randrange(-500, 500)]) for _ in range(600)]
    stored = spark.createDataFrame([(v,) for v in values], "v long").cache()
    ranked = sorted(values, reverse=True)
    for k in (1, 2, 150, 300, 599, 600):
        value, above = kth_largest(stored, k, sorted_rows, 0.05)
        assert value == ranked[k - 1] and above == sum(v > value for v in values)
    with pytest.raises(ValueError):
        kth_largest(stored, 601)


def test_positions_follow_the_order(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    assert [r.position for r in with_position(df, F.desc("v")).orderBy(F.desc("v")).collect()] == list(range(1000))
