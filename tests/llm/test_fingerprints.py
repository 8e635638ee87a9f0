"""Fingerprints against the full shingle sets."""

import random

from pyspark.sql import functions as F

from txnflow.llm.fingerprints import as_text, containment, merged, with_fingerprint


def shingles(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def test_containment_of_a_short_text_in_a_long_one(spark):
    rng = random.Random(3)
    short = " ".join(f"w{rng.randrange(10**6)}" for _ in range(4000))
    half = " ".join(short.split()[:2000])
    long = half + " " + " ".join(f"v{rng.randrange(10**6)}" for _ in range(60_000))
    df = with_fingerprint(with_fingerprint(spark.createDataFrame([(short, long)], "a string, b string"), "a", "x"), "b", "y")
    row = df.select(containment(F.col("x"), F.col("y")), containment(F.col("y"), F.col("x")), F.size("x"), F.size(merged(F.col("x"), F.col("y"))), F.size("y")).first()
    true = len(shingles(short) & shingles(long)) / len(shingles(short))
    assert abs(row[0] - true) < 0.08 and row[1] < 0.06
    assert abs(row[2] * 8 / 3996 - 1) < 0.2 and max(row[2], row[4]) < row[3] < row[2] + row[4]


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "One", "a b c d e f", "a b c d e f"]
    # A column that already has the fingerprint's name is replaced.
    df = with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "fingerprint int, text string"))
    found = [r[0] for r in df.select(as_text(F.col("fingerprint"))).collect()]
    assert found[:3] == ["", "", ""] and found[3] == found[4] != "" and found[5] == found[6] and len(found[5]) % 12 == 0
    empty, one = F.array().cast("array<long>"), F.array(F.lit(1).cast("long"))
    assert tuple(spark.range(1).select(containment(empty, empty), containment(empty, one), containment(one, empty), containment(one, one)).first()) == (1.0, 0.0, 0.0, 1.0)
    assert with_fingerprint(df.limit(0)).count() == 0
