"""Text statistics, learned quality rules and language identification."""

import random
import re

import pandas as pd
from pyspark.sql import functions as F

from txnflow.llm.languages import identify_languages, keep_identified
from txnflow.llm.quality import keep_good, learn_rules, quality_verdicts, text_statistics

WORD = re.compile("[^\x20\x09-\x0d]+")


def count_plainly(text):
    text = text or ""
    found, seen, places, repeated = WORD.findall(text), set(), {}, 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    for k in range(len(found) - 4):
        places.setdefault(tuple(found[k : k + 5]), []).append(k)
    covered = {j for ks in places.values() if len(ks) > 1 for k in ks for j in range(k, k + 5)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_statistics_equal_plain_counts(spark):
    dice = random.Random(1)
    texts = ["".join(dice.choices(["a ", "b ", "é", "#", "\n", "\r\n", "word ", " ", "\t", "< "], k=dice.choice([3, 30, 300]))) for _ in range(60)]
    texts += [None, "", " ", "\n\n", "a b c d e a b c d e", "x\nx\n x\nx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in text_statistics(docs).collect()}
    assert found == {k: count_plainly(t) for k, t in enumerate(texts)}


def prose(dice, letters, n=60):
    return " ".join("".join(dice.choices(letters, k=dice.randint(2, 8))) for _ in range(n))


def test_rules_are_learned_and_applied(spark):
    # Made up for the test: shouted texts are labelled bad.
    dice = random.Random(3)
    texts = [prose(dice, "abcdefg") if k % 3 else prose(dice, "ABCDEFG") for k in range(300)] + ["too short", None]
    docs = spark.createDataFrame([(k, t, 9) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(None, 0), (250, None)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality_verdicts(docs, labels).where("kept").collect()}
    assert kept == {k for k in range(300) if k % 3}
    rows = keep_good(docs, labels)
    assert rows.columns == docs.columns and {r["doc_id"] for r in rows.collect()} == kept
    assert quality_verdicts(docs, labels.limit(0)).where("kept").count() == 300


def test_no_rule_without_precision():
    dice = random.Random(4)
    names = ["words", "word_length", "symbols", "repeated_lines", "repeated_words", "distinct_words", "marks", "digits", "capitals"]
    rows = pd.DataFrame({n: [dice.random() for _ in range(300)] for n in names})
    rows["bad"], rows["fold"] = [dice.random() < 0.5 for _ in range(300)], [k % 3 for k in range(300)]
    assert learn_rules(rows) == []


def test_languages_are_told_apart(spark):
    # Three made-up languages that share some letters.
    dice = random.Random(6)
    letters = {"aa": "abcdefg", "bb": "defghij", "cc": "ghéàabc"}
    rows = [(k, prose(dice, letters[x], 30), x) for k, x in enumerate(dice.choices(list(letters), k=400))]
    rows += [(1000, None, "aa"), (1001, "12 34 !!", "aa"), (1002, "", None), (1003, prose(dice, "abcdefg"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(docs, F.col("doc_id") % 4 == 2).collect()}
    tested = [(d, x) for d, _, x in rows[:400] if d % 4 == 2]
    assert sum(found[d]["lang_pred"] == x for d, x in tested) > 0.97 * len(tested)
    assert [found[d]["lang_pred"] for d in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values()) and not found[1001]["accepted"]
    kept = {r["doc_id"] for r in keep_identified(docs).collect()}
    assert not kept & {1000, 1001, 1002} and len(kept) > 390
    assert {r["lang_pred"] for r in identify_languages(docs.where("lang is null")).collect()} == {"und"}


def test_an_unknown_language_is_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("lang is not null")
    # Spanish texts come without a label, so that the model never learns them.
    blind = docs.withColumn("spanish", F.col("lang") == "es").withColumn("lang", F.when(F.col("lang") != "es", F.col("lang")))
    found = keep_identified(blind).groupBy("spanish").count().collect()
    kept, total = {r["spanish"]: r["count"] for r in found}, docs.where("lang = 'es'").count()
    assert kept.get(True, 0) <= 0.1 * total and kept[False] >= 0.98 * (docs.count() - total)
