"""Near-duplicate groups against a comparison of all pairs."""

import random

from txnflow.llm.near_duplicates import keep_first, near_duplicates
from txnflow.llm.repeated_text import remove_repeats


def groups_of_all_pairs(rows, size, percent):
    """Straightforward version: (shingle count, smallest linked id) by id."""
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def made_up_rows():
    """Copies with more and more words replaced, so that similarities lie on
    both sides of the limit, and odd texts."""
    dice = random.Random(5)
    word = lambda: "".join(dice.choices("abcdefgh", k=5))
    rows = []
    for _ in range(8):
        base = [word() for _ in range(dice.choice([12, 60, 200]))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[dice.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "one", "One", "two words", "two  words", "é é é é é é", rows[0].upper()]
    order = list(range(100, 100 + len(rows)))
    dice.shuffle(order)
    return list(zip(order, rows))


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    # Extra columns named like the operator's own must not matter.
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, digest string, band int")
    found = {r["doc_id"]: r for r in near_duplicates(docs, shingle_words=4).collect()}
    expected = groups_of_all_pairs(rows, 4, 80)
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == expected
    assert all(r["kept"] == (d == r["component_id"]) for d, r in found.items())
    kept = keep_first(docs, shingle_words=4)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, (_, g) in expected.items() if d == g}


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    rows = sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in near_duplicates(docs).collect())
    assert rows == [("1", "1", True), ("1", "1", True), ("2", "1", False), ("None", "None", True)]


def test_a_document_delivered_twice_stays_once(spark):
    # Made-up texts: the first document has a passage of the later ones, which come twice.
    dice = random.Random(9)
    prose = lambda n: " ".join("".join(dice.choices("abcdefghij", k=6)) for _ in range(n))
    passage = prose(60)
    first, second = f"{prose(300)} {passage}", f"{passage} {prose(300)}"
    docs = spark.createDataFrame([(1, first, "a"), (2, second, "b"), (2, second, "b"), (3, None, "c"), (None, "x", "d"), (None, "x", "d")], "doc_id long, text string, source string")
    kept = keep_first(docs)
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "3", "None", "None"]
    cleaned = [r["text"] for r in remove_repeats(kept.where("doc_id is not null")).collect() if r["doc_id"] == 2]
    assert len(cleaned) == 1 and passage not in cleaned[0]
