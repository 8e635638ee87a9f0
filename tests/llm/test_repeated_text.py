"""Removal of repeated strings against a search for every string."""

import hashlib
import random

from txnflow.llm import repeated_text
from txnflow.llm.repeated_text import removal_report, remove_repeats


def cut_by_search(rows, length=50):
    """Straightforward version: what stays of each text, and its removed runs."""
    first, out = {}, {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first.setdefault(data[k : k + length], doc) < doc:
                gone[k : k + length] = b"\1" * length
        out[doc] = len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(c for c, g in zip(data, gone) if not g)
    return out


def made_up_rows():
    dice = random.Random(2)
    text = lambda n: "".join(dice.choices("abcdeé ", k=n))
    shared = [text(n) for n in (49, 50, 51, 80, 300)]
    rows = [text(20) + dice.choice(shared) + text(dice.choice([0, 3, 70])) + dice.choice(shared) for _ in range(40)]
    rows += [rows[3], rows[3], rows[5][:70], "x" * 400, "x" * 60, "x" * 49, "x" * 49, "", None, "short"]
    return list(enumerate(rows))


def test_report_equals_a_search_for_every_string(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 0, "y") for d, t in rows], "doc_id long, text string, first int, sha256 string")
    found = {r["doc_id"]: tuple(r)[1:] for r in removal_report(docs).collect()}
    expected = cut_by_search(rows)
    assert found == {d: (n, gone, runs, hashlib.sha256(kept).hexdigest()) for d, (n, gone, runs, kept) in expected.items()}

    left = remove_repeats(docs)
    assert left.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert texts == {d: None if t is None else expected[d][3].decode(errors="ignore") for d, t in rows}


def test_many_blocks_in_few_files(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 300)
    monkeypatch.setattr(repeated_text, "MOST_FILES", 3)
    rows = made_up_rows()
    found = {r["doc_id"]: r["n_removed"] for r in removal_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {doc: gone for doc, (_, gone, _, _) in cut_by_search(rows).items()}
