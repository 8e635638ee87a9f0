"""Batches of token ids give every text back."""

import os

from tokenizers import Tokenizer

from txnflow.llm.packing import training_batches


def test_batches_decode_to_the_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [f"Text {k}: " + "naïve 日本 words, " * (k * k % 23) for k in range(60)] + [None, "", "same", "same"]
    ids = [*range(63), 62]  # the last document is delivered twice
    rows = training_batches(spark.createDataFrame([*zip(ids, texts)], "doc_id long, text string"), path, pad_id=5, buckets=4, batch_tokens=300).collect()
    decoded = sorted((r["doc_id"], tokenizer.decode(r["ids"][: r["n_tokens"]], skip_special_tokens=False)) for r in rows)
    assert decoded == [(k, text or "") for k, text in zip(ids, texts)]
    packed = [r for r in rows if r["n_tokens"]]
    assert all(len(r["ids"]) == r["bucket_length"] and set(r["ids"][r["n_tokens"] :]) <= {5} for r in packed)
    assert all(r["batch"] is None and not r["ids"] for r in rows if not r["n_tokens"]) and len(packed) == 62
