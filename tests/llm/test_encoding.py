"""Chunk-wise encoding against the tokenizer on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from txnflow.llm.encoding import encode_texts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    dice = random.Random(8)
    bits = ["the ", "It's ", "naïve ", "é ", " ́", "日本語", "\n\n", " ", "123 ", "don't!! ", "<|endoftext|>", "ΣΑΣ ", "x" * 50]
    shared = "".join(dice.choices(bits, k=900))
    texts = ["".join(dice.choices(bits, k=200)) + shared[dice.randrange(500) :] for _ in range(20)]
    texts += [None, "", " ", "a", "two words", " a\n\n b  c ", "word" * 3000, "日本" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_texts(docs, path).collect():
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
