"""Fingerprints of texts that grow with the text, to tell how much of one is in
another.

A fingerprint holds every shingle hash below a fixed fraction of the hash
space. Whether a shingle is held depends on the shingle alone, so the
fingerprints of a short and of a very long text sample the same shingles and
compare without bias, and the fingerprint of a union is the union of the
fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.kernels import shingle_sets

SHINGLE_WORDS = 5
# One of so many shingles is held.
SCALE = 8
HASH_BITS = 48


def _sketch(column: str, name: str, words: int, scale: int):
    limit = np.uint64((1 << HASH_BITS) // scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for found in shingle_sets(batch[column], words):
                found = found >> np.uint64(64 - HASH_BITS)
                below = found[: np.searchsorted(found, limit)]
                held.append(below if len(below) else found[:1])
            offsets = np.cumsum([0, *map(len, held)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.uint64), *held]).view(np.int64)
            yield batch.append_column(name, pa.ListArray.from_arrays(offsets, flat))

    return run


def with_fingerprint(df: DataFrame, column: str = "text", name: str = "fingerprint", words: int = SHINGLE_WORDS, scale: int = SCALE) -> DataFrame:
    """``df`` with the fingerprint of a text column: a rising array of integers.

    Shingles are runs of ``words`` words, A-Z lower-cased; a shorter text is one
    shingle. A text none of whose shingles falls below the limit keeps its
    smallest one, so that only texts without a word, and null, have an empty
    fingerprint. Equal texts have equal fingerprints. A column that is already
    called ``name`` is replaced.
    """
    df = df.drop(name)
    fields = [*df.schema.fields, df.select(F.array(F.lit(0).cast("long")).alias(name)).schema[0]]
    return df.mapInArrow(_sketch(column, name, words, scale), type(df.schema)(fields))


def merged(one: Column, other: Column) -> Column:
    """The fingerprint of two texts taken together, but for shingles that only
    their joint has."""
    return F.array_sort(F.array_union(one, other))


def containment(one: Column, other: Column) -> Column:
    """The estimated share of the first text that the second also holds, from 0
    to 1. An empty fingerprint is held by another empty one only."""
    shared = F.size(F.array_intersect(one, other)) / F.size(one)
    return F.when(F.size(one) > 0, shared).otherwise((F.size(other) == 0).cast("double"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: twelve hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), HASH_BITS // 4, "0")), "")
