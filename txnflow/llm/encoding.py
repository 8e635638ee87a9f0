"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash cuts texts where their content says so, and documents that
share a passage therefore share chunks. A Python worker encodes each chunk
once, up to its outermost white space, and each word of new chunks once. The
text between two chunks is encoded again together with a word from either
side; the chunks stand only if that encoding agrees with theirs, else the
whole document is encoded at once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnflow.llm.kernels import BYTE_CODE, SPACE, slices, text_bytes

# Chunks have 1,024 bytes on average.
CUT_BITS = 10
WINDOW = 16
# A worker forgets its chunks when their text and ids have grown to this size,
# and its rarer words when it has this many.
CACHE_BYTES = 24 << 20
CACHE_WORDS = 200_000
SLICE_BYTES = 1 << 20
# Texts are handed to the tokenizer in lots of this size.
LOT_BYTES = 1 << 18


def cuts(data: np.ndarray) -> np.ndarray:
    """Places where the hash of the WINDOW bytes before says to cut."""
    if len(data) < WINDOW:
        return np.empty(0, np.int64)
    run, size = BYTE_CODE[data], 1
    while size < WINDOW:
        run = run[:-size] * np.uint64(0x9E3779B97F4A7C15) ** np.uint64(size) + run[size:]
        size *= 2
    return np.flatnonzero(run >> np.uint64(64 - CUT_BITS) == 0) + WINDOW


def pieces(data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """For each row the borders of its pieces: chunk, join, chunk, and so on.

    All inner borders are at ASCII white space. A chunk reaches from the first
    to the last white space between two cuts, a join from there to the next
    chunk; the first and last pieces take in the row's ends.
    """
    spaces = np.flatnonzero(SPACE[data])
    places = cuts(data)
    if not len(spaces) or not len(places):
        return [[a, b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    after = np.searchsorted(spaces, places)
    left, right = spaces[np.maximum(after - 1, 0)], spaces[np.minimum(after, len(spaces) - 1)]
    out = []
    at = np.searchsorted(places, offsets)
    for a, b, i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), at[:-1].tolist(), at[1:].tolist()):
        borders = [a]
        for x, y in zip(left[i:j].tolist(), right[i:j].tolist()):
            if borders[-1] < x < y < b:
                borders += [x, y]
        out.append([*borders, b])
    return out


# Shows whether a tokenizer heeds white space.
SPACED = b" the  word\tand\n\nthe 12 others.\r\n It "


class ChunkEncoder:
    """Encodes texts exactly as the tokenizer does, reusing chunks and words.

    ``chunks`` and ``words`` map UTF-8 text to its ids (little-endian 32-bit)
    and its decoded text with a space behind. Words that come up again outlive
    the others when ``words`` is full."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunks: dict[bytes, tuple[bytes, str]] = {}
        self.size = 0
        self.words: dict[bytes, tuple[bytes, str]] = {}
        self.older: dict[bytes, tuple[bytes, str]] = {}
        # Words can be put together only if the vocabulary ignores white space.
        words = self.whole(SPACED.split())
        self.by_words = self.whole([SPACED]) == [(b"".join(ids for ids, _ in words), "".join(plain for _, plain in words))]

    def whole(self, texts: list[bytes]) -> list[tuple[bytes, str]]:
        """What the tokenizer makes of each text."""
        out = []
        for a, b in slices(np.cumsum([0, *map(len, texts)]), LOT_BYTES):
            found = [e.ids for e in self.tokenizer.encode_batch_fast([x.decode() for x in texts[a:b]], add_special_tokens=False)]
            plain = self.tokenizer.decode_batch(found, skip_special_tokens=False)
            out += [(pack(f"<{len(ids)}I", *ids), p + " " if ids else "") for ids, p in zip(found, plain)]
        return out

    def learn(self, texts: Iterator[bytes]) -> None:
        """Have all words of the texts in ``words``."""
        if len(self.words) > CACHE_WORDS:
            self.words, self.older = {}, self.words
        new = set().union(*map(bytes.split, texts)).difference(self.words)
        self.words.update((x, self.older[x]) for x in new if x in self.older)
        new = [x for x in new if x not in self.words]
        self.words.update(zip(new, self.whole(new)))

    def piece(self, text: bytes) -> tuple[bytes, str]:
        """A chunk or join, made of known words unless it came up before."""
        if (found := self.chunks.get(text)) is None:
            parts = [self.words[x] for x in text.split()]
            found = self.chunks[text] = b"".join([ids for ids, _ in parts]), "".join([plain for _, plain in parts])
            self.size += len(text) + len(found[0]) + len(found[1]) + 300
        return found

    def encode(self, column: pa.Array) -> Iterator[tuple[bytes, str]]:
        """Ids and decoded text of every row; null counts as empty."""
        data, offsets = text_bytes(column)
        for first, end in slices(offsets, SLICE_BYTES):
            if not self.by_words:
                bounds = offsets[first : end + 1].tolist()
                for ids, plain in self.whole([data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]):
                    yield ids, plain[:-1]
                continue
            if self.size > CACHE_BYTES:
                self.chunks, self.size = {}, 0
            part = data[offsets[first] : offsets[end]]
            text = part.tobytes()
            rows = pieces(part, offsets[first : end + 1] - offsets[first])
            self.learn(text[borders[0] : borders[-1]] for borders in rows)
            # Each join is encoded anew with the last word before and the first after it.
            joins = {}
            for borders in rows:
                for k in range(1, len(borders) - 2, 2):
                    before = text[borders[k - 1] : borders[k]].rsplit(None, 1)[-1:]
                    behind = text[borders[k + 1] : borders[k + 2]].split(None, 1)[:1]
                    joins[borders[k]] = b" ".join([*before, text[borders[k] : borders[k + 1]], *behind])
            agree = {x: found == self.piece(join) for (x, join), found in zip(joins.items(), self.whole(list(joins.values())))}
            for borders in rows:
                if all(agree[x] for x in borders[1:-1:2]):
                    found = [self.piece(text[a:b]) for a, b in zip(borders[:-1], borders[1:])]
                else:
                    found = self.whole([text[borders[0] : borders[-1]]])
                yield b"".join([ids for ids, _ in found]), "".join([plain for _, plain in found])[:-1]


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
    return ChunkEncoder(path)


def _digests(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(path)
        for batch in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(plain.encode()).hexdigest()) for ids, plain in encoder.encode(batch["text"])]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _tokens(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(path)
        for batch in batches:
            rows = [(np.frombuffer(ids, "<u4").astype(np.int32), plain) for ids, plain in encoder.encode(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.string())], ["doc_id", "ids", "decoded"])

    return run


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids and decoded text of every whole text: (doc_id, ids, decoded).

    ``docs`` has doc_id and text; a null text is encoded as an empty one, to no
    ids. ``tokenizer_path`` is a file of the tokenizers library that every
    executor can read; its truncation and padding are off and no special
    tokens are added. Each input row gives one row.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_tokens(tokenizer_path), "doc_id long, ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The same encoding as ``encode_texts``, as token count and SHA-256 of
    the ids (little-endian 32-bit) and of the decoded text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_digests(tokenizer_path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token digests of all ``documents`` under the word-end BPE vocabulary in
    the folder that TOKENIZER_DIR names."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
