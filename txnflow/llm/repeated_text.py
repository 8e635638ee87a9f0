"""Removal of long strings that documents share, by suffix sorting.

Every 50-byte string is found again wherever it starts. Sorting all suffixes
of a corpus is out of reach, so only those are sorted that can matter:

1. Texts are stored in blocks of a few megabytes. The least hash of the short
   grams inside a string is its key; equal strings have equal keys, and
   neighbouring strings mostly share theirs. Blocks send their distinct keys
   to shards, which answer with those that several blocks hold.
2. Strings under repeated keys go to the key's shard, each run of them once a
   block, for its smallest document.
3. A shard sorts their suffixes by bucket-pointer refinement: buckets of
   8-byte grams are refined by the bucket numbers of later offsets, which
   doubles the length that a bucket stands for, until it is the wanted one.
   The smallest document of a bucket keeps the string.
4. The removed ranges return to the blocks, which cut them out.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.kernels import BASE, BYTE_CODE, mix, slices, text_bytes
from txnflow.session import materialize, work_dir

BLOCK_BYTES = 8 << 20
LEAST_BLOCKS = 16
# Files of the stored texts; beyond that, a file holds several blocks.
MOST_FILES = 20_000
# A shard compares the keys of so many blocks' worth of text, and the strings
# under repeated keys in eighths of that.
BLOCKS_PER_SHARD = 8
STRING_BITS = 29
GRAM = 20
ID, BLOCK = "__id", "__block"


def string_keys(data: np.ndarray, length: int) -> np.ndarray:
    """For each start of a string of ``length`` bytes, the least hash of the
    GRAM-byte strings inside it."""
    run, size, parts = BYTE_CODE[data], 1, []
    while size <= GRAM:
        if GRAM & size:
            parts.append((size, run))
        if 2 * size <= GRAM:
            run = run[:-size] * BASE ** np.uint64(size) + run[size:]
        size *= 2
    count, at = len(data) - GRAM + 1, 0
    grams = np.zeros(count, np.uint64)
    for size, run in parts:
        grams = grams * BASE ** np.uint64(size) + run[at : at + count]
        at += size
    grams, width, size = mix(grams), length - GRAM + 1, 1
    while 2 * size <= width:
        grams = np.minimum(grams[:-size], grams[size:])
        size *= 2
    return np.minimum(grams[: len(grams) - (width - size)], grams[width - size :]) if size < width else grams


def key_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one key: key, row, first start and
    number of strings. Strings never cross rows."""
    found = [(np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)))]
    for a, b in slices(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if len(part) < length:
            continue
        keys = string_keys(part, length)
        new = np.r_[True, keys[1:] != keys[:-1]]
        new[own[:-1][own[:-1] < len(keys)]] = True
        starts = np.flatnonzero(new)
        rows = np.searchsorted(own, starts, "right") - 1
        ends = np.minimum(np.r_[starts[1:], len(keys)], own[rows + 1] - length + 1)
        real = ends > starts
        starts, rows, ends = starts[real], rows[real], ends[real]
        # The least of several hashes is small; mixing spreads the keys again.
        found.append((mix(keys[starts]), rows + a, starts + offsets[a], ends - starts))
    return tuple(np.concatenate(x) for x in zip(*found))


def _shard_codes(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard number and, below it, 32 bits of the key. Two keys that agree by
    chance only cause more strings to be compared."""
    return ((keys >> np.uint64(32)) % np.uint64(shards) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _by_shard(codes: np.ndarray, bits: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Shards that occur in the sorted codes, and the bounds of each. With fewer
    ``bits`` below the number, a shard is split into several."""
    shards = (codes >> np.uint64(bits)).astype(np.int64)
    bounds = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1], True]) if len(shards) else np.zeros(1, np.int64)
    return shards[bounds[:-1]], bounds


def _send_keys(length: int, shards: int):
    def run(block: pa.Table) -> pa.Table:
        keys = key_runs(*text_bytes(block["text"].combine_chunks()), length)[0]
        codes = np.unique(_shard_codes(keys, shards))
        names, bounds = _by_shard(codes)
        values = codes.astype(np.uint32)
        sent = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table({"shard": pa.array(names, pa.int32()), "block": pa.array([block[BLOCK][0].as_py()] * len(names), pa.int32()), "keys": pa.array(sent, pa.binary())})

    return run


def _repeated_keys(shard: pa.Table) -> pa.Table:
    """For each block the keys that another block has as well."""
    sent = [np.frombuffer(x, np.uint32) for x in shard["keys"].to_pylist()]
    every = np.sort(np.concatenate(sent))
    again = np.unique(every[1:][every[1:] == every[:-1]])
    found = [x[np.isin(x, again, assume_unique=True)].tobytes() for x in sent]
    return pa.table({"shard": shard["shard"], "block": shard["block"], "keys": pa.array(found, pa.binary())}).filter(pa.array([len(x) > 0 for x in found], pa.bool_()))


PIECES = "shard int, block int, docs binary, starts binary, ends binary, text binary"


def _pieces(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table({name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate(zip(("shard", "block", "docs", "starts", "ends", "text"), kinds))})


def _send_strings(length: int, shards: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block):
            return _pieces([])
        block = block.sort_by(ID)
        number, ids = block[BLOCK][0].as_py(), block[ID].to_numpy()
        data, offsets = text_bytes(block["text"].combine_chunks())
        keys, rows, starts, counts = key_runs(data, offsets, length)
        codes = _shard_codes(keys, shards)
        known = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(s << 32) for s, k in zip(answers["shard"].to_pylist(), answers["keys"].to_pylist())]
        known = np.concatenate([np.empty(0, np.uint64), *known])
        # Keys that several documents of this block have.
        order = np.lexsort((rows, codes))
        same = (codes[order][1:] == codes[order][:-1]) & (rows[order][1:] != rows[order][:-1])
        chosen = np.flatnonzero(np.isin(codes, np.concatenate([known, codes[order][1:][same]])))
        text = data.tobytes()
        first: dict[bytes, int] = {}
        kept, gone = [], []
        for k, row, a, b in zip(chosen.tolist(), rows[chosen].tolist(), starts[chosen].tolist(), (starts + counts)[chosen].tolist()):
            (kept if first.setdefault(text[a : b + length - 1], row) == row else gone).append(k)
        places = starts - offsets[rows]
        ends = places + counts + length - 1
        gone = np.array(gone, np.int64)
        # Passed on by the shards as they are: a smaller document of the block has these.
        out = [(number % shards, number, ids[rows[gone]].tobytes(), places[gone].tobytes(), ends[gone].tobytes(), None)]
        kept = np.array(kept, np.int64)
        kept = kept[np.argsort(codes[kept], kind="stable")]
        names, bounds = _by_shard(codes[kept], STRING_BITS)
        for shard, a, b in zip(names.tolist(), bounds[:-1], bounds[1:]):
            k = kept[a:b]
            strings = b"".join([text[x : x + n] for x, n in zip(starts[k].tolist(), (counts[k] + length - 1).tolist())])
            out.append((shard, number, ids[rows[k]].tobytes(), places[k].tobytes(), ends[k].tobytes(), strings))
        return _pieces(out)

    return run


def _number(codes: np.ndarray) -> np.ndarray:
    """Bucket number of every code, in the order of the codes."""
    order = np.argsort(codes)
    ordered = codes[order]
    out = np.empty(len(codes), np.uint32)
    out[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    return out


def string_buckets(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Bucket number of the string of ``length`` (8 or more) bytes at each of
    ``starts``: equal numbers for equal strings, in their order.

    Buckets of 8-byte grams are refined by the numbers of the buckets that
    stand ``size`` bytes later, and the new numbers serve the next round.
    """
    padded = np.r_[data, np.zeros(length, np.uint8)]
    codes = np.zeros(len(data), np.uint64)
    for k in range(8):
        codes = codes << np.uint64(8) | padded[k : k + len(data)]
    buckets, size = _number(codes), 8
    while 2 * size < length:
        later = np.r_[buckets[size:], np.zeros(min(size, len(buckets)), np.uint32)]
        buckets = _number(buckets.astype(np.uint64) << np.uint64(32) | later)
        size *= 2
    # The last refinement overlaps, so that the length comes out exactly.
    return _number(buckets[starts].astype(np.uint64) << np.uint64(32) | buckets[starts + length - size])


def _resolve(length: int):
    def run(shard: pa.Table) -> pa.Table:
        done = shard.filter(pc.is_null(shard["text"]))
        spans = [(0, *row) for row in zip(*(done[c].to_pylist() for c in ("block", "docs", "starts", "ends")))]
        work = shard.filter(pc.is_valid(shard["text"]))
        if len(work):
            join = lambda name: np.concatenate([np.frombuffer(x, np.int64) for x in work[name].to_pylist()])
            docs, starts, ends = join("docs"), join("starts"), join("ends")
            blocks = np.repeat(work["block"].to_numpy(), [len(x) // 8 for x in work["docs"].to_pylist()])
            text = b"".join(work["text"].to_pylist())
            bounds = np.r_[0, np.cumsum(ends - starts)]
            # Runs that a smaller document has as a whole need no sorting.
            first: dict[bytes, int] = {}
            order = np.argsort(docs, kind="stable")
            whole = np.zeros(len(docs), bool)
            for k, doc, a, b in zip(order.tolist(), docs[order].tolist(), bounds[order].tolist(), bounds[order + 1].tolist()):
                whole[k] = first.setdefault(text[a:b], doc) != doc
            rest = np.flatnonzero(~whole)
            sizes = (ends - starts)[rest]
            data = np.frombuffer(b"".join([text[a:b] for a, b in zip(bounds[rest].tolist(), bounds[rest + 1].tolist())]), np.uint8)
            counts = sizes - length + 1
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            begins = np.repeat(np.cumsum(sizes) - sizes, counts) + inner
            owner = np.repeat(rest, counts)
            buckets = string_buckets(data, begins, length)
            least = np.full(int(buckets.max(initial=0)) + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, buckets, docs[owner])
            hit = np.flatnonzero(least[buckets] < docs[owner])
            owner, places = owner[hit], (starts[owner] + inner)[hit]
            new = np.r_[True, (owner[1:] != owner[:-1]) | (places[1:] != places[:-1] + 1)][: len(hit)]
            last = np.r_[new[1:], True][: len(hit)]
            whole = np.flatnonzero(whole)
            blocks = np.concatenate([blocks[whole], blocks[owner[new]]])
            found = [np.concatenate(x) for x in ((docs[whole], docs[owner[new]]), (starts[whole], places[new]), (ends[whole], places[last] + length))]
            order = np.argsort(blocks, kind="stable")
            edges = np.flatnonzero(np.r_[True, blocks[order][1:] != blocks[order][:-1], True]) if len(order) else np.zeros(1, np.int64)
            spans += [(0, int(blocks[order[a]]), *(x[order[a:b]].tobytes() for x in found)) for a, b in zip(edges[:-1], edges[1:])]
        return _pieces([(*s, None) for s in spans])

    return run


def _cut(finish: Callable[[pa.Table, np.ndarray, list[bytes], np.ndarray, np.ndarray], pa.Table], empty: pa.Schema):
    def run(block: pa.Table, spans: pa.Table) -> pa.Table:
        if not len(block):
            return empty.empty_table()
        block = block.sort_by(ID)
        ids = block[ID].to_numpy()
        data, offsets = text_bytes(block["text"].combine_chunks())
        change = np.zeros(len(data) + 1, np.int32)
        for docs, starts, ends in zip(*(spans[c].to_pylist() for c in ("docs", "starts", "ends"))):
            base = offsets[np.searchsorted(ids, np.frombuffer(docs, np.int64))]
            np.add.at(change, base + np.frombuffer(starts, np.int64), 1)
            np.add.at(change, base + np.frombuffer(ends, np.int64), -1)
        gone = np.cumsum(change)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = gone[edges]
        total = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][offsets])
        removed, text = total(gone), data[~gone].tobytes()
        bounds = (offsets - np.r_[0, np.cumsum(removed)]).tolist()
        return finish(block, np.diff(offsets), [text[a:b] for a, b in zip(bounds[:-1], bounds[1:])], removed, total(begins))

    return run


def _blocks(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The first documents of each text that is long enough, in blocks; the
    removed ranges of each block; and what is known of every document's text."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    known = materialize(docs.select(F.col("doc_id").cast("long").alias(ID), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256")), "text-digests")
    firsts = known.where(f"{ID} is not null").groupBy("sha256").agg(F.min(ID).alias("first"), F.max("n_bytes").alias("n_bytes"))
    size = firsts.where(F.col("n_bytes") >= length).agg(F.sum("n_bytes")).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-size // BLOCK_BYTES))
    own = firsts.where(F.col("n_bytes") >= length).select(F.col("first").alias(ID))
    placed = docs.withColumn(ID, F.col("doc_id").cast("long")).join(own, ID, "left_semi").withColumn(BLOCK, F.pmod(F.xxhash64(ID), F.lit(blocks)).cast("int"))
    # Bucketed by block, so that the three passes over the texts shuffle them only once.
    table = f"text_blocks_{uuid.uuid4().hex[:12]}"
    files = min(blocks, MOST_FILES)
    placed.repartition(files, BLOCK).write.bucketBy(files, BLOCK).option("path", work_dir(spark, "text-blocks")).saveAsTable(table)
    stored = spark.table(table)

    texts = stored.select(ID, BLOCK, "text")
    shards = max(LEAST_BLOCKS, blocks // BLOCKS_PER_SHARD)
    keys = texts.groupBy(BLOCK).applyInArrow(_send_keys(length, shards), "shard int, block int, keys binary")
    answers = keys.groupBy("shard").applyInArrow(_repeated_keys, "shard int, block int, keys binary")
    strings = texts.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(_send_strings(length, shards), PIECES)
    spans = strings.groupBy("shard").applyInArrow(_resolve(length), PIECES)
    return stored, spans, known.join(firsts.select("sha256", "first"), "sha256", "left")


def removal_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """What removing repeated strings leaves of every document: (doc_id,
    n_bytes, n_removed, n_spans, kept_sha256).

    A byte goes if a string of ``length`` UTF-8 bytes that covers it also
    starts in a document of smaller doc_id; ``n_spans`` counts the longest runs
    of removed bytes, ``kept_sha256`` is of what stays. ``docs`` has doc_id
    (distinct) and text. Null texts count as empty. Rows without a doc_id lose
    nothing and take nothing from others. Each input row gives one row.
    """
    stored, spans, known = _blocks(docs, length)
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])

    def finish(block, sizes, kept, removed, runs):
        return pa.table([block[ID], sizes, removed, runs, [hashlib.sha256(x).hexdigest() for x in kept]], schema=schema)

    cut = stored.select(ID, BLOCK, "text").groupBy(BLOCK).cogroup(spans.groupBy("block")).applyInArrow(_cut(finish, schema), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    # Later copies go as a whole; short texts and those without an id stay.
    copy = (F.col(ID) > F.col("first")) & (F.col("n_bytes") >= length)
    others = known.where(f"{ID} is null or {ID} > first or n_bytes < {length}").withColumn("copy", F.coalesce(copy, F.lit(False)))
    return cut.unionByName(others.select(
        F.col(ID).alias("doc_id"),
        "n_bytes",
        F.when(F.col("copy"), F.col("n_bytes")).otherwise(0).cast("long").alias("n_removed"),
        F.when(F.col("copy"), 1).otherwise(0).cast("long").alias("n_spans"),
        F.when(F.col("copy"), hashlib.sha256(b"").hexdigest()).otherwise(F.col("sha256")).alias("kept_sha256"),
    ))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without the strings that ``removal_report`` counts as removed.

    All columns stay as they are but ``text``. A character that loses some of
    its bytes goes as a whole; a text that loses everything becomes empty, and
    a null text stays null.
    """
    stored, spans, known = _blocks(docs, length)
    schema = docs.schema
    kinds = stored.select(*docs.columns).limit(0).toArrow().schema

    def finish(block, sizes, kept, removed, runs):
        texts = pa.array([x.decode(errors="ignore") for x in kept], kinds.field("text").type)
        return block.select(kinds.names).set_column(kinds.names.index("text"), "text", texts)

    cut = stored.groupBy(BLOCK).cogroup(spans.groupBy("block")).applyInArrow(_cut(finish, kinds), schema)
    text = F.coalesce(F.col("text"), F.lit(""))
    others = docs.withColumn(ID, F.col("doc_id").cast("long")).join(known.where(f"{ID} > first or n_bytes < {length}").select(ID).distinct(), ID, "left_semi")
    others = others.drop(ID).unionByName(docs.where("doc_id is null")).withColumn("text", F.when((F.octet_length(text) >= length) & F.col("doc_id").isNotNull(), "").otherwise(F.col("text")))
    return cut.unionByName(others.select(*docs.columns))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 50-byte strings leaves of all ``documents``."""
    return removal_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
