"""The prefix tree of conversations: which of them begin with the same turns.

Conversations that share their first turns can share the work of reading them.
The tree shows where they part, and how many tokens a cache of prefixes saves.

A node is known by its depth and a 128-bit digest of its turns. Digests of
turns are combined by exclusive or, so that parts of a long conversation are
worked on apart. A count-min sketch of all prefixes screens them first: a
prefix with an estimate of one belongs to one conversation, and so do all
longer ones, so that these nodes are emitted at once. Only the prefixes before
them are shuffled to be grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.ordering import with_position
from txnflow.session import materialize

# Turns of a conversation that are handled together.
PART_TURNS = 1024
# Cells of the sketch for each prefix, and at most. Beyond that, more prefixes
# are grouped exactly, and the result stays the same.
CELLS_PER_PREFIX = 8
MOST_CELLS = 1 << 26
BLOCK_CELLS = 1 << 18
# Nodes with the most members, which are joined by broadcast.
HOT_NODES = 10_000
# Conversation ids that are joined into one text at a time.
IDS_PER_TEXT = 4096

NODE = ["depth", "p", "q"]
PARTS_SCHEMA = "conv_id long, part long, n_turns long, before_p long, before_q long, p array<long>, q array<long>, n_bytes array<long>"
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation in order, with digests for texts:
    (conv_id, place, a, b, n_bytes), where ``place`` counts from 1.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored. Turns are ordered by ``turn``, null first; equal ones by role, then
    by the first 100 characters of the text, then by digest. A null role or text
    is empty. Rows without a conv_id are left out; repeated rows are turns of
    their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 100).alias("head"),
        digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"),
    )
    placed = with_position(turns, F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("head"), F.asc("digest"))
    first = placed.groupBy("conv_id").agg(F.min("position").alias("first"))
    return placed.join(first, "conv_id").select(
        "conv_id", (F.col("position") - F.col("first") + 1).alias("place"), F.xxhash64(F.lit(1), "digest").alias("a"), F.xxhash64(F.lit(2), "digest").alias("b"), "n_bytes"
    )


def _numbers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn digests to prefix digests, from those of the part before."""
    for batch in batches:
        sizes = pc.list_value_length(batch["p"]).to_numpy()
        starts = np.r_[0, np.cumsum(sizes)].astype(np.int32)
        for name in ("p", "q"):
            chained = np.bitwise_xor.accumulate(np.r_[np.uint64(0), _numbers(batch[name])])
            before = chained[starts[:-1]] ^ batch[f"before_{name}"].to_numpy().view(np.uint64)
            chained = (chained[1:] ^ np.repeat(before, sizes)).view(np.int64)
            column = pa.ListArray.from_arrays(pa.array(starts), pa.array(chained))
            batch = batch.set_column(batch.schema.get_field_index(name), name, column)
        yield batch


def prefixes(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Digests ``p`` and ``q`` of all prefixes, an array for each part of a
    conversation, with those before the part."""
    hashed = turns.select(
        "conv_id", "place", F.floor((F.col("place") - 1) / part_turns).alias("part"),
        F.xxhash64("place", "a", "b").alias("x"), F.xxhash64("b", "a", "place").alias("y"), "n_bytes",
    )
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = hashed.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.max("place").alias("last"))
    parts = parts.select(
        "conv_id", "part", F.coalesce(F.bit_xor("x").over(earlier), F.lit(0)).alias("before_p"),
        F.coalesce(F.bit_xor("y").over(earlier), F.lit(0)).alias("before_q"), F.max("last").over(whole).alias("n_turns"),
    )
    rows = hashed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("place", "x", "y", "n_bytes"))).alias("t"))
    rows = rows.join(parts, ["conv_id", "part"]).select(
        "conv_id", "part", "n_turns", "before_p", "before_q", F.col("t.x").alias("p"), F.col("t.y").alias("q"), F.col("t.n_bytes").alias("n_bytes")
    )
    return materialize(rows.mapInArrow(_chain, PARTS_SCHEMA), "prefixes")


def _cells(digests: np.ndarray, cells: int) -> np.ndarray:
    """The two cells of every digest, one in each half of the sketch."""
    half = cells // 2
    places = (digests * _FACTORS[:, None]) >> np.uint64(66 - cells.bit_length())
    return places.astype(np.int64) + np.array([[0], [half]])


def _count(cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's own sketch, in blocks; counts stop at 2."""
        sketch = np.zeros(cells, np.uint8)
        for batch in batches:
            found, counts = np.unique(_cells(_numbers(batch["p"]), cells), return_counts=True)
            sketch[found] = np.minimum(2, sketch[found] + counts)
        size = min(cells, BLOCK_CELLS)
        for block in range(cells // size):
            held = sketch[block * size : (block + 1) * size]
            if held.any():
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([held.tobytes()], pa.binary())], ["block", "held"])

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the sketches block by block; gives a bit for each cell that
    counts several."""
    block, total = None, None

    def several() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.packbits(total > 1).tobytes()], pa.binary())], ["block", "held"])

    for batch in batches:
        for number, held in zip(batch["block"].to_pylist(), batch["held"]):
            held = np.frombuffer(held.as_buffer(), np.uint8)
            if number != block:
                if block is not None:
                    yield several()
                block, total = number, np.zeros(len(held), np.uint8)
            total = np.minimum(2, total + held)
    if block is not None:
        yield several()


def _screen(cells: int, shared: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds how many first prefixes of each part may have several members."""
        for batch in batches:
            found = _cells(_numbers(batch["p"]), cells)
            several = ((shared[found >> 3] >> (7 - (found & 7)).astype(np.uint8)) & 1).all(axis=0)
            sizes = pc.list_value_length(batch["p"]).to_numpy()
            # The first prefix with a single member, or the end of the part.
            ends = np.cumsum(sizes)
            single = np.r_[np.flatnonzero(~several), len(several)]
            first = np.minimum(single[np.searchsorted(single, ends - sizes)], ends) - (ends - sizes)
            yield batch.append_column("n_shared", pa.array(first.astype(np.int64)))

    return run


def screened(parts: DataFrame, most_cells: int = MOST_CELLS) -> DataFrame:
    """``prefixes`` with the number ``n_shared`` of leading ones in each part
    that several conversations may have, by a count-min sketch."""
    spark = parts.sparkSession
    number = parts.agg(F.sum(F.size("p"))).first()[0] or 1
    cells = min(most_cells, 1 << (CELLS_PER_PREFIX * number).bit_length())
    blocks = parts.select("p").mapInArrow(_count(cells), "block long, held binary")
    merged = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_merge, "block long, held binary")
    shared = np.zeros(cells // 8, np.uint8)
    size = min(cells, BLOCK_CELLS) // 8
    for block, held in merged.collect():
        shared[block * size : (block + 1) * size] = np.frombuffer(held, np.uint8)
    rows = parts.mapInArrow(_screen(cells, shared), f"{PARTS_SCHEMA}, n_shared long")
    # Later parts open with an exactly grouped prefix, which ties them to the part before.
    return materialize(rows.withColumn("n_shared", F.when(F.col("part") > 0, F.greatest("n_shared", F.lit(1))).otherwise(F.col("n_shared"))), "screened")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from texts that arrive in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch[name].to_pylist() for name in [*NODE, "ids"])):
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), [*NODE, "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end
    at each node.

    Ids are joined in ranges. A hash takes its text in order, so one task reads
    all ids of a node, but it never holds more than one range.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    texts = rows.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("range")).agg(ids.alias("ids"))
    texts = texts.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return texts.mapInArrow(_hash_ids, "depth long, p long, q long, ends_sha256 string")


def prefix_tree(turns: DataFrame, members: DataFrame, part_turns: int = PART_TURNS, most_cells: int = MOST_CELLS) -> DataFrame:
    """A row for each node of the tree: (conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256).

    ``turns`` are those of ``numbered_turns``, with places that run from 1
    without gaps, and ``members`` holds every ``conv_id``, also those without
    turns. A node stands for the conversations that begin with the same
    ``depth`` turns and is named by the smallest of them; the root has depth 0
    and no parent. ``n_leaves`` and ``saved_tokens`` cover the node and all below
    it: the nodes without children, and for each node the bytes of its last turn
    times its members but one. ``ends_sha256`` is the hash of the ids of those
    that end there. Without members there is no node.

    Each node's figures belong to its smallest member. A conversation therefore
    adds up its own figures from its end backwards, and a node sums what its
    members give at its depth: the tree is never walked level by level.
    """
    nothing = F.sha2(F.lit(""), 256)
    members = materialize(members.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct(), "members")
    least, number = members.agg(F.min("conv_id"), F.count("*")).first()
    parts = screened(prefixes(turns, part_turns), most_cells)
    first_depth = F.col("part") * part_turns + 1
    size = F.size("p")

    # Prefixes with several members, and the few that the sketch can't tell from them.
    entry = F.posexplode(F.slice(F.arrays_zip("p", "q", "n_bytes"), F.lit(1), F.col("n_shared").cast("int")))
    shared = parts.select("conv_id", "part", "n_turns", (F.col("n_shared") < size).alias("tail"), "n_shared", entry.alias("at", "e"), first_depth.alias("first"))
    shared = materialize(shared.select(
        "conv_id", "part", (F.col("first") + F.col("at")).alias("depth"), "n_turns", "e.*",
        # The next turn opens this conversation's own branch.
        (F.col("tail") & (F.col("at") == F.col("n_shared") - 1)).alias("opens"),
    ), "shared-prefixes")
    ends = F.col("depth") == F.col("n_turns")
    nodes = materialize(shared.groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.count_if(ends).alias("n_ends"), F.min("conv_id").alias("least")), "nodes")
    hot = F.broadcast(nodes.where(F.col("n_convs") > (shared.count() // HOT_NODES)))
    rest = shared.join(hot.select(*NODE), NODE, "left_anti").join(nodes, NODE)
    own = F.col("least") == F.col("conv_id")
    last_part = F.col("n_turns") <= (F.col("part") + 1) * part_turns
    leaf = (F.col("opens") & last_part) | (ends & own & (F.col("n_convs") == F.col("n_ends")))
    rows = materialize(shared.join(hot, NODE).unionByName(rest).select(
        "*", own.alias("own"), leaf.cast("long").alias("leaf"), F.when(own, (F.col("n_convs") - 1) * F.col("n_bytes")).otherwise(0).alias("saved")
    ), "members-of-nodes")

    # What lies beyond the part of a long conversation that a row is in.
    long_ones = rows.where(F.col("n_turns") > part_turns)
    beyond = long_ones.groupBy("conv_id", "part").agg(
        F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"), F.min_by("own", "depth").alias("own"),
        F.max(F.struct("depth", "least")).alias("end"),
    )
    upward = Window.partitionBy("conv_id").orderBy(F.desc("part"))
    later = upward.rowsBetween(Window.unboundedPreceding, -1)
    beyond = beyond.select(
        "conv_id", "part", F.sum("leaf").over(later).alias("later_leaf"), F.sum("saved").over(later).alias("later_saved"),
        F.lag("own").over(upward).alias("next_own"), F.lead("end").over(upward).alias("end_before"),
    )
    backward = Window.partitionBy("conv_id", "part").orderBy(F.desc("depth"))
    onward = backward.rowsBetween(Window.unboundedPreceding, 0)
    parent = F.when(F.col("depth") == 1, F.lit(least)).otherwise(F.coalesce(
        F.lead("least").over(backward), F.when(F.col("end_before.depth") == F.col("depth") - 1, F.col("end_before.least")), F.col("conv_id")
    ))
    # The last shared row of a part that ends in a tail has its one child there.
    child = F.when(F.col("opens"), True).otherwise(F.coalesce(F.lag("own").over(backward), F.col("next_own"), F.lit(False)))
    summed = rows.join(beyond, ["conv_id", "part"], "left").select(
        *NODE, "conv_id", "least", parent.alias("parent"), child.cast("long").alias("child"),
        (F.sum("leaf").over(onward) + F.coalesce("later_leaf", F.lit(0))).alias("leaf"),
        (F.sum("saved").over(onward) + F.coalesce("later_saved", F.lit(0))).alias("saved"),
    )
    grouped = summed.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
    )

    # Conversations without turns end at the root.
    silent = members.join(turns.select("conv_id").distinct(), "conv_id", "left_anti").select(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("q"), "conv_id")
    hashes = materialize(_ends(shared.where(ends).select(*NODE, "conv_id").union(silent)), "ends")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    grouped = grouped.join(hashes, NODE, "left").select(*columns, F.coalesce("ends_sha256", nothing).alias("ends_sha256"))

    # Nodes with a single member: the first hangs on a shared one, the others on each other.
    opened = rows.where("opens").select("conv_id", (F.col("depth") + 1).alias("depth"), "n_turns", F.col("least").alias("parent_conv_id"))
    at = F.explode(F.sequence(F.col("n_shared") + F.when(F.col("n_shared") > 0, 1).otherwise(0), size - 1))
    tail = parts.where(F.col("n_shared") + F.when(F.col("n_shared") > 0, 1).otherwise(0) < size).select("conv_id", "n_turns", first_depth.alias("first"), at.alias("at"))
    tail = tail.select("conv_id", (F.col("first") + F.col("at")).alias("depth"), "n_turns", F.when(F.col("first") + F.col("at") == 1, F.lit(least)).otherwise(F.col("conv_id")).alias("parent_conv_id"))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    single = opened.union(tail).select(
        "conv_id", "depth", "parent_conv_id", one.alias("n_convs"), F.when(ends, zero).otherwise(one).alias("n_children"), one.alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(ends, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    tree = materialize(grouped.union(single), "tree")

    top = tree.where("depth = 1").agg(F.count("*"), F.coalesce(F.sum("n_leaves"), one), F.coalesce(F.sum("saved_tokens"), zero)).first()
    root_hash = hashes.where("depth = 0").agg(F.coalesce(F.max("ends_sha256"), nothing)).first()
    root = [(least, 0, None, number, *top, *root_hash)] if number else []
    return tree.union(tree.sparkSession.createDataFrame(root, tree.schema))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """``prefix_tree`` of a table of conversations, see ``numbered_turns``."""
    turns = materialize(numbered_turns(conversations), "turns")
    return prefix_tree(turns, turns.select("conv_id"))
