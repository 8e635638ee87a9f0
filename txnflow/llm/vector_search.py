"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised separately, so two small codebooks
make a fine grid of cells. A query visits pairs of centroids in the order of
their summed inner products, taken from a heap, until the visited cells hold
enough entries; those are ranked by their exact inner products. How many are
enough is measured on growing parts of a sample, by where their true neighbours
lie, and continued to the size of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from txnflow.session import materialize

# Rows (about) that the codebooks are fitted on, and their greatest size.
SAMPLE_ROWS = 20_000
MOST_CENTROIDS = 1_024
# Share of the true neighbours that the visited cells shall hold, and the
# number of sample rows that it is measured on.
RECALL = 0.97
MEASURED_ROWS = 200
# Vectors of one first-half centroid, and the queries that visit it, are searched
# in groups of about these sizes.
GROUP_ROWS = 4_096
GROUP_QUERIES = 16_384


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of k-means."""
    random = np.random.default_rng(3)
    centres = points[random.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        near = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], points[random.integers(0, len(points), len(centres))])
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) / 2 - points @ centres.T).argmin(axis=1)


def visit_cells(left: np.ndarray, right: np.ndarray, counts: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Filled cells (i, j) in falling order of left[i] + right[j], until they
    hold ``wanted`` entries."""
    rows, columns = np.argsort(-left), np.argsort(-right)
    heap = [(-(left[rows[0]] + right[columns[0]]), 0, 0)]
    out, held = [], 0
    while heap and held < wanted:
        _, a, b = heapq.heappop(heap)
        i, j = int(rows[a]), int(columns[b])
        if counts[i, j]:
            out.append((i, j))
            held += counts[i, j]
        # Each pair is reached from one neighbour only: along b, or from b = 0 along a.
        if b + 1 < len(columns):
            heapq.heappush(heap, (-(left[rows[a]] + right[columns[b + 1]]), a, b + 1))
        if b == 0 and a + 1 < len(rows):
            heapq.heappush(heap, (-(left[rows[a + 1]] + right[columns[0]]), a + 1, 0))
    return out


def _needed(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, recall: float) -> float:
    """How many of ``points`` to visit, so that the cells hold ``recall`` of the
    ``k`` nearest on average."""
    half = books[0].shape[1]
    cells = nearest(points[:, :half], books[0]) * len(books[1]) + nearest(points[:, half:], books[1])
    filled, place, counts = np.unique(cells, return_inverse=True, return_counts=True)
    seen = []
    for n in np.linspace(0, len(points) - 1, min(MEASURED_ROWS, len(points)), dtype=int):
        scores = points @ points[n]
        scores[n] = -np.inf
        order = np.argsort(-np.add.outer(books[0] @ points[n, :half], books[1] @ points[n, half:]).ravel()[filled])
        held = np.empty(len(order))
        held[order] = np.cumsum(counts[order])
        seen.append(held[place[np.argsort(-scores)[:k]]])
    return float(np.quantile(np.concatenate(seen), recall))


def needed_entries(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, recall: float, total: int) -> int:
    """How many of ``total`` entries to visit for ``recall``, if ``points`` are a
    sample of them.

    The more vectors there are, the nearer are the nearest, so the number grows
    more slowly than the table if the vectors have any structure. It is measured
    on a quarter, a half and all of the sample; the steepest growth between
    these is taken to go on.
    """
    steps = [(len(part), _needed(part, books, k, recall)) for part in (points[::4], points[::2], points)]
    pairs = [(a, b) for a, b in ((steps[0], steps[1]), (steps[1], steps[2]), (steps[0], steps[2])) if b[0] > a[0]]
    growth = max((np.log(b[1] / a[1]) / np.log(b[0] / a[0]) for a, b in pairs), default=1.0)
    size, needed = steps[-1]
    return int(min(total, np.ceil(needed * max(1.0, total / size) ** float(np.clip(growth, 0, 1)))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _assign(books: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, half = _matrix(batch["embedding"]), books[0].shape[1]
                cells = nearest(x[:, :half], books[0]), nearest(x[:, half:], books[1])
                yield pa.RecordBatch.from_arrays([batch["uid"], batch["embedding"], *(pa.array(c.astype(np.int32)) for c in cells)], ["uid", "embedding", "i", "j"])

    return run


def _probe(books: tuple[np.ndarray, np.ndarray], counts: np.ndarray, wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, half = _matrix(batch["embedding"]), books[0].shape[1]
            at, first, second = [], [], []
            for k, (left, right) in enumerate(zip(x[:, :half] @ books[0].T, x[:, half:] @ books[1].T)):
                found: dict[int, list[int]] = {}
                for i, j in visit_cells(left, right, counts, wanted):
                    found.setdefault(i, []).append(j)
                at += [k] * len(found)
                first += found
                second += found.values()
            yield pa.RecordBatch.from_arrays([batch["uid"].take(pa.array(at)), batch["embedding"].take(pa.array(at)), pa.array(first, pa.int32()), pa.array(second, pa.list_(pa.int32()))], ["uid", "embedding", "i", "js"])

    return run


def _rank(k: int):
    def run(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        asked, ids, scores = [], [], []
        if len(queries) and len(entries):
            # Cells lie side by side, and a query is multiplied with those it visits.
            entries = entries.sort_values(["j", "uid"])
            uids = entries["uid"].to_numpy()
            vectors = np.stack(entries["embedding"].to_numpy()).astype(np.float64)
            cells, starts = np.unique(entries["j"].to_numpy(), return_index=True)
            ends = np.append(starts[1:], len(uids))
            for a in range(0, len(queries), 512):
                part = queries[a : a + 512]
                x = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                visits = np.concatenate(part["js"].to_numpy())
                visitors = np.repeat(np.arange(len(part)), part["js"].str.len())
                order = np.argsort(visits, kind="stable")
                visits, visitors = visits[order], visitors[order]
                products = np.full((len(part), len(uids)), -np.inf)
                for first, last, start, end in zip(np.searchsorted(visits, cells), np.searchsorted(visits, cells, "right"), starts, ends):
                    if last > first:
                        of = visitors[first:last]
                        products[of, start:end] = x[of] @ vectors[start:end].T
                for uid, row in zip(part["uid"], products):
                    hits = np.flatnonzero(row > -np.inf)
                    if len(hits) > k:
                        hits = hits[row[hits] >= np.partition(row[hits], -k)[-k]]
                    best = hits[np.lexsort((uids[hits], -row[hits]))[:k]]
                    asked.append(np.full(len(best), uid))
                    ids.append(uids[best])
                    scores.append(row[best])
        join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts])
        return pd.DataFrame({"query": join(asked, np.int64), "uid": join(ids, np.int64), "score": join(scores, np.float64)})

    return run


def _in_pieces(sizes: np.ndarray, most: int) -> Column:
    """Into how many pieces of about ``most`` rows the rows of centroid ``i`` go."""
    return F.element_at(F.array(*(F.lit(max(1, int(-(-n // most)))) for n in sizes)), F.col("i") + 1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows of greatest inner product found for every query row:
    (query_id, rank, vec_id, score), ties to the smaller vec_id.

    ``vectors`` has vec_id (distinct) and embedding; rows for which
    ``is_query`` holds are the queries, and all rows but the query itself are
    candidates. Vectors that are null, zero, hold a null or non-finite
    component, or differ in length from most others take no part. Equal
    vectors are indexed once, with their k + 1 smallest ids; no query can need
    more of them. ``recall`` is the share of the true neighbours to find.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks")).where("vec_id is not null").where(finite)
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return empty
    rows = rows.where(F.size("embedding") == sizes["n"])
    # Equal vectors go by the smallest of their ids.
    distinct = materialize(rows.groupBy("embedding").agg(F.min("vec_id").alias("uid"), F.max("asks").alias("asks")), "distinct-vectors")
    total = distinct.count()
    share = min(1.0, SAMPLE_ROWS / total)
    sample = distinct.where(F.pmod(F.xxhash64("uid"), F.lit(1_000_000)) < int(share * 1_000_000)).orderBy("uid").select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        sample = distinct.limit(1).select("embedding").toArrow()["embedding"].combine_chunks()
    points, half = _matrix(sample), (sizes["n"] + 1) // 2
    width = int(min(MOST_CENTROIDS, max(4, (total / 64) ** 0.5)))
    books = fit_codebook(points[:, :half], width), fit_codebook(points[:, half:], width)
    wanted = needed_entries(points, books, k, recall, total)
    index = materialize(distinct.select("uid", "embedding").mapInArrow(_assign(books), "uid long, embedding array<float>, i int, j int"), "vector-index")
    counts = np.zeros((len(books[0]), len(books[1])), np.int64)
    for r in index.groupBy("i", "j").count().collect():
        counts[r["i"], r["j"]] = r["count"]

    # Large groups are searched in pieces: each part of a centroid's queries meets
    # each piece of its entries.
    probes = materialize(distinct.where("asks").select("uid", "embedding").mapInArrow(_probe(books, counts, wanted), "uid long, embedding array<float>, i int, js array<int>"), "vector-probes")
    visits = np.zeros(len(books[0]), np.int64)
    for r in probes.groupBy("i").count().collect():
        visits[r["i"]] = r["count"]
    pieces, parts = _in_pieces(counts.sum(axis=1), GROUP_ROWS), _in_pieces(visits, GROUP_QUERIES)
    own_piece = lambda n: F.pmod(F.xxhash64("uid"), n).cast("int")
    every_piece = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    probes = probes.withColumn("part", own_piece(parts)).withColumn("piece", every_piece(pieces))
    entries = index.withColumn("piece", own_piece(pieces)).withColumn("part", every_piece(parts))
    group = ["i", "piece", "part"]
    found = probes.groupBy(*group).cogroup(entries.groupBy(*group)).applyInPandas(_rank(k + 1), "query long, uid long, score double")

    # Back from distinct vectors to rows: their k + 1 smallest ids, then the best of all.
    by_id = F.row_number().over(_window("embedding", "vec_id"))
    ids = rows.select("embedding", "vec_id").withColumn("n", by_id).where(F.col("n") <= k + 1).groupBy("embedding").agg(F.collect_list("vec_id").alias("ids"))
    ids = ids.select(F.array_min("ids").alias("uid"), "ids")
    best = found.withColumn("n", F.row_number().over(_window("query", F.desc("score"), "uid"))).where(F.col("n") <= k + 1)
    best = best.join(ids, "uid").select("query", F.explode("ids").alias("vec_id"), "score")
    lists = best.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, k + 1).alias("best"))
    asking = rows.where("asks").select("vec_id", "embedding").join(distinct.where("asks").select("embedding", F.col("uid").alias("query")), "embedding")
    answers = asking.select(F.col("vec_id").alias("query_id"), "query").join(lists, "query")
    own = answers.select("query_id", F.posexplode(F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)).alias("rank", "hit"))
    return own.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.order")).alias("score"))


def _window(key: str, *order: str | Column) -> WindowSpec:
    return Window.partitionBy(key).orderBy(*order)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
