"""Length buckets, vector search, licences, and operators on empty tables."""

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from txnflow.llm import encoding, html_text, languages, licenses, near_duplicates, packing, quality, repeated_text, url_filter, vector_search


def test_bucket_limits_need_the_least_padding():
    dice = np.random.default_rng(0)
    for _ in range(20):
        lengths = np.sort(dice.choice(np.arange(1, 60), 9, replace=False))
        counts = dice.integers(1, 20, 9)
        size = lambda limits: sum(c * min(x for x in limits if x >= n) for n, c in zip(lengths, counts))
        best = min(size([*some, lengths[-1]]) for some in itertools.combinations(lengths[:-1], 2))
        assert size(packing.bucket_limits(lengths, counts, 3)) == best


def test_batches_keep_their_budget(spark):
    docs = spark.createDataFrame([(k, "w " * (k % 50)) for k in range(500)] + [(900, None), (901, "w " * 700)], "doc_id long, text string")
    rows = packing.pack_texts(docs, buckets=4, batch_tokens=200).toPandas()
    assert len(rows) == 502 and rows[rows["n_tokens"] == 0]["batch"].isna().all()
    full = rows[rows["n_tokens"] > 0]
    assert (full["n_tokens"] <= full["bucket_length"]).all()
    for (length, _), batch in full.groupby(["bucket_length", "batch"]):
        assert len(batch) == 1 or len(batch) * length <= 200


def test_search_finds_the_nearest(spark):
    dice = np.random.default_rng(1)
    vectors = dice.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[7]  # a vector that many rows share
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).toPandas()
    assert set(found["query_id"]) == set(range(0, 3000, 20)) and found["vec_id"].max() < 3000
    exact, hits = vectors.astype(float), 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], exact[own["vec_id"]] @ exact[query])
        scores = np.round(exact @ exact[query], 9)
        scores[query] = -np.inf
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(3000), -scores))[:5]))
    assert hits >= 0.9 * len(found)
    own = found[found["query_id"] == 200].sort_values("rank")["vec_id"].tolist()
    assert own == [7, 100, 101, 102, 103]


def test_search_in_clusters_visits_few_vectors(spark):
    dice = np.random.default_rng(2)
    centres = dice.normal(size=(1000, 32))
    vectors = (centres[dice.integers(0, 1000, 50_000)] + 0.3 * dice.normal(size=(50_000, 32))).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = vectors.astype(float)
    books = [vector_search.fit_codebook(points[:20_000, half], 28) for half in (slice(0, 16), slice(16, 32))]
    shares = [vector_search.needed_entries(points[:n], books, 10, 0.97, total) / total for n, total in ((5_000, 5_000), (20_000, 50_000), (20_000, 1_000_000))]
    assert shares[0] > shares[1] > shares[2] and shares[1] < 0.1

    table = spark.createDataFrame(pa.table({"vec_id": np.arange(50_000), "embedding": list(vectors)}))
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 250 == 0, k=10).toPandas()
    assert len(found) == 2000
    scores = points[::250] @ points.T
    scores[np.arange(200), np.arange(200) * 250] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :10]
    assert sum(len(set(own["vec_id"]) & set(nearest[query // 250])) for query, own in found.groupby("query_id")) >= 0.9 * 2000


def test_licences_come_from_headers_or_directories(spark):
    # Made-up file tree.
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/x.py", "print(1)"),
        ("a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/y.py", None),
        ("a/b/z.py", "# Licensed under CC BY-NC 4.0.\ncode"),
        ("q/w.py", "a driving licence is needed to hire one of these cars in town"),
        (None, ""),
        ("ab/v.py", ""),
    ]
    table = spark.createDataFrame([(*f, "s") for f in files], "path string, text string, license string")
    found = {r["path"]: (r["license"], r["origin"], r["licensed_by"]) for r in licenses.scan_licenses(table).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "header", None),
        "a/b/c/x.py": ("Apache-2.0", "inherited", "a/b/LICENSE.txt"),
        "a/b/LICENSE.txt": ("Apache-2.0", "header", None),
        "a/y.py": ("MIT", "inherited", "a/LICENSE"),
        "a/b/z.py": ("CC-BY-NC-4.0", "header", None),
        "q/w.py": (None, "none", None),
        None: (None, "none", None),
        "ab/v.py": (None, "none", None),
    }


def test_whole_headers_and_licence_files(spark):
    # Made-up files with standard headers, wrapped as in source files.
    gpl = """/* frob - turns knobs
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at http://mozilla.org/MPL/2.0/.
import os"""
    full = {name: (Path(licenses.__file__).parent / "license_texts" / f"{name}.txt").read_text() for name in ("GPL-3.0", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "MIT")}
    files = {
        "a.c": (gpl, "GPL-2.0"),
        "b.c": (gpl.replace("version 2", "version 3"), "GPL-3.0"),
        "c.py": (mpl, "MPL-2.0"),
        "d.rs": ("// SPDX-License-Identifier: MIT\nfn main() {}", "MIT"),
        "e.go": ("#!/bin/x\n# SPDX-License-Identifier: Apache-2.0\n", "Apache-2.0"),
        "f.c": ("/* SPDX-License-Identifier: GPL-2.0-only */\nint x;", "GPL-2.0"),
        "g.c": ("// SPDX-License-Identifier: Unheard-Of\nint x;", None),
    } | {f"{name}/LICENSE": (f"Copyright (c) 2020 Some Body\n\n{text}", name) for name, text in full.items()}
    found = licenses.scan_licenses(spark.createDataFrame([(k, t) for k, (t, _) in files.items()], "path string, text string"))
    assert {r["path"]: r["license"] for r in found.collect()} == {k: name for k, (_, name) in files.items()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        near_duplicates.near_duplicates(docs),
        repeated_text.removal_report(docs),
        repeated_text.remove_repeats(docs),
        quality.quality_verdicts(docs, labels),
        languages.identify_languages(docs),
        languages.keep_identified(docs),
        packing.pack_texts(docs),
        encoding.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        html_text.extract_text(pages),
        url_filter.judge_urls(pages, url_filter.alias_links(pages), url_filter.RULES),
        vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
        licenses.scan_licenses(spark.createDataFrame([], "path string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
