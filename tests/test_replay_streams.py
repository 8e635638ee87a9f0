"""Transaction files read as text and published as they land. The lines are
made up."""

import datetime
import json
import os
import random

import pyarrow as pa

from tests.bruteforce import judge
from tests.conftest import write_table
from txnflow.plans import replay
from txnflow.sources import topic
from txnflow.streaming import replay as live

LINES = pa.schema([("file_path", pa.string()), ("byte_offset", pa.int64()), ("line", pa.string())])
LOOKUP = pa.schema([("file_path", pa.string()), ("line_no", pa.int64()), ("text", pa.string())])


def made_up_lines(rng, n):
    def line():
        doc = {"MERCHANT_NO": rng.choice(["11112222", "33334444"]), "DIV": "0001", "COUNTRY": "UK", "RESPONSE_TIME": rng.randrange(9),
               "TRANSACTION_TIME": f"2024-06-0{rng.randrange(3, 5)} 00:{rng.randrange(20):02d}:00.000"}
        return rng.choice([json.dumps(doc), json.dumps(doc) + "\r", "", "é{bad", "\r"])

    return ["﻿" + json.dumps({"DIV": "1"})] + [line() for _ in range(n - 1)]


def test_text_files_are_numbered_across_their_pieces(spark, tmp_path):
    rng = random.Random(1)
    files = {"a.txt": made_up_lines(rng, 300), "b.txt": ["﻿x"], "c.txt": ["", "", "x y\u0085", "\r"], "d.txt": ["﻿﻿x", "y"]}
    for name, lines in files.items():
        # The last line of some files has no line feed.
        (tmp_path / name).write_bytes(("\n".join(lines) + "\n" * (name in "a.txt c.txt")).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = replay.read_text_files(spark, str(tmp_path)).collect()
        pieces = spark.read.text(str(tmp_path / "a.txt")).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert pieces > 3
    assert sorted((os.path.basename(r["file"]), r["line_no"], r["line"]) for r in found) == sorted((name, k + 1, line) for name, lines in files.items() for k, line in enumerate(lines))


def test_live_replay_of_lines_in_any_order(spark, tmp_path_factory):
    rng = random.Random(4)
    tables, out = tmp_path_factory.mktemp("tables"), str(tmp_path_factory.mktemp("out"))
    rows, keys, expected = [], [], {}
    for name in ("a", "b", "c"):
        at = 0
        for k, line in enumerate(made_up_lines(rng, 40)):
            rows.append({"file_path": name, "byte_offset": at, "line": line})
            keys.append((str(k + 1), line.removesuffix("\r")))
            at += len(line.encode()) + 1
            reason, info = judge(line.removesuffix("\r").removeprefix("﻿"))
            if reason is None:
                status = "A" if info["parts"][0] == "11112222" else None
                expected.setdefault((info["key"], info["millis"] // 300_000, status), []).append(info["measure"])
    rng.shuffle(rows)
    folder = tables / "feed_lines.parquet"
    folder.mkdir()
    lookup_rows = [{"file_path": "l", "line_no": k + 1, "text": t} for k, t in enumerate(["Id,Status,Description", "111122220001,A,open"])]
    write_table(tables, "lookup_lines", lookup_rows, LOOKUP)

    def landed(*numbers):
        for k in numbers:
            write_table(folder, f"part-{k}", rows[k::4], LINES)
        return spark.readStream.schema(live.LINES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(folder))

    # The jobs stop after two files and go on with the others.
    first = live.live_replay_stream(spark, str(tables), out, source=landed(0, 1))
    assert sum(r["records"] for r in first.collect()) < sum(map(len, expected.values()))
    found = live.live_replay_stream(spark, str(tables), out, source=landed(2, 3)).collect()
    assert {(r["key"], int(r["window_start"].replace(tzinfo=datetime.timezone.utc).timestamp()) // 300, r["Status"]): (r["records"], r["max"], round(r["avg"], 9)) for r in found} == {
        (key, window, status): (len(m), max(m), round(sum(m) / len(m), 9)) for (key, window, status), m in expected.items()
    }
    written = spark.read.schema(topic.ENVELOPE_SCHEMA).parquet(f"{out}/publisher/topic").collect()
    assert sorted((r["key"], r["value"]) for r in written) == sorted(keys)
    assert len({(r["partition"], r["offset"]) for r in written}) == len(rows)
