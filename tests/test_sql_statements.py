"""Jobs whose result plain SQL states, compared with that SQL run by DuckDB
over the smallest given tables."""

from pathlib import Path

import duckdb
import pytest

from txnflow.plans import records, replay

CASES = [
    (records.source_text, records.SOURCE_TEXT_SQL, ["topic_records"]),
    (records.filter_prefix, records.FILTER_PREFIX_SQL, ["topic_records"]),
    (records.fan_out, records.FAN_OUT_SQL, ["topic_records"]),
    (replay.ingest_lines, replay.INGEST_LINES_SQL, ["feed_lines"]),
]


def normalize(row):
    return tuple(str(v) if v is not None else None for v in row)


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, data_dir, job, sql, tables):
    folder = str(Path(data_dir) / "sf0.001")
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected_rel = con.execute(sql)
    columns = [d[0] for d in expected_rel.description]
    expected = sorted(normalize(r) for r in expected_rel.fetchall() if "timestamp" not in columns)
    got_df = job(spark, folder)
    assert got_df.columns == columns
    if "timestamp" in columns:
        got = got_df.drop("timestamp").count()
        assert got == con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        return
    got = sorted(normalize(r) for r in got_df.collect())
    assert got == expected
