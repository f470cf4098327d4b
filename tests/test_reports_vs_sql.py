"""Every report with reference SQL equals DuckDB's answer over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from topicmill.plans import ingest, oracles, reports
from conftest import normalized

TABLES = ("reviews", "businesses", "lexicon", "run_grids")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(oracles.oracle_queries()))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    module = reports if hasattr(reports, name) else ingest
    got = getattr(module, name)(spark, data_dir)
    con = duck(data_dir)
    want = con.execute(oracles.oracle_queries()[name]).fetchall()
    assert [f.name for f in got.schema.fields] == [d[0] for d in con.description]
    g, w = normalized(got.collect()), normalized(want)
    assert len(g) == len(w)
    assert g == w
