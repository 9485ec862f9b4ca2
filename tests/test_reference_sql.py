"""Each job against its reference SQL, run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from tickerpulse.plans import exports, ingest, sentiment

TABLES = ["messages", "prices", "watchlists", "user_messages", "user_lists", "responses", "symbol_pages"]


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    return con


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


KEYLESS = {
    "write_messages": (ingest.write_messages, ingest.STORE_ROWS_SQL),
    "export_active_users": (exports.export_active_users, exports.EXPORTED_USER_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(KEYLESS))
def test_keyless_job_matches_reference_sql(spark, data, name):
    job, sql = KEYLESS[name]
    expected = sorted(map(repr, duck(data).execute(sql).fetchall()))
    actual = sorted(map(repr, (tuple(r) for r in job(spark, data).collect())))
    assert actual == expected
