"""Every job that has equivalent SQL returns the same rows as that SQL run in
DuckDB over the same tables: the regular tables and the small table set with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from eventflow.plans import (
    click_lateness,
    click_rows,
    click_running,
    click_windows,
    exports,
    feeds,
    journeys,
    sequences,
    text_lines,
)
from tests.compare import assert_same_rows

MODULES = [text_lines, click_rows, click_windows, click_running, click_lateness, feeds, journeys, sequences, exports]
TABLES = ["click_log", "raw_lines", "order_events", "app_payments", "provider_payments",
          "login_events", "user_actions", "action_rules"]


def _function_for(module, const: str):
    base = const[: -len("_SQL")].lower()
    for name in (base, base + "_job"):
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = []
for _m in MODULES:
    for _c in dir(_m):
        if _c.endswith("_SQL") and not _c.startswith("_"):
            _f = _function_for(_m, _c)
            if _f is not None:
                CASES.append(pytest.param(_f, getattr(_m, _c), id=_c[:-4].lower()))

# periodic_pv's equivalent SQL is a recursive search that is slow on the
# larger tables; it runs on the smallest table set only.
SLOW_SQL = {"periodic_pv"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    base = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return request.param, base, con


@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_equivalent_sql(spark, tables, job, sql):
    label, base, con = tables
    if job.__name__ in SLOW_SQL and label != "sf0.001":
        pytest.skip("equivalent SQL too slow at this scale")
    got = job(spark, base).collect()
    want = con.execute(sql).fetchall()
    assert_same_rows(got, want)
