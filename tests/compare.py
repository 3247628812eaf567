"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 9))
    if isinstance(v, dict):
        return (2, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return (2, tuple(_norm(x) for x in v))
    return (1, v)


def normalized(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(got, want) -> None:
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first difference: {a} != {b}"


def shuffles_of(df, column):
    """How many shuffles carry ``column``."""
    plan = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    nodes = [n.splitlines() for n in plan.split("\n\n")]
    return sum(n[0].endswith(" Exchange") and f"{column}#" in n[1] for n in nodes if len(n) > 1)
