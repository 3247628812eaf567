"""Results at the limits of floating-point and line-end handling."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventflow.functions.arith import div_trunc
from eventflow.functions.text import java_trim


def test_division_truncates_exactly(spark):
    n = 3_000_000
    rows = [(1772409600000 * n + n - 1, n, 1772409600000), (-7, 2, -3), (7, 2, 3), (1, 0, None)]
    df = spark.createDataFrame(rows, "a long, b long, want long")
    got = df.select(div_trunc(F.col("a").cast("decimal(38,0)"), F.col("b")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_trim_keeps_blanks_before_a_line_separator(spark):
    got = spark.createDataFrame([(" abc \u2028",)], "s string").select(java_trim("s").alias("s")).first()
    assert got.s == "abc \u2028"
