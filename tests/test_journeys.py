"""Journeys worked out by hand, and the daily table across reruns."""

from __future__ import annotations

from eventflow.operators.joins import latest_before
from eventflow.plans import journeys
from eventflow.sources.tables import CLICK_SCHEMA
from tests.compare import shuffles_of


def _save(spark, folder, rows):
    spark.createDataFrame(rows, CLICK_SCHEMA).write.mode("overwrite").parquet(f"{folder}/click_log.parquet")
    return str(folder)


def test_moves_within_a_session(spark, tmp_path):
    base = _save(spark, tmp_path, [
        (1, "u", "a", 0, 1), (2, "u", "a", 0, 2),  # a redelivery
        (3, "u", None, 1_500, 3), (4, "u", "b", 3_000, 4),  # kept together by the click without a url
        (5, "u", "a", 5_001, 5),  # 2,001 ms later: a new session
        (6, "u", "a", 5_001 + 60_000, 6), (7, "u", "a", 5_001 + 62_000, 7),  # exactly 2,000 ms apart
    ])
    got = {(r["from_url"], r["to_url"]): (r["cnt"], r["share"]) for r in journeys.page_transitions(spark, base).collect()}
    assert got == {("a", "b"): (1, 0.5), ("a", "a"): (1, 0.5)}
    # The clicks, twice those of busy users for their totals, the moves and the shares.
    assert shuffles_of(journeys.page_transitions(spark, base), "url") == 5


def test_latest_event_at_or_before(spark):
    rows = spark.createDataFrame([("k", 5), ("k", 100_000), ("k", 4), ("other", 9)], "k string, at long")
    events = spark.createDataFrame([("k", 5, 1, "x"), ("k", 5, 2, None), ("k", 100_001, 3, "z")], "k string, ts long, seq long, v string")
    found = latest_before(rows, events, "k", "at", ["ts", "seq"], 1_000).collect()
    assert {(r["k"], r["at"]): r["latest"] and tuple(r["latest"]) for r in found} == {
        ("k", 5): (5, 2, None), ("k", 100_000): (5, 2, None), ("k", 4): None, ("other", 9): None}


def test_rerun_replaces_only_its_days(spark, tmp_path):
    day = 86_400_000
    base = _save(spark, tmp_path / "in", [(1, " u", "./Cart/?x=1", 5, 5), (2, "u", "./cart", 6, 6), (3, "u", "./cart", day, 7)])
    table = str(tmp_path / "table")
    journeys.write_daily_traffic(journeys.daily_page_traffic(spark, base), table)
    again = journeys.daily_page_traffic(spark, base).where(f"day_start_ms = {day}")
    journeys.write_daily_traffic(again, table)
    rows = spark.read.parquet(table).select("day_start_ms", "page", "views", "visitors").collect()
    assert sorted(map(tuple, rows)) == [(0, "./cart", 2, 1), (day, "./cart", 1, 1)]
