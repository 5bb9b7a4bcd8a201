"""Season rankings and forecasts, selections of metrics, trusted records and request counts on rows built here."""

from __future__ import annotations

import datetime as dt
import re
import statistics

import pytest
from pyspark.sql import functions as F

from courtside import jobs
from courtside.operators import requests
from courtside.schemas import TABLES
from courtside.streaming import jobs as streaming


def _page(per_game: str, advanced: str) -> str:
    row = lambda season, cells: f"<tr><th data-stat=\"season\">{season}</th>{''.join(f'<td data-stat={chr(34)}{k}{chr(34)}>{v}</td>' for k, v in cells.items())}</tr>"
    table = lambda name, rows: f"<table id=\"{name}\"><tbody>{''.join(row(*r) for r in rows)}</tbody></table>"
    return f"<html>{table('per_game', per_game)}<!-- {table('advanced', advanced)} --></html>"


def _seasons():
    """Made-up season totals: 40 players over 12 years, with gaps and missing values."""
    return [(f"u{p}", year, f"p{p}", None if p == 7 else 10 + (p * 7 + year) % 70, *(
        None if (p + year + s) % 11 == 0 or s == 7 and year < 1994 else float((p * (s + 3) + year * p) % 37) / 2 for s in range(8)))
        for p in range(40) for year in range(1990, 2002) if (p + year) % 5]


def test_requests_sent_again_count_once_in_any_order(spark, scratch):
    monday = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
    at = lambda seconds: monday + dt.timedelta(seconds=seconds)
    sent = [(1, 3598.9), (2, 3600.4), (3, 3601.9), (4, 3604.0), (5, 3604.0), (6, 3606.0), (7, 3608.1), (8, -1.0), (9, 0.9)]
    rows = [(key, at(s), "similar", "a", None, 5) for key, s in sent] + [
        (20, at(0), "compare", "a", "b", None), (21, at(1), "compare", "b", "b", None), (22, at(2), "compare", "x", None, None)]
    roster = spark.createDataFrame([("a",), ("a",), ("b",)], "player_id string")
    want = {(monday.date() - dt.timedelta(7), "a", 1, 0, 1), (monday.date(), "a", 4, 1, 1), (monday.date(), "b", 2, 0, 2)}
    frame = spark.createDataFrame(rows, TABLES["app_requests"])
    assert set(map(tuple, requests.trending_players(frame, roster).collect())) == want
    for part in (2, 0, 1):  # late deliveries, with a stop after each
        frame.where(F.col("request_id") % 3 == part).write.mode("append").parquet(f"{scratch}/in")
        got = streaming.trending_players(spark, roster, f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint")
    assert set(map(tuple, got.collect())) == want


def test_career_games_are_checked_without_reading_other_fields(spark, data_dir):
    plan = jobs.season_career_consistency(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "pts_per_g" in plan and "Position:" not in plan and "Champ" not in plan
