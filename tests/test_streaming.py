"""Streaming jobs: restarted runs over landing folders end equal to the batch results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators import ingest
from courtside.sources.tables import Tables
from courtside.streaming import jobs as streaming


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def _land(df, order, folder, parts):
    """Split ``df`` by ``order`` into ``parts`` files appended to ``folder`` one after another."""
    numbered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        numbered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01")


def test_fetch_outcomes_stream_resumes(spark, tables, tmp_path):
    log = tables.fetch_log
    early = log.where(F.col("fetch_id") % 2 == 0)
    late = log.where(F.col("fetch_id") % 2 == 1)
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    # Half of the log lands first (in three files), the job stops, the rest lands and the job restarts.
    _land(early, "fetch_id", src, 3)
    streaming.fetch_outcomes_stream(spark, src, table, ckpt)
    _land(late, "fetch_id", src, 2)
    got = streaming.fetch_outcomes_stream(spark, src, table, ckpt)
    cols = ["run_id", "url", "outcome", "attempts", "status", "fetch_id", "requested_at", "html"]
    assert _rows(got, cols) == _rows(ingest.fetch_outcomes(log), cols)
    # A rerun with nothing new changes nothing.
    again = streaming.fetch_outcomes_stream(spark, src, table, ckpt)
    assert _rows(again, cols) == _rows(got, cols)


def test_run_status_stream_counts_every_row(spark, tables, tmp_path):
    log = tables.fetch_log
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(log.where(F.col("fetch_id") <= 300), "fetch_id", src, 2)
    streaming.run_status_stream(spark, src, table, ckpt)
    _land(log.where(F.col("fetch_id") > 300), "fetch_id", src, 2)
    got = streaming.run_status_stream(spark, src, table, ckpt)
    want = log.groupBy("run_id", ingest.status_class(F.col("status")).alias("status_class")).agg(
        F.count("*").alias("log_rows"))
    cols = ["run_id", "status_class", "log_rows"]
    assert _rows(got, cols) == _rows(want, cols)


def test_incremental_refresh_equals_rebuild(spark, tables, tmp_path):
    pages, roster, stored = tables.player_pages, tables.roster, tables.stored_players
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(pages, "landed_at", src, 3)
    got = streaming.incremental_refresh(spark, roster, stored, src, table, ckpt)
    fresh = ingest.page_records(roster, pages)
    latest = ingest.latest_per_url(pages.select("url", "fetched_at", "page_id"))
    fresh = fresh.join(latest.select("url", "fetched_at"), "url")
    kept = stored.join(fresh.select("player_id"), "player_id", "left_anti").select(
        *schemas.RECORD_FIELDS, F.lit(None).cast("timestamp").alias("fetched_at"))
    want = kept.unionByName(fresh.select(*schemas.RECORD_FIELDS, "fetched_at"))
    cols = schemas.RECORD_FIELDS + ["fetched_at"]
    g, w = _rows(got, cols), _rows(want, cols)
    assert g == w
    assert not any(isinstance(v, float) and math.isnan(v) for row in g for v in row)


def test_a_batch_writes_its_own_rows_only(spark, tables, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(tables.player_changes.where("seq % 50 > 0"), "seq", src, 1)
    streaming.change_stream_apply(spark, tables.stored_players, src, table, ckpt)
    late = tables.player_changes.where("seq % 50 = 0")
    _land(late, "seq", src, 1)
    streaming.change_stream_apply(spark, tables.stored_players, src, table, ckpt)
    written = spark.read.parquet(f"{table}/batch=1")
    assert written.count() == late.select("player_id").distinct().count() > 0


def test_an_empty_source_gives_the_stored_table(spark, tables, tmp_path):
    src = str(tmp_path / "src")
    tables.player_changes.limit(0).write.parquet(src)
    got = streaming.change_stream_apply(spark, tables.stored_players, src, str(tmp_path / "table"), str(tmp_path / "ckpt"))
    assert _rows(got, schemas.RECORD_FIELDS) == _rows(tables.stored_players, schemas.RECORD_FIELDS)
