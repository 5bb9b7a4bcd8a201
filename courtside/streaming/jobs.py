"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads its source with an explicit schema and folds every micro-batch to
one small row per key: the deciding attempt, the last change, the newest page.
The fold is written to ``<table>/batch=<id>``, so a batch writes its own rows
only, and a batch that was cut short is written again to the same folder. Folding
the rows of all batches once more gives the same result as folding the whole
source at once, whatever order or lateness its rows have; that is how a table is
read. Offsets are kept in a checkpoint folder, so a stopped job goes on where it
was. Jobs run with ``availableNow`` triggers: they consume everything that has
landed, in bounded batches, and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside import schemas
from courtside.operators import extract, ingest, records
from courtside.operators import requests as app


def _folded(spark: SparkSession, source: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame], table: str,
            checkpoint: str, max_files_per_trigger: int) -> DataFrame:
    """Fold all that has landed in ``source`` since the last run into ``table``; returns the folds of all batches."""
    empty = fold(spark.createDataFrame([], schema))
    empty.write.mode("ignore").parquet(f"{table}/batch=-1")

    def save(batch: DataFrame, batch_id: int) -> None:
        fold(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(empty.schema).parquet(table).select(empty.columns)


def fetch_outcomes_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Fetch outcomes kept while crawl-log files land. Page text is looked up in the landed log."""
    folds = _folded(spark, source, schemas.FETCH_LOG, ingest.fold_attempts, table, checkpoint, max_files_per_trigger)
    outcomes = ingest.outcomes_of(ingest.merge_attempts(folds))
    return ingest.with_page_text(outcomes, spark.read.schema(schemas.FETCH_LOG).parquet(source))


def run_status_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Running counts of crawl attempts per run and status class; a late row counts in its own run."""
    def count(log: DataFrame) -> DataFrame:
        return log.groupBy("run_id", ingest.status_class(F.col("status")).alias("status_class")).agg(F.count("*").alias("log_rows"))

    folds = _folded(spark, source, schemas.FETCH_LOG, count, table, checkpoint, max_files_per_trigger)
    return folds.groupBy("run_id", "status_class").agg(F.sum("log_rows").alias("log_rows"))


def change_stream_apply(spark: SparkSession, stored: DataFrame, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """The record table ``stored`` with a change feed applied as it lands; the greatest seq per player decides.

    Deletes are kept like other changes, so an older change that arrives later cannot bring a player back.
    """
    folds = _folded(spark, source, schemas.PLAYER_CHANGES, records.latest_change, table, checkpoint, max_files_per_trigger)
    return records.apply_changes(stored, folds)


def incremental_refresh(spark: SparkSession, roster: DataFrame, stored: DataFrame, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Records of newly landed pages upserted into ``stored``; the end state equals a batch rebuild.

    The newest page per player wins by ``(fetched_at, page_id)``, even when it lands before an older one.
    """
    folds = _folded(spark, source, schemas.PLAYER_PAGES, extract.latest_typed, table, checkpoint, max_files_per_trigger)
    newest = ingest.latest_per_url(folds, *schemas.EXTRACTED_FIELDS)
    fresh = ingest.roster_entries(roster).join(newest, "url").select(*schemas.RECORD_FIELDS, "fetched_at")
    kept = stored.join(fresh.select("player_id"), "player_id", "left_anti").select(schemas.RECORD_FIELDS)
    return fresh.unionByName(kept, allowMissingColumns=True)


def trending_players(spark: SparkSession, roster: DataFrame, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Weekly requests per player while the app's requests land.

    A late request can turn a later one into a re-send, so the few columns that tell them are kept of every request.
    """
    sent = _folded(spark, source, schemas.TABLES["app_requests"], app.requests_sent, table, checkpoint, max_files_per_trigger)
    return app.trending_players(sent, roster)
