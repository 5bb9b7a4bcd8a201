"""Record-table maintenance jobs that write a new snapshot per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import records


def _snapshot(spark: SparkSession, df: DataFrame, root: str, batch_id: int | str) -> DataFrame:
    return spark.read.parquet(records.write_snapshot(df, root, batch_id))


def change_apply_job(spark: SparkSession, stored: DataFrame, changes: DataFrame, root: str,
                     batch_id: int | str = 1) -> DataFrame:
    """Apply the whole change feed (upserts and deletes by seq) as snapshot ``batch_id``."""
    return _snapshot(spark, records.apply_changes(stored, changes), root, batch_id)


def keyed_upsert_job(spark: SparkSession, stored: DataFrame, changes: DataFrame, root: str,
                     batch_id: int | str = 1) -> DataFrame:
    return _snapshot(spark, records.keyed_upsert(stored, changes), root, batch_id)


def keyed_delete_job(spark: SparkSession, stored: DataFrame, changes: DataFrame, root: str,
                     batch_id: int | str = 1) -> DataFrame:
    return _snapshot(spark, records.keyed_delete(stored, changes), root, batch_id)
