"""Jobs that build and write the silver and gold datasets.

Each job writes its tables under an output root and returns what it wrote,
read back, so that callers see the stored result rather than a recomputed
plan. Writing also cuts the lineage between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions.ranking import competition_rank
from courtside.operators import analytics, extract, marts


def write_silver(spark: SparkSession, stored: DataFrame, root: str) -> DataFrame:
    """Write the silver player table as Parquet and return it."""
    path = f"{root}/silver_players"
    marts.silver_players(stored).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def career_leaderboard_job(spark: SparkSession, stored: DataFrame, weights: DataFrame, root: str,
                           scenario: str = "baseline") -> DataFrame:
    """Silver players, era z-scores and the gold leaderboard, each written in turn."""
    silver = write_silver(spark, stored, root)
    z_path = f"{root}/era_zscores"
    analytics.era_zscores(silver).write.mode("overwrite").parquet(z_path)
    z = spark.read.parquet(z_path)
    # Ranks compare stored scores: sums of doubles computed twice can differ in the last bit.
    scores_path = f"{root}/scores"
    analytics.weighted_score(silver, weights, scenario, z).where("score IS NOT NULL").write.mode("overwrite").parquet(scores_path)
    scores = spark.read.parquet(scores_path)
    board = analytics.rank_scores(scores).join(silver.select("player_id", "name", "era"), "player_id").select(
        "player_id", "name", "era", "raw_score", "score", "rank"
    )
    board_path = f"{root}/career_leaderboard"
    board.write.mode("overwrite").parquet(board_path)
    return spark.read.parquet(board_path)


def records_by_run(fresh: DataFrame, runs: DataFrame) -> DataFrame:
    """The record table after each run: every player's latest record up to it, with the run it came from.

    A record holds from its own run until the player's next one. ``runs`` has one
    row per run; a week adds one.
    """
    numbered = F.broadcast(runs.select("run_id", F.row_number().over(Window.orderBy("run_id")).alias("week")))
    last = F.broadcast(runs.agg(F.count("*").alias("last")))
    until = F.coalesce(F.lead("week").over(Window.partitionBy("player_id").orderBy("week")) - 1, F.col("last"))
    held = fresh.join(numbered, "run_id").crossJoin(last).withColumn("until", until).withColumnRenamed("run_id", "record_run_id")
    weeks = held.withColumn("week", F.explode(F.sequence("week", "until")))
    return weeks.join(numbered, "week").select("run_id", "week", "record_run_id", *schemas.RECORD_FIELDS)


def weekly_refresh_job(spark: SparkSession, fresh: DataFrame, runs: DataFrame, weights: DataFrame, root: str,
                       scenario: str = "baseline") -> DataFrame:
    """Silver players and a leaderboard for every crawl run, with each player's movement since the run before.

    ``fresh`` holds the records that each run fetched. A player whose fetch
    failed keeps the earlier record. Each run is scored on its own table only, so
    later runs never change earlier ones. Both tables are partitioned by run.
    """
    def store(df: DataFrame, name: str) -> DataFrame:
        # Rows of a run are gathered first: else every task would write a file for every run.
        df.hint("rebalance", F.col("run_id")).write.partitionBy("run_id").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}").select(df.columns)

    week = ("run_id",)
    silver = store(marts.silver_players(records_by_run(fresh, runs), keep=("run_id", "week", "record_run_id")), "silver_players")
    z = analytics.long_metrics(analytics.era_z_wide(silver, within=week), keep=("run_id", "player_id"))
    raw = analytics.raw_scores(z, weights.where(F.col("scenario") == scenario), week).withColumn("raw_score", F.round("raw_score", 9))
    scores = store(analytics.scaled_scores(raw, week), "scores")
    ranked = competition_rank(scores, "score", list(week), bucket=F.floor(F.col("score") * 10)).join(
        silver.select("run_id", "week", "record_run_id", "player_id", "name"), ["run_id", "player_id"])
    player = Window.partitionBy("player_id").orderBy("week")
    previous = F.when(F.lag("week").over(player) == F.col("week") - 1, F.lag("rank").over(player))
    return store(ranked.withColumn("previous_rank", previous).select(
        "run_id", "player_id", "name", "record_run_id", "score", "rank", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("rank_change")), "leaderboard")


def report_extract_job(spark: SparkSession, stored: DataFrame, weights: DataFrame, root: str) -> DataFrame:
    """The flat BI report, delivered as CSV with a header and as Parquet."""
    board = career_leaderboard_job(spark, stored, weights, f"{root}/gold")
    silver = spark.read.parquet(f"{root}/gold/silver_players")
    paths = marts.write_report(marts.report_extract(board, silver), f"{root}/report")
    return spark.read.parquet(paths["parquet"])


def star_schema_job(spark: SparkSession, stored: DataFrame, pages: DataFrame, root: str) -> DataFrame:
    """Player and era dimensions plus season and career facts (facts partitioned by era).

    Returns the check view: the facts joined back to one row per player and season.
    """
    silver = write_silver(spark, stored, root)
    totals = marts.season_totals(extract.season_rows(pages))
    model = marts.star_schema(silver, totals)
    for name in ("dim_player", "dim_era"):
        model[name].write.mode("overwrite").parquet(f"{root}/{name}")
    for name in ("fact_season", "fact_career"):
        model[name].write.mode("overwrite").partitionBy("era").parquet(f"{root}/{name}")
    # A fact without rows has no file to take a schema from.
    tables = {name: spark.read.schema(model[name].schema).parquet(f"{root}/{name}") for name in model if name != "check"}
    return marts.star_check(tables["fact_season"], tables["dim_player"], tables["fact_career"])
