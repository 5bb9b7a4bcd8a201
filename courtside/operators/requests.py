"""What the app's users ask for: weekly request counts per player, each re-sent request counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.ranking import competition_rank

REQUEST = ["kind", "player_id", "other_player_id", "k"]
RESEND_SECONDS = 2
SLOT_SECONDS = 3600


def requests_sent(requests: DataFrame) -> DataFrame:
    """The columns by which re-sent requests are told."""
    return requests.select("request_id", "requested_at", *REQUEST)


def first_requests(requests: DataFrame) -> DataFrame:
    """Requests without their re-sends: equal ones at most two seconds after another one.

    Equal requests are compared within an hour, so a player whom everybody asks for is spread over many
    tasks. The last two seconds of an hour are also shown to the next hour.
    """
    micros = F.unix_micros("requested_at")
    slot = lambda at: F.floor(at / F.lit(SLOT_SECONDS * 1_000_000))
    slots = F.array_distinct(F.array(slot(micros), slot(micros + RESEND_SECONDS * 1_000_000)))
    shown = requests.withColumns({"at": micros, "own": slot(micros)}).withColumn("slot", F.explode(slots))
    before = F.lag("at").over(Window.partitionBy(*REQUEST, "slot").orderBy("at", "request_id"))
    again = F.coalesce(F.col("at") - before <= RESEND_SECONDS * 1_000_000, F.lit(False))
    return shown.withColumn("again", again).where((F.col("slot") == F.col("own")) & ~F.col("again")).select(requests.columns)


def trending_players(requests: DataFrame, roster: DataFrame) -> DataFrame:
    """Requests per week (from Monday, UTC) and roster player, with the week before and the rank within the week."""
    day = F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int")
    monday = F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))
    named = F.array_distinct(F.array("player_id", "other_player_id"))
    weekly = (
        first_requests(requests).select(monday.alias("week"), F.explode(named).alias("player_id"))
        .groupBy("week", "player_id").agg(F.count("*").alias("requests"))
        .join(roster.select("player_id").distinct(), "player_id", "left_semi")
    )
    by_week = Window.partitionBy("player_id").orderBy("week")
    follows = F.lag("week").over(by_week) == F.date_sub("week", 7)
    weekly = weekly.withColumn("previous_requests", F.when(follows, F.lag("requests").over(by_week)).otherwise(F.lit(0)))
    return competition_rank(weekly, "requests", ["week"]).select("week", "player_id", "requests", "previous_requests", "rank")


TRENDING_PLAYERS_SQL = """
WITH timed AS (
  SELECT *, lag(requested_at) OVER (PARTITION BY kind, player_id, other_player_id, k ORDER BY requested_at, request_id) AS before
  FROM app_requests),
counted AS (SELECT * FROM timed WHERE before IS NULL OR requested_at - before > INTERVAL 2 SECOND),
named AS (
  SELECT requested_at, player_id FROM counted
  UNION ALL SELECT requested_at, other_player_id FROM counted WHERE other_player_id IS DISTINCT FROM player_id),
weekly AS (
  SELECT CAST(date_trunc('week', requested_at AT TIME ZONE 'UTC') AS DATE) AS week, player_id, count(*) AS requests
  FROM named WHERE player_id IN (SELECT player_id FROM roster) GROUP BY ALL)
SELECT w.week, w.player_id, w.requests, coalesce(p.requests, 0) AS previous_requests,
  CAST(rank() OVER (PARTITION BY w.week ORDER BY w.requests DESC) AS INT) AS rank
FROM weekly w LEFT JOIN weekly p ON p.player_id = w.player_id AND p.week = w.week - 7
"""
