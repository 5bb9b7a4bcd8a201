"""Silver and gold models: the silver player table, season totals, the star schema and rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import schemas

SPAN = r"^([0-9]{4})-([0-9]{4}|Present)$"
ERA_WIDTH = 10


def primary_position(position: Column) -> Column:
    """Text before ' and ', else the whole position; case kept."""
    return F.substring_index(position, " and ", 1)


def silver_players(stored: DataFrame, era_width: int = ERA_WIDTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored records with missing accolades set to 0 and the career span split; ``keep`` names further columns.

    ``first_year``, ``last_year`` (NULL while active), ``is_active`` and the
    debut ``era`` (``era_width * floor(first_year / era_width)``) are set only
    when ``years_active`` reads ``YYYY-YYYY`` or ``YYYY-Present``.
    """
    years = F.col("years_active")
    ok = years.rlike(SPAN)
    first = F.when(ok, F.regexp_extract(years, SPAN, 1).cast("int"))
    closing = F.regexp_extract(years, SPAN, 2)
    cols = []
    for f in schemas.RECORD_FIELDS:
        if f in schemas.ACCOLADE_FIELDS:
            cols.append(F.coalesce(F.col(f), F.lit(0)).alias(f))
        else:
            cols.append(F.col(f))
    return stored.select(
        *keep,
        *cols,
        first.alias("first_year"),
        F.when(ok & (closing != "Present"), closing.cast("int")).alias("last_year"),
        F.when(ok, closing == "Present").alias("is_active"),
        (F.floor(first / era_width) * era_width).cast("int").alias("era"),
    )


def season_totals(seasons: DataFrame) -> DataFrame:
    """One total row per url and season: the row whose team_id ends in 'TM', else the first row."""
    pick = F.struct(
        (~F.coalesce(F.col("team_id").endswith("TM"), F.lit(False))).alias("not_total"),
        "row_no",
        "player_id",
        "team_id",
        "games_played",
        "points_per_game",
        "rebounds_per_game",
        "assists_per_game",
    )
    return (
        seasons.groupBy("url", "season_year")
        .agg(F.min(pick).alias("t"))
        .select("url", "season_year", "t.player_id", "t.team_id", "t.row_no", "t.games_played",
                "t.points_per_game", "t.rebounds_per_game", "t.assists_per_game")
    )


def season_index(totals: DataFrame) -> DataFrame:
    """Season totals as a percentage of the league's level in the same year.

    The league's level is the mean weighted by games. There is one row of levels
    per calendar year, so they are broadcast.
    """
    rates = {"points": "points_per_game", "rebounds": "rebounds_per_game", "assists": "assists_per_game"}
    league = totals.groupBy("season_year").agg(*[games_weighted(rate).alias(f"league_{name}") for name, rate in rates.items()])
    index = [F.try_divide(100 * F.col(rate), F.col(f"league_{name}")).alias(f"{name}_index") for name, rate in rates.items()]
    return totals.join(F.broadcast(league), "season_year").select("url", "season_year", "player_id", "games_played", *index)


def star_schema(silver: DataFrame, totals: DataFrame) -> dict[str, DataFrame]:
    """Player and era dimensions, season and career facts, and the joined check view."""
    dim_player = silver.select("player_id", "name", "position", primary_position(F.col("position")).alias(
        "primary_position"), "first_year", "last_year", "is_active", "era")
    dim_era = (
        silver.where(F.col("era").isNotNull())
        .groupBy("era")
        .agg(F.count("*").alias("players"), F.min("first_year").alias("first_debut"),
             F.max("first_year").alias("last_debut"))
    )
    fact_season = totals.join(silver.select("player_id", "era"), "player_id").select(
        "player_id", "season_year", "era", "team_id", "games_played", "points_per_game", "rebounds_per_game",
        "assists_per_game",
    )
    fact_career = silver.select("player_id", "era", *schemas.METRICS)
    return {"dim_player": dim_player, "dim_era": dim_era, "fact_season": fact_season,
            "fact_career": fact_career, "check": star_check(fact_season, dim_player, fact_career)}


def star_check(fact_season: DataFrame, dim_player: DataFrame, fact_career: DataFrame) -> DataFrame:
    """Season facts joined back to the player dimension and career facts, one row per player and season."""
    return (
        fact_season.join(dim_player.select("player_id", "position"), "player_id")
        .join(fact_career.select("player_id", F.col("games_played").alias("career_games")), "player_id")
        .select("player_id", "season_year", "era", "position", "games_played", "points_per_game",
                "rebounds_per_game", "assists_per_game", "career_games")
    )


def games_weighted(metric: str, games: str = "games_played") -> Column:
    """Mean of ``metric`` weighted by games, over rows where both are present; NULL if none."""
    g = F.col(games)
    both = F.col(metric).isNotNull() & g.isNotNull()
    return F.try_divide(F.sum(F.when(both, F.col(metric) * g)), F.sum(F.when(both, g)))


def default_rollup_metrics() -> dict[str, Column]:
    """The named aggregates of the standard rollup, in output order."""
    return {
        "players": F.count("*"),
        "games": F.sum("games_played").cast("bigint"),
        "points_per_game": games_weighted("points_per_game"),
        "true_shooting_pct": games_weighted("true_shooting_pct"),
        "championships": F.sum("championships").cast("bigint"),
        "mvp_awards": F.sum("mvp_awards").cast("bigint"),
    }


def metric_rollup(silver: DataFrame, metrics: dict[str, Column] | None = None,
                  dims: tuple[str, ...] = ("era", "position")) -> DataFrame:
    """Named aggregates over every combination of the dimensions (a cube), with its level.

    ``level`` is the grouping id: with the default dimensions, 0 is per (era,
    position), 1 per era, 2 per position and 3 the grand total. ``position``
    is the primary position. Per-game rates are weighted by games.
    """
    metrics = metrics or default_rollup_metrics()
    base = silver.withColumn("position", primary_position(F.col("position")))
    out = base.cube(*dims).agg(F.grouping_id().alias("level"), *[agg.alias(name) for name, agg in metrics.items()])
    return out.select(F.col("level").cast("int"), *dims, *metrics)


def report_extract(leaderboard: DataFrame, silver: DataFrame) -> DataFrame:
    """Flat table of scores with player facts for BI tools."""
    facts = silver.select("player_id", "position", "games_played", "points_per_game", "championships",
                          "mvp_awards")
    return leaderboard.join(facts, "player_id").select(
        "player_id", "name", "era", "position", "games_played", "points_per_game", "championships",
        "mvp_awards", "score", "rank",
    )


def write_report(report: DataFrame, root: str) -> dict[str, str]:
    """Deliver the report as CSV with a header row and as Parquet."""
    paths = {"csv": f"{root}/csv", "parquet": f"{root}/parquet"}
    report.write.mode("overwrite").option("header", True).csv(paths["csv"])
    report.write.mode("overwrite").parquet(paths["parquet"])
    return paths


# Independent statements in DuckDB SQL over the input tables, used by the tests.
SILVER_PLAYERS_SQL = """
SELECT player_id, name, url, games_played, points_per_game, rebounds_per_game, assists_per_game,
  true_shooting_pct, player_efficiency_rating, box_plus_minus, win_shares, win_shares_per_48,
  value_over_replacement, coalesce(championships, 0) AS championships, coalesce(mvp_awards, 0) AS mvp_awards,
  coalesce(all_star_selections, 0) AS all_star_selections, coalesce(all_nba_selections, 0) AS all_nba_selections,
  position, years_active,
  CASE WHEN regexp_full_match(years_active, '[0-9]{4}-([0-9]{4}|Present)')
       THEN CAST(substr(years_active, 1, 4) AS INTEGER) END AS first_year,
  CASE WHEN regexp_full_match(years_active, '[0-9]{4}-[0-9]{4}')
       THEN CAST(substr(years_active, 6, 4) AS INTEGER) END AS last_year,
  CASE WHEN regexp_full_match(years_active, '[0-9]{4}-([0-9]{4}|Present)')
       THEN years_active LIKE '%Present' END AS is_active,
  CASE WHEN regexp_full_match(years_active, '[0-9]{4}-([0-9]{4}|Present)')
       THEN CAST(10 * floor(CAST(substr(years_active, 1, 4) AS INTEGER) / 10) AS INTEGER) END AS era
FROM stored_players
"""

METRIC_ROLLUP_SQL = f"""
WITH s AS ({SILVER_PLAYERS_SQL}),
b AS (SELECT era, CASE WHEN strpos(position, ' and ') > 0 THEN substr(position, 1, strpos(position, ' and ') - 1)
                       ELSE position END AS position,
             games_played, points_per_game, true_shooting_pct, championships, mvp_awards FROM s)
SELECT CAST(grouping(era, position) AS INTEGER) AS level, era, position, count(*) AS players,
  CAST(sum(games_played) AS BIGINT) AS games,
  sum(points_per_game * games_played) FILTER (WHERE points_per_game IS NOT NULL AND games_played IS NOT NULL)
    / sum(games_played) FILTER (WHERE points_per_game IS NOT NULL AND games_played IS NOT NULL) AS points_per_game,
  sum(true_shooting_pct * games_played) FILTER (WHERE true_shooting_pct IS NOT NULL AND games_played IS NOT NULL)
    / sum(games_played) FILTER (WHERE true_shooting_pct IS NOT NULL AND games_played IS NOT NULL)
    AS true_shooting_pct,
  CAST(sum(championships) AS BIGINT) AS championships, CAST(sum(mvp_awards) AS BIGINT) AS mvp_awards
FROM b GROUP BY CUBE (era, position)
"""

