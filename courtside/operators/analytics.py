"""Era-adjusted scores, leaderboards, what-if rankings, comparisons, peaks and quantiles.

Era statistics are aggregated once per era (combining map-side, so a crowded
era costs no more than any other) and broadcast back: there is one row per
debut decade, a number bounded by the four-digit year. No window ever spans a
whole era or the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions.ranking import competition_rank, top_k
from courtside.operators.marts import SILVER_PLAYERS_SQL, primary_position

METRICS = schemas.METRICS


def era_stats(silver: DataFrame, metrics: list[str] = METRICS, within: tuple[str, ...] = ()) -> DataFrame:
    """Per era (of each ``within`` group): mean, population standard deviation, minimum and maximum of every metric."""
    aggs = []
    for m in metrics:
        x = F.col(m).cast("double")
        aggs += [F.avg(x).alias(f"{m}__mean"), F.stddev_pop(x).alias(f"{m}__sd"),
                 F.min(x).alias(f"{m}__min"), F.max(x).alias(f"{m}__max")]
    return silver.where(F.col("era").isNotNull()).groupBy(*within, "era").agg(*aggs)


def z_expr(m: str) -> Column:
    x = F.col(m).cast("double")
    return (
        F.when(x.isNull() | F.col("era").isNull() | F.col(f"{m}__min").isNull(), F.lit(None).cast("double"))
        .when(F.col(f"{m}__min") == F.col(f"{m}__max"), F.lit(0.0))
        .otherwise(F.try_divide(x - F.col(f"{m}__mean"), F.col(f"{m}__sd")))
    )


def era_z_wide(silver: DataFrame, metrics: list[str] = METRICS, within: tuple[str, ...] = ()) -> DataFrame:
    """Silver players with ``<metric>`` values and ``z_<metric>`` z-scores side by side.

    ``within`` names columns that split the players into tables of their own, such as the weeks of a refresh.
    """
    stats = F.broadcast(era_stats(silver, metrics, within))
    joined = silver.join(stats, [*within, "era"], "left")
    return joined.select(
        *within,
        "player_id", "name", "era", "position",
        *[F.col(m).cast("double").alias(m) for m in metrics],
        *[z_expr(m).alias(f"z_{m}") for m in metrics],
    )


def long_metrics(wide: DataFrame, metrics: list[str] = METRICS, keep: tuple = ("player_id", "era")) -> DataFrame:
    """Unpivot ``(value, z)`` pairs of a wide table into one row per player and metric."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"z_{m}").alias("z"))
                      for m in metrics])
    return wide.select(*keep, F.inline(pairs))


def era_zscores(silver: DataFrame) -> DataFrame:
    """z = (x - era mean) / era population sd per player and metric; 0 when the era's values are all equal."""
    return long_metrics(era_z_wide(silver)).select("player_id", "era", "metric", "value", "z")


def normalised_weights(weights: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """Usable weights per scenario and metric.

    Names are trimmed and lower-cased, unknown metrics dropped, identical rows
    counted once, and different weights of one metric added up; only positive
    totals remain.
    """
    known = F.lower(F.trim(F.col("metric")))
    return (
        weights.dropDuplicates(["scenario", "metric", "weight"])
        .select("scenario", known.alias("metric"), "weight")
        .where(F.col("metric").isin(metrics))
        .groupBy("scenario", "metric")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("weight") > 0)
    )


def raw_scores(z_long: DataFrame, weights: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """``(scenario, player_id, raw_score)``, after any ``within`` columns: weighted mean of the non-NULL z-scores."""
    w = normalised_weights(weights)  # at most one row per scenario and metric
    present = z_long.where(F.col("z").isNotNull()).join(F.broadcast(w), "metric")
    return present.groupBy(*within, "scenario", "player_id").agg(
        (F.sum(F.col("weight") * F.col("z")) / F.sum("weight")).alias("raw_score")
    )


def scaled_scores(raw: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Min-max scale raw scores to 0..100 within each scenario (of each ``within`` group); 50 when all tie."""
    bounds = raw.groupBy(*within, "scenario").agg(F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi"))
    score = F.when(F.col("hi") == F.col("lo"), F.lit(50.0)).otherwise(
        100.0 * (F.col("raw_score") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    )
    return raw.join(F.broadcast(bounds), [*within, "scenario"]).select(*within, "scenario", "player_id", "raw_score", score.alias("score"))


def weighted_score(silver: DataFrame, weights: DataFrame, scenario: str = "baseline",
                   z: DataFrame | None = None) -> DataFrame:
    """0-to-100 score per silver player under one weight scenario; NULL when no weighted metric is present.

    ``z`` may pass era z-scores computed (or stored) earlier.
    """
    z = z if z is not None else era_zscores(silver)
    scored = scaled_scores(raw_scores(z, weights.where(F.col("scenario") == scenario)))
    return silver.select("player_id").join(scored.drop("scenario"), "player_id", "left").select(
        "player_id", "raw_score", "score"
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Competition rank over 0..100 scores, bucketed by tenths of a point."""
    return competition_rank(scores, "score", bucket=F.floor(F.col("score") * 10))


def leaderboard(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` players by score, then player_id; ties share a rank."""
    return top_k(scores, k, "score", "player_id").select("rank", "player_id", "score")


def position_leaderboard(scores: DataFrame, silver: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` per primary position."""
    pos = silver.select("player_id", primary_position(F.col("position")).alias("position")).where(
        F.col("position").isNotNull()
    )
    return top_k(scores.join(pos, "player_id"), k, "score", "player_id", by=["position"]).select(
        "position", "rank", "player_id", "score"
    )


def era_leaderboard(scores: DataFrame, silver: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` per debut era."""
    eras = silver.select("player_id", "era").where(F.col("era").isNotNull())
    return top_k(scores.join(eras, "player_id"), k, "score", "player_id", by=["era"]).select(
        "era", "rank", "player_id", "score"
    )


def what_if(silver: DataFrame, weights: DataFrame, k: int = 10, baseline: str = "baseline") -> DataFrame:
    """Top ``k`` of every weight scenario at once, with rank change against the baseline top ``k``."""
    z = era_zscores(silver)
    scores = scaled_scores(raw_scores(z, weights))
    tops = top_k(scores, k, "score", "player_id", by=["scenario"])
    # The baseline rank is read from the same small top-k rows (at most k per
    # scenario and player), so the scoring plan runs once rather than twice.
    by_player = Window.partitionBy("player_id")
    base = F.max(F.when(F.col("scenario") == baseline, F.col("rank"))).over(by_player)
    return tops.withColumn("baseline_rank", base).select(
        "scenario", F.col("rank").cast("int").alias("rank"), "player_id", "score",
        F.col("baseline_rank").cast("int").alias("baseline_rank"),
        (F.col("baseline_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def player_comparison(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Per compare request and metric: both values and z-scores, their difference and the leader."""
    wide = era_z_wide(silver)
    cols = [c for c in wide.columns if c not in ("player_id", "name", "era", "position")]
    a = wide.select(F.col("player_id").alias("player_id"), *[F.col(c).alias(f"a_{c}") for c in cols])
    b = wide.select(F.col("player_id").alias("other_player_id"), *[F.col(c).alias(f"b_{c}") for c in cols])
    req = requests.where(F.col("kind") == "compare").select("request_id", "player_id", "other_player_id")
    joined = req.join(a, "player_id").join(b, "other_player_id")
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"a_{m}").alias("value_a"), F.col(f"b_{m}").alias("value_b"),
                 F.col(f"a_z_{m}").alias("z_a"), F.col(f"b_z_{m}").alias("z_b"))
        for m in METRICS
    ])
    long = joined.select("request_id", F.inline(pairs))
    diff = F.col("z_a") - F.col("z_b")
    leader = F.when(diff > 0, "a").when(diff < 0, "b").when(diff == 0, "tie")
    return long.select("request_id", "metric", "value_a", "value_b", "z_a", "z_b", diff.alias("difference"),
                       leader.alias("leader"))


def peak_longevity(totals: DataFrame, span: int = 3) -> DataFrame:
    """Best mean points over ``span`` calendar seasons ending in a played season, and career length.

    The window runs per player over that player's seasons only.
    """
    w = Window.partitionBy("player_id").orderBy("season_year").rangeBetween(1 - span, 0)
    spans = totals.select(
        "player_id", "season_year", "games_played", "points_per_game",
        F.when(F.col("points_per_game").isNotNull(), F.avg("points_per_game").over(w)).alias("span_mean"),
    )
    # Means of different seasons can differ only by rounding noise; such spans count as tied, and the
    # earliest end year wins among them.
    best = F.max(F.when(F.col("span_mean").isNotNull(), F.struct(
        F.round("span_mean", 9).alias("key"), (-F.col("season_year")).alias("neg"), F.col("span_mean"))))
    return spans.groupBy("player_id").agg(
        best.alias("b"),
        F.count_distinct("season_year").alias("seasons_played"),
        F.sum(F.coalesce(F.col("games_played"), F.lit(0))).cast("bigint").alias("total_games"),
    ).select(
        "player_id", F.col("b.span_mean").alias("peak"), (-F.col("b.neg")).cast("int").alias("peak_end_year"),
        "seasons_played", "total_games",
    )


def peak_leaderboard(peaks: DataFrame, k: int = 10) -> DataFrame:
    return top_k(peaks, k, "peak", "player_id").select("rank", "player_id", "peak")


def era_metric_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median per era and metric, with exact counts.

    Quantile sketches merge across partitions, so a crowded era is summarised
    map-side like any other.
    """
    long = long_metrics(
        silver.where(F.col("era").isNotNull()).select("player_id", "era", *[F.col(m).cast("double").alias(m)
                                                                              for m in METRICS],
                                                       *[F.lit(None).cast("double").alias(f"z_{m}") for m in METRICS]),
    )
    return long.groupBy("era", "metric").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select("era", "metric", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
             F.col("q")[2].alias("p75"))


# Independent statements in DuckDB SQL over the input tables, used by the tests.
_UNPIVOT = " UNION ALL ".join(
    f"SELECT player_id, era, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM silver" for m in METRICS
)

ERA_ZSCORES_SQL = f"""
WITH silver AS ({SILVER_PLAYERS_SQL}),
long AS ({_UNPIVOT}),
stats AS (SELECT era, metric, avg(value) AS mu, stddev_pop(value) AS sd, min(value) AS lo, max(value) AS hi
          FROM long WHERE era IS NOT NULL GROUP BY era, metric)
SELECT l.player_id, l.era, l.metric, l.value,
  CASE WHEN l.value IS NULL OR l.era IS NULL THEN NULL WHEN s.lo = s.hi THEN 0.0
       ELSE (l.value - s.mu) / s.sd END AS z
FROM long l LEFT JOIN stats s ON l.era = s.era AND l.metric = s.metric
"""

SCENARIO_SCORES_SQL = f"""
WITH z AS ({ERA_ZSCORES_SQL}),
w AS (SELECT scenario, lower(trim(metric)) AS metric, sum(weight) AS weight
      FROM (SELECT DISTINCT scenario, metric, weight FROM weight_scenarios)
      WHERE lower(trim(metric)) IN ({", ".join(repr(m) for m in METRICS)})
      GROUP BY ALL HAVING sum(weight) > 0),
raw AS (SELECT w.scenario, z.player_id, sum(w.weight * z.z) / sum(w.weight) AS raw_score
        FROM z JOIN w ON z.metric = w.metric WHERE z.z IS NOT NULL GROUP BY ALL),
b AS (SELECT scenario, min(raw_score) AS lo, max(raw_score) AS hi FROM raw GROUP BY scenario)
SELECT r.scenario, r.player_id, r.raw_score,
  CASE WHEN b.hi = b.lo THEN 50.0 ELSE 100.0 * (r.raw_score - b.lo) / (b.hi - b.lo) END AS score
FROM raw r JOIN b ON r.scenario = b.scenario
"""

WEIGHTED_SCORE_SQL = f"""
WITH s AS ({SCENARIO_SCORES_SQL})
SELECT p.player_id, s.raw_score, s.score FROM stored_players p
LEFT JOIN (SELECT * FROM s WHERE scenario = 'baseline') s ON p.player_id = s.player_id
"""

LEADERBOARD_SQL = f"""
WITH s AS (SELECT * FROM ({WEIGHTED_SCORE_SQL}) WHERE score IS NOT NULL)
SELECT CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank, player_id, score
FROM s QUALIFY row_number() OVER (ORDER BY score DESC, player_id) <= 10
"""

POSITION_LEADERBOARD_SQL = f"""
WITH s AS (SELECT * FROM ({WEIGHTED_SCORE_SQL}) WHERE score IS NOT NULL),
p AS (SELECT player_id, CASE WHEN strpos(position, ' and ') > 0 THEN substr(position, 1, strpos(position, ' and ') - 1)
                             ELSE position END AS position FROM stored_players),
j AS (SELECT p.position, s.player_id, s.score FROM s JOIN p ON s.player_id = p.player_id WHERE p.position IS NOT NULL)
SELECT position, CAST(rank() OVER (PARTITION BY position ORDER BY score DESC) AS INTEGER) AS rank, player_id, score
FROM j QUALIFY row_number() OVER (PARTITION BY position ORDER BY score DESC, player_id) <= 5
"""

ERA_LEADERBOARD_SQL = f"""
WITH s AS (SELECT * FROM ({WEIGHTED_SCORE_SQL}) WHERE score IS NOT NULL),
e AS (SELECT player_id, era FROM ({SILVER_PLAYERS_SQL}) WHERE era IS NOT NULL),
j AS (SELECT e.era, s.player_id, s.score FROM s JOIN e ON s.player_id = e.player_id)
SELECT era, CAST(rank() OVER (PARTITION BY era ORDER BY score DESC) AS INTEGER) AS rank, player_id, score
FROM j QUALIFY row_number() OVER (PARTITION BY era ORDER BY score DESC, player_id) <= 3
"""

WHAT_IF_SQL = f"""
WITH s AS ({SCENARIO_SCORES_SQL}),
t AS (SELECT scenario, CAST(rank() OVER (PARTITION BY scenario ORDER BY score DESC) AS INTEGER) AS rank, player_id, score
      FROM s QUALIFY row_number() OVER (PARTITION BY scenario ORDER BY score DESC, player_id) <= 10)
SELECT t.scenario, t.rank, t.player_id, t.score, b.rank AS baseline_rank, b.rank - t.rank AS rank_change
FROM t LEFT JOIN (SELECT * FROM t WHERE scenario = 'baseline') b ON t.player_id = b.player_id
"""

CAREER_LEADERBOARD_SQL = f"""
WITH s AS (SELECT * FROM ({WEIGHTED_SCORE_SQL}) WHERE score IS NOT NULL),
v AS ({SILVER_PLAYERS_SQL})
SELECT s.player_id, v.name, v.era, s.raw_score, s.score,
  CAST(rank() OVER (ORDER BY s.score DESC) AS INTEGER) AS rank
FROM s JOIN v ON s.player_id = v.player_id
"""

PLAYER_COMPARISON_SQL = f"""
WITH z AS ({ERA_ZSCORES_SQL}),
r AS (SELECT request_id, player_id, other_player_id FROM app_requests WHERE kind = 'compare')
SELECT r.request_id, a.metric, a.value AS value_a, b.value AS value_b, a.z AS z_a, b.z AS z_b,
  a.z - b.z AS difference,
  CASE WHEN a.z - b.z > 0 THEN 'a' WHEN a.z - b.z < 0 THEN 'b' WHEN a.z - b.z = 0 THEN 'tie' END AS leader
FROM r JOIN z a ON a.player_id = r.player_id JOIN z b ON b.player_id = r.other_player_id AND b.metric = a.metric
"""

REPORT_EXTRACT_SQL = f"""
WITH b AS ({CAREER_LEADERBOARD_SQL}), s AS ({SILVER_PLAYERS_SQL})
SELECT b.player_id, b.name, b.era, s.position, s.games_played, s.points_per_game, s.championships, s.mvp_awards,
  b.score, b.rank
FROM b JOIN s ON b.player_id = s.player_id
"""
