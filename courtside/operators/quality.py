"""Data-quality tests: rule violations, reconciliation, orphan keys, scorecard and layout checks.

Each test is one scan of its table (rules are evaluated together as an array
of failures, then exploded) or one join; failures share one schema so that
they can be stored together.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators.analytics import CAREER_LEADERBOARD_SQL
from courtside.operators.ingest import page_url


@dataclass(frozen=True)
class Rule:
    """A named inclusive range check on one column; NULL values pass.

    ``strict_lo`` makes the lower bound exclusive (as for a positive key).
    """

    name: str
    column: str
    lo: float | None = None
    hi: float | None = None
    strict_lo: bool = False

    def passes(self) -> Column:
        c = F.col(self.column)
        ok = F.lit(True)
        if self.lo is not None:
            ok = ok & ((c > self.lo) if self.strict_lo else (c >= self.lo))
        if self.hi is not None:
            ok = ok & (c <= self.hi)
        return ok


RECORD_RULES = [
    Rule("true_shooting_pct_range", "true_shooting_pct", 0.30, 0.70),
    Rule("box_plus_minus_range", "box_plus_minus", -10, 15),
]
ROSTER_RULES = [Rule("player_key_positive", "player_key", 0, strict_lo=True)]
SCORE_RULES = [Rule("score_range", "score", 0, 100)]


def rule_violations(df: DataFrame, rules: list[Rule], table_name: str, key: str = "player_id") -> DataFrame:
    """One row per row and broken rule: ``(rule, table_name, row_key, value)``. NULL values pass."""
    failures = F.array_compact(F.array(*[
        F.when(~F.coalesce(r.passes(), F.lit(True)),
               F.struct(F.lit(r.name).alias("rule"), F.col(r.column).cast("double").alias("value")))
        for r in rules
    ]))
    return df.select(F.col(key).alias("row_key"), F.explode(failures).alias("f")).select(
        F.col("f.rule").alias("rule"), F.lit(table_name).alias("table_name"), "row_key", F.col("f.value").alias("value")
    )


def all_rule_violations(stored: DataFrame, roster: DataFrame, scores: DataFrame) -> DataFrame:
    return (
        rule_violations(stored, RECORD_RULES, "stored_players")
        .unionByName(rule_violations(roster, ROSTER_RULES, "roster"))
        .unionByName(rule_violations(scores, SCORE_RULES, "scores"))
    )


RECONCILED = ["championships", "mvp_awards"]


def accolade_reconciliation(stored: DataFrame, official: DataFrame, metrics: list[str] = RECONCILED) -> DataFrame:
    """Stored accolade counts (NULL as 0) against the trusted table, per player and metric."""
    local = stored.select("player_id", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in metrics]).alias("l")
    off = official.select("player_id", *metrics).alias("o")
    j = local.join(off, F.col("l.player_id") == F.col("o.player_id"), "full")
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"l.{m}").alias("local_value"), F.col(f"o.{m}").alias("official_value"))
        for m in metrics
    ])
    long = j.select(
        F.coalesce(F.col("l.player_id"), F.col("o.player_id")).alias("player_id"),
        F.col("l.player_id").isNotNull().alias("has_local"),
        F.col("o.player_id").isNotNull().alias("has_official"),
        F.inline(pairs),
    )
    status = (
        F.when(~F.col("has_official"), "missing_official")
        .when(~F.col("has_local"), "missing_local")
        .when(F.col("local_value") == F.col("official_value"), "match")
        .otherwise("mismatch")
    )
    return long.select("player_id", "metric", F.col("local_value").cast("int"), F.col("official_value").cast("int"),
                       status.alias("status"))


def orphan_keys(parents: DataFrame, child: DataFrame, child_key: str, check_name: str,
                parent_key: str = "key") -> DataFrame:
    """Distinct non-NULL child keys without a parent, with the number of child rows carrying each."""
    counts = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("child_key")).agg(
        F.count("*").alias("rows")
    )
    return counts.join(parents.select(F.col(parent_key).alias("child_key")), "child_key", "left_anti").select(
        F.lit(check_name).alias("check_name"), "child_key", "rows"
    )


def roster_parents(roster: DataFrame) -> dict[str, DataFrame]:
    """Parent key sets of the roster: page URLs and non-empty player ids."""
    ids = roster.where(F.col("player_id") != "").select(F.col("player_id").alias("key")).distinct()
    urls = roster.select(page_url(F.col("player_id")).alias("key")).where(F.col("key").isNotNull()).distinct()
    return {"ids": ids, "urls": urls}


def all_orphan_keys(roster, fetch_log, pages, stored, changes, official, requests, embeddings) -> DataFrame:
    p = roster_parents(roster)
    checks = [
        (p["urls"], fetch_log, "url", "fetch_log_url"),
        (p["urls"], pages, "url", "player_pages_url"),
        (p["ids"], stored, "player_id", "stored_players_id"),
        (p["ids"], changes, "player_id", "player_changes_id"),
        (p["ids"], official, "player_id", "official_awards_id"),
        (p["ids"], requests, "player_id", "app_requests_player"),
        (p["ids"], requests, "other_player_id", "app_requests_other"),
        (p["ids"], embeddings, "player_id", "player_embeddings_id"),
    ]
    out = None
    for parents, child, key, name in checks:
        part = orphan_keys(parents, child.select(key), key, name)
        out = part if out is None else out.unionByName(part)
    return out


URL_CHECKS = ["fetch_log_url", "player_pages_url"]


def plain_key(key: Column, is_url: Column) -> Column:
    """``key`` lower-cased and without white space at its ends; of a url, only what comes before the first '?' or '#'."""
    path = F.when(is_url, F.regexp_replace(key, r"(?s)[?#].*$", "")).otherwise(key)
    return F.lower(F.regexp_replace(path, r"^\s+|\s+$", ""))


def orphan_repair(orphans: DataFrame, roster: DataFrame) -> DataFrame:
    """For every orphaned key, the roster player it means when only case, white space or a query string differs.

    ``matches`` counts the players that fit; ``player_id`` is named only if there is exactly one.
    """
    players = roster.where(F.col("player_id") != "").select("player_id").distinct()
    targets = players.select("player_id", F.explode(F.array(F.lit(True), F.lit(False))).alias("is_url"))
    key = F.when(F.col("is_url"), page_url(F.col("player_id"))).otherwise(F.col("player_id"))
    by_key = targets.groupBy("is_url", plain_key(key, F.col("is_url")).alias("plain")).agg(
        F.count("*").alias("matches"), F.min("player_id").alias("player_id"))
    keyed = orphans.withColumn("is_url", F.col("check_name").isin(URL_CHECKS))
    keyed = keyed.withColumn("plain", plain_key(F.col("child_key"), F.col("is_url")))
    return keyed.join(by_key, ["is_url", "plain"], "left").select(
        "check_name", "child_key", "rows", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.when(F.col("matches") == 1, F.col("player_id")).alias("player_id"))


def failure_rows(violations: DataFrame, reconciliation: DataFrame, orphans: DataFrame) -> DataFrame:
    """Every failing row of the quality tests in one schema ``(test_name, row_key, detail)``."""
    v = violations.select(
        F.col("rule").alias("test_name"), "row_key",
        F.format_string("%s value %s out of range", F.col("table_name"), F.col("value").cast("string")).alias("detail"),
    )
    r = reconciliation.where(F.col("status") != "match").select(
        F.concat(F.lit("accolade_"), F.col("metric")).alias("test_name"),
        F.col("player_id").alias("row_key"),
        F.concat_ws(" ", F.col("status"), F.lit("local"), F.coalesce(F.col("local_value").cast("string"), F.lit("NULL")),
                    F.lit("official"), F.coalesce(F.col("official_value").cast("string"), F.lit("NULL"))).alias("detail"),
    )
    o = orphans.select(
        F.concat(F.lit("orphan_"), F.col("check_name")).alias("test_name"),
        F.col("child_key").alias("row_key"),
        F.format_string("%d child rows without a roster parent", F.col("rows")).alias("detail"),
    )
    return v.unionByName(r).unionByName(o)


def write_failures(failures: DataFrame, path: str) -> None:
    failures.write.mode("overwrite").partitionBy("test_name").parquet(path)


def quality_scorecard(roster: DataFrame, stored: DataFrame, reconciliation: DataFrame, as_of: dt.date) -> DataFrame:
    """Completeness, accuracy, freshness and consistency against their targets, plus coverage counts."""
    ids = roster.where(F.col("player_id") != "").select("player_id").distinct()
    stored_ids = stored.select("player_id").distinct()
    cov = ids.join(stored_ids.withColumn("present", F.lit(1)), "player_id", "left").agg(
        F.count("*").alias("roster_players"), F.count("present").alias("covered")
    )
    acc = reconciliation.agg(
        F.count_if(F.col("status") == "match").alias("matches"),
        F.count_if(F.col("status").isin("match", "mismatch")).alias("compared"),
    )
    st = stored.agg(
        F.count("*").alias("stored_players"),
        F.max("saved_at").alias("latest"),
        F.count_if(F.col("url").eqNullSafe(page_url(F.col("player_id")))).alias("consistent"),
    )
    # The UTC calendar date of the instant, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("latest")) / 86400).cast("int"))
    days = F.datediff(F.lit(as_of), utc_day)

    def entry(name: str, value: Column, target: float | None, higher: bool | None = True) -> Column:
        return F.struct(
            F.lit(name).alias("metric"), value.cast("double").alias("value"),
            F.lit(target).cast("double").alias("target"), F.lit(higher).cast("boolean").alias("higher"),
        )

    # Each aggregate is one row; their metric rows are stacked, never joined.
    long = (
        cov.select(F.inline(F.array(
            entry("completeness", F.try_divide(F.col("covered"), F.col("roster_players")), 0.98),
            entry("roster_players", F.col("roster_players"), None, None),
        )))
        .unionByName(acc.select(F.inline(F.array(
            entry("accuracy", F.try_divide(F.col("matches"), F.col("compared")), 0.995),
        ))))
        .unionByName(st.select(F.inline(F.array(
            entry("freshness_days", days, 7.0, False),
            entry("consistency", F.try_divide(F.col("consistent"), F.col("stored_players")), 1.0),
            entry("stored_players", F.col("stored_players"), None, None),
        ))))
    )
    passed = (
        F.when(F.col("target").isNull() | F.col("value").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("higher"), F.col("value") >= F.col("target"))
        .otherwise(F.col("value") <= F.col("target"))
    )
    return long.select("metric", F.col("value").cast("double"), F.col("target").cast("double"), passed.alias("passed"))


def weight_checks(weights: DataFrame, metrics: list[str] = schemas.METRICS) -> DataFrame:
    """Issues of the weight scenarios, one row per distinct row and issue, with its number of copies."""
    rows = weights.groupBy("scenario", "metric", "weight").agg(F.count("*").alias("copies"))
    norm = F.lower(F.trim(F.col("metric")))
    issues = F.array_compact(F.array(
        F.when(~norm.isin(metrics), F.lit("unknown_metric")),
        F.when(F.col("metric") != norm, F.lit("unnormalised_name")),
        F.when(F.col("weight") <= 0, F.lit("non_positive_weight")),
        F.when(F.col("copies") > 1, F.lit("duplicate")),
    ))
    return rows.select("scenario", "metric", "weight", F.explode(issues).alias("issue"), "copies")


def season_career_consistency(totals: DataFrame, latest_typed: DataFrame) -> DataFrame:
    """Per url with season rows: career games against the sum of season totals."""
    per_url = totals.groupBy("url").agg(F.sum(F.coalesce(F.col("games_played"), F.lit(0))).cast("bigint")
                                        .alias("season_games"))
    j = per_url.join(latest_typed.select("url", F.col("games_played").alias("career_games")), "url", "left")
    return j.select("url", "career_games", "season_games",
                    F.when(F.col("career_games").isNotNull(), F.col("career_games") == F.col("season_games"))
                    .alias("consistent"))


def extraction_coverage(latest_typed: DataFrame, fields: list[str] = schemas.EXTRACTED_FIELDS) -> DataFrame:
    """Share of latest pages per field from which the field could be extracted."""
    aggs = [F.count("*").alias("pages")] + [F.count(F.col(f)).alias(f) for f in fields]
    totals = latest_typed.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in fields])
    return totals.select("pages", F.inline(pairs)).select(
        "field", F.col("pages").cast("bigint"), F.col("filled").cast("bigint"),
        F.try_divide(F.col("filled"), F.col("pages")).cast("double").alias("share"),
    )


# Independent statements in DuckDB SQL over the input tables, used by the tests.
ACCOLADE_RECONCILIATION_SQL = """
WITH l AS (SELECT player_id, coalesce(championships, 0) AS championships, coalesce(mvp_awards, 0) AS mvp_awards
           FROM stored_players),
j AS (SELECT coalesce(l.player_id, o.player_id) AS player_id, l.player_id IS NOT NULL AS has_l,
             o.player_id IS NOT NULL AS has_o, l.championships AS lc, o.championships AS oc,
             l.mvp_awards AS lm, o.mvp_awards AS om
      FROM l FULL OUTER JOIN official_awards o ON l.player_id = o.player_id),
u AS (SELECT player_id, has_l, has_o, 'championships' AS metric, lc AS local_value, oc AS official_value FROM j
      UNION ALL SELECT player_id, has_l, has_o, 'mvp_awards', lm, om FROM j)
SELECT player_id, metric, local_value, official_value,
  CASE WHEN NOT has_o THEN 'missing_official' WHEN NOT has_l THEN 'missing_local'
       WHEN local_value = official_value THEN 'match' ELSE 'mismatch' END AS status
FROM u
"""

WEIGHT_CHECKS_SQL = """
WITH d AS (SELECT scenario, metric, weight, count(*) AS copies FROM weight_scenarios GROUP BY ALL),
i AS (
  SELECT *, 'unknown_metric' AS issue FROM d WHERE lower(trim(metric)) NOT IN (
    'games_played', 'points_per_game', 'rebounds_per_game', 'assists_per_game', 'true_shooting_pct',
    'player_efficiency_rating', 'box_plus_minus', 'win_shares', 'win_shares_per_48', 'value_over_replacement',
    'championships', 'mvp_awards', 'all_star_selections', 'all_nba_selections')
  UNION ALL SELECT *, 'unnormalised_name' FROM d WHERE metric <> lower(trim(metric))
  UNION ALL SELECT *, 'non_positive_weight' FROM d WHERE weight <= 0
  UNION ALL SELECT *, 'duplicate' FROM d WHERE copies > 1)
SELECT scenario, metric, weight, issue, CAST(copies AS BIGINT) AS copies FROM i
"""

ORPHAN_KEYS_SQL = """
WITH ids AS (SELECT DISTINCT player_id AS k FROM roster WHERE player_id <> ''),
urls AS (SELECT DISTINCT 'https://www.hoops-archive.example/players/' || lower(substr(player_id, 1, 1)) || '/'
                || player_id || '.html' AS k FROM roster WHERE player_id <> ''),
c AS (
  SELECT 'fetch_log_url' AS check_name, url AS child_key, 'u' AS kind FROM fetch_log
  UNION ALL SELECT 'player_pages_url', url, 'u' FROM player_pages
  UNION ALL SELECT 'stored_players_id', player_id, 'i' FROM stored_players
  UNION ALL SELECT 'player_changes_id', player_id, 'i' FROM player_changes
  UNION ALL SELECT 'official_awards_id', player_id, 'i' FROM official_awards
  UNION ALL SELECT 'app_requests_player', player_id, 'i' FROM app_requests
  UNION ALL SELECT 'app_requests_other', other_player_id, 'i' FROM app_requests
  UNION ALL SELECT 'player_embeddings_id', player_id, 'i' FROM player_embeddings)
SELECT check_name, child_key, CAST(count(*) AS BIGINT) AS rows FROM c
WHERE child_key IS NOT NULL
  AND NOT (kind = 'u' AND child_key IN (SELECT k FROM urls))
  AND NOT (kind = 'i' AND child_key IN (SELECT k FROM ids))
GROUP BY check_name, child_key
"""

ORPHAN_REPAIR_SQL = f"""
WITH o AS (SELECT *, check_name LIKE '%url' AS u FROM ({ORPHAN_KEYS_SQL})),
k AS (SELECT *, lower(regexp_replace(CASE WHEN u THEN regexp_extract(child_key, '^[^?#]*') ELSE child_key END,
                                     '^\\s+|\\s+$', '', 'g')) AS plain FROM o),
ids AS (SELECT DISTINCT player_id FROM roster WHERE player_id <> ''),
t AS (SELECT player_id, false AS u, lower(trim(player_id)) AS plain FROM ids
      UNION ALL SELECT player_id, true, lower('https://www.hoops-archive.example/players/' || substr(player_id, 1, 1)
                                              || '/' || player_id || '.html') FROM ids)
SELECT k.check_name, k.child_key, k.rows, count(t.player_id) AS matches,
  CASE WHEN count(t.player_id) = 1 THEN min(t.player_id) END AS player_id
FROM k LEFT JOIN t ON t.u = k.u AND t.plain = k.plain GROUP BY k.check_name, k.child_key, k.rows
"""

QUALITY_SCORECARD_SQL = f"""
WITH ids AS (SELECT DISTINCT player_id FROM roster WHERE player_id <> ''),
cov AS (SELECT count(*) AS roster_players,
               count(*) FILTER (WHERE player_id IN (SELECT player_id FROM stored_players)) AS covered FROM ids),
rec AS ({ACCOLADE_RECONCILIATION_SQL}),
acc AS (SELECT count(*) FILTER (WHERE status = 'match') AS matches,
               count(*) FILTER (WHERE status IN ('match', 'mismatch')) AS compared FROM rec),
st AS (SELECT count(*) AS stored_players, max(saved_at) AS latest,
              count(*) FILTER (WHERE url = 'https://www.hoops-archive.example/players/' || lower(substr(player_id, 1, 1))
                               || '/' || player_id || '.html' AND player_id <> '') AS consistent
       FROM stored_players),
m AS (
  SELECT 'completeness' AS metric, CASE WHEN roster_players > 0 THEN covered / roster_players END AS value,
         0.98 AS target, true AS higher FROM cov
  UNION ALL SELECT 'roster_players', roster_players, NULL, NULL FROM cov
  UNION ALL SELECT 'accuracy', CASE WHEN compared > 0 THEN matches / compared END, 0.995, true FROM acc
  UNION ALL SELECT 'freshness_days', date_diff('day', CAST(timezone('UTC', latest) AS DATE), DATE '2026-12-31'),
                   7, false FROM st
  UNION ALL SELECT 'consistency', CASE WHEN stored_players > 0 THEN consistent / stored_players END, 1.0, true FROM st
  UNION ALL SELECT 'stored_players', stored_players, NULL, NULL FROM st)
SELECT metric, CAST(value AS DOUBLE) AS value, CAST(target AS DOUBLE) AS target,
  CASE WHEN target IS NULL OR value IS NULL THEN NULL WHEN higher THEN value >= target ELSE value <= target END
    AS passed
FROM m
"""

RULE_VIOLATIONS_SQL = f"""
WITH scores AS ({CAREER_LEADERBOARD_SQL})
SELECT 'true_shooting_pct_range' AS rule, 'stored_players' AS table_name, player_id AS row_key,
       true_shooting_pct AS value FROM stored_players WHERE true_shooting_pct < 0.30 OR true_shooting_pct > 0.70
UNION ALL SELECT 'box_plus_minus_range', 'stored_players', player_id, box_plus_minus FROM stored_players
  WHERE box_plus_minus < -10 OR box_plus_minus > 15
UNION ALL SELECT 'player_key_positive', 'roster', player_id, CAST(player_key AS DOUBLE) FROM roster WHERE player_key <= 0
UNION ALL SELECT 'score_range', 'scores', player_id, score FROM scores WHERE score < 0 OR score > 100
"""
