"""Roster, crawl-log and landed-page jobs: URLs, fetch outcomes, run accounting and records.

The crawl log is reduced with aggregations that combine map-side, so a page
polled thousands of times in one run (a hot ``(run_id, url)`` key) is folded
to one row per map task before the shuffle. Winners are chosen from narrow
columns; page text is looked up for them afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators import extract

SITE = "https://www.hoops-archive.example"
MAX_ATTEMPTS = 3


def page_url(player_id: Column, site: str = SITE) -> Column:
    """``<site>/players/<first character, lower-cased>/<player_id>.html``; NULL for an empty id."""
    return F.when(
        player_id != "",
        F.concat(F.lit(f"{site}/players/"), F.lower(F.substring(player_id, 1, 1)), F.lit("/"), player_id,
                 F.lit(".html")),
    )


def roster_urls(roster: DataFrame, site: str = SITE) -> DataFrame:
    """Every roster row with its page URL; repeated rows stay repeated."""
    return roster.select("player_id", "name", "player_key", page_url(F.col("player_id"), site).alias("url"))


def roster_entries(roster: DataFrame, site: str = SITE) -> DataFrame:
    """Distinct non-empty player ids with the smallest non-NULL roster name and the page URL."""
    return (
        roster.where(F.col("player_id") != "")
        .groupBy("player_id")
        .agg(F.min("name").alias("name"))
        .select("player_id", "name", page_url(F.col("player_id"), site).alias("url"))
    )


def fold_attempts(fetch_log: DataFrame) -> DataFrame:
    """Per ``(run_id, url)``: the winning attempt ``w``, the greatest counted attempt and the number of good fetches.

    Only attempts 1 to 3 count. A row is terminal when its status is below 400
    or is 404 (a NULL status is a transport error). The winner is the terminal
    row with the smallest attempt, then earliest ``requested_at``, then
    smallest ``fetch_id``.
    """
    counted = fetch_log.where(F.col("attempt").between(1, MAX_ATTEMPTS))
    terminal = (F.col("status") < 400) | (F.col("status") == 404)
    order = F.struct("attempt", "requested_at", "fetch_id", "status")
    return counted.groupBy("run_id", "url").agg(
        F.min(F.when(terminal, order)).alias("w"), F.max("attempt").alias("max_attempt"), F.count_if(F.col("status") < 400).alias("fetches"))


def merge_attempts(folds: DataFrame) -> DataFrame:
    """Folds of several parts of a log as one."""
    return folds.groupBy("run_id", "url").agg(
        F.min("w").alias("w"), F.max("max_attempt").alias("max_attempt"), F.sum("fetches").alias("fetches"))


def outcomes_of(folded: DataFrame) -> DataFrame:
    """``ok`` for a winner below 400, ``not_found`` for 404, and ``exhausted`` without a terminal row."""
    outcome = F.when(F.col("w").isNull(), "exhausted").when(F.col("w.status") < 400, "ok").otherwise("not_found")
    return folded.select(
        "run_id", "url", outcome.alias("outcome"), F.coalesce(F.col("w.attempt"), F.col("max_attempt")).alias("attempts"),
        "w.status", "w.fetch_id", "w.requested_at", "fetches",
    )


def with_page_text(outcomes: DataFrame, fetch_log: DataFrame, busiest: int = 1_000) -> DataFrame:
    """``outcomes`` with the ``html`` that the winning fetch returned, NULL unless the outcome is ``ok``.

    Nearly all good fetches are winners, except for a few pages that are fetched
    again and again. The ``busiest`` of those are known from the outcomes'
    ``fetches``; their other fetches are dropped where they lie, before any text moves.
    """
    busy = outcomes.where("outcome = 'ok' and fetches > 1").orderBy(F.desc("fetches")).limit(busiest).select(
        "run_id", "url", F.col("fetch_id").alias("winner"))
    good = fetch_log.where((F.col("status") < 400) & F.col("attempt").between(1, MAX_ATTEMPTS))
    text = good.join(F.broadcast(busy), ["run_id", "url"], "left").where("winner is null or winner = fetch_id").select("fetch_id", "html")
    return outcomes.drop("fetches").join(text, "fetch_id", "left").select(*outcomes.drop("fetches").columns, "html")


def fetch_outcomes(fetch_log: DataFrame, with_html: bool = True) -> DataFrame:
    """One outcome per ``(run_id, url)`` by the crawler's retry rules.

    ``html`` is kept for ``ok`` only; ``with_html=False`` leaves the column out and page text unread.
    """
    outcomes = outcomes_of(fold_attempts(fetch_log))
    return with_page_text(outcomes, fetch_log) if with_html else outcomes.drop("fetches")


def retry_latency(fetch_log: DataFrame) -> DataFrame:
    """Per ``(run_id, url)`` with a winning attempt: the time from the first attempt of its request to the winner.

    A url can be requested several times in a run, so the first attempt is the
    latest one that does not come after the winner. Where the first attempt won,
    it is its own answer; only the other urls are looked up in the log, so a page
    polled very often is hardly ever among them.
    """
    won = fetch_outcomes(fetch_log, with_html=False).where(F.col("outcome") != "exhausted").select(
        "run_id", "url", "outcome", "attempts", F.col("requested_at").alias("won_at"))
    starts = fetch_log.where(F.col("attempt") == 1).select("run_id", "url", "requested_at").distinct()
    retried = won.where(F.col("attempts") > 1)
    first = retried.join(starts, ["run_id", "url"]).where(F.col("requested_at") <= F.col("won_at")).groupBy("run_id", "url").agg(
        F.max("requested_at").alias("first_requested_at"))
    at_once = won.where(F.col("attempts") == 1).withColumn("first_requested_at", F.col("won_at"))
    both = at_once.unionByName(retried.join(first, ["run_id", "url"], "left"))
    seconds = (F.unix_micros("won_at") - F.unix_micros("first_requested_at")) / 1_000_000
    return both.select("run_id", "url", "outcome", "attempts", "first_requested_at", "won_at", seconds.alias("seconds"))


def ingest_summary(roster: DataFrame, fetch_log: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Per crawl run: roster entries attempted, succeeded, not found and exhausted."""
    outcomes = outcomes if outcomes is not None else fetch_outcomes(fetch_log, with_html=False)
    entries = roster_entries(roster).select("url")
    matched = outcomes.select("run_id", "url", "outcome").join(entries, "url")
    counts = matched.groupBy("run_id").agg(
        F.count("*").alias("attempted"),
        F.count_if(F.col("outcome") == "ok").alias("succeeded"),
        F.count_if(F.col("outcome") == "not_found").alias("not_found"),
        F.count_if(F.col("outcome") == "exhausted").alias("exhausted"),
    )
    runs = fetch_log.select("run_id").distinct()
    return runs.join(counts, "run_id", "left").select(
        "run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ("attempted", "succeeded", "not_found", "exhausted")]
    )


def status_class(status: Column) -> Column:
    """HTTP result class: 2xx, 3xx, 403, 404, 429, other_4xx, 5xx, or transport for NULL."""
    return (
        F.when(status.isNull(), "transport")
        .when(status.between(200, 299), "2xx")
        .when(status.between(300, 399), "3xx")
        .when(status == 403, "403")
        .when(status == 404, "404")
        .when(status == 429, "429")
        .when(status.between(400, 499), "other_4xx")
        .when(status.between(500, 599), "5xx")
        .otherwise("other")
    )


def crawl_health(fetch_log: DataFrame) -> DataFrame:
    """Per run and status class: log rows, distinct URLs, rows past the retry limit, and share of the run."""
    per_url = (
        fetch_log.select("run_id", "url", "attempt", status_class(F.col("status")).alias("status_class"))
        .groupBy("run_id", "status_class", "url")
        .agg(F.count("*").alias("n"), F.count_if(F.col("attempt") > MAX_ATTEMPTS).alias("beyond"))
    )
    per_class = per_url.groupBy("run_id", "status_class").agg(
        F.sum("n").alias("log_rows"), F.count("url").alias("urls"), F.sum("beyond").alias("beyond_limit")
    )
    totals = per_class.groupBy("run_id").agg(F.sum("log_rows").alias("run_rows"))
    return per_class.join(totals, "run_id").select(
        "run_id",
        "status_class",
        F.col("log_rows").cast("bigint").alias("log_rows"),
        F.col("urls").cast("bigint").alias("urls"),
        F.col("beyond_limit").cast("bigint").alias("beyond_limit"),
        (F.col("log_rows") / F.col("run_rows")).alias("share"),
    )


def crawl_frontier(
    roster: DataFrame,
    fetch_log: DataFrame,
    as_of: dt.datetime,
    freshness: dt.timedelta = dt.timedelta(days=7),
) -> DataFrame:
    """Roster entries the next crawl must fetch: never fetched successfully, stale, or fresh."""
    ok = (
        fetch_outcomes(fetch_log, with_html=False)
        .where(F.col("outcome") == "ok")
        .groupBy("url")
        .agg(F.max("requested_at").alias("last_ok_at"))
    )
    entries = roster_entries(roster).select("player_id", "url")
    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("last_ok_at"))
    state = (
        F.when(F.col("last_ok_at").isNull(), "never_fetched")
        .when(age > int(freshness.total_seconds() * 1_000_000), "stale")
        .otherwise("fresh")
    )
    return entries.join(ok, "url", "left").select("player_id", "url", "last_ok_at", state.alias("state"))


def latest_per_url(df: DataFrame, *payload: str) -> DataFrame:
    """The row with the greatest ``fetched_at`` (then ``page_id``) per url, with ``payload`` columns.

    A max over a struct combines map-side, so a url with very many versions is
    reduced before the shuffle.
    """
    w = F.max(F.struct("fetched_at", "page_id", *payload)).alias("w")
    return df.groupBy("url").agg(w).select("url", "w.*")


def _once(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` without repeated copies of the same keys. Copies are dropped before the shuffle as well as after it."""
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return rows.withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest landed page per url, with the number of distinct page ids it had."""
    winners = latest_per_url(pages, "run_id", "landed_at")
    versions = pages.select("url", "page_id").distinct().groupBy("url").agg(F.count("*").alias("versions"))
    text = _once(pages.select("url", "page_id", "html"), "url", "page_id")
    return winners.join(versions, "url").join(text, ["url", "page_id"]).select(
        "url", "page_id", "run_id", "fetched_at", "landed_at", "html", "versions"
    )


def page_records(roster: DataFrame, pages: DataFrame) -> DataFrame:
    """19-field records from the latest page of every roster entry's URL.

    Fields are extracted where the pages lie; only the small extracted rows are joined and compared.
    """
    return roster_entries(roster).join(extract.latest_typed(pages), "url").select(*schemas.RECORD_FIELDS)


# Independent statements of some results in DuckDB SQL over the input tables,
# used by the tests to check the DataFrame jobs independently.
SITE_URL_SQL = (
    "CASE WHEN player_id <> '' THEN 'https://www.hoops-archive.example/players/' || lower(substr(player_id, 1, 1))"
    " || '/' || player_id || '.html' END"
)

ROSTER_URLS_SQL = f"SELECT player_id, name, player_key, {SITE_URL_SQL} AS url FROM roster"

FETCH_OUTCOMES_SQL = """
WITH counted AS (SELECT * FROM fetch_log WHERE attempt BETWEEN 1 AND 3),
terminal AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY attempt, requested_at, fetch_id) AS rn
  FROM counted WHERE status < 400 OR status = 404),
winner AS (SELECT * FROM terminal WHERE rn = 1),
grp AS (SELECT run_id, url, max(attempt) AS max_attempt FROM counted GROUP BY run_id, url)
SELECT g.run_id, g.url,
  CASE WHEN w.fetch_id IS NULL THEN 'exhausted' WHEN w.status < 400 THEN 'ok' ELSE 'not_found' END AS outcome,
  coalesce(w.attempt, g.max_attempt) AS attempts, w.status, w.fetch_id, w.requested_at,
  CASE WHEN w.status < 400 THEN w.html END AS html
FROM grp g LEFT JOIN winner w ON g.run_id = w.run_id AND g.url = w.url
"""

RETRY_LATENCY_SQL = f"""
WITH o AS (SELECT * FROM ({FETCH_OUTCOMES_SQL}) WHERE outcome <> 'exhausted'),
f AS (SELECT o.run_id, o.url, max(l.requested_at) AS first_requested_at FROM o JOIN fetch_log l
      ON l.run_id = o.run_id AND l.url = o.url AND l.attempt = 1 AND l.requested_at <= o.requested_at GROUP BY ALL)
SELECT o.run_id, o.url, o.outcome, o.attempts, f.first_requested_at, o.requested_at AS won_at,
  (epoch_us(o.requested_at) - epoch_us(f.first_requested_at)) / 1000000 AS seconds
FROM o LEFT JOIN f ON f.run_id = o.run_id AND f.url = o.url
"""

INGEST_SUMMARY_SQL = f"""
WITH outcomes AS ({FETCH_OUTCOMES_SQL}),
entries AS (SELECT DISTINCT {SITE_URL_SQL} AS url FROM roster WHERE player_id <> ''),
m AS (SELECT o.run_id, o.outcome FROM outcomes o JOIN entries e ON o.url = e.url),
runs AS (SELECT DISTINCT run_id FROM fetch_log)
SELECT r.run_id,
  CAST(count(m.outcome) AS BIGINT) AS attempted,
  CAST(count(*) FILTER (WHERE m.outcome = 'ok') AS BIGINT) AS succeeded,
  CAST(count(*) FILTER (WHERE m.outcome = 'not_found') AS BIGINT) AS not_found,
  CAST(count(*) FILTER (WHERE m.outcome = 'exhausted') AS BIGINT) AS exhausted
FROM runs r LEFT JOIN m ON r.run_id = m.run_id GROUP BY r.run_id
"""

STATUS_CLASS_SQL = """CASE WHEN status IS NULL THEN 'transport' WHEN status BETWEEN 200 AND 299 THEN '2xx'
  WHEN status BETWEEN 300 AND 399 THEN '3xx' WHEN status = 403 THEN '403' WHEN status = 404 THEN '404'
  WHEN status = 429 THEN '429' WHEN status BETWEEN 400 AND 499 THEN 'other_4xx'
  WHEN status BETWEEN 500 AND 599 THEN '5xx' ELSE 'other' END"""

CRAWL_HEALTH_SQL = f"""
WITH c AS (SELECT run_id, url, attempt, {STATUS_CLASS_SQL} AS status_class FROM fetch_log),
g AS (SELECT run_id, status_class, count(*) AS log_rows, count(DISTINCT url) AS urls,
             count(*) FILTER (WHERE attempt > 3) AS beyond_limit FROM c GROUP BY ALL)
SELECT run_id, status_class, CAST(log_rows AS BIGINT) AS log_rows, CAST(urls AS BIGINT) AS urls,
  CAST(beyond_limit AS BIGINT) AS beyond_limit,
  log_rows / sum(log_rows) OVER (PARTITION BY run_id) AS share
FROM g
"""

RUN_STATUS_SQL = f"SELECT run_id, {STATUS_CLASS_SQL} AS status_class, count(*) AS log_rows FROM fetch_log GROUP BY ALL"

CRAWL_FRONTIER_SQL = f"""
WITH outcomes AS ({FETCH_OUTCOMES_SQL}),
ok AS (SELECT url, max(requested_at) AS last_ok_at FROM outcomes WHERE outcome = 'ok' GROUP BY url),
entries AS (SELECT DISTINCT player_id, {SITE_URL_SQL} AS url FROM roster WHERE player_id <> '')
SELECT e.player_id, e.url, ok.last_ok_at,
  CASE WHEN ok.last_ok_at IS NULL THEN 'never_fetched'
       WHEN TIMESTAMPTZ '2026-12-31 00:00:00+00' - ok.last_ok_at > INTERVAL 7 DAY THEN 'stale'
       ELSE 'fresh' END AS state
FROM entries e LEFT JOIN ok ON e.url = ok.url
"""

LATEST_PAGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_pages),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
             count(*) OVER (PARTITION BY url) AS versions FROM d)
SELECT url, page_id, run_id, fetched_at, landed_at, html, CAST(versions AS BIGINT) AS versions FROM r WHERE rn = 1
"""
