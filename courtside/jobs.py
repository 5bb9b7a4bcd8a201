"""Entry points over a folder of input tables.

Every function takes a SparkSession and the folder holding the input tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that write datasets put them in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtside import session
from courtside.operators import analytics, archetypes, embeddings, extract, history, ingest, marts, quality, records, robustness, seasons, similarity
from courtside.plans import gold, maintenance
from courtside.plans import ingest as ingest_plan
from courtside.plans import quality as quality_plan
from courtside.sources.tables import Tables

# Fixed instant for freshness rules; a parameter of the reports, not the clock.
AS_OF = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(session.configure(spark), root)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result and read it back, so that it is computed once and every later step sees the same values."""
    path = session.output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ roster and crawl


def roster_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every roster row with the URL of its player page."""
    return ingest.roster_urls(_t(spark, root).roster)


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One fetch outcome per crawl run and URL under the crawler's retry rules."""
    return ingest.fetch_outcomes(_t(spark, root).fetch_log)


def retry_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl run and URL, the seconds from the first attempt of a request to the one that won."""
    return ingest.retry_latency(_t(spark, root).fetch_log)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Roster entries attempted, succeeded, not found and exhausted per crawl run."""
    t = _t(spark, root)
    return ingest.ingest_summary(t.roster, t.fetch_log)


def crawl_health(spark: SparkSession, root: str) -> DataFrame:
    """Per run and HTTP status class: log rows, URLs, rows past the retry limit, share of the run."""
    return ingest.crawl_health(_t(spark, root).fetch_log)


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Roster entries the next weekly crawl must fetch: never fetched, stale or fresh."""
    t = _t(spark, root)
    return ingest.crawl_frontier(t.roster, t.fetch_log, AS_OF)


def crawl_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Weekly ingest: typed records per run, bronze JSON per player and the run summary."""
    t = _t(spark, root)
    return ingest_plan.crawl_ingest_job(spark, t.roster, t.fetch_log, session.output_dir(spark, "crawl_ingest"))


# ------------------------------------------------------------------ page extraction


def table_extract(spark: SparkSession, root: str) -> DataFrame:
    """Per-game and advanced table slices of every landed page."""
    return extract.table_extract(_t(spark, root).player_pages)


def career_row(spark: SparkSession, root: str) -> DataFrame:
    """The career summary row of each table slice and the strategy that found it."""
    return extract.career_row(_t(spark, root).player_pages)


def row_cells(spark: SparkSession, root: str) -> DataFrame:
    """Stat name and text of every cell of the chosen summary rows."""
    return extract.row_cells(_t(spark, root).player_pages)


def per_game_stats(spark: SparkSession, root: str) -> DataFrame:
    """Career games, points, rebounds and assists per game of every page, as text."""
    return extract.per_game_stats(_t(spark, root).player_pages)


def advanced_stats(spark: SparkSession, root: str) -> DataFrame:
    """The six career advanced metrics of every page, as text."""
    return extract.advanced_stats(_t(spark, root).player_pages)


def bio_position(spark: SparkSession, root: str) -> DataFrame:
    """Playing position of every page from its raw text."""
    return extract.bio_position(_t(spark, root).player_pages)


def bio_years_active(spark: SparkSession, root: str) -> DataFrame:
    """Career span of every page from its raw text."""
    return extract.bio_years_active(_t(spark, root).player_pages)


def accolade_counts(spark: SparkSession, root: str) -> DataFrame:
    """Championship, MVP, All-Star and All-NBA counts of every page."""
    return extract.accolade_counts(_t(spark, root).player_pages)


def typed_stats(spark: SparkSession, root: str) -> DataFrame:
    """The 16 typed record fields extracted from every page."""
    return extract.typed_stats(_t(spark, root).player_pages)


def season_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per season and team of each URL's latest per-game table."""
    return extract.season_rows(_t(spark, root).player_pages)


def season_index(spark: SparkSession, root: str) -> DataFrame:
    """Every player season as a percentage of the league's level in its own year."""
    return marts.season_index(marts.season_totals(extract.season_rows(_t(spark, root).player_pages)))


def greatest_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Every player season in history, ranked by eight stats measured against its own year."""
    totals = _stored(spark, seasons.full_season_totals(_t(spark, root).player_pages), "full_season_totals")
    return seasons.greatest_seasons(_stored(spark, seasons.season_scores(totals), "season_scores"))


def season_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected points, rebounds and assists of every active player, for the coming season and the latest one."""
    totals = marts.season_totals(extract.season_rows(_t(spark, root).player_pages))
    return seasons.season_forecast(_stored(spark, totals, "season_totals"))


def latest_pages(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed page per URL with its number of versions."""
    return ingest.latest_pages(_t(spark, root).player_pages)


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """19-field records of roster entries from their latest pages."""
    t = _t(spark, root)
    return ingest.page_records(t.roster, t.player_pages)


def record_diff(spark: SparkSession, root: str) -> DataFrame:
    """Stored records against freshly extracted ones: status and changed fields per player."""
    t = _t(spark, root)
    return records.record_diff(t.stored_players, ingest.page_records(t.roster, t.player_pages))


# ------------------------------------------------------------------ record maintenance


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The record table with the change feed's upserts applied, written as a new snapshot."""
    t = _t(spark, root)
    return maintenance.keyed_upsert_job(spark, t.stored_players, t.player_changes,
                                        session.output_dir(spark, "keyed_upsert"))


def keyed_delete(spark: SparkSession, root: str) -> DataFrame:
    """The record table without the players named by delete changes, as a new snapshot."""
    t = _t(spark, root)
    return maintenance.keyed_delete_job(spark, t.stored_players, t.player_changes,
                                        session.output_dir(spark, "keyed_delete"))


def change_apply(spark: SparkSession, root: str) -> DataFrame:
    """The record table with the whole change feed applied in sequence order, as a new snapshot."""
    t = _t(spark, root)
    return maintenance.change_apply_job(spark, t.stored_players, t.player_changes,
                                        session.output_dir(spark, "change_apply"))


def player_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each player's record under the change feed, written as a history table."""
    t = _t(spark, root)
    versions = history.player_history(t.stored_players, t.player_changes)
    path = session.output_dir(spark, "player_history")
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


def trusted_players(spark: SparkSession, root: str) -> DataFrame:
    """One trusted record per player from official counts, archived pages and the record table."""
    t = _t(spark, root)
    return records.trusted_players(t.official_awards, ingest.page_records(t.roster, t.player_pages), t.stored_players, t.player_changes)


def bronze_json(spark: SparkSession, root: str) -> DataFrame:
    """Serialise stored records to bronze JSON Lines, then read the files back as ``(key, json)``."""
    t = _t(spark, root)
    path = session.output_dir(spark, "bronze_json")
    records.write_bronze(t.stored_players, path)
    return records.bronze_json(records.read_bronze_lines(spark, path))


# ------------------------------------------------------------------ silver and gold


def silver_players(spark: SparkSession, root: str) -> DataFrame:
    """The silver player table, written as Parquet."""
    return gold.write_silver(spark, _t(spark, root).stored_players, session.output_dir(spark, "silver_players"))


def star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Player and era dimensions with season and career facts; returns the joined check view."""
    t = _t(spark, root)
    return gold.star_schema_job(spark, t.stored_players, t.player_pages, session.output_dir(spark, "star_schema"))


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Aggregates by debut era and primary position with all subtotals."""
    return marts.metric_rollup(marts.silver_players(_t(spark, root).stored_players))


def career_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Gold leaderboard: era-adjusted baseline score and rank of every player."""
    t = _t(spark, root)
    return gold.career_leaderboard_job(spark, t.stored_players, t.weight_scenarios,
                                       session.output_dir(spark, "career_leaderboard"))


def weekly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard after every weekly crawl run, with each player's rank movement."""
    t = _t(spark, root)
    out = session.output_dir(spark, "weekly_refresh")
    fresh = ingest_plan.crawl_ingest_job(spark, t.roster, t.fetch_log, f"{out}/ingest")
    return gold.weekly_refresh_job(spark, fresh, t.fetch_log.select("run_id").distinct(), t.weight_scenarios, out)


def report_extract(spark: SparkSession, root: str) -> DataFrame:
    """Flat BI table of scores and player facts, delivered as CSV and Parquet."""
    t = _t(spark, root)
    return gold.report_extract_job(spark, t.stored_players, t.weight_scenarios,
                                   session.output_dir(spark, "report_extract"))


# ------------------------------------------------------------------ scores and rankings


def _silver(spark, root):
    return marts.silver_players(_t(spark, root).stored_players)


def era_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Era-normalised z-score of every player metric."""
    return analytics.era_zscores(_silver(spark, root))


def weighted_score(spark: SparkSession, root: str) -> DataFrame:
    """Baseline 0-to-100 score of every silver player."""
    return analytics.weighted_score(_silver(spark, root), _t(spark, root).weight_scenarios)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top ten players by baseline score."""
    return analytics.leaderboard(weighted_score(spark, root), 10)


def position_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top five players by baseline score per primary position."""
    return analytics.position_leaderboard(weighted_score(spark, root), _silver(spark, root), 5)


def era_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top three players by baseline score per debut era."""
    return analytics.era_leaderboard(weighted_score(spark, root), _silver(spark, root), 3)


def what_if(spark: SparkSession, root: str) -> DataFrame:
    """Top ten of every weight scenario with rank change against the baseline."""
    return analytics.what_if(_silver(spark, root), _t(spark, root).weight_scenarios, 10)


def rank_robustness(spark: SparkSession, root: str) -> DataFrame:
    """Players who reach the top ten under some selection of the baseline metrics, and how often."""
    profiles = _stored(spark, analytics.era_z_wide(_silver(spark, root)), "era_profiles")
    return robustness.rank_robustness(profiles, _t(spark, root).weight_scenarios)


def player_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per compare request and metric: both values and z-scores, difference and leader."""
    return analytics.player_comparison(_t(spark, root).app_requests, _silver(spark, root))


def peak_longevity(spark: SparkSession, root: str) -> DataFrame:
    """Best three-season scoring span and career length per player."""
    totals = marts.season_totals(extract.season_rows(_t(spark, root).player_pages))
    return analytics.peak_longevity(totals, 3)


def peak_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top ten players by three-season peak scoring."""
    return analytics.peak_leaderboard(peak_longevity(spark, root), 10)


def era_metric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and median of every metric per debut era."""
    return analytics.era_metric_quantiles(_silver(spark, root))


# ------------------------------------------------------------------ similarity


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """Exact top-k most similar players by bio vector for each similarity request."""
    t = _t(spark, root)
    return similarity.exact_similar(similarity.similarity_requests(t.app_requests),
                                    similarity.bio_vectors(t.player_embeddings))


def similar_players_lsh(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top-k similar players by bio vector, with exact similarities."""
    t = _t(spark, root)
    return similarity.approximate_similar(similarity.similarity_requests(t.app_requests),
                                          similarity.bio_vectors(t.player_embeddings))


def similar_by_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact top-k players with the closest era-adjusted stat profile per request."""
    t = _t(spark, root)
    vectors = similarity.stat_vectors(analytics.era_z_wide(marts.silver_players(t.stored_players)), analytics.METRICS)
    return similarity.exact_similar(similarity.similarity_requests(t.app_requests), _stored(spark, vectors, "stat_profiles"))


def player_archetypes(spark: SparkSession, root: str) -> DataFrame:
    """Players grouped into eight playing styles by their era-adjusted stat profiles."""
    # Profiles are stored, so that every pass sees the same values.
    vectors = similarity.stat_vectors(analytics.era_z_wide(_silver(spark, root)), analytics.METRICS)
    path = session.output_dir(spark, "stat_profiles")
    vectors.write.parquet(path)
    return archetypes.player_archetypes(spark.read.schema(vectors.schema).parquet(path))


def bio_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A unit bio vector per roster entry, encoded from its latest page's text."""
    t = _t(spark, root)
    return embeddings.bio_embeddings(t.roster, t.player_pages)


# ------------------------------------------------------------------ quality


def _quality_inputs(t: Tables):
    return dict(roster=t.roster, stored=t.stored_players, official=t.official_awards, fetch_log=t.fetch_log,
                pages=t.player_pages, changes=t.player_changes, requests=t.app_requests,
                embeddings=t.player_embeddings, weights=t.weight_scenarios)


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per broken validation rule over records, roster and scores."""
    t = _t(spark, root)
    scores = analytics.weighted_score(marts.silver_players(t.stored_players), t.weight_scenarios).where("score IS NOT NULL")
    return quality.all_rule_violations(t.stored_players, t.roster, scores)


def accolade_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored championship and MVP counts against the trusted table."""
    t = _t(spark, root)
    return quality.accolade_reconciliation(t.stored_players, t.official_awards)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child keys of every table without a parent on the roster."""
    t = _t(spark, root)
    return quality.all_orphan_keys(t.roster, t.fetch_log, t.player_pages, t.stored_players, t.player_changes,
                                   t.official_awards, t.app_requests, t.player_embeddings)


def orphan_repair(spark: SparkSession, root: str) -> DataFrame:
    """For every orphaned key, the roster player it means, if only case, white space or a query string differs."""
    return quality.orphan_repair(orphan_keys(spark, root), _t(spark, root).roster)


def failure_store(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows of all quality tests, written partitioned by test name."""
    t = _t(spark, root)
    path = session.output_dir(spark, "failure_store")
    failures = quality_plan.failure_store(**_quality_inputs(t))
    quality.write_failures(failures, path)
    # With nothing to report there is no file to take a schema from.
    return spark.read.schema(failures.schema).parquet(path).select("test_name", "row_key", "detail")


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Completeness, accuracy, freshness and consistency against targets."""
    t = _t(spark, root)
    rec = quality.accolade_reconciliation(t.stored_players, t.official_awards)
    return quality.quality_scorecard(t.roster, t.stored_players, rec, AS_OF.date())


def quality_run(spark: SparkSession, root: str) -> DataFrame:
    """All quality tests, their failure store and the scorecard; returns the scorecard."""
    t = _t(spark, root)
    return quality_plan.quality_run_job(spark, session.output_dir(spark, "quality_run"), AS_OF.date(),
                                        **_quality_inputs(t))


def weight_checks(spark: SparkSession, root: str) -> DataFrame:
    """Issues of the weight scenarios: unknown or unnormalised names, bad weights, copies."""
    return quality.weight_checks(_t(spark, root).weight_scenarios)


def season_career_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Career games of each latest page against the sum of its season totals."""
    pages = _t(spark, root).player_pages
    totals = marts.season_totals(extract.season_rows(pages))
    return quality.season_career_consistency(totals, extract.latest_typed(pages, "games_played"))


def extraction_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of latest pages from which each record field was extracted."""
    return quality.extraction_coverage(extract.latest_typed(_t(spark, root).player_pages))
