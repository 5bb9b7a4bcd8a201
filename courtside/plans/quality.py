"""The data-quality run: every test, one failure store partitioned by test name, and the scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import analytics, marts, quality


def quality_tests(roster, stored, official, fetch_log, pages, changes, requests, embeddings, weights):
    """The three test outputs: rule violations, accolade reconciliation and orphan keys."""
    silver = marts.silver_players(stored)
    scores = analytics.weighted_score(silver, weights).where("score IS NOT NULL")
    violations = quality.all_rule_violations(stored, roster, scores)
    reconciliation = quality.accolade_reconciliation(stored, official)
    orphans = quality.all_orphan_keys(roster, fetch_log, pages, stored, changes, official, requests, embeddings)
    return violations, reconciliation, orphans


def failure_store(roster, stored, official, fetch_log, pages, changes, requests, embeddings, weights) -> DataFrame:
    return quality.failure_rows(*quality_tests(roster, stored, official, fetch_log, pages, changes, requests,
                                               embeddings, weights))


def quality_run_job(spark: SparkSession, root: str, as_of: dt.date, roster, stored, official, fetch_log, pages,
                    changes, requests, embeddings, weights) -> DataFrame:
    """Run all tests, write their failing rows by test name and the scorecard; return the scorecard."""
    violations, reconciliation, orphans = quality_tests(
        roster, stored, official, fetch_log, pages, changes, requests, embeddings, weights
    )
    quality.write_failures(quality.failure_rows(violations, reconciliation, orphans), f"{root}/failures")
    card_path = f"{root}/scorecard"
    quality.quality_scorecard(roster, stored, reconciliation, as_of).write.mode("overwrite").parquet(card_path)
    return spark.read.parquet(card_path)
