"""courtside: basketball career data on Spark.

Turns crawl logs and archived player pages into typed player records, keeps
them as bronze, silver and gold datasets, checks their quality, and computes
era-adjusted scores, leaderboards, what-if rankings, comparisons and
similarity searches. Every job is a DataFrame or Structured Streaming plan.
"""
