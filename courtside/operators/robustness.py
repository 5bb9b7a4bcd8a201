"""How far a ranking depends on the metrics chosen for it.

All players are ranked under every selection of the weighted metrics. A batch of
players is scored under all selections at once as one matrix. Only the ten best
scores of each selection decide who is in a top ten, so a first pass finds those
and a second one counts each player's places. No player is ever compared with
another, and what is sent around is bounded by the number of selections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.analytics import ERA_ZSCORES_SQL, normalised_weights

TOP = 10
ROWS_AT_ONCE = 512  # players scored in one matrix: 16 MB of numbers for 4,095 selections


def selection_scores(z: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Raw scores (players x selections) from z-scores (players x metrics); NaN without any value. Bit ``j`` of a selection is metric ``j``."""
    selections = np.arange(1, 2 ** len(weights))
    total, weight = np.zeros((len(z), len(selections))), np.zeros((len(z), len(selections)))
    # Metric by metric, so that a player's sums never depend on the batch they are in.
    for j, w in enumerate(weights):
        chosen, present = (selections >> j & 1).astype(bool), ~np.isnan(z[:, j])
        total += np.where(present, w * np.nan_to_num(z[:, j]), 0.0)[:, None] * chosen
        weight += (w * present)[:, None] * chosen
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.round(np.where(weight > 0, total / weight, np.nan), 9)


def _highest(scores: np.ndarray) -> np.ndarray:
    """The ``TOP`` highest values of each column, highest first; -inf fills up."""
    filled = np.where(np.isnan(scores), -np.inf, scores)
    filled = np.vstack([filled, np.full((TOP, filled.shape[1]), -np.inf)])
    return -np.sort(np.partition(-filled, TOP - 1, axis=0)[:TOP], axis=0)


def rank_robustness(z_wide: DataFrame, weights: DataFrame, scenario: str = "baseline") -> DataFrame:
    """Per player who is in the top ten of at least one selection: first places, top tens, their share and the best rank.

    ``z_wide`` holds a ``z_<metric>`` column per metric; it is read twice, so pass a stored table.
    """
    used = {r.metric: r.weight for r in normalised_weights(weights.where(F.col("scenario") == scenario)).orderBy("metric").collect()}
    columns = [f"z_{metric}" for metric in used]
    factors = np.array(list(used.values()), dtype=float)
    n_selections = 2 ** len(used) - 1
    players = z_wide.select("player_id", "name", *columns)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        for frame in frames:
            for start in range(0, len(frame), ROWS_AT_ONCE):
                part = frame.iloc[start : start + ROWS_AT_ONCE]
                yield part, selection_scores(part[columns].to_numpy(dtype=float), factors)

    def best_scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((TOP, n_selections), -np.inf)
        for _, scores in scored(frames):
            best = _highest(np.vstack([best, scores]))
        place, selection = np.nonzero(best > -np.inf)
        yield pd.DataFrame({"selection": selection, "score": best[place, selection]})

    best_first = Window.partitionBy("selection").orderBy(F.desc("score"))
    tops = players.mapInPandas(best_scores, "selection int, score double").withColumn("place", F.row_number().over(best_first)).where(
        F.col("place") <= TOP).toPandas()  # ten numbers for each selection
    bounds = np.full((TOP, n_selections), -np.inf)
    bounds[tops["place"].to_numpy(dtype=int) - 1, tops["selection"].to_numpy(dtype=int)] = tops["score"]

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, scores in scored(frames):
            ranks = 1 + sum((bound > scores).astype(np.int32) for bound in bounds)
            ranks[np.isnan(scores)] = TOP + 1
            yield pd.DataFrame({
                "player_id": part["player_id"], "name": part["name"], "first_places": (ranks == 1).sum(axis=1),
                "top_tens": (ranks <= TOP).sum(axis=1), "best_rank": ranks.min(axis=1, initial=TOP + 1)})

    found = players.mapInPandas(places, "player_id string, name string, first_places int, top_tens int, best_rank int")
    return found.where("top_tens > 0").select(
        "player_id", "name", "first_places", "top_tens", (F.col("top_tens") / F.lit(n_selections)).alias("top_ten_share"), "best_rank")


RANK_ROBUSTNESS_SQL = f"""
WITH z AS ({ERA_ZSCORES_SQL}),
w AS (SELECT metric, weight, row_number() OVER (ORDER BY metric) - 1 AS bit FROM (
        SELECT lower(trim(metric)) AS metric, sum(weight) AS weight
        FROM (SELECT DISTINCT metric, weight FROM weight_scenarios WHERE scenario = 'baseline')
        WHERE lower(trim(metric)) IN (SELECT metric FROM z) GROUP BY ALL HAVING sum(weight) > 0)),
s AS (SELECT unnest(generate_series(1, (1 << (SELECT count(*) FROM w)::INT) - 1)) AS selection),
raw AS (SELECT s.selection, z.player_id, round(sum(w.weight * z.z) / sum(w.weight), 9) AS score
        FROM z JOIN w ON z.metric = w.metric JOIN s ON (s.selection >> w.bit::INT) & 1 = 1 WHERE z.z IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY selection ORDER BY score DESC) AS rank FROM raw)
SELECT r.player_id, p.name, CAST(count(*) FILTER (rank = 1) AS INT) AS first_places, CAST(count(*) AS INT) AS top_tens,
  count(*) / (SELECT count(*) FROM s) AS top_ten_share, CAST(min(rank) AS INT) AS best_rank
FROM ranked r JOIN stored_players p ON r.player_id = p.player_id WHERE rank <= 10 GROUP BY r.player_id, p.name
"""
