"""Playing styles, season indexes and record versions on small tables that the tests make up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from courtside import jobs
from courtside.operators import archetypes, marts


def _check_grouping(vectors: dict, rows, groups: int, smallest: float | None = None):
    group, distance = {r.player_id: r.archetype for r in rows}, {r.player_id: r.distance for r in rows}
    assert set(group) == set(vectors) and len(rows) == len(vectors) and len(set(group.values())) == groups
    members = defaultdict(list)
    for player, g in group.items():
        members[g].append(vectors[player])
    centres = {g: np.mean(v, axis=0) for g, v in members.items()}
    away = {p: {g: np.linalg.norm(v - c) for g, c in centres.items()} for p, v in vectors.items()}
    assert all(abs(away[p][group[p]] - distance[p]) < 1e-6 for p in vectors)
    assert np.mean([away[p][group[p]] <= min(away[p].values()) + 1e-6 for p in vectors]) >= 0.99
    cost = sum(d**2 for d in distance.values())
    assert smallest is None or cost <= 1.25 * smallest + 1e-9
    return cost


@pytest.mark.parametrize("groups", [2, 3])
def test_styles_are_near_the_best_possible(spark, groups):
    vectors = {f"p{k}": v for k, v in enumerate(np.random.default_rng(3).normal(size=(9, 2)))}
    points = np.array(list(vectors.values()))
    def cost(choice):
        parts = [points[np.array(choice) == g] for g in range(groups)]
        return sum(((part - part.mean(axis=0)) ** 2).sum() for part in parts) if all(map(len, parts)) else np.inf
    table = spark.createDataFrame([(p, v.tolist()) for p, v in vectors.items()], "player_id string, v array<double>").repartition(3)
    _check_grouping(vectors, archetypes.player_archetypes(table, groups).collect(), groups, min(map(cost, product(range(groups), repeat=9))))


def test_few_profiles_give_few_styles(spark):
    vectors = {f"p{k}": np.array([k % 3, 1.0]) for k in range(30)}
    table = spark.createDataFrame([(p, v.tolist()) for p, v in vectors.items()], "player_id string, v array<double>")
    _check_grouping(vectors, archetypes.player_archetypes(table).collect(), 3, 0.0)
    assert archetypes.player_archetypes(table.limit(0)).count() == 0


def test_styles_of_all_players(spark, data_dir):
    from courtside.operators import analytics, similarity

    root = f"{data_dir}/sf0.01"
    profiles = similarity.stat_vectors(analytics.era_z_wide(jobs._silver(spark, root)), analytics.METRICS)
    _check_grouping({r.player_id: np.array(r.v) for r in profiles.collect()}, jobs.player_archetypes(spark, root).collect(), 8)


def test_index_is_relative_to_the_year(spark):
    columns = "url string, season_year int, player_id string, games_played int, points_per_game double, rebounds_per_game double, assists_per_game double"
    rows = [("a", 1990, "a", 30, 30.0, 0.0, None), ("b", 1990, "b", 10, 10.0, 0.0, 2.0), ("c", 1990, "c", None, 25.0, 0.0, 2.0), ("a", 1991, "a", 0, 9.0, 1.0, 1.0)]
    index = lambda data: {(r.url, r.season_year): (r.points_index, r.rebounds_index, r.assists_index)
                          for r in marts.season_index(spark.createDataFrame(data, columns)).collect()}
    got = index(rows)
    assert got == {("a", 1990): (120.0, None, None), ("b", 1990): (40.0, None, 100.0), ("c", 1990): (100.0, None, 100.0), ("a", 1991): (None, None, None)}
    assert index([r[:4] + (r[4] * 4,) + r[5:] for r in rows]) == got
