"""Playing styles: players grouped by their era-adjusted stat profiles.

Starting centres come from a bounded sample of the different profiles, tried
several times with well-spread first picks. From there on every pass runs over
all players in Spark: each joins the nearest centre, and each centre moves to the
mean of its players, until nothing changes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000


def _squared(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((rows[:, None] - centres) ** 2).sum(axis=2)


def starting_centres(rows: np.ndarray, copies: np.ndarray, groups: int, tries: int = 20, passes: int = 100) -> np.ndarray:
    """The best of several groupings of different ``rows``, each counting ``copies`` times.

    First picks are drawn in proportion to their squared distance from earlier ones.
    """
    draw = np.random.default_rng(7)
    best, lowest = rows[:groups], np.inf
    for _ in range(tries):
        centres = rows[draw.choice(len(rows), 1, p=copies / copies.sum())]
        while len(centres) < groups:
            weight = _squared(rows, centres).min(axis=1) * copies
            centres = np.vstack([centres, rows[draw.choice(len(rows), p=weight / weight.sum())]])
        for _ in range(passes):
            distance = _squared(rows, centres)
            group = distance.argmin(axis=1)
            share = np.bincount(group, copies, groups)
            moved = np.stack([np.bincount(group, copies * column, groups) for column in rows.T], axis=1) / np.maximum(share, 1)[:, None]
            moved[share == 0] = rows[distance.min(axis=1).argmax()]
            if np.array_equal(moved, centres):
                break
            centres = moved
        cost = (_squared(rows, centres).min(axis=1) * copies).sum()
        if cost < lowest:
            best, lowest = centres, cost
    return best


def _nearest(centres: np.ndarray) -> Column:
    """The nearest centre's squared distance and number."""
    square = lambda centre: sum(((F.col("v")[d] - float(x)) * (F.col("v")[d] - float(x)) for d, x in enumerate(centre)), F.lit(0.0))
    return F.array_min(F.array(*[F.struct(square(centre).alias("square"), F.lit(k).alias("group")) for k, centre in enumerate(centres)]))


def player_archetypes(vectors: DataFrame, groups: int = 8, passes: int = 100, tolerance: float = 1e-9) -> DataFrame:
    """``(player_id, archetype, distance)`` for every row of ``vectors`` (player_id, v).

    There are ``groups`` archetypes, or as many as there are different vectors.
    distance is measured to the mean of the archetype's players.
    """
    different = vectors.groupBy("v").count()
    sample = different.orderBy(F.xxhash64("v"), "v").limit(SAMPLE).collect()
    if not sample:
        return vectors.select("player_id", F.lit(None).cast("int").alias("archetype"), F.lit(None).cast("double").alias("distance"))
    rows, copies = np.array([r["v"] for r in sample]), np.array([r["count"] for r in sample], float)
    centres = starting_centres(rows, copies, min(groups, len(rows)))
    means = [F.avg(F.col("v")[d]) for d in range(rows.shape[1])]
    for _ in range(passes):
        joined = vectors.select("v", _nearest(centres).alias("near"))
        found = joined.groupBy("near.group").agg(F.array(*means).alias("mean"), F.max_by("v", "near.square").alias("farthest"), F.max("near.square").alias("square")).collect()
        moved = np.full_like(centres, np.nan)
        for row in found:
            moved[row["group"]] = row["mean"]
        # A centre that lost all its players starts again from one that is far from every centre.
        far = iter(sorted(found, key=lambda row: -row["square"]))
        for k in np.flatnonzero(np.isnan(moved[:, 0])):
            moved[k] = next(far)["farthest"]
        settled = np.abs(moved - centres).max() <= tolerance
        centres = moved
        if settled:
            break
    near = vectors.select("player_id", _nearest(centres).alias("near"))
    return near.select("player_id", F.col("near.group").alias("archetype"), F.sqrt("near.square").alias("distance"))
