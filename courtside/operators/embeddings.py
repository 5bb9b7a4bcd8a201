"""Bio vectors from page text: a hashed TF-IDF encoder with a signed random projection.

The text of a player is the bio block of the latest page (name, position,
career span, birth date) plus the career row of the per-game table. Tokens are
lower-cased runs of letters and digits. Each token is weighted by
``(1 + log tf) * log((N + 1) / (df + 1))`` and added, with a sign chosen by a
hash of ``(token, j)``, into coordinate ``j`` of a ``dim``-wide vector, which is
then scaled to unit length. No vocabulary or model passes through the driver:
the projection is a hash, term and document counts are aggregations, and each
coordinate is a sum that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import html
from courtside.operators import extract, ingest

MODEL = "bio-hash-tfidf-v1"
DIM = 32


def page_bio_text(pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, page_id, text)``: bio block and per-game career row of every page row."""
    h = F.col("html")
    meta = F.regexp_extract(h, r"""(?s)<div\b[^>]*\bid\s*=\s*["']meta["'][^>]*>(.*?)</div>""", 1)
    latest = pages.select("url", "fetched_at", "page_id", "html")
    rows = extract.with_slices(latest, "url", "fetched_at", "page_id", "html")
    rows = rows.select("url", "fetched_at", "page_id", "html",
                       html.career_row(F.col("per_game_table"))["row_html"].alias("career"))
    return rows.select(
        "url", "fetched_at", "page_id",
        F.concat_ws(" ", F.regexp_replace(meta, "<[^>]*>", " "),
                    F.regexp_replace(F.coalesce(F.col("career"), F.lit("")), "<[^>]*>", " ")).alias("text"),
    )


def bio_embeddings(roster: DataFrame, pages: DataFrame, dim: int = DIM) -> DataFrame:
    """``(player_id, model, embedding)``: one unit vector per roster entry with a landed page."""
    entries = ingest.roster_entries(roster)
    docs = entries.join(ingest.latest_per_url(page_bio_text(pages), "text"), "url").select("player_id", "text")
    tokens = docs.select(
        "player_id", F.explode(F.split(F.lower(html.decode_entities(F.col("text"))), r"[^\p{L}\p{N}]+")).alias("token")
    ).where(F.col("token") != "")
    tf = tokens.groupBy("player_id", "token").agg(F.count("*").alias("tf"))
    n_docs = entries.join(pages.select("url"), "url", "left_semi").count()
    df = tf.groupBy("token").agg(F.count("*").alias("df"))
    weighted = tf.join(df, "token").select(
        "player_id", "token",
        ((1 + F.log(F.col("tf"))) * F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1))).alias("w"),
    )
    sums = weighted.groupBy("player_id").agg(*[
        F.sum(F.when(F.pmod(F.xxhash64("token", F.lit(j)), F.lit(2)) == 0, F.col("w")).otherwise(-F.col("w")))
        .alias(f"c{j}")
        for j in range(dim)
    ])
    vec = F.array(*[F.col(f"c{j}") for j in range(dim)])
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.when(norm > 0, F.transform(vec, lambda x: x / norm))
    return sums.select("player_id", F.lit(MODEL).alias("model"), unit.cast("array<float>").alias("embedding"))
