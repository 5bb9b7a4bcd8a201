"""Extraction jobs over the landed page table.

Every job here is a narrow projection of the page rows followed, where one row
per page is wanted, by a de-duplication of the small extracted rows on
``page_id`` (rows with the same ``page_id`` are exact copies). Pages are never
shuffled; only the extracted values are.

The slices, rows and cells are computed in separate ``select`` steps so that
each regular expression runs once per page and later expressions reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions import casts, html, text

PER_GAME_MARKER = "pts_per_g"
ADVANCED_MARKER = "per"

# Record field -> data-stat name of its career cell, per table.
PER_GAME_CELLS = {
    "games_played": "g",
    "points_per_game": "pts_per_g",
    "rebounds_per_game": "trb_per_g",
    "assists_per_game": "ast_per_g",
}
ADVANCED_CELLS = {
    "player_efficiency_rating": "per",
    "true_shooting_pct": "ts_pct",
    "box_plus_minus": "bpm",
    "win_shares": "ws",
    "win_shares_per_48": "ws_per_48",
    "value_over_replacement": "vorp",
}


def with_slices(pages: DataFrame, *keep: str) -> DataFrame:
    """Pages with ``per_game_table`` and ``advanced_table`` slices in place of ``html``."""
    return pages.select(
        *keep,
        html.slice_table(F.col("html"), PER_GAME_MARKER).alias("per_game_table"),
        html.slice_table(F.col("html"), ADVANCED_MARKER).alias("advanced_table"),
    )


def table_extract(pages: DataFrame) -> DataFrame:
    """One row per page_id with its per-game and advanced table slices."""
    return with_slices(pages, "page_id", "url").dropDuplicates(["page_id"])


def _with_rows(sliced: DataFrame, *keep: str) -> DataFrame:
    return sliced.select(
        *keep,
        html.career_row(F.col("per_game_table")).alias("per_game_row"),
        html.career_row(F.col("advanced_table")).alias("advanced_row"),
        F.col("per_game_table").isNotNull().alias("has_per_game"),
        F.col("advanced_table").isNotNull().alias("has_advanced"),
    )


def career_row(pages: DataFrame) -> DataFrame:
    """One row per page_id and section whose slice exists, with the chosen summary row and strategy."""
    rows = _with_rows(with_slices(pages, "page_id"), "page_id")
    long = rows.select(
        "page_id",
        F.explode(
            F.array(
                F.struct(F.lit("per_game").alias("section"), F.col("has_per_game").alias("present"),
                         F.col("per_game_row.row_html").alias("row_html"),
                         F.col("per_game_row.strategy").alias("strategy")),
                F.struct(F.lit("advanced").alias("section"), F.col("has_advanced").alias("present"),
                         F.col("advanced_row.row_html").alias("row_html"),
                         F.col("advanced_row.strategy").alias("strategy")),
            )
        ).alias("r"),
    )
    return (
        long.where("r.present")
        .select("page_id", "r.section", "r.row_html", F.col("r.strategy").cast("int").alias("strategy"))
        .dropDuplicates(["page_id", "section"])
    )


def _with_cells(pages: DataFrame, *keep: str) -> DataFrame:
    rows = _with_rows(with_slices(pages, *keep), *keep)
    return rows.select(
        *keep,
        html.cells(F.col("per_game_row.row_html")).alias("per_game_cells"),
        html.cells(F.col("advanced_row.row_html")).alias("advanced_cells"),
    )


def row_cells(pages: DataFrame) -> DataFrame:
    """Long table ``(page_id, section, stat, text)`` of the chosen summary rows."""
    c = _with_cells(pages, "page_id")
    long = c.select(
        "page_id",
        F.explode(
            F.array(
                F.struct(F.lit("per_game").alias("section"), F.col("per_game_cells").alias("cells")),
                F.struct(F.lit("advanced").alias("section"), F.col("advanced_cells").alias("cells")),
            )
        ).alias("s"),
    ).select("page_id", "s.section", F.explode("s.cells").alias("c"))
    return long.select("page_id", "section", "c.stat", "c.text").dropDuplicates(["page_id", "section", "stat"])


def _row_stats(pages: DataFrame, row_col: str, mapping: dict[str, str]) -> DataFrame:
    rows = _with_rows(with_slices(pages, "page_id"), "page_id")
    return rows.select(
        "page_id", *[html.stat_cell(F.col(f"{row_col}.row_html"), stat).alias(f) for f, stat in mapping.items()]
    ).dropDuplicates(["page_id"])


def per_game_stats(pages: DataFrame) -> DataFrame:
    """Career games, points, rebounds and assists per game, as text, one row per page_id."""
    return _row_stats(pages, "per_game_row", PER_GAME_CELLS)


def advanced_stats(pages: DataFrame) -> DataFrame:
    """The six career advanced metrics, as text, one row per page_id."""
    return _row_stats(pages, "advanced_row", ADVANCED_CELLS)


def bio_position(pages: DataFrame) -> DataFrame:
    """Playing position from the raw page text, one row per page_id."""
    return pages.select("page_id", text.position(F.col("html")).alias("position")).dropDuplicates(["page_id"])


def bio_years_active(pages: DataFrame) -> DataFrame:
    """Normalised career span from the raw page text, one row per page_id."""
    return pages.select("page_id", text.years_active(F.col("html")).alias("years_active")).dropDuplicates(["page_id"])


def accolade_counts(pages: DataFrame) -> DataFrame:
    """Championship, MVP, All-Star and All-NBA counts from the raw page text (0 when absent)."""
    mentions = pages.select("page_id", text.accolade_mentions(F.col("html")).alias("m"))
    return mentions.select(
        "page_id", *[text.accolade_count(F.col("m"), f).alias(f) for f in schemas.ACCOLADE_FIELDS]
    ).dropDuplicates(["page_id"])


def typed_fields(pages: DataFrame, *keep: str) -> DataFrame:
    """The 16 extracted record fields of every page row, typed, next to the ``keep`` columns.

    Rows are not de-duplicated. A value that does not cast cleanly is NULL and
    leaves the other fields alone; an accolade count of 0 becomes NULL.
    """
    base = pages.select(
        *keep,
        "html",
        text.accolade_mentions(F.col("html")).alias("mentions"),
        html.slice_table(F.col("html"), PER_GAME_MARKER).alias("per_game_table"),
        html.slice_table(F.col("html"), ADVANCED_MARKER).alias("advanced_table"),
    )
    rows = base.select(
        *keep,
        "html",
        "mentions",
        html.career_row(F.col("per_game_table"))["row_html"].alias("per_game_row"),
        html.career_row(F.col("advanced_table"))["row_html"].alias("advanced_row"),
    )
    texts = rows.select(
        *keep,
        *[html.stat_cell(F.col("per_game_row"), stat).alias(f) for f, stat in PER_GAME_CELLS.items()],
        *[html.stat_cell(F.col("advanced_row"), stat).alias(f) for f, stat in ADVANCED_CELLS.items()],
        *[text.accolade_count(F.col("mentions"), f).alias(f) for f in schemas.ACCOLADE_FIELDS],
        text.position(F.col("html")).alias("position"),
        text.years_active(F.col("html")).alias("years_active"),
    )
    typed = []
    for f in schemas.EXTRACTED_FIELDS:
        if f in schemas.INT_STAT_FIELDS:
            typed.append(casts.to_int(F.col(f)).alias(f))
        elif f in schemas.DOUBLE_STAT_FIELDS:
            typed.append(casts.to_double(F.col(f)).alias(f))
        elif f in schemas.ACCOLADE_FIELDS:
            typed.append(F.nullif(F.col(f), F.lit(0)).alias(f))
        else:
            typed.append(F.col(f))
    return texts.select(*keep, *typed)


def typed_stats(pages: DataFrame) -> DataFrame:
    """One row per page_id with the 16 typed record fields extracted from it."""
    return typed_fields(pages, "page_id").dropDuplicates(["page_id"])


SEASON_LABEL = r"^[0-9]{4}-[0-9]{2}$"


def labelled_seasons(table: Column, name: Column | None = None) -> Column:
    """Season rows of a table slice's body as ``(season, row)``; with a ``name``, also the row's number and the table's name."""
    body_rows = html.rows_of(html.section(table, "tbody"))
    labelled = F.filter(
        F.transform(body_rows, lambda r: F.struct(html.th_text(r, "season").alias("season"), r.alias("row"))),
        lambda s: s["season"].rlike(SEASON_LABEL),
    )
    if name is None:
        return labelled
    return F.transform(labelled, lambda s, i: F.struct(s["season"].alias("season"), s["row"].alias("row"), (i + 1).alias("row_no"), name.alias("table")))


def season_cells(sliced: DataFrame, *keep: str) -> DataFrame:
    """Season rows of the per-game slice body, one output row per season row, numbered from 1."""
    seasons = labelled_seasons(F.col("per_game_table"))
    # A NULL slice explodes to no rows. Filtering on the slice instead would be
    # pushed below the projection and run the slicing twice.
    exploded = sliced.select(*keep, F.posexplode(seasons).alias("pos", "s"))
    # Casts use a text more than once, so texts are cut in a step of their own.
    texts = exploded.select(
        *keep, "pos", F.col("s.season").alias("season"),
        *(html.stat_cell(F.col("s.row"), stat).alias(stat) for stat in ("team_id", "g", "pts_per_g", "trb_per_g", "ast_per_g")),
    )
    return texts.select(
        *keep,
        (F.col("pos") + 1).alias("row_no"),
        "season",
        F.substring("season", 1, 4).cast("int").alias("season_year"),
        "team_id",
        casts.to_int(F.col("g")).alias("games_played"),
        casts.to_double(F.col("pts_per_g")).alias("points_per_game"),
        casts.to_double(F.col("trb_per_g")).alias("rebounds_per_game"),
        casts.to_double(F.col("ast_per_g")).alias("assists_per_game"),
    )


def url_player_id(url):
    """Player id of a page URL: the last path segment, query and fragment dropped, without '.html'."""
    path = F.regexp_replace(url, r"[?#].*$", "")
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.html$", "")


def latest_page_ids(pages: DataFrame) -> DataFrame:
    """``(url, page_id)`` of the latest page per url: greatest fetched_at, then greatest page_id."""
    w = F.max(F.struct("fetched_at", "page_id")).alias("w")
    return pages.select("url", "fetched_at", "page_id").groupBy("url").agg(w).select("url", "w.page_id")


def season_rows(pages: DataFrame) -> DataFrame:
    """Season rows of each url's latest per-game table, summary rows excluded.

    Tables are cut where the pages lie. Those of older pages are dropped before
    their cells are read, which takes far longer than moving a table.
    """
    sliced = with_slices(pages, "url", "page_id").join(latest_page_ids(pages), ["url", "page_id"], "left_semi")
    kept = season_cells(sliced, "url").dropDuplicates(["url", "row_no"])
    return kept.select(
        "url", F.col("row_no").cast("int").alias("row_no"), url_player_id(F.col("url")).alias("player_id"),
        "season", "season_year", "team_id", "games_played", "points_per_game", "rebounds_per_game",
        "assists_per_game",
    )


def latest_typed(pages: DataFrame, *fields: str) -> DataFrame:
    """Typed record fields (all, or only ``fields``) of the latest page per url, with its url, fetched_at and page_id."""
    from courtside.operators.ingest import latest_per_url

    typed = typed_fields(pages, "url", "fetched_at", "page_id")
    return latest_per_url(typed, *(fields or schemas.EXTRACTED_FIELDS))
