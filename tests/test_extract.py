"""Page extraction against a plain-Python statement of the same rules, plus hand-made edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
import page_rules as R
from courtside import jobs, schemas
from courtside.functions import html as H
from courtside.operators import extract
from courtside.sources.tables import Tables


def _pages(spark, rows):
    data = [(i + 1, f"https://example.invalid/players/x/p{i}.html", h) for i, h in enumerate(rows)]
    return spark.createDataFrame(data, "page_id bigint, url string, html string")


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=0) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_stats_matches_row_rules(spark, data_dir, folder):
    pages = Tables(spark, f"{data_dir}/{folder}").player_pages
    got = {r["page_id"]: r.asDict() for r in extract.typed_stats(pages).collect()}
    want = {r["page_id"]: R.typed(r["html"]) for r in pages.select("page_id", "html").collect()}
    assert set(got) == set(want)
    bad = [(pid, f, got[pid][f], want[pid][f]) for pid in want for f in schemas.EXTRACTED_FIELDS
           if not _same(got[pid][f], want[pid][f])]
    assert not bad, bad[:10]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_jobs_match_row_rules(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = {r["page_id"]: r["html"] for r in Tables(spark, root).player_pages.select("page_id", "html").collect()}
    chosen = {(page, section): R.cells(R.career_row(R.slice_table(text, marker))[0])
              for page, text in pages.items() for section, marker in (("per_game", "pts_per_g"), ("advanced", "per"))}

    def rows(job):
        found = [tuple(r) for r in job(spark, root).collect()]
        assert len(found) == len(set(found))
        return set(found)

    assert rows(jobs.row_cells) == {(*key, stat, text) for key, cells in chosen.items() for stat, text in cells.items()}
    assert rows(jobs.per_game_stats) == {(p, *(chosen[p, "per_game"].get(s) for s in R.PER_GAME.values())) for p in pages}
    advanced = jobs.advanced_stats(spark, root)
    stats = [R.ADVANCED[c] for c in advanced.columns[1:]]
    assert {tuple(r) for r in advanced.collect()} == {(p, *(chosen[p, "advanced"].get(s) for s in stats)) for p in pages}
    assert rows(jobs.bio_position) == {(p, R.position(text)) for p, text in pages.items()}
    assert rows(jobs.bio_years_active) == {(p, R.years_active(text)) for p, text in pages.items()}
    counts = jobs.accolade_counts(spark, root)
    assert {tuple(r) for r in counts.collect()} == {(p, *(R.accolade(text, c) for c in counts.columns[1:])) for p, text in pages.items()}


def test_career_row_strategies_match_row_rules(spark, data_dir):
    pages = Tables(spark, f"{data_dir}/sf0.01").player_pages
    got = {(r["page_id"], r["section"]): (r["row_html"], r["strategy"]) for r in extract.career_row(pages).collect()}
    want = {}
    for r in pages.select("page_id", "html").collect():
        for section, marker in (("per_game", "pts_per_g"), ("advanced", "per")):
            t = R.slice_table(r["html"], marker)
            if t is not None:
                want[(r["page_id"], section)] = R.career_row(t)
    assert got == want


def test_table_slices_match_row_rules(spark, data_dir):
    pages = Tables(spark, f"{data_dir}/sf0.01").player_pages
    got = {r["page_id"]: (r["per_game_table"], r["advanced_table"]) for r in extract.table_extract(pages).collect()}
    for r in pages.select("page_id", "html").collect():
        assert got[r["page_id"]] == (R.slice_table(r["html"], "pts_per_g"), R.slice_table(r["html"], "per"))


def _stats_table(marker_attr: str, foot: str = "", body: str = "", tag: str = "table") -> str:
    return (f"<{tag} class='stats'><thead><tr><th {marker_attr}>PTS</th></tr></thead>"
            f"<tbody>{body}</tbody><tfoot>{foot}</tfoot></{tag}>")


def test_slice_edge_cases(spark):
    career = '<tr><th>Career</th><td data-stat="pts_per_g">25.5</td></tr>'
    inside_comment = "x<div><!--" + _stats_table('data-stat="pts_per_g"', career) + "--></div>y"
    upper = "x" + _stats_table('data-stat="pts_per_g"', career, tag="TABLE") + "y"
    single_then_double = ("x" + _stats_table("data-stat='pts_per_g'", career.replace("25.5", "1.0").replace('"', "'"))
                          + _stats_table('data-stat="pts_per_g"', career) + "y")
    at_start = _stats_table('data-stat="pts_per_g"', career) + "y"
    at_end = "x" + _stats_table('data-stat="pts_per_g"', career)
    # '<table' starts 50,000 (far) and 49,999 (near) characters before the marker.
    far = "x<table>" + ("." * 49989) + '<th data-stat="pts_per_g">P</th><tr><td>1</td></tr></table>y'
    near = "x<table>" + ("." * 49988) + '<th data-stat="pts_per_g">P</th><tr><td>1</td></tr></table>y'
    df = _pages(spark, [inside_comment, upper, single_then_double, at_start, at_end, far, near])
    got = {r["page_id"]: r["per_game_table"] for r in extract.table_extract(df).collect()}
    assert "<!--" not in got[1] and "25.5" in got[1]
    assert got[2].startswith("<TABLE")
    assert '"pts_per_g"' in got[3] and "1.0" not in got[3]
    assert got[4] is None and got[5] is None
    assert got[6] is None and got[7] is not None
    for pid, page in enumerate([inside_comment, upper, single_then_double, at_start, at_end, far, near], 1):
        assert got[pid] == R.slice_table(page, "pts_per_g")


def test_row_choice_and_cells(spark):
    both = _stats_table('data-stat="g"', foot='<tr><th>Career</th><td data-stat="g">900</td></tr>',
                        body='<tr><th>Career</th><td data-stat="g">1</td></tr>')
    yrs = _stats_table('data-stat="g"', foot='<tr><th>15&nbsp;Yrs</th><td data-stat="g">15</td></tr>')
    one = _stats_table('data-stat="g"', foot='<tr><th>1 Yr</th><td data-stat="g">1</td></tr>')
    skip = _stats_table('data-stat="g"', foot='<tr><th>Career</th></tr><tr><th>9 Yrs</th><td data-stat="g">9</td></tr>')
    by_class = _stats_table('data-stat="g"', body='<tr class="Career-Total"><th>Totals</th><td data-stat="g">7</td></tr>')
    cell = _stats_table('data-stat="g"', foot='<tr><th>Career</th><td data-stat="g"> <b>30</b> .1 </td>'
                                              '<td data-stat="g">2</td><td data-stat="x"></td></tr>')
    df = _pages(spark, ["a" + t + "b" for t in (both, yrs, one, skip, by_class, cell)])
    sliced = df.select("page_id", H.slice_table(df["html"], "g").alias("t"))
    chosen = {r["page_id"]: r["c"] for r in sliced.select("page_id", H.career_row(sliced["t"]).alias("c")).collect()}
    assert chosen[1]["strategy"] == 1 and "900" in chosen[1]["row_html"]
    assert chosen[2]["strategy"] == 1 and "15" in chosen[2]["row_html"]
    assert chosen[3]["row_html"] is None
    assert "9 Yrs" in chosen[4]["row_html"]
    assert chosen[5]["strategy"] == 3 and "Totals" in chosen[5]["row_html"]
    cells = sliced.select("page_id", H.cells(H.career_row(sliced["t"])["row_html"]).alias("c")).collect()
    by_page = {r["page_id"]: {c["stat"]: c["text"] for c in (r["c"] or [])} for r in cells}
    assert by_page[6] == {"g": "30.1", "x": None}


def test_bio_and_accolade_cases(spark):
    pages = [
        "<p>Position: Point Guard • Shoots: Right</p> 2003-2023",
        "<p>Position: <strong>Center ▪ Left</strong></p>",
        "<p>Position: Point Guard and Center</p>",
        "<p><strong>Position:</strong> Center</p>",
        "2003-Present then 2000 - 2024",
        "season 2003-04 only",
        "<li>2x MVP</li> and later <li>5× NBA MVP</li>",
        "6× Finals MVP; 3&times; All-NBA; 9x All Star",
        "<li>6x NBA champion</li><li>19× NBA All-Star</li><li>18× All-NBA</li>",
        "2004–2016 with an en dash",
    ]
    df = _pages(spark, pages)
    got = {r["page_id"]: r.asDict() for r in extract.typed_stats(df).collect()}
    assert got[1]["position"] == "Point Guard" and got[1]["years_active"] == "2003-2023"
    assert got[2]["position"] == "Center"
    assert got[3]["position"] == "Point Guard"
    assert got[4]["position"] is None
    assert got[5]["years_active"] == "2000-2024"
    assert got[6]["years_active"] is None
    assert got[7]["mvp_awards"] == 5
    assert got[8]["mvp_awards"] is None and got[8]["all_nba_selections"] is None
    assert got[8]["all_star_selections"] is None
    assert got[9]["championships"] == 6 and got[9]["all_star_selections"] == 19 and got[9]["all_nba_selections"] == 18
    assert got[10]["years_active"] is None
    for pid, page in enumerate(pages, 1):
        want = R.typed(page)
        assert {k: got[pid][k] for k in want} == want


def test_casts(spark):
    page = ("x<table><tfoot><tr><th>Career</th><td data-stat='g'>{g}</td><td data-stat='pts_per_g'>{p}</td>"
            "</tr></tfoot></table>y")
    values = [("0", ".585"), ("1,421", "1e3"), ("82.0", "nan"), ("n/a", "-3."), ("99999999999", "+.5")]
    df = _pages(spark, [page.format(g=g, p=p) for g, p in values])
    got = {r["page_id"]: (r["games_played"], r["points_per_game"]) for r in extract.typed_stats(df).collect()}
    assert got == {1: (0, 0.585), 2: (None, None), 3: (None, None), 4: (None, -3.0), 5: (None, 0.5)}


def _latest_html(pages):
    best = {}
    for r in pages.select("url", "fetched_at", "page_id", "html").collect():
        key = (r["fetched_at"], r["page_id"])
        if r["url"] not in best or key > best[r["url"]][0]:
            best[r["url"]] = (key, r["html"])
    return {url: h for url, (_, h) in best.items()}


def test_season_cells_of_older_pages_are_not_read(spark, data_dir):
    plan = extract.season_rows(Tables(spark, f"{data_dir}/sf0.01").player_pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join LeftSemi")  # later steps come first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_season_rows_match_row_rules(spark, data_dir, folder):
    pages = Tables(spark, f"{data_dir}/{folder}").player_pages
    got = {(r["url"], r["row_no"]): r.asDict() for r in extract.season_rows(pages).collect()}
    want = {}
    for url, page in _latest_html(pages).items():
        for row in R.season_rows(page):
            want[(url, row["row_no"])] = row
    assert set(got) == set(want)
    for key, row in want.items():
        assert {k: got[key][k] for k in row} == row


def test_page_records_match_row_rules(spark, data_dir):
    from courtside.operators import ingest

    t = Tables(spark, f"{data_dir}/sf0.01")
    got = {r["player_id"]: r.asDict() for r in ingest.page_records(t.roster, t.player_pages).collect()}
    latest = _latest_html(t.player_pages)
    entries = {r["url"]: r for r in ingest.roster_entries(t.roster).collect()}
    want = {e["player_id"]: dict(R.typed(latest[url]), name=e["name"], url=url)
            for url, e in entries.items() if url in latest}
    assert set(got) == set(want)
    for pid, row in want.items():
        assert {k: got[pid][k] for k in row} == row


def _season_totals(pages):
    totals = {}
    for url, page in _latest_html(pages).items():
        chosen = {}
        for row in R.season_rows(page):
            key = (not (row["team_id"] or "").endswith("TM"), row["row_no"])
            if row["season_year"] not in chosen or key < chosen[row["season_year"]][0]:
                chosen[row["season_year"]] = (key, row)
        totals[url] = {y: r for y, (_, r) in chosen.items()}
    return totals


def test_consistency_and_coverage_match_row_rules(spark, data_dir):
    from courtside import jobs

    root = f"{data_dir}/sf0.01"
    pages = Tables(spark, root).player_pages
    latest = _latest_html(pages)
    totals = _season_totals(pages)
    got = {r["url"]: r.asDict() for r in jobs.season_career_consistency(spark, root).collect()}
    want = {}
    for url, seasons in totals.items():
        if not seasons:
            continue
        career = R.typed(latest[url])["games_played"]
        season_games = sum(r["games_played"] or 0 for r in seasons.values())
        want[url] = {"career_games": career, "season_games": season_games,
                     "consistent": None if career is None else career == season_games}
    assert set(got) == set(want)
    for url, row in want.items():
        assert {k: got[url][k] for k in row} == row
    cover = {r["field"]: r for r in jobs.extraction_coverage(spark, root).collect()}
    typed = [R.typed(h) for h in latest.values()]
    for field in schemas.EXTRACTED_FIELDS:
        assert cover[field]["pages"] == len(typed)
        assert cover[field]["filled"] == sum(1 for t in typed if t[field] is not None)


def test_star_schema_check_view(spark, data_dir):
    from courtside import jobs
    from courtside.operators import marts

    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    silver = {r["player_id"]: r for r in marts.silver_players(t.stored_players).collect()}
    got = {(r["player_id"], r["season_year"]): r.asDict() for r in jobs.star_schema(spark, root).collect()}
    want = {}
    for url, seasons in _season_totals(t.player_pages).items():
        pid = url.split("?")[0].rsplit("/", 1)[-1].removesuffix(".html")
        if pid not in silver:
            continue
        for year, row in seasons.items():
            want[(pid, year)] = {"era": silver[pid]["era"], "position": silver[pid]["position"],
                                 "games_played": row["games_played"], "points_per_game": row["points_per_game"],
                                 "career_games": silver[pid]["games_played"]}
    assert set(got) == set(want)
    for key, row in want.items():
        assert {k: got[key][k] for k in row} == row


def test_cells_survive_long_blanks_and_read_exact_attribute_names(spark):
    from courtside.functions import html

    # Made-up markup for the test.
    row = f"<tr><td x-data-stat='g' data-stat='mp'>{' ' * 20_000}7{' ' * 20_000}<b>8</b></td><td data-stat='g'>5</td></tr>"
    table = f"<table><tr data-class='career'><td>no</td></tr><tr class='career'>{row[4:]}</table>"
    got = spark.createDataFrame([(row, table)], "row string, tbl string").select(
        html.cells(F.col("row")).alias("cells"), html.stat_cell(F.col("row"), "g").alias("g"),
        html.career_row(F.col("tbl"))["row_html"].alias("career")).first()
    assert [(c["stat"], c["text"]) for c in got["cells"]] == [("mp", "78"), ("g", "5")]
    assert got["g"] == "5"
    assert got["career"].startswith("<tr class='career'>")
