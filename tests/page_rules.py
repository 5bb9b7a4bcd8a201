"""A direct, row-at-a-time Python statement of the page-reading rules, used as the tests' yardstick.

It is deliberately naive (string scanning with ``re`` and loops) so that it
shares no code with the Spark expressions it checks.
"""

from __future__ import annotations

import re

ENTITIES = [("&nbsp;", " "), ("&#160;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
            ("&#39;", "'"), ("&amp;", "&")]


def decode(s: str) -> str:
    for a, b in ENTITIES:
        s = s.replace(a, b)
    return s


_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def find_marker(html: str, stat: str):
    i = html.find(f'data-stat="{stat}"')
    if i < 0:
        i = html.find(f"data-stat='{stat}'")
    return i if i >= 0 else None


def slice_table(html: str, stat: str):
    s = find_marker(html, stat)
    if s is None:
        return None
    # Only ASCII letters are folded, so offsets stay those of the page.
    low = html.translate(_ASCII_LOWER)
    start = low.rfind("<table", 0, s)
    if start < 0:
        start = None
    if start is None or not start > max(0, s - 50000):
        return None
    e = low.find("</table>", s)
    if e < 0:
        return None
    end = e + 8
    if not end < min(len(html), s + 100000):
        return None
    return html[start:end].replace("<!--", "").replace("-->", "")


def section(table: str, tag: str):
    m = re.search(rf"<{tag}\b.*?(?:</{tag}>|\Z)", table, re.S)
    return m.group(0) if m else None


def rows_of(fragment):
    if fragment is None:
        return []
    return re.findall(r"<tr\b.*?</tr>", fragment, re.S)


def row_text(row: str) -> str:
    return decode(re.sub(r"<[^>]*>", "", row)).strip()


def qualifies(row: str) -> bool:
    t = row_text(row)
    return "<td" in row and (re.match(r"^[0-9]+\s+Yrs", t) is not None or "Career" in t)


def career_row(table):
    if table is None:
        return None, None
    for strategy, tag in ((1, "tfoot"), (2, "tbody")):
        for r in rows_of(section(table, tag)):
            if qualifies(r):
                return r, strategy
    for r in rows_of(table):
        m = re.match(r"""<tr\b[^>]*?\bclass\s*=\s*("([^"]*)"|'([^']*)')""", r, re.S)
        if m and "career" in (m.group(2) or m.group(3) or "").lower():
            return r, 3
    return None, None


def text_of(fragment: str):
    pieces = re.split(r"<[^>]*>", fragment)
    t = "".join(decode(p).strip() for p in pieces)
    return t or None


def cells(row):
    out = {}
    if row is None:
        return out
    for cell in re.findall(r"<td\b[^>]*>.*?</td>", row, re.S):
        m = re.match(r"""<td\b[^>]*?\bdata-stat\s*=\s*(?:"([^"]*)"|'([^']*)')""", cell, re.S)
        if not m:
            continue
        name = m.group(1) if m.group(1) is not None else m.group(2)
        if not name or name in out:
            continue
        body = re.match(r"<td\b[^>]*>(.*)</td>$", cell, re.S).group(1)
        out[name] = text_of(body)
    return out


def position(html: str):
    for pattern in (r"Position:\s*<strong>([^<]+)</strong>", r"Position:\s*([A-Z][a-z]+\s+[A-Z][a-z]+)",
                    r"Position:\s*([A-Z][a-z]+)"):
        m = re.search(pattern, html)
        if m:
            cap = m.group(1).split("▪")[0].split("•")[0].strip()
            if 1 <= len(cap) <= 29:
                return cap
    return None


def years_active(html: str):
    m = re.search(r"([0-9]{4})\s*-\s*([0-9]{4})", html)
    if m:
        return f"{m.group(1)}-{m.group(2)}"
    m = re.search(r"([0-9]{4})\s*-\s*Present", html)
    if m:
        return f"{m.group(1)}-Present"
    return None


AWARDS = {
    "championships": [r"NBA\s+[Cc]hamp(?:ion)?"],
    "mvp_awards": [r"NBA\s+Most\s+Valuable\s+Player", r"NBA\s+MVP", r"MVP[\s<]"],
    "all_star_selections": [r"NBA\s+All-Star", r"All-Star"],
    "all_nba_selections": [r"All-NBA"],
}


def accolade(html: str, field: str) -> int:
    for award in AWARDS[field]:
        m = re.search(r"([0-9]+)\s*[×x]\s*" + award, html)
        if m:
            return int(m.group(1))
    return 0


def to_int(t):
    if t is None or not re.fullmatch(r"[0-9]+", t):
        return None
    v = int(t)
    return v if v <= 2**31 - 1 else None


def to_double(t):
    if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


PER_GAME = {"games_played": "g", "points_per_game": "pts_per_g", "rebounds_per_game": "trb_per_g",
            "assists_per_game": "ast_per_g"}
ADVANCED = {"player_efficiency_rating": "per", "true_shooting_pct": "ts_pct", "box_plus_minus": "bpm",
            "win_shares": "ws", "win_shares_per_48": "ws_per_48", "value_over_replacement": "vorp"}


def typed(html: str) -> dict:
    pg = cells(career_row(slice_table(html, "pts_per_g"))[0])
    adv = cells(career_row(slice_table(html, "per"))[0])
    out = {}
    for f, stat in PER_GAME.items():
        out[f] = to_int(pg.get(stat)) if f == "games_played" else to_double(pg.get(stat))
    for f, stat in ADVANCED.items():
        out[f] = to_double(adv.get(stat))
    for f in AWARDS:
        out[f] = accolade(html, f) or None
    out["position"] = position(html)
    out["years_active"] = years_active(html)
    return out


def th_text(row: str, stat: str):
    m = re.search(rf"""<th\b[^>]*?\bdata-stat\s*=\s*(?:"{stat}"|'{stat}')[^>]*>(.*?)</th>""", row, re.S)
    return text_of(m.group(1)) if m else None


def season_rows(html: str) -> list[dict]:
    """Season rows of the per-game table body, numbered from 1 in page order."""
    table = slice_table(html, "pts_per_g")
    if table is None:
        return []
    out = []
    for row in rows_of(section(table, "tbody")):
        label = th_text(row, "season")
        if label is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}", label):
            continue
        c = cells(row)
        out.append({
            "row_no": len(out) + 1, "season": label, "season_year": int(label[:4]), "team_id": c.get("team_id"),
            "games_played": to_int(c.get("g")), "points_per_game": to_double(c.get("pts_per_g")),
            "rebounds_per_game": to_double(c.get("trb_per_g")), "assists_per_game": to_double(c.get("ast_per_g")),
        })
    return out
