"""Column expressions that read player pages without a DOM parser.

Pages are read with regular expressions over bounded slices of the text. The
rules, in brief:

* a stats table is found from a ``data-stat`` marker, by the nearest
  ``<table`` before it and the first ``</table>`` after it, within fixed search
  limits; comment markers inside the slice are dropped;
* a row is ``<tr`` up to its first ``</tr>``; a cell is ``<td ...>`` up to its
  first ``</td>``;
* cell text is the content with tags removed, a fixed set of entities decoded,
  each text piece trimmed and the pieces joined.

Nested tables, unclosed ``tr``/``td`` tags and entities outside the fixed set
are read literally, so such markup can differ from what a full HTML parser
would produce.

All offsets are character (code point) offsets: only ``instr``, ``substring``
and ``length`` produce or consume positions, never ``regexp_instr``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search limits around the marker, in characters.
BACK_LIMIT = 50000
FORWARD_LIMIT = 100000

# Entities decoded in cell text, in the order they are replaced; '&amp;' is last
# so that an escaped entity such as '&amp;lt;' decodes once.
ENTITIES = [
    ("&nbsp;", " "),
    ("&#160;", " "),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&amp;", "&"),
]

# Unicode-aware white space: (?U) makes \s match the no-break space too.
_TRIM = r"(?U)^\s+|\s+$"


def decode_entities(c: Column) -> Column:
    for entity, char in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def trim_ws(c: Column) -> Column:
    """Trim all Unicode white space from both ends (``trim`` only strips spaces)."""
    return F.regexp_replace(c, _TRIM, "")


def marker_offset(html: Column, stat: str) -> Column:
    """0-based offset of the first ``data-stat="stat"``, else of ``data-stat='stat'``; NULL if neither."""
    dq = F.instr(html, f'data-stat="{stat}"')
    sq = F.instr(html, f"data-stat='{stat}'")
    return F.when(dq > 0, dq - 1).when(sq > 0, sq - 1)


def slice_table(html: Column, stat: str) -> Column:
    """The table around the first ``stat`` marker, with comment markers removed.

    The slice starts at the last ``<table`` (any case) before the marker and
    ends after the first ``</table>`` (any case) after it. The start must lie
    after ``max(0, s - 50000)`` and the exclusive end before
    ``min(length, s + 100000)``, where ``s`` is the marker offset; otherwise,
    or when a piece is missing, the result is NULL.
    """
    s = marker_offset(html, stat)
    lo = F.greatest(F.lit(0), s - BACK_LIMIT)
    # Each search is one regex pass whose capture ends with the match itself,
    # so an empty capture means "not found".
    back = F.substring(html, lo + 1, s - lo)
    upto_start = F.length(F.regexp_extract(back, r"(?s)^(.*<(?i:table))", 1))
    start = lo + upto_start - F.lit(len("<table"))
    fwd = F.substring(html, s + 1, FORWARD_LIMIT)
    upto_end = F.length(F.regexp_extract(fwd, r"(?s)^(.*?</(?i:table)>)", 1))
    end = s + upto_end
    ok = (upto_start > 0) & (start > lo) & (upto_end > 0) & (end < F.least(F.length(html), s + FORWARD_LIMIT))
    cut = F.substring(html, start + 1, end - start)
    cut = F.replace(F.replace(cut, F.lit("<!--"), F.lit("")), F.lit("-->"), F.lit(""))
    return F.when(s.isNotNull() & ok, cut)


def section(table: Column, tag: str) -> Column:
    """The first ``<tag ...>`` up to its closing tag, or to the end when unclosed; NULL when absent."""
    part = F.regexp_extract(table, rf"(?s)<{tag}\b.*?(?:</{tag}>|\z)", 0)
    return F.when(part != "", part)


def rows_of(fragment: Column) -> Column:
    """Every ``<tr`` up to its first ``</tr>``, in order."""
    return F.regexp_extract_all(fragment, F.lit(r"(?s)<tr\b.*?</tr>"), 0)


# White space at either side of a tag, including the encoded no-break spaces
# that decode to white space: trimming every text piece between tags removes
# exactly this, plus the white space at both ends of the fragment. The groups are
# possessive: others are matched recursively and overflow the stack on long runs.
_TAG_WITH_SPACE = r"(?U)(?:\s|&nbsp;|&#160;)*+<[^>]*>(?:\s|&nbsp;|&#160;)*+"


def strip_text(fragment: Column) -> Column:
    """Text of a fragment: tags removed, entities decoded, each text piece trimmed, pieces joined.

    Written as two regex passes and a replace chain rather than a split and a
    per-piece lambda, which keeps it cheap enough to run on every cell. Most cells
    hold a bare number or word and are taken as they are.
    """
    text = trim_ws(decode_entities(F.regexp_replace(fragment, _TAG_WITH_SPACE, "")))
    return F.when(fragment.rlike(r"(?U)[<&\s]"), text).otherwise(fragment)


def _row_text(row: Column) -> Column:
    return trim_ws(decode_entities(F.regexp_replace(row, r"<[^>]*>", "")))


def row_qualifies(row: Column) -> Column:
    """A summary row: it has a ``<td`` and its text starts with 'N Yrs' or contains 'Career'."""
    text = _row_text(row)
    return (F.instr(row, "<td") > 0) & (text.rlike(r"(?U)^[0-9]+\s+Yrs") | (F.instr(text, "Career") > 0))


def career_row(table: Column) -> Column:
    """Struct ``(row_html, strategy)`` of the career summary row of a table slice.

    Strategies, in order: 1) the first qualifying row of the first ``tfoot``;
    2) the first qualifying row of the first ``tbody``; 3) the first ``<tr``
    whose class contains 'career' in any case, cells or not.
    """
    foot = F.get(F.filter(rows_of(section(table, "tfoot")), row_qualifies), 0)
    body = F.get(F.filter(rows_of(section(table, "tbody")), row_qualifies), 0)
    by_class = F.regexp_extract(
        table, r"""(?s)<tr\b[^>]*?(?<=[\s"'])class\s*=\s*(?:"[^"]*(?i:career)[^"]*"|'[^']*(?i:career)[^']*')[^>]*>.*?</tr>""", 0
    )
    by_class = F.when(by_class != "", by_class)
    row = F.coalesce(foot, body, by_class)
    strategy = F.when(foot.isNotNull(), 1).when(body.isNotNull(), 2).when(by_class.isNotNull(), 3)
    return F.struct(row.alias("row_html"), strategy.alias("strategy"))


_CELL = r"(?s)<td\b[^>]*>.*?</td>"
_CELL_STAT = r"""(?s)^<td\b[^>]*?(?<=[\s"'])data-stat\s*=\s*(?:"([^"]*)"|'([^']*)')"""
_CELL_BODY = r"(?s)^<td\b[^>]*>(.*)</td>$"


def cells(row: Column) -> Column:
    """Array of ``struct(stat, text)`` for the ``td`` cells of a row; the first cell of a name wins.

    ``th`` cells are never read. A missing or empty text is NULL.
    """
    raw = F.regexp_extract_all(row, F.lit(_CELL), 0)

    def to_cell(c: Column) -> Column:
        stat = F.coalesce(
            F.nullif(F.regexp_extract(c, _CELL_STAT, 1), F.lit("")),
            F.nullif(F.regexp_extract(c, _CELL_STAT, 2), F.lit("")),
        )
        text = F.nullif(strip_text(F.regexp_extract(c, _CELL_BODY, 1)), F.lit(""))
        return F.struct(stat.alias("stat"), text.alias("text"))

    parsed = F.filter(F.transform(raw, to_cell), lambda c: c["stat"].isNotNull())
    names = F.array_distinct(F.transform(parsed, lambda c: c["stat"]))
    return F.transform(
        names,
        lambda n: F.struct(n.alias("stat"), F.get(F.filter(parsed, lambda c: c["stat"] == n), 0)["text"].alias("text")),
    )


def stat_cell(row: Column, stat: str) -> Column:
    """Text of the first ``td`` of a row with ``data-stat`` equal to ``stat``; NULL when absent or empty.

    Same result as looking the name up in ``cells(row)``, found with one
    regex pass instead of parsing every cell.
    """
    body = F.regexp_extract(
        row, rf"""(?s)<td\b[^>]*?(?<=[\s"'])data-stat\s*=\s*(?:"{stat}"|'{stat}')[^>]*>(.*?)</td>""", 1
    )
    return F.nullif(strip_text(body), F.lit(""))


def th_text(row: Column, stat: str) -> Column:
    """Text of the first ``th`` cell with the given data-stat in a row, NULL when absent or empty."""
    body = F.regexp_extract(
        row, rf"""(?s)<th\b[^>]*?(?<=[\s"'])data-stat\s*=\s*(?:"{stat}"|'{stat}')[^>]*>(.*?)</th>""", 1
    )
    return F.nullif(strip_text(body), F.lit(""))
