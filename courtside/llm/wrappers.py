"""Main text of web pages by wrappers inferred for each host.

A page is a sequence of text slots, each named by the elements around it. Runs
of the same slots fold into repeated groups, and the sequences of a host's pages
are aligned one after another into one union-free expression, in which slots
that some pages lack are optional. A slot outside every article whose text
stands on nearly all of a host's pages is part of the template, and the wrapper
keeps that text. Template text before the host's first varying slot or after its
last one is a menu, notice or footer, whatever its tags and labels say, and is
left out of the host's pages. Template text between varying slots, such as
a heading that every recipe has, stays.

A page gives the text of its articles, unless these are mere teasers beside a
much longer text; any other page gives all text that is not beside it. A page
that holds nothing but template text keeps it.

Only distinct sequences travel to be aligned, in rounds of small groups, so
a host with a third of all pages is no burden. Null and empty pages have an empty
text. Pages without a host share one wrapper.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import output_dir

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*+>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9]*)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>|([^<]++|<)""",
    re.DOTALL | re.IGNORECASE)
LABEL = re.compile(r"""(?<![-\w:.])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul""".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
                  "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ASIDE = set("nav footer aside form menu button select dialog".split())
ASIDE_LABEL = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav\w*|breadcrumbs?|header|footer|cookies?|consent|notices?"
    r"|pop-?up|modal|comments?|replies|respond|share|social|related|newsletter|subscribe|login)(?:$|[-_ ])", re.IGNORECASE)
MAIN = {"article", "main"}
# Labels of these say nothing about their text: those of html and body describe the layout ("no-sidebar"), those of headings name a link
# target ("social-history"), and an article's own header holds its title.
UNLABELLED = set("html body header h1 h2 h3 h4 h5 h6".split())
LONGEST_GROUP = 4
ALIGNED_AT_ONCE = 64  # sequences of a host that one task aligns in a round, on average
TEMPLATE_PAGES = 3  # a text is template if it stands on at least so many different pages of a host
TEMPLATE_SHARE = 0.8  # and on at least this share of them
TEASER = 2  # articles count as teasers if the other text is more than so many times as long


def slots(page: str | None) -> Iterator[tuple[str, str]]:
    """(path, text) of every text block in page order. Marks in a path: ``!`` beside the main text, ``*`` inside an article."""
    open_tags: list[tuple[str, str]] = []
    text: list[str] = []

    def block() -> Iterator[tuple[str, str]]:
        value = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if value:
            yield "/".join(label for _, label in open_tags), value

    for token in TOKEN.finditer(page or ""):
        _, closing, name, attributes, words = token.groups()
        if words:
            text.append(words)
        elif name and name.lower() in BLOCKS:
            yield from block()
            name = name.lower()
            if closing:
                at = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
                if at is not None:
                    del open_tags[at:]
            elif name != "hr":
                while open_tags and open_tags[-1][0] in CLOSED_BY_NEXT.get(name, {"p"}):
                    open_tags.pop()
                label = " ".join(next(filter(None, found), "") for found in LABEL.findall(attributes)) if attributes else ""
                inside = any(tag in MAIN for tag, _ in open_tags)
                beside = name in ASIDE or name == "header" and not inside or name not in UNLABELLED and ASIDE_LABEL.search(label)
                open_tags.append((name, name + "!" * bool(beside) + "*" * (name in MAIN)))
        elif name and name.lower() == "br":
            text.append(" ")
    yield from block()


# An expression is a list of (slots of the group, marks), marks being any of "+" (repeated) and "?" (optional).
Expression = list[tuple[tuple[str, ...], str]]


def fold(items: Expression) -> Expression:
    """Join neighbouring equal groups, short ones first."""
    for size in range(1, LONGEST_GROUP + 1):
        folded: Expression = []
        for item in items:
            folded.append(item)
            last, before = folded[-size:], folded[-2 * size : -size]
            if len(before) == size and [g for g, _ in last] == [g for g, _ in before]:
                if size == 1:
                    folded[-2:] = [(item[0], "+" + "?" * all("?" in m for _, m in (last + before)))]
                else:
                    folded[-2 * size :] = [(tuple(path for group, _ in last for path in group), "+")]
            elif size > 1 and len(folded) > size and folded[-size - 1] == (tuple(path for group, _ in last for path in group), "+"):
                del folded[-size:]
        items = folded
    return items


def align(one: Expression, other: Expression) -> Expression:
    """The expression of both: groups that only one has become optional."""
    merged: Expression = []
    for kind, a, b, c, d in SequenceMatcher(None, [g for g, _ in one], [g for g, _ in other], autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [(g, "".join(sorted(set(m + n)))) for (g, m), (_, n) in zip(one[a:b], other[c:d])]
        else:
            merged += [(g, "".join(sorted(set(m + "?")))) for g, m in one[a:b] + other[c:d]]
    return fold(merged)


def written(expression: Expression) -> str:
    return " ".join(f"({','.join(group)}){marks}" for group, marks in expression)


def parsed(text: str) -> Expression:
    return [(tuple(item[1 : item.rindex(")")].split(",")), item[item.rindex(")") + 1 :]) for item in text.split(" ") if item]


def outlined(page: str | None) -> Iterator[tuple[str, str]]:
    """(name, text) of every slot that is not beside the main text; names outside articles carry a checksum of the text: ``path=1a2b``."""
    for path, text in slots(page):
        if "!" not in path:
            yield path if "*" in path else f"{path}={zlib.crc32(text.encode('utf-8', 'replace')):x}", text


def marked(sequence: Expression, template: set[str]) -> Expression:
    """The sequence with checksums at template slots only."""
    return fold([(tuple(name if name in template else name.partition("=")[0] for name in group), marks) for group, marks in sequence])


def surroundings(wrapper: str) -> set[str]:
    """Template slots before the wrapper's first varying slot outside articles, or after its last one."""
    names = [name for group, _ in parsed(wrapper) for name in group if "*" not in name]
    varying = [at for at, name in enumerate(names) if "=" not in name]
    return set(names[: varying[0]] + names[varying[-1] + 1 :]) - set(names[varying[0] : varying[-1]]) if varying else set()


def main_text(page: str | None, left_out: set[str]) -> str:
    """Main text of a page, given the surroundings that its host's wrapper names."""
    found = list(outlined(page))
    inside = [text for name, text in found if "*" in name]
    outside = [text for name, text in found if "*" not in name and name not in left_out]
    length = lambda texts: sum(map(len, texts))
    if inside and length(outside) <= TEASER * length(inside):
        return "\n".join(inside)
    return "\n".join(outside or [text for _, text in found])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from pages with the columns host and html."""
    spark = pages.sparkSession

    @F.arrow_udf("string")
    def sequence(htmls: pa.Array) -> pa.Array:
        return pa.array([written(fold([((name,), "") for name, _ in outlined(page.as_py())])) for page in htmls], pa.string())

    @F.arrow_udf("string")
    def generalised(sequences: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([written(marked(parsed(s), set(t or ()))) for s, t in zip(sequences.to_pylist(), templates.to_pylist())], pa.string())

    @F.arrow_udf("string")
    def joined(lists: pa.Array) -> pa.Array:
        found = []
        for texts in lists.to_pylist():
            first, *others = map(parsed, sorted(texts, key=lambda text: (-len(text), text)))
            for other in others:
                first = align(first, other)
            found.append(written(first))
        return pa.array(found, pa.string())

    # Copies of a page count once, so that a page copied many times doesn't look like a template.
    folder = output_dir(spark, "page_outlines")
    pages.select("host", sequence("html").alias("outline")).distinct().write.parquet(folder)
    outlines = spark.read.schema("host string, outline string").parquet(folder)
    open_pages = outlines.where(F.contains("outline", F.lit("=")))
    names = F.array_distinct(F.regexp_extract_all("outline", F.lit(r"[^(), ]+=[0-9a-f]+"), F.lit(0)))
    n_pages = open_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    templates = (
        open_pages.select("host", F.explode(names).alias("name")).groupBy("host", "name").count().where(F.col("count") >= TEMPLATE_PAGES)
        .join(n_pages, "host").where(F.col("count") >= TEMPLATE_SHARE * F.col("n_pages"))
        .groupBy("host").agg(F.collect_list("name").alias("template"))  # no longer than a page has slots, or little more
    )
    folder = output_dir(spark, "page_sequences")
    outlines.join(templates, "host", "left").select("host", generalised("outline", "template").alias("wrapper")).distinct().write.parquet(folder)
    wrappers = spark.read.schema("host string, wrapper string").parquet(folder)
    groups = wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 1
    while groups > 1:
        groups = -(-groups // ALIGNED_AT_ONCE)
        wrappers = wrappers.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(groups))).agg(F.collect_list("wrapper").alias("all")).select(
            "host", joined("all").alias("wrapper"))
    return wrappers


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` to pages (url, html): blocks in page order, one per line."""
    spark: SparkSession = pages.sparkSession
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/:?#]*)", 1), F.lit(""))
    folder = output_dir(spark, "wrappers")
    host_wrappers(pages.select(host.alias("host"), "html")).write.parquet(folder)
    wrappers = spark.read.schema("host string, wrapper string").parquet(folder).withColumnsRenamed({"host": "__host", "wrapper": "__wrapper"})

    @F.arrow_udf("string")
    def read(htmls: pa.Array, found: pa.Array) -> pa.Array:
        known: dict[str, set[str]] = {}
        rows = []
        for page, wrapper in zip(htmls, found):
            wrapper = wrapper.as_py() or ""
            if wrapper not in known:
                known[wrapper] = surroundings(wrapper)
            rows.append(main_text(page.as_py(), known[wrapper]))
        return pa.array(rows, pa.string())

    joined = pages.join(wrappers, host == F.col("__host"), "left").withColumn("main_text", read("html", "__wrapper"))
    return joined.drop("__host", "__wrapper")
