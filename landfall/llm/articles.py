"""Main text of web pages, with the container chosen by all pages of a host.

One page alone often misleads: a long menu can outweigh a short article.  Pages
of a host share a layout, though.  Every page scores its containers, the scores
are summed in Spark for each host and container path, and the text is then taken
from the path that wins on the host.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.staging import sized, staged
from landfall.llm.texts import annotated

# A comment, a declaration, or a tag with quoted attribute values; an unclosed
# quote does not swallow the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")

# Elements whose content is code, up to their end tag.
RAW = frozenset("script style noscript template iframe svg math textarea title object canvas".split())
CONTAINERS = frozenset("html body main article section div td center".split())
# Elements that never belong to the article.
OUTSIDE = frozenset("head nav footer aside form button select menu dialog".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark the parts around an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside widget footer cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe signup login share sharing social related recommended comment comments disqus "
    "replies respond pagination pager search banner complementary contentinfo".split()
)
HEADER_MARKS = frozenset("header masthead".split())
# Marks of page parts that a wrapper around the whole page may carry as well; an article inside shows that it is one.
LAYOUT_MARKS = frozenset("nav navbar navigation menu sidebar footer banner search cookie cookies consent gdpr notice alert modal overlay header masthead".split())
# Names such as has-sidebar tell what the page has besides, not what the element is.
_FLAG = re.compile(r"(?:has|have|with|without|no|hide|show)[-_]")


# Parts that may just as well be wrappers around the article, told from real ones by the text that they hold.
_WRAPPERS = frozenset("div section center td form".split())
_UNSURE = LAYOUT_MARKS | {"widget"}
# A page keeps its unsure parts out if what is left has at least this share of its text.
_ENOUGH = 0.1
HEADLINES = frozenset("headline title".split())


class Block(NamedTuple):
    """A line of text; ``headline`` tells whether it is marked as the page's own headline."""

    path: str
    text: str
    linked: int
    headline: bool = False
    # The unsure parts around the block, each with its names.
    parts: tuple[tuple[int, str], ...] = ()

    @property
    def unlinked(self) -> int:
        return max(len(self.text) - 2 * self.linked, 0)


def _names(attributes: str) -> list[str]:
    found = _NAMES.findall(attributes) if attributes else []
    return [name for values in found for name in "".join(values).lower().split()]


def blocks(html: str) -> list[Block]:
    """Text blocks outside menus, notices and the like, in page order.

    Names alone may mislead: some layouts put the whole page into a form, or all
    its text into widgets.  If nearly nothing is left, such parts are left out only
    if they hold less than half of the text, together with parts of the same names.
    """
    found = _blocks(html, False)
    left = sum(block.unlinked for block in found)
    if left >= _ENOUGH * len(html):
        return found
    every = _blocks(html, True)
    total = sum(block.unlinked for block in every)
    if left >= _ENOUGH * total:
        return found
    held: dict[tuple[int, str] | str, int] = defaultdict(int)
    for block in every:
        for key in {*block.parts, *(names for _, names in block.parts)}:
            held[key] += block.unlinked
    return [block for block in every if all(2 * max(held[part], held[part[1]]) > total for part in block.parts)]


def _blocks(html: str, unsure: bool) -> list[Block]:
    """Text blocks with the path of their innermost container: tags with their classes, digits generalised.

    White space inside a block becomes one space.  Unsure parts are kept and noted
    if ``unsure`` is set.
    """
    found: list[Block] = []
    opened: list[tuple[str, str, int]] = []  # tag, path, whether it is left out: 1 unless in an article, 2 always
    around: list[tuple[int, tuple[int, str]]] = []  # unsure parts, with their depth among the opened elements
    headline = False
    pieces: list[str] = []
    linked, in_link, at, path, skipped = 0, False, 0, "", 0

    def finish() -> None:
        nonlocal linked, headline
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                while around and around[-1][0] >= len(opened):
                    around.pop()
                found.append(Block(path, text, min(linked, len(text)), headline, tuple(part for _, part in around)))
                headline = False
            pieces.clear()
        linked = 0

    while True:
        match = _MARKUP.search(html, at)
        end = match.start() if match else len(html)
        if end > at and not skipped:
            pieces.append(html[at:end])
            linked += (end - at) * in_link
        if not match:
            finish()
            return found
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
                at = close.end() if close else len(html)
            continue
        if tag == "a":
            in_link = not closing
        if tag == "br":
            pieces.extend(() if skipped else " ")
        if tag in INLINE and (closing or "=" not in attributes):
            if closing and skipped and opened[-1][0] == tag:
                opened.pop()
                _, path, skipped = opened[-1] if opened else ("", "", 0)
            continue
        if closing:
            if tag not in INLINE:
                finish()
            if any(tag == name for name, _, _ in opened):
                while opened.pop()[0] != tag:
                    pass
                _, path, skipped = opened[-1] if opened else ("", "", 0)
            continue
        names = _names(attributes)
        words = {word for name in names if not _FLAG.match(name) for word in re.split(r"[-_:]+", name)}
        in_article = "article" in path or "main" in path
        left_out = tag in OUTSIDE or not MARKS.isdisjoint(words) and tag not in ("html", "body", "main", "article")
        left_out |= not in_article and (tag == "header" or not HEADER_MARKS.isdisjoint(words) and tag not in ("html", "body"))
        part = unsure and left_out and tag in _WRAPPERS and (MARKS | HEADER_MARKS) & words <= _UNSURE
        left_out &= not part
        if tag in INLINE and not left_out:
            continue
        if tag not in INLINE:
            finish()
        if tag in VOID or attributes.endswith("/"):
            continue
        headline |= not skipped and (tag == "h1" or not HEADLINES.isdisjoint(words))
        if tag in CONTAINERS or left_out or part:
            step = ".".join([tag, *sorted({_DIGITS.sub("0", name) for name in names})]) if tag not in ("html", "body") else tag
            path = f"{path}/{step}" if tag in CONTAINERS else path
            if tag in ("article", "main") and skipped == 1 and MARKS.isdisjoint(words):
                skipped = 0
            if left_out:
                wrapper = tag in ("div", "section", "center", "td") and (MARKS | HEADER_MARKS) & words <= LAYOUT_MARKS
                skipped = max(skipped, 1 if wrapper else 2)
            if part:
                while around and around[-1][0] >= len(opened):
                    around.pop()
                around.append((len(opened), (at, step)))
            opened.append((tag, path, skipped))


def container_scores(found: list[Block]) -> dict[str, float]:
    """Score of every container: its text without links, less for text further down.

    Semantic containers count double.  If the best one lacks the page's headline, the
    container around both takes its place, unless that is the whole page.  Ties are
    settled where votes are summed.
    """
    scores: dict[str, float] = defaultdict(float)
    for block in found:
        weight = float(block.unlinked)
        path = block.path
        while path:
            scores[path] += weight
            path = path.rpartition("/")[0]
            weight *= 0.7
    for path in scores:
        if path.rpartition("/")[2].partition(".")[0] in ("article", "main"):
            scores[path] *= 2
    headline = next((block.path for block in found if block.headline), None)
    best = max(scores, key=lambda name: (scores[name], name), default="")
    if headline and not _within(headline, best):
        around = best
        while around and not _within(headline, around):
            around = around.rpartition("/")[0]
        if around.rpartition("/")[2] not in ("", "html", "body"):
            scores[around] = 1.01 * scores[best]
    return scores


def _within(path: str, container: str) -> bool:
    return f"{path}/".startswith(f"{container}/")


def text_under(found: list[Block], path: str) -> str:
    """The blocks inside the containers at ``path``, one line each; all blocks for an empty path."""
    return "\n".join(block.text for block in found if not path or _within(block.path, path))


def _voter():
    def vote(pages: list[bytes | None]) -> dict[str, object]:
        votes = []
        for page in pages:
            scores = container_scores(blocks((page or b"").decode("utf-8", "replace")))
            total = sum(scores.values())
            votes.append([{"path": path, "score": score / total} for path, score in scores.items() if score])
        return {"votes": votes}

    return vote


def host(url: Column) -> Column:
    """Lower-cased host of an address; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """For each host, the container path with the highest summed score: ``host``, ``path``.

    Votes are combined before the shuffle, so a host may own any share of the
    pages.  Pages without a host share one layout vote only with each other.
    """
    addressed = pages.select(host(F.col(url)).alias("host"), F.col(html).alias("html"))
    votes = annotated(addressed, "html", ["host"], "page", "votes array<struct<path: string, score: double>>", _voter)
    votes = votes.select("host", F.inline("page.votes"))
    summed = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    best = F.max(F.struct(F.round("score", 6).alias("score"), F.col("path").alias("path")))
    return summed.groupBy("host").agg(best["path"].alias("path"))


def _extractor():
    def extract(pages: list[bytes | None]) -> dict[str, object]:
        texts = []
        for page in pages:
            # The path of the page's host comes first, ended by a line feed.
            path, _, html = (page or b"").decode("utf-8", "replace").partition("\n")
            found = blocks(html)
            text = text_under(found, path) if path else ""
            if not text and found:
                scores = container_scores(found)
                text = text_under(found, max(scores, key=lambda name: (scores[name], name), default=""))
            texts.append(text)
        return {"text": texts}

    return extract


def extract_text(pages: DataFrame, paths: DataFrame, keep: list[str], url: str = "url", html: str = "html", into: str = "article") -> DataFrame:
    """The columns ``keep`` and a struct ``into`` with the main ``text`` of every page.

    A page without its host's winning container is read from its own best one;
    a null or empty page gives an empty text.
    """
    columns = [F.col(f"`{name}`") for name in keep]
    addressed = pages.select(*columns, host(F.col(url)).alias("__host"), F.coalesce(F.col(html), F.lit("")).alias("__html"))
    paths = paths.select(F.col("host").alias("__host"), F.col("path").alias("__path"))
    joined = addressed.join(sized(paths), "__host", "left")
    source = joined.withColumn("__html", F.concat_ws("\n", F.coalesce("__path", F.lit("")), "__html"))
    return annotated(source, "__html", keep, into, "text string", _extractor)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the crawl."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    paths = staged(host_paths(pages), "host-paths")
    text = F.col("article.text")
    return extract_text(pages, paths, ["page_id", "url"]).select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
