"""Main text of web pages by a site style tree.

The pages of a host are laid over each other.  Each *branch* (the containers that
lead to a block, with their names) gathers how the pages fill it: its
presentation (what it contains) and its content (the words).  When all pages
fill a branch alike, the entropy of both is low and the branch is template; when
each page fills it in its own way, entropy is high and the branch carries the
page.  Branches of low importance are taken out of every page of the host.

An ``article`` (else ``main``) is one branch, filled with all that it holds.  One that
its host's pages fill alike, such as a teaser, gives way to a longer text in other
articles of the page, else outside.  One that changes from page to page stays whole: no heading
in it is taken out for being alike on many pages.

Names settle what entropy cannot: a menu or an advert may change from page to
page.  Branches called navigation, advert, comments and the like have no
importance.  Names say nothing about the
page as a whole, so they do not count on ``html``, ``body``, ``main`` and ``article``, nor in
``no-sidebar`` or ``has-comments``, nor on a container around the page's only article.

Only counts of branches are shuffled, combined first, so a hot host is no
burden.  The list of unimportant branches is broadcast when it is short and joined by
host when it is not.

A result's blocks are joined by a line feed; character references are decoded and
white space inside a block is one space.  Defined results: a NULL or empty page
has an empty text; a page that would lose every branch keeps those that no name
rules out, else those that only a name does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.llm.shared_files import stored

#: Elements that never hold the text of an article.
NOISE_TAGS = frozenset((
    "nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu",
    "head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas"))
#: Words in a class, id or role that name something beside the article.
NOISE_NAMES = frozenset((
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo",
    "promotion", "banner", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination",
    "sidebar", "complementary", "footer", "contentinfo", "cookie", "cookies", "consent", "gdpr", "notice",
    "notices", "notification", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "login",
    "search", "share", "sharing", "social", "related", "recommended", "comment", "comments", "respond", "reply",
    "replies", "disqus", "widget", "toolbar", "copyright", "disclaimer"))
#: Names of a page's head; inside an article they hold its title.
HEADER_NAMES = frozenset(("header", "masthead"))
BLOCKS = frozenset((
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "td", "th", "figcaption", "caption", "summary"))
CONTAINERS = frozenset((
    "html", "body", "div", "section", "article", "main", "header", "ul", "ol", "dl", "table", "thead", "tbody",
    "tfoot", "tr", "blockquote", "figure", "address", "details", "fieldset", "hr", "center")) | NOISE_TAGS
#: So many equally frequent ways to fill a branch give it full importance.
VARIANTS = 5
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
#: Elements that hold the page or its article, whatever their names say.
WHOLE = frozenset(("html", "body", "main", "article"))
#: Names that tell what a page has or lacks, such as "with-sidebar".
_ABOUT = re.compile(r"(?<!\S)(?:no|has|with|without)[-_]\S*", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SPACE = re.compile(r"\s+")


#: Branch, kind, text, and the path within the article that ends the branch.
Block = tuple[str, int, str, str]


class _Page(HTMLParser):
    """Collects a page's blocks (branch, kind, text, path within the article that ends the branch) by what
    speaks against them: nothing, the name of a container around their article, or a name that rules them out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements: tag, branch name, path within the article, kind (0 plain, 1 main, 2 article), and
        # what speaks against them: 0 to 2 as in ``blocks``, 3 an element that never holds the article.
        self.open: list[tuple[str, str, str, int, int]] = [("", "", "", 0, 0)]
        self.blocks: tuple[list[Block], ...] = ([], [], [])
        self.text: list[str] = []

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        self.text = []
        _, branch, within, kind, noise = self.open[-1]
        if text and noise < 3:
            self.blocks[noise].append((branch, kind, text, within))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in BLOCKS and tag not in CONTAINERS:
            return
        self.end_block()
        if tag in BLOCKS or tag in CONTAINERS:
            self.close_block(tag)
        if tag in VOID:
            return
        _, branch, within, kind, noise = self.open[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        words = {w.lower() for w in _NAME.findall(_ABOUT.sub("", names))}
        outer, kind = kind, max(kind, 2 if tag == "article" else 1 if tag == "main" or "main" in words else 0)
        if tag in NOISE_TAGS or kind == 0 and tag == "header":
            noise = 3
        elif tag in WHOLE:
            # The first article or main part below a name that rules it out may still be the page's own.
            noise = 1 if noise == 2 and outer == 0 and kind else noise
        elif noise < 3 and (not words.isdisjoint(NOISE_NAMES) or kind == 0 and not words.isdisjoint(HEADER_NAMES)):
            noise = 2
        name = f"/{tag}.{names}" if names else f"/{tag}"
        branch, within = (branch, within + name) if kind and kind == outer else (branch + within + name, "")
        self.open.append((tag, branch, within, kind, noise))

    def close_block(self, tag: str) -> None:
        """A new block or container ends an open paragraph; an item ends the one before it."""
        last = self.open[-1][0]
        if last in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or last == tag and tag in ("li", "tr") \
                or last in ("dt", "dd") and tag in ("dt", "dd") or last in ("td", "th") and tag in ("td", "th", "tr"):
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCKS and tag not in CONTAINERS:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.end_block()
                del self.open[i:]
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section such as ``<![if IE]>``; one of no known kind ends like a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def _parsed(html: str | None) -> tuple[list[Block], ...]:
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks


def _branches(branch: str) -> list[str]:
    """``branch`` and all that hold it, from the outermost."""
    parts = branch.split("/")
    return ["/".join(parts[:i]) for i in range(2, len(parts) + 1)]


def _length(blocks: list[Block]) -> int:
    return sum(len(b[2]) for b in blocks)


def _most_like_article(blocks: list[Block]) -> list[Block]:
    best = max((b[1] for b in blocks), default=0)
    return [b for b in blocks if b[1] == best]


def blocks_of(html: str | None, dull: Collection[int] = ()) -> list[Block]:
    """The blocks of the main text, in page order: those in the most article-like part, without the
    branches whose hashes are in ``dull``."""
    plain, inside, named = _parsed(html)
    found = _most_like_article(plain)
    if not (found and found[0][1]) and _length(inside) > _length(plain):
        found = _most_like_article(inside)
    found = found or named
    if not dull:
        return found
    gone = {b for b, kind in {b[:2] for b in plain + found}
            if any(_hash(part) in dull for part in ([b] if kind else _branches(b)))}
    left = [b for b in found if b[0] not in gone]
    if not found or not found[0][1]:
        return left or found
    # Template articles give way to more text in other articles, else outside.
    left = left or _most_like_article([b for b in plain if b[0] not in gone])
    return left if _length(left) > _length([b for b in found if b[0] in gone]) else found


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def branch_importance(pages: DataFrame) -> DataFrame:
    """The site style trees of ``pages`` (``host``, ``html``), articles included: ``host``, ``branch``,
    ``pages`` and ``importance``, the larger entropy of presentation and content, from 0 (alike) to 1
    (as much as ``VARIANTS`` equally frequent ones), however many pages there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                branches: dict[str, tuple[list[str], list[str]]] = {}
                plain, inside, named = _parsed(html)
                for branch, _, text, within in plain + inside or named:
                    # A block counts for its own branch and for all that hold it.
                    for part in _branches(branch):
                        style, words = branches.setdefault(part, ([], []))
                        style.append(branch[len(part):] + within)
                        words.append(text)
                rows += [(host, _hash(b), _hash(" ".join(s)), _hash("\n".join(w))) for b, (s, w) in branches.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.string() if i == 0 else pa.int64()) for i in range(4)],
                ["host", "branch", "style", "content"])

    found = stored(pages.select("host", "html").mapInArrow(
        run, "host string, branch long, style long, content long"), "branches")
    entropies = []
    for feature in ("style", "content"):
        # -sum(p log p) / log(VARIANTS), from the counts n_i of each value: p = n_i / n.
        counts = found.groupBy("host", "branch", feature).count()
        n = F.sum("count")
        entropies.append(counts.groupBy("host", "branch").agg(
            n.alias("pages"), F.when(n > 1, F.least(F.lit(1.0), (
                F.log(n) - F.sum(F.col("count") * F.log("count")) / n) / math.log(VARIANTS)))
            .otherwise(1.0).alias(feature)))
    return entropies[0].join(entropies[1].drop("pages"), ["host", "branch"]).select(
        "host", "branch", "pages", F.greatest("style", "content").alias("importance"))


def extract_main_text(pages: DataFrame, least_importance: float = 0.2, least_pages: int = 5,
                      broadcast_rows: int = 100_000, id_column: str = "page_id", url: str = "url",
                      html: str = "html") -> DataFrame:
    """Per page: its id, ``url`` and ``text``.

    A branch is removed when at least ``least_pages`` pages of its host have it
    and its importance is below ``least_importance``.
    """
    named = pages.select(
        F.col(id_column), F.col(url), F.col(html).alias("html"),
        F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"))
    dull = stored(branch_importance(named)
                  .where((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
                  .groupBy("host").agg(F.collect_list("branch").alias("dull")), "dull-branches")
    if dull.agg(F.coalesce(F.sum(F.size("dull")), F.lit(0))).first()[0] <= broadcast_rows:
        dull = F.broadcast(dull)
    ready = named.join(dull, "host", "left").select(id_column, url, "html", "dull")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, removed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                texts.append("\n".join(b[2] for b in blocks_of(source, frozenset(removed or ()))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                             [*batch.schema.names[:2], "text"])

    kinds = dict(pages.dtypes)
    return ready.mapInArrow(run, f"`{id_column}` {kinds[id_column]}, `{url}` {kinds[url]}, text string")
