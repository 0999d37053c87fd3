"""Extract the main text of web pages by a vote of each host's pages on where it stands.

Pages of one host share a template. Every page scores its containers by the share of running
text they hold. Spark adds the scores up by host and path, where a path lists the tags and
classes from the page's root down, with numbers generalised. The best path of each host then
says which containers of its pages are the article. A page without such a container uses its
own best one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from layercake.llm.common import broadcast_if_small, materialize

# Elements whose content is never shown as text, or is raw code.
_RAW = "script|style|noscript|template|iframe|svg|title|textarea|select|object|canvas"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr br img input meta link base col embed "
    "source track area param".split()
)
CONTAINERS = frozenset("body main article section div td center".split())
# An opening tag ends an open element of these when nothing between holds it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = frozenset("ul ol dl table div article section main body td th".split())

# Elements, and words in classes, ids and roles, that mark what isn't part of an article.
ASIDE = frozenset("nav footer aside form button menu dialog head".split())
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer sidebar widget related cookie cookies consent "
    "notice alert banner popup modal newsletter subscribe signup login search share sharing social "
    "comment comments disqus respond replies complementary contentinfo".split()
)
# Reader comments are asides however long they are, unless a word says that it's about a wrapper.
COMMENTS = frozenset("comment comments disqus respond replies".split())
ABOUT = frozenset("has no with without open closed".split())
# Words that, within an article, also name its own parts; there, only links make them asides.
PARTS = frozenset("header masthead banner related search".split())


def _tokens(html: str) -> Iterator[tuple[str, ...]]:
    """The tags and texts of a page, as the groups of `_TOKEN`.

    After the last `>`, no tag can end: what follows is text up to a comment. Looking for the end
    of each of its `<` would take a time that grows with the square of their number.
    """
    last = html.rfind(">")
    for token in _TOKEN.finditer(html):
        if token.start() > last:
            yield "", "", "", "", html[token.start() :].split("<!--")[0]
            return
        yield token.groups("")


def _names(attributes: str) -> dict[str, str]:
    found = _NAMES.findall(attributes)
    return {name.lower(): (a or b or c).lower() for name, a, b, c in found}


def _named_aside(tag: str, names: dict[str, str], within: bool) -> str:
    """What an element's names say: "" (nothing), "aside", "comments" or "part" (of an article).

    Within an article, an id is mostly a link's target, so it counts only for comments.
    """
    if tag in ("html", "body", "main"):
        return ""
    for token in " ".join(names.values()).split():
        words = set(re.findall("[a-z]+", token))
        if words & COMMENTS and not words & ABOUT:
            return "comments"
    counted = [v for k, v in names.items() if not (within and k == "id")]
    words = ASIDE_WORDS.intersection(re.findall("[a-z]+", " ".join(counted)))
    return "" if not words else "part" if within and words <= PARTS else "aside"


def _asides(
    named: list[tuple[tuple[int, ...], int, str]],
    articles: list[tuple[int, ...]],
    texts: list[tuple[tuple[int, ...], int, int]],
) -> set[int]:
    """Which of the elements that are named like asides are asides.

    A name such as has-sidebar can also stand on a wrapper of the article. An element is no
    aside if it holds an article or main element, or most of the page's running text; if
    another article stands beside it, it must hold both. Text of asides within doesn't count.
    Comments are asides even if they hold most of the text, and parts of an article are none
    unless more than half of their text is links.

    `named` gives the named elements around each one, the number of articles around it and what
    its names say; `articles` gives the named elements around each article, and `texts` those
    around each text, with its length and its letters in links.
    """
    held, total, links = [0] * len(named), 0, [0] * len(named)
    for around, length, linked in texts:
        size = max(0, length - 2 * linked)
        total += size
        for i in around:
            held[i] += size
            links[i] += 2 * linked - length
    holds = {i for around in articles for i in around}
    near = Counter(around[-1] if around else -1 for around in articles)
    rest, found = held.copy(), set()
    for i in sorted(range(len(named)), key=lambda i: (held[i], -i)):
        around, above, kind = named[i]
        if kind == "part" and links[i] <= 0:
            continue
        beside = sum(near[j] for j in (-1, *around)) > above
        most = 2 * rest[i] > total and kind != "comments"
        if (i in holds) + most <= beside:
            found.add(i)
            total -= rest[i]
            for outer in around:
                rest[outer] -= rest[i]
    return found


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page outside its asides: (paths of containers, text, link letters).

    Character references are decoded and white space becomes single spaces.
    """
    found: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, str, bool]] = []  # (tag, path, is or is in an aside by its tag)
    # Elements named like asides are judged at the end, when it is known what they hold.
    named: list[tuple[tuple[int, ...], int, str]] = []
    articles: list[tuple[int, ...]] = []
    holders: list[tuple[int, ...]] = []  # the named elements around each block
    scopes: list[tuple[tuple[int, ...], int]] = []  # of each open element: named ones, articles
    parts: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        if parts:
            if text := " ".join("".join(parts).split()):
                paths = tuple(p for t, p, _ in stack if t in CONTAINERS)
                found.append((paths, text, linked))
                holders.append(scopes[len(stack) - 1][0] if stack else ())
            parts.clear()
        linked = 0

    for raw, closing, tag, attributes, text in _tokens(html or ""):
        if text:
            if not (stack and stack[-1][2]):
                text = unescape(text)
                parts.append(text)
                linked += len(text) if in_link else 0
            continue
        tag = tag.lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = (not closing) if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        in_link = False
        if closing:
            if any(t == tag for t, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if stack and stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            stack.pop()
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in ENDS.get(tag, ()):
                del stack[depth:]
                break
            if stack[depth][0] in SCOPES:
                break
        if tag == "hr":
            continue
        names = _names(attributes) if attributes else {}
        within = any(t in ("article", "main") for t, _, _ in stack)
        aside = bool(stack and stack[-1][2]) or tag in ASIDE or (tag == "header" and not within)
        del scopes[len(stack) :]
        around, above = scopes[-1] if scopes else ((), 0)
        kind = "" if aside else _named_aside(tag, names, within)
        if kind:
            named.append((around, above, kind))
            around = (*around, len(named) - 1)
        elif not aside and tag in ("article", "main"):
            articles.append(around)
            above += 1
        scopes.append((around, above))
        classes = ".".join(sorted(re.sub("[0-9]+", "#", names.get("class", "")).split()))
        parent = stack[-1][1] if stack else ""
        stack.append((tag, f"{parent}/{tag}.{classes}" if classes else f"{parent}/{tag}", aside))
    flush()
    if not named:
        return found
    asides = _asides(named, articles, [(a, len(t), n) for a, (_, t, n) in zip(holders, found)])
    return [block for block, around in zip(found, holders) if asides.isdisjoint(around)]


def container_scores(page: list[tuple[tuple[str, ...], str, int]]) -> dict[str, tuple[float, int]]:
    """How well each path of a page fits as its article, and how many letters it leaves out."""
    held: dict[str, int] = defaultdict(int)
    total = 0
    for paths, text, linked in page:
        size = max(0, len(text) - 2 * linked)
        total += size
        for path in set(paths):
            held[path] += size
    return {p: ((n / total) ** 4, total - n) for p, n in held.items() if n}


def article(html: str | None, path: str | None) -> str:
    """The blocks of a page within containers of the given path, one per line."""
    page = blocks(html)
    if not any(path in paths for paths, _, _ in page):
        scores = container_scores(page)
        # Of containers that hold the same text, the deepest.
        path = max(sorted(scores), key=lambda p: (-scores[p][1], p.count("/")), default=None)
    return "\n".join(text for paths, text, _ in page if path is None or path in paths)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple, float] = defaultdict(float)
        missing: dict[tuple, int] = defaultdict(int)
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            for path, (score, left_out) in container_scores(blocks(html.as_py())).items():
                votes[host, path] += score
                missing[host, path] += left_out
        yield pa.RecordBatch.from_pydict(
            {"host": pa.array([h for h, _ in votes], pa.string()),
             "path": pa.array([p for _, p in votes], pa.string()),
             "score": pa.array(list(votes.values()), pa.float64()),
             "missing": pa.array([missing[k] for k in votes], pa.int64())}
        )


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The path that wins on each host: (host, path)."""
    votes = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html"))
    votes = votes.mapInArrow(_vote, "host string, path string, score double, missing long")
    # Rounded, so that the order in which scores are added can't decide a tie.
    sums = votes.groupBy("host", "path").agg(
        F.round(F.sum("score"), 6).alias("score"), F.sum("missing").alias("missing")
    )
    # Depth decides only between containers that hold the same text, so none is left out for it.
    order = F.struct("score", -F.col("missing"), F.size(F.split("path", "/")), "path")
    return sums.groupBy("host").agg(F.max_by("path", order).alias("path"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add main_text to each page, an empty string if it has none.

    Blocks are in page order, one per line, with nothing cut. Null and empty pages have no
    text; pages without a host vote together. A column named main_text is replaced.
    """
    paths = broadcast_if_small(materialize(host_paths(pages, url, html)))
    kept = [c for c in pages.columns if c != "main_text"]
    rows = pages.select(F.struct(*kept).alias("page"), F.col(html).alias("html"), host_of(F.col(url)).alias("host"))
    rows = rows.join(paths, "host", "left").select("page", "path", "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch.column("html"), batch.column("path"))
            texts = pa.array([article(h.as_py(), p.as_py()) for h, p in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page"), texts], ["page", "main_text"])

    schema = StructType([rows.schema["page"], StructField("main_text", StringType())])
    return rows.mapInArrow(extract, schema).select("page.*", "main_text")
