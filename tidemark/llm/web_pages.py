"""Main text of web pages, by removing what a site repeats on its pages.

Each element that can be a part of a site's template has a hash of its whole content.
Spark counts for each hash how many pages of a host have it with different text around
it. Such elements are template and are removed, besides those whose name or class says
that they are menus, notices, adverts and the like. An article that a site has at several
addresses recurs too, but with the same text around it, and stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, read_texts, written

MIN_PAGES = 5  # an element is template if so many pages of its host that differ around it have it
# A tag that is never closed reaches to the end of the page, so no part of a page is read twice.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*+>|\Z)"
                   r"|<(/?)([a-z][a-z0-9-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
                   r"|<[!?][^>]*+(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small"
                   " span strike strong sub sup time tt u var wbr br img".split())
# Elements that are never part of an article's text, by element name and by word of their class or id.
OUTSIDE = frozenset("head nav header footer aside form button select menu dialog title".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " commentlist header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies"
    " respond share sharing sidebar social sponsored subscribe toolbar widget".split())
HOLDS = frozenset("has with no without".split())  # what follows is in the element, or not
STATES = frozenset("open closed enabled disabled active visible hidden".split())
ARTICLE = frozenset(("article", "main"))
PARAGRAPHS = frozenset(("p", "blockquote"))
FRAMES = frozenset("div section ul ol table dl figure details center".split()) | PARAGRAPHS | ARTICLE
WORD = (1 << 63) - 1


class Element(NamedTuple):
    name: str
    outside: bool
    begin: int  # its place in the page
    first: int  # the number of its first text block
    around: int  # the number of the article around it, 0 for the page
    articles: int  # how many articles began before it


class Frame(NamedTuple):
    """An element that may be template: text blocks ``first`` to before ``last``."""

    content: int  # hash of what recurs
    rest: int  # hash of the text around it
    first: int
    last: int


def is_outside(name: str, attributes: str, within_article: bool) -> bool:
    """Whether an element's name, class, id or role marks it as no part of the main text."""
    if name in OUTSIDE and not (within_article and name == "header"):
        return True
    if name in ARTICLE or name in ("html", "body") or not attributes:
        return False
    for value in " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower().split():
        words = re.split(r"[^a-z]+", value)
        # "page-with-sidebar" and "comments-open" tell about an element, not what it is.
        words = words[: next((i for i, word in enumerate(words) if word in HOLDS), len(words))]
        if words and words[-1] not in STATES and not OUTSIDE_WORDS.isdisjoint(words) and not (within_article and "header" in words):
            return True
    return False


def parse_page(page: str | None) -> tuple[list[str], list[Frame]]:
    """Text blocks of a page in order, without those marked as no main text, and its frames.

    Elements left open end with the page, or where an element around them ends.
    """
    page = page or ""
    blocks: list[str] = []
    stack: list[Element] = []
    closed: list[tuple[Element, int, int, bool]] = []
    articles = [(0, 0)]  # text blocks of the page and of each article
    within = [0]
    text: list[str] = []
    hidden = 0
    opened: Counter[str] = Counter()  # names on the stack
    form_end = 0

    def flush() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block and not hidden:
            blocks.append(block)

    def close(count: int, end: int) -> None:
        nonlocal hidden
        for _ in range(count):
            element = stack.pop()
            opened[element.name] -= 1
            hidden -= element.outside
            if element.name in ARTICLE:
                articles[within.pop()] = element.first, len(blocks)
            if element.name in FRAMES and element.first < len(blocks):
                closed.append((element, end, len(blocks), len(articles) > element.articles))

    last = 0
    for token in TOKEN.finditer(page):
        if not hidden:
            text.append(page[last : token.start()])
        last = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br" and not hidden:
            text.append(" ")
        if name not in INLINE:
            flush()
        if token[2]:
            if opened[name]:
                close(1 + next(i for i, e in enumerate(reversed(stack)) if e.name == name), token.end())
        elif name not in VOID and name not in INLINE:
            if stack and stack[-1].name == name and name in ("p", "li", "tr", "td", "th", "option", "dt", "dd"):
                close(1, token.start())
            outside = is_outside(name, token[4], len(within) > 1)
            if name == "form":
                if form_end < token.end():
                    form_end = page.find("</form", token.end()) % (len(page) + 1)  # the end of the page if there is none
                outside &= 2 * (form_end - token.end()) < len(page)  # some servers put whole pages in a form
            stack.append(Element(name, outside, token.start(), len(blocks), within[-1], len(articles)))
            opened[name] += 1
            hidden += stack[-1].outside
            if name in ARTICLE:
                within.append(len(articles))
                articles.append((len(blocks), len(blocks)))
    text.append("" if hidden else page[last:])
    flush()
    close(len(stack), len(page))
    articles[0] = 0, len(blocks)
    return blocks, frames_of(page, blocks, closed, articles)


def frames_of(page: str, blocks: list[str], closed: list[tuple[Element, int, int, bool]], articles: list[tuple[int, int]]) -> list[Frame]:
    """The elements of a page that are template if they recur.

    The text around an element is that of its article, if it is in one. Some elements are
    taken for text, though they may recur:

    - paragraphs of an article, and an article with most of the page's text, or what holds it;
    - other paragraphs, as short ones recur by chance. They only count together with all
      text before them, or all after them.
    """
    hashes = [xxhash.xxh64_intdigest(block.encode("utf-8", "replace")) for block in blocks]
    sums, sizes = list(accumulate(hashes, initial=0)), list(accumulate(map(len, blocks), initial=0))
    down = up = []
    frames = []
    for element, end, last, holds_article in closed:
        first = element.first
        if element.name in PARAGRAPHS:
            if element.around:
                continue
            if not down:
                down = list(accumulate(hashes, lambda all_before, own: (all_before * 31 + own) & WORD, initial=1))
                up = list(accumulate(reversed(hashes), lambda all_after, own: (all_after * 37 + own) & WORD, initial=2))[::-1]
            frames += [Frame(down[last], sums[-1] - sums[last] & WORD, first, last), Frame(up[first], sums[first] & WORD, first, last)]
        elif not holds_article or 2 * (sizes[last] - sizes[first]) <= sizes[-1]:
            begin, stop = articles[element.around]
            content = xxhash.xxh64_intdigest(page[element.begin : end].encode("utf-8", "replace")) & WORD
            frames.append(Frame(content, sums[stop] - sums[begin] - sums[last] + sums[first] & WORD, first, last))
    return frames


def host_of(url: str | None) -> str:
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:  # not a URL
        return ""


def main_texts(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Text blocks are joined by line breaks. Null and empty pages have an empty text. Pages
    with a null or odd ``url`` count as one host. Repeated rows count as pages of their own
    and each give a row.
    """
    kinds = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}

    def frames_in(batch: pa.RecordBatch) -> pa.RecordBatch:
        frames = [[frame._asdict() for frame in parse_page(page)[1]] for page in batch.column("html").to_pylist()]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in Frame._fields]))
        return pa.RecordBatch.from_arrays([*keys(batch), pa.array(frames, kind)], ["page_id", "host", "page", "frames"])

    def blocks_in(batch: pa.RecordBatch) -> pa.RecordBatch:
        blocks = [parse_page(page)[0] for page in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays([*keys(batch), batch.column("url"), pa.array(blocks, pa.list_(pa.string()))],
                                          ["page_id", "host", "page", "url", "blocks"])

    def keys(batch: pa.RecordBatch) -> list[pa.Array]:
        """What tells pages apart, also those that share a ``page_id``."""
        prints = [xxhash.xxh64_intdigest((page or "").encode("utf-8", "replace")) & WORD for page in batch.column("html").to_pylist()]
        return [batch.column("page_id"), pa.array(map(host_of, batch.column("url").to_pylist()), pa.string()), pa.array(prints, pa.int64())]

    # Parsing twice costs less than keeping all texts between the two passes.
    key = f"page_id {kinds['page_id']}, host string, page long"
    own = written(map_batches(pages.select("page_id", "url", "html"), frames_in,
                              f"{key}, frames array<struct<{', '.join(f'{name}: long' for name in Frame._fields)}>>"), "frames")
    own = own.select("page_id", "host", "page", F.inline("frames"))
    template = (own.groupBy("host", "content").agg(F.count_distinct("rest").alias("pages"))
                .where(F.col("pages") >= min_pages).select("host", "content"))
    repeated = (own.join(template, ["host", "content"]).groupBy("page_id", "host", "page")
                .agg(F.collect_set(F.struct("first", "last")).alias("template"))
                .withColumnsRenamed({"page_id": "of_id", "host": "of_host", "page": "of_page"}))
    parsed = map_batches(pages.select("page_id", "url", "html"), blocks_in, f"{key}, url {kinds['url']}, blocks array<string>")
    own_blocks = F.expr("filter(blocks, (b, i) -> template is null or not exists(template, t -> t.first <= i and i < t.last))")
    same_page = F.col("page_id").eqNullSafe(F.col("of_id")) & (F.col("host") == F.col("of_host")) & (F.col("page") == F.col("of_page"))
    return (parsed.join(repeated, same_page, "left").select("page_id", "url", F.array_join(own_blocks, "\n").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def main_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return main_texts(read_texts(spark, tables_dir, "pages"))
