"""Main text of web pages, found with a style tree per site.

Pages of one host are built from the same parts. Merged into one tree, a part that looks
and reads alike on most pages (a notice, a banner) has low entropy and belongs to the
site; a part that differs from page to page is content. The tree prunes parts anywhere,
within the article, too. Parts that declare themselves menus or adverts, by element or by
name, go as well, as those change from page to page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.llm.page_parts import Part, page_parts, squeezed
from salesight.llm.storage import staged

#: Elements and names of parts that serve the site, not the article.
SIDE_ELEMENTS = {"head", "nav", "footer", "aside", "form", "menu", "dialog"}
SIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget"}
MAIN_ELEMENTS = ("article", "main")
#: Names of page headers; inside an article they hold its title.
HEADER_NAMES = {"header", "masthead", "topbar"}
_SEPARATORS = re.compile(r"[\s_-]+")


def host_of(url):
    """The host of a URL column in lower case, empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _is_side(part: Part, inside: bool) -> bool:
    """Whether a container declares that it serves the site.

    Outside the article any word of its names may say so ("with-adverts"). Inside, all names
    must be such words: a section may well be called "social-history" or "related work".
    """
    if part.tag in SIDE_ELEMENTS:
        return True
    # A page's outer elements carry names such as "with-sidebar" that describe the layout.
    if part.tag in ("html", "body", "main") or not part.names.strip():
        return False
    if inside:
        return SIDE_NAMES.issuperset(part.names.split())
    names = _SEPARATORS.split(part.names)
    return part.tag == "header" or not SIDE_NAMES.isdisjoint(names) or not HEADER_NAMES.isdisjoint(names)


def main_text(source: str | None, low: set[int]) -> str:
    """The text of a page's content parts; ``low`` holds its site's unimportant paths.

    An ``article`` or ``main`` element is the content if it holds most of what is left; a
    mere teaser is not.
    """
    parts, pieces = page_parts(source)
    side, inside = np.zeros(len(parts), bool), np.zeros(len(parts), bool)
    for i, part in enumerate(parts[1:], 1):
        declared = part.tag in MAIN_ELEMENTS
        inside[i] = inside[part.parent] or declared
        header = part.tag == "header" and not inside[i]
        # The elements that hold all of a page's content stay, though copies make them look alike.
        pruned = part.path in low and not declared and part.tag not in ("html", "body")
        side[i] = side[part.parent] or header or pruned or _is_side(part, inside[part.parent])
    held = np.zeros(2, np.int64)
    for part, text in pieces:
        if not side[part]:
            held[int(inside[part])] += len(text.strip())
    kept = ~side & inside if held[1] > held[0] else ~side
    return squeezed([text if kept[part] else " " for part, text in pieces])


def _nodes(source: str | None) -> list[tuple[int, int, int]]:
    """Path, presentation and content of each container.

    The presentation is the row of its child containers, the content its whole text.
    """
    parts, pieces = page_parts(source)
    texts: list[list[str]] = [[] for _ in parts]
    for part, text in pieces:
        texts[part].append(text)
    signed = lambda text: xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - 2 ** 63
    content = [signed(squeezed(text)) for text in texts]
    # Children stand after their parents, so each is complete when its parent takes it in.
    for i in range(len(parts) - 1, 0, -1):
        content[parts[i].parent] = signed(f"{content[parts[i].parent]} {content[i]}")
    return [(part.path, signed("|".join(part.children)), content[i]) for i, part in enumerate(parts) if i]


def site_style_tree(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """``host``, ``path`` and ``importance`` of the containers of each site, 0 to 1.

    Importance is the larger of the entropies of presentation and content over the pages
    that have the container, as a share of the most they could be. Only containers on
    ``min_pages`` pages or more are judged. ``path`` is a hash of the names down to them.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, *node) for host, source in zip(batch["host"], batch["html"]) for node in _nodes(source)]
            yield pd.DataFrame(rows, columns=["host", "path", "presentation", "content"])

    nodes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInPandas(
        read, "host string, path long, presentation long, content long")
    nodes = nodes.select("host", "path", F.explode(F.array(
        F.struct(F.lit("presentation").alias("kind"), F.col("presentation").alias("value")),
        F.struct(F.lit("content").alias("kind"), F.col("content").alias("value")))).alias("seen"))
    # Counting each value first keeps a host with very many pages out of any one task.
    counts = nodes.groupBy("host", "path", "seen").agg(F.count(F.lit(1)).alias("n"))
    entropy = counts.groupBy("host", "path", "seen.kind").agg(
        F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("n_log_n")).where(F.col("total") >= min_pages)
    share = 1 - F.col("n_log_n") / (F.col("total") * F.log("total"))
    return entropy.groupBy("host", "path").agg(F.max(share).alias("importance"))


def extract_main_text(pages: DataFrame, min_importance: float = 0.3) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page, one row per input row.

    Leaves out menus, headers, footers, side columns, notices, adverts, forms, comments and
    whatever the site's style tree finds unimportant. Text is empty, never null; pages
    without a host form one site. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    tree = staged(site_style_tree(pages).where(F.col("importance") < min_importance), "style-tree")
    low = tree.groupBy(F.col("host").alias("site")).agg(F.collect_set("path").alias("low"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(source, set() if low is None else set(low))
                    for source, low in zip(batch["html"], batch["low"])]
            yield pd.DataFrame({"page_id": batch["page_id"].array, "url": batch["url"], "text": text})

    return (pages.join(low, host_of(F.col("url")) == F.col("site"), "left").select("page_id", "url", "html", "low")
            .mapInPandas(read, "page_id long, url string, text string"))
