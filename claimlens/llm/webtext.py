"""Main text of web pages, by removing what a site repeats.

A page is read into blocks of text. Each element outside the page's own article
is hashed with all that it holds, Spark counts on how many different pages of a host
each hash occurs, and elements that recur on enough of them are deleted with their blocks.
What is left of menus, footers, adverts, forms, comments and the like, because
their content changes or the host has few pages, is known by element name or class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import stored

#: An element on this many different pages of a host, and on this share of them, belongs to the site's template.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.1

#: Elements whose content is never main text.
SKIPPED = set("nav footer aside form script style noscript template head title iframe object svg canvas button select textarea dialog menu".split())
#: Elements in which not even an article is main text; COMMENTS are others.
BESIDE = set("nav footer aside template".split())
#: Elements that may stand in a head; any other, or text, ends it.
IN_HEAD = set("base link meta noscript object script style template title".split())
#: Elements whose content is plain characters up to their end tag.
RAW = set("script style textarea title noscript iframe".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An element ends when one of these starts inside it.
ENDED_BY = {
    "p": set("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
#: Words in a class, id or role that mark menus, adverts, notices, comments and the like.
MARKED = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|sidenav|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)
#: Depth of an article that is never main text.
BURIED = 1_000_000
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def read_blocks(html: str) -> list[tuple[str, bool, list[int]]]:
    """The page's text blocks in order: text, whether an element known to be beside the main text holds it, hashes of the elements around it.

    Elements within an article or main element are not hashed, so a passage that
    several articles quote is never taken for a template. An article counts as main
    text even within a form or an element whose class suggests a sidebar or the like,
    since those may enclose the whole page; but if articles of a page lie in different
    numbers of such elements, only those in the fewest do.
    """
    blocks: list[tuple[str, bool, list[int]]] = []  # with the numbers of the elements for now
    elements: list[list[int]] = []  # for each hashed element, its blocks
    names: list[str] = []
    depths: list[int] = []  # of each block: how many elements beside the main text hold its article, or -1 outside articles
    stack: list[tuple[str, bool, bool, int, int]] = []  # name, skipped, in an article, such elements around it, number of the element or -1
    line: list[str] = []
    inline = False  # whether the innermost element on the stack is an inline one

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            around = [number for *_, number in stack if number >= 0]
            for number in around:
                elements[number].append(len(blocks))
            blocks.append((text, bool(stack) and stack[-1][1], around))
            depths.append(next((depth for element, _, _, depth, _ in reversed(stack) if element in ("article", "main")), -1))

    at, size = 0, len(html)
    while at < size:
        tag = TAG.search(html, at)
        text_end = tag.start() if tag else size
        if stack and stack[-1][0] == "head" and (html[at:text_end].strip() or (tag and tag[2] and not tag[1] and tag[2].lower() not in IN_HEAD)):
            stack.pop()
        if text_end > at and not (inline and stack[-1][1]):
            line.append(html[at:text_end])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        marks = " ".join(a or b or c for a, b, c in NAMES.findall(tag[3])) if tag[3] else ""
        if name in INLINE:
            if name == "br":
                line.append(" ")
            if tag[1] and inline and stack[-1][0] == name:
                stack.pop()
                inline = bool(stack) and stack[-1][0] in INLINE
            elif not tag[1] and name not in VOID and (inline or MARKED.search(marks)):
                stack.append((name, True, False, 0, -1))  # an advert or the like within a line
                inline = True
            continue
        end_block()
        while inline:
            stack.pop()
            inline = bool(stack) and stack[-1][0] in INLINE
        if tag[1]:
            depth = next((d for d in range(len(stack) - 1, -1, -1) if stack[d][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        while stack and name in ENDED_BY.get(stack[-1][0], ()):
            stack.pop()
        if name in VOID or tag[3].endswith("/"):
            continue
        skipped, article, depth = stack[-1][1:4] if stack else (False, False, 0)
        if name in ("article", "main"):
            article, skipped = True, depth >= BURIED
            if name == "main" and not skipped:
                depth = 0
        elif name in SKIPPED or (name == "header" and not article) or (name not in ("html", "body") and MARKED.search(marks)):
            skipped = True
            depth += BURIED if name in BESIDE or COMMENTS.search(marks) else name != "form"
        number = -1
        if not (article or name in ("html", "body")):
            number = len(elements)
            elements.append([])
            names.append(f"{name} {marks}")
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else size
            continue
        stack.append((name, skipped, article, depth, number))
    end_block()
    while inline:
        stack.pop()
        inline = bool(stack) and stack[-1][0] in INLINE
    digests = [xxhash.xxh64_intdigest("\n".join([name, *(blocks[b][0] for b in held)])) - 2**63 for name, held in zip(names, elements, strict=True)]
    least = min((depth for (_, beside, _), depth in zip(blocks, depths, strict=True) if depth >= 0 and not beside), default=0)
    return [(text, beside or depth > least, [digests[number] for number in around]) for (text, beside, around), depth in zip(blocks, depths, strict=True)]


def main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """The main text of each page, one block a line.

    ``pages`` has columns page_id, url and html; others are ignored. Returns
    page_id, url and text for every row, repeated rows included. Null and empty
    pages give an empty text. White space within a block becomes one space and
    character references are decoded. Pages with no host in their url count as
    one host. An element of the page outside its article is deleted if it occurs
    with equal content on ``template_pages`` pages of the host and on
    ``template_share`` of all its pages. Pages of equal text, such as one article
    under several addresses, count as one page; menus and the like are no part of it.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [read_blocks(html) for html in batch["html"]]
            yield pd.DataFrame({
                "page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "host": batch["host"],
                "blocks": [[{"text": text, "beside": beside, "within": within} for text, beside, within in blocks] for blocks in read],
            })

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    read = rows.mapInPandas(parse, "page_id long, url string, host string, blocks array<struct<text:string,beside:boolean,within:array<long>>>")
    return without_templates(read, template_pages, template_share)


def without_templates(read: DataFrame, template_pages: int, template_share: float) -> DataFrame:
    """Delete blocks inside elements that recur on a host's pages, and join the rest."""
    # Rows that share page and url share a host too, so what is deleted from one is a template in the other as well.
    read = read.withColumn("key", F.xxhash64("page_id", "url"))
    texts = F.filter("blocks", lambda b: ~b["beside"])
    rows = read.select("key", F.xxhash64("host").alias("host"), texts.alias("texts")).where(F.size("texts") > 0)
    within = F.array_distinct(F.flatten(F.col("texts.within")))
    # The null element stands for the page itself, so its count is that of the host's pages.
    counted = rows.select("host", F.xxhash64(F.col("texts.text")).alias("page"), F.explode(F.concat(F.array(F.lit(None).cast("long")), within)).alias("element"))
    counts = counted.groupBy("host", "element").agg(F.count_distinct("page").alias("pages")).where(F.col("element").isNull() | (F.col("pages") >= template_pages))
    counts = stored(counts, "elements")
    hosts = counts.where("element is null").select("host", F.col("pages").alias("all_pages"))
    recurring = counts.where("element is not null").join(hosts, "host").where(F.col("pages") >= template_share * F.col("all_pages")).select("host", "element")
    elements = rows.select("key", "host", F.explode(within).alias("element"))
    deleted = elements.join(recurring, ["host", "element"], "left_semi").groupBy("key").agg(F.collect_set("element").alias("deleted"))
    none = F.array().cast("array<long>")
    kept = F.filter("blocks", lambda b: ~b["beside"] & ~F.arrays_overlap(b["within"], F.coalesce("deleted", none)))
    return read.join(deleted, "key", "left").select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
