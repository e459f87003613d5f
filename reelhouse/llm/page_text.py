"""The main text of web pages, with each host's template learned from its pages.

Pages of one host are aligned with the host's most common page tree by simple tree matching:
of two nodes' children, those of equal tag and class are paired in order so that
the trees match in as many nodes as possible. Repeated siblings count as one
node, so long articles have small trees. An aligned node whose text is the same on all
of a host's pages is template; one whose text varies is a slot. The
main text is what stands in the slots of the article.

Slots for menus, adverts and the like vary too, so elements that name such a
role by tag or class are left out on every page.

Defined results: a null or empty page, and one without text, gives an empty text; a host
with fewer than ``MIN_PAGES`` different pages has no template; repeated rows are treated
alike; an empty table gives an empty result; only the named columns are read.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored
from reelhouse.llm.words import slices
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

MIN_PAGES = 8
# Elements without text of their own, and those whose content isn't read as markup.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var wbr".split())
# Elements and class or id words that name something other than the article.
OTHER_TAGS = frozenset("head nav footer aside form button select textarea noscript template iframe dialog menu".split())
OTHER_ROLES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu nav navbar navigation "
    "newsletter notice notices popup promo promoted related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S | re.I)
ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")


def page_nodes(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Pieces of text in page order, each with the labels of the elements around it; other roles are left out.

    Between blocks stands a piece of one space.
    """
    pieces, stack, skip, at = [], [], 0, 0

    def text(end: int) -> None:
        if end > at and not skip:
            pieces.append((tuple(label for tag, label, _ in stack if tag not in INLINE), html.unescape(page[at:end])))

    for m in TAG.finditer(page):
        text(m.start())
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE and not skip:
            pieces.append(((), " "))
        if m[2]:
            places = [i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag]
            if places:
                skip -= sum(other for _, _, other in stack[places[0] :])
                del stack[places[0] :]
            continue
        if tag in VOID:
            continue
        if tag in ("p", "li", "td", "tr") and any(s[0] == tag for s in stack[-4:]):  # these end where the next begins
            place = max(i for i, s in enumerate(stack) if s[0] == tag)
            if not any(s[0] in ("ul", "ol", "table", "div", "section") for s in stack[place:]):
                skip -= sum(other for _, _, other in stack[place:])
                del stack[place:]
        roles = " ".join(next(filter(None, r), "") for r in ROLE.findall(m[4])).lower() if "=" in m[4] else ""
        inside = any(s[0] in ("article", "main") for s in stack)
        other = tag in OTHER_TAGS or (tag == "header" and not inside) or (tag not in ("html", "body", "article", "main") and not OTHER_ROLES.isdisjoint(re.split(r"[^a-z0-9]+", roles)))
        stack.append((tag, f"{tag}.{roles}" if roles else tag, other))
        skip += other
    text(len(page))
    return pieces


def tree(paths) -> dict:
    """Nested labels of all paths; repeated siblings are one node."""
    root: dict = {}
    for path in paths:
        node = root
        for label in path:
            node = node.setdefault(label, {})
    return root


def match_trees(a: dict, b: dict, at: tuple = ()) -> tuple[int, list[tuple[str, ...]]]:
    """Simple tree matching: how many nodes of ``a`` pair with nodes of ``b``, and their paths."""
    left, right = list(a), list(b)
    best: list[list[tuple[int, list]]] = [[(0, [])] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left, 1):
        for j, y in enumerate(right, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], key=lambda m: m[0])
            if x == y:
                count, paths = match_trees(a[x], b[y], (*at, x))
                if best[i - 1][j - 1][0] + count + 1 > best[i][j][0]:
                    best[i][j] = (best[i - 1][j - 1][0] + count + 1, [*best[i - 1][j - 1][1], (*at, x), *paths])
    return best[-1][-1]


def article(pieces: list[tuple[tuple[str, ...], str]], template: frozenset[str]) -> str:
    """The text of a page's article, or of its whole body if none is marked, without template nodes."""
    marked = [p for p in pieces if not p[0] or any(x.split(".")[0] in ("article", "main") for x in p[0])]
    if any(path for path, _ in marked):
        pieces = marked
    return SPACE.sub(" ", "".join(text for path, text in pieces if "/".join(path) not in template or not path)).strip()


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: the id, the url, ``text`` and ``n_chars``."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))

    def read(batches):
        for batch in slices(batches, "html"):
            seen: Counter = Counter()
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts: dict[str, list[str]] = {}
                for path, text in page_nodes(page or ""):
                    if path and not text.isspace():
                        texts.setdefault("/".join(path), []).append(text)
                whole = hash_text(str(texts))
                for place, (path, own) in enumerate(texts.items()):
                    seen[host, path, hash_text(" ".join(own)), whole, place] += 1
            columns = list(zip(*seen, strict=True)) or [[]] * 5
            kinds = (pa.string(), pa.string(), *[pa.int64()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*columns, list(seen.values())], kinds, strict=True)], ["host", "path", "text", "page", "place", "n"])

    nodes = rows.select("host", "html").mapInArrow(read, "host string, path string, text long, page long, place long, n long")
    nodes = stored(nodes.groupBy("host", "path").agg(F.sum("n").alias("n"), F.max("place").alias("place"), F.min("text").alias("low"), F.max("text").alias("high"), F.approx_count_distinct("page").alias("pages")), "page_nodes")
    most = nodes.groupBy("host").agg(F.max("n").alias("most"))
    common = nodes.join(most, "host").filter("2 * n >= most").groupBy("host").agg(
        F.sort_array(F.collect_set(F.struct("place", "path")))["path"].alias("tree"),
        F.collect_set(F.when((F.col("low") == F.col("high")) & (F.col("pages") >= MIN_PAGES), F.col("path"))).alias("fixed"),
    )

    def extract(batches):
        known: dict = {}
        for batch in slices(batches, "html"):
            texts = []
            for page, paths, fixed in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                pieces = page_nodes(page or "")
                template = frozenset()
                if fixed:
                    own = tuple(dict.fromkeys(path for path, _ in pieces if path))
                    key = own, tuple(paths), tuple(fixed)
                    if key not in known:
                        if len(known) >= 10_000:
                            known.clear()
                        aligned = match_trees(tree(own), tree(p.split("/") for p in paths))[1]
                        known[key] = frozenset("/".join(p) for p in aligned) & frozenset(fixed)
                    template = known[key]
                texts.append(article(pieces, template))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    joined = rows.join(common, "host", "left").select("id", "url", "html", "tree", "fixed")
    return joined.mapInArrow(extract, f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)


def hash_text(text: str) -> int:
    """A 64-bit hash that is the same in every task."""
    return int(np.frombuffer(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), np.int64)[0])
