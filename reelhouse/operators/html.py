"""Captured HTML pages to a table of elements, one row per start tag.

Each page is tokenized by the standard library's ``html.parser`` inside
``mapInArrow``: Spark spreads pages over tasks and moves them by Arrow batches,
and the per-page work is a small tree builder. The rules:

* tag and attribute names are lower case; attribute values and text have
  entities decoded, unknown entities stay as written;
* a valueless attribute maps to ``''`` and the first of repeated names wins;
* void elements and self-closed tags take no children;
* an end tag closes the innermost open element of its name and everything
  opened inside it; an end tag with no open match is ignored; elements still
  open close at the end of the page;
* comments, the doctype and the bodies of script and style are not markup;
* ``text`` is the element's own text children, concatenated as written.

Everything else about pages is Spark over the element table.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Elements that never have children.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
     "source", "track", "wbr"]
)

NODE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("parent_id", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("text", T.StringType()),
    ]
)

_ARROW_FIELDS = [
    pa.field("page_id", pa.int64()),
    pa.field("node_id", pa.int32()),
    pa.field("parent_id", pa.int32()),
    pa.field("tag", pa.string()),
    pa.field("attrs", pa.map_(pa.string(), pa.string())),
    pa.field("text", pa.string()),
]


class _TreeBuilder(HTMLParser):
    """Collects elements with parent links, own text and, for chosen tags, all text.

    ``runs`` holds the page's text outside scripts and styles in order. ``spans`` says for each
    element which elements and which text runs lie inside it, as start and end
    numbers, so that one element is inside another if its number is in the other's range.
    """

    def __init__(self, deep_text_tags: frozenset[str]):
        super().__init__(convert_charrefs=True)
        self.deep_text_tags = deep_text_tags
        self.tags: list[str] = []
        self.parents: list[int | None] = []
        self.attrs: list[list[tuple[str, str]]] = []
        self.texts: list[list[str]] = []
        self.deep: dict[int, list[str]] = {}
        self.stack: list[int] = []
        self.deep_open: list[int] = []
        self.runs: list[str] = []
        self.spans: list[tuple[int, int | None, int, int | None]] = []

    def _open(self, tag: str, attrs: list[tuple[str, str | None]], void: bool) -> None:
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.stack[-1] if self.stack else None)
        seen: dict[str, str] = {}
        for name, value in attrs:
            if name not in seen:
                seen[name] = "" if value is None else value
        self.attrs.append(list(seen.items()))
        self.texts.append([])
        ends = (node + 1, len(self.runs)) if void else (None, None)
        self.spans.append((node + 1, ends[0], len(self.runs), ends[1]))
        if tag in self.deep_text_tags:
            self.deep[node] = []
        if not void:
            self.stack.append(node)
            if tag in self.deep_text_tags:
                self.deep_open.append(node)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.tags[self.stack[i]] == tag:
                closed = set(self.stack[i:])
                del self.stack[i:]
                for node in closed:
                    first, _, text, _ = self.spans[node]
                    self.spans[node] = (first, len(self.tags), text, len(self.runs))
                if self.deep_open:
                    self.deep_open = [n for n in self.deep_open if n not in closed]
                return

    def handle_data(self, data):
        if self.stack:
            self.texts[self.stack[-1]].append(data)
        if not (self.stack and self.tags[self.stack[-1]] in ("script", "style")):
            self.runs.append(data)
        for node in self.deep_open:
            self.deep[node].append(data)


def parse_page(html: str, deep_text_tags: Iterable[str] = ()) -> _TreeBuilder:
    """Parse one page; the builder holds the elements in start-tag order."""
    builder = _TreeBuilder(frozenset(deep_text_tags))
    builder.feed(html)
    builder.close()
    return builder


def _node_batches(
    batches: Iterator[pa.RecordBatch], deep_text_tags: frozenset[str], max_rows: int = 50_000
) -> Iterator[pa.RecordBatch]:
    fields = list(_ARROW_FIELDS)
    if deep_text_tags:
        fields.append(pa.field("inner_text", pa.string()))
    schema = pa.schema(fields)
    cols: dict[str, list] = {f.name: [] for f in fields}

    def flush():
        batch = pa.RecordBatch.from_arrays(
            [pa.array(cols[f.name], type=f.type) for f in fields], schema=schema
        )
        for v in cols.values():
            v.clear()
        return batch

    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        for page_id, html in zip(ids, pages):
            if not html:
                continue
            tree = parse_page(html, deep_text_tags)
            for node, tag in enumerate(tree.tags):
                cols["page_id"].append(page_id)
                cols["node_id"].append(node)
                cols["parent_id"].append(tree.parents[node])
                cols["tag"].append(tag)
                cols["attrs"].append(tree.attrs[node])
                cols["text"].append("".join(tree.texts[node]))
                if deep_text_tags:
                    deep = tree.deep.get(node)
                    cols["inner_text"].append(None if deep is None else "".join(deep))
            if len(cols["page_id"]) >= max_rows:
                yield flush()
    if cols["page_id"]:
        yield flush()


def html_nodes(pages: DataFrame, deep_text_tags: Iterable[str] = ()) -> DataFrame:
    """One row per element of each page's ``html``; null or empty pages give none.

    With ``deep_text_tags`` an extra ``inner_text`` column holds, for elements of
    those tags, all text inside them (descendants included) in document order.
    """
    deep = frozenset(deep_text_tags)
    schema = NODE_SCHEMA
    if deep:
        schema = T.StructType(NODE_SCHEMA.fields + [T.StructField("inner_text", T.StringType())])
    src = pages.select("page_id", "html")
    return src.mapInArrow(lambda it: _node_batches(it, deep), schema)


RESULT_SCHEMA = (
    "page_id bigint, position int, query string, sponsored boolean, url string, title string, snippet string"
)


def page_results(html: str) -> Iterator[tuple[int, str | None, bool, str, str, str]]:
    """Position, query, sponsored, url, title and snippet of each result block with a link."""
    page = parse_page(html)
    attrs = [dict(a) for a in page.attrs]
    links = [n for n, tag in enumerate(page.tags) if tag == "a" and "href" in attrs[n]]
    asked = (a.get("value") for a, tag in zip(attrs, page.tags) if tag == "input" and a.get("name") == "q")
    query, position = next(asked, None), 0
    for node, tag in enumerate(page.tags):
        kinds = set(attrs[node].get("class", "").lower().split()) if tag == "div" else ()
        if "result" not in kinds and "ad" not in kinds:
            continue
        first, end, text, text_end = page.spans[node]
        at = bisect_right(links, node)
        if at == len(links) or (end is not None and links[at] >= end):
            continue
        _, _, inner, inner_end = page.spans[links[at]]
        inner_end = len(page.runs) if inner_end is None else inner_end
        title = "".join(page.runs[inner:inner_end])
        around = "".join(page.runs[text:inner]) + "".join(page.runs[inner_end:text_end])
        position += 1
        yield position, query, "ad" in kinds, attrs[links[at]]["href"], " ".join(title.split()), " ".join(around.split())


def _result_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.string(), pa.string(), pa.string()]
    names = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]
    for batch in batches:
        pages = zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist())
        rows = [(page_id, *row) for page_id, html in pages if html for row in page_results(html)]
        columns = zip(*rows) if rows else [[] for _ in types]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def search_results(pages: DataFrame) -> DataFrame:
    """The results and ads listed on each captured search page, in page order.

    A block is a ``div`` of class ``result`` or ``ad``; its link is the first one inside it with an
    ``href``. The link's text is the title, the block's other text the snippet, with white
    space collapsed. Blocks without a link give no row.
    """
    return pages.select("page_id", "html").mapInArrow(_result_batches, RESULT_SCHEMA)
