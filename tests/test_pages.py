"""HTML element table on hand-written pages with broken markup."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from reelhouse.operators.html import html_nodes, search_results
from reelhouse.plans import pages
from reelhouse.sources import tables

# Made-up pages exercising broken and unusual markup.
PAGES = [
    (1, "<p><b>x<p>y"),
    (2, "<form><INPUT name=q value='a &amp; b'><input name=\"btnK\"><input name=btnK value=2></form>"),
    (3, None),
    (4, ""),
    (
        5,
        "<!DOCTYPE html><html><body><!-- <div class=\"ad\">no</div> -->"
        "<script>var s = \"</p><div class='ad'>no</div>\";</script>"
        "<div CLASS=ad>first &copy; &bogus; ad</div><div class=\"ad sponsored\">x</div>"
        "<div class=\"ad\">second</div></body>",
    ),
    (6, "<div id=a id=b flag>t1<br>t2<img src=x/>t3</span>t4</div>tail<a href='/x?a=1&amp;b=2'>A <b>B</b> C</a>"),
    (7, "<ul><li>one<li>two</ul><p>after"),
]


def _nodes(spark, deep=()):
    df = spark.createDataFrame(PAGES, "page_id bigint, html string")
    return html_nodes(df, deep)


def test_unclosed_tags_nest(spark):
    rows = _nodes(spark).filter("page_id = 1").orderBy("node_id").collect()
    assert [(r.node_id, r.parent_id, r.tag, r.text) for r in rows] == [
        (0, None, "p", ""),
        (1, 0, "b", "x"),
        (2, 1, "p", "y"),
    ]


def test_null_and_empty_pages_give_no_rows(spark):
    assert _nodes(spark).filter("page_id in (3, 4)").count() == 0


def test_attributes_lower_case_decoded_first_wins(spark):
    rows = _nodes(spark).filter("page_id = 6").orderBy("node_id").collect()
    div = rows[0]
    assert div.tag == "div" and div.attrs == {"id": "a", "flag": ""}
    assert div.text == "t1t2t3t4"
    assert [r.tag for r in rows] == ["div", "br", "img", "a", "b"]
    assert rows[1].parent_id == 0 and rows[2].parent_id == 0
    assert rows[3].parent_id is None and rows[3].attrs["href"] == "/x?a=1&b=2"


def test_end_tag_closes_everything_opened_inside(spark):
    rows = _nodes(spark).filter("page_id = 7").orderBy("node_id").collect()
    assert [(r.tag, r.parent_id) for r in rows] == [("ul", None), ("li", 0), ("li", 1), ("p", None)]
    assert rows[3].text == "after"


def test_first_match_ignores_comments_scripts_and_partial_values(spark):
    first = pages.first_match(_nodes(spark)).collect()
    assert [(r.page_id, r.text) for r in first] == [(5, "first © &bogus; ad")]


def test_search_form(spark):
    got = {r.page_id: r for r in pages.search_form(_nodes(spark)).collect()}
    assert got[2].query == "a & b" and got[2].search_buttons == 2 and got[2].first_button_id == 2
    assert got[1].query is None and got[1].search_buttons == 0 and got[1].first_button_id is None
    assert 3 not in got and 4 not in got


def test_link_text_includes_descendants(spark):
    nodes = _nodes(spark, deep=("a",))
    links = nodes.filter("tag = 'a'").select("page_id", "inner_text").collect()
    assert [(r.page_id, r.inner_text) for r in links] == [(6, "A B C")]


def _regex_tags(html: str) -> list[str]:
    """Start-tag names in order, by regex, after dropping comments, the doctype and script or style bodies."""
    html = re.sub(r"<!--.*?-->", "", html, flags=re.S)
    html = re.sub(r"<(script|style)\b[^>]*>.*?</\1\s*>", r"<\1>", html, flags=re.S | re.I)
    html = re.sub(r"<![^>]*>", "", html)
    return [t.lower() for t in re.findall(r"<([A-Za-z][A-Za-z0-9]*)", html)]


def _regex_element_count(html: str) -> int:
    return len(_regex_tags(html))


def test_tag_sequence_agrees_with_a_regex_scan(spark, mid_dir):
    captures = tables.page_captures(spark, mid_dir).select("page_id", "html").collect()
    nodes = html_nodes(tables.page_captures(spark, mid_dir)).select("page_id", "node_id", "tag").collect()
    got: dict[int, list[tuple[int, str]]] = {}
    for r in nodes:
        got.setdefault(r.page_id, []).append((r.node_id, r.tag))
    for r in captures:
        if not r.html:
            assert r.page_id not in got
            continue
        assert [t for _, t in sorted(got.get(r.page_id, []))] == _regex_tags(r.html), r.page_id


def test_element_counts_agree_with_a_regex_count(spark, mid_dir):
    captures = tables.page_captures(spark, mid_dir).select("page_id", "html").collect()
    expected = {r.page_id: _regex_element_count(r.html) for r in captures if r.html}
    counts = {
        r.page_id: r.n
        for r in pages.page_tag_counts(spark, mid_dir)
        .groupBy("page_id")
        .agg(F.sum("elements").alias("n"))
        .collect()
    }
    assert counts == {k: v for k, v in expected.items() if v}


def test_stream_matches_batch_nodes(spark, mid_dir):
    from reelhouse.plans import streams

    def comparable(df):
        return df.withColumn("attrs", F.array_sort(F.map_entries("attrs")))

    streamed = comparable(streams.stream_page_nodes(spark, mid_dir))
    batch = comparable(pages.page_nodes(spark, mid_dir))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_query_comes_from_the_first_q_input_even_without_value(spark):
    df = spark.createDataFrame(
        [(1, "<input name=q><input name=q value=later>"), (2, "<input name=Q value=x><p>")],
        "page_id bigint, html string",
    )
    got = {r.page_id: r.query for r in pages.search_form(html_nodes(df)).collect()}
    assert got == {1: None, 2: None}


def test_search_results_of_nested_and_broken_markup(spark):
    html = """<input name=q value="a &amp; b"><input name=q value=second>
      <DIV class="Result top"><p>Before <a name=x>anchor</a> <a href=" /one ">First&nbsp; <b>title</b><script>no()</script></a>.<style>b{}</style>
        <div class="ad">inner<a href="/two"> </a></div></DIV>
      <div class="results"><a href=/no>no</a></div><div class=ad>no link</div><a href=/outside>outside</a>
      <div class="ad sponsored">open <a href="/three">never closed"""
    captures = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<div class=result><a href=/x>t</a>")], "page_id long, html string")
    got = sorted(tuple(r) for r in search_results(captures).collect())
    assert got == [
        (1, 1, "a & b", False, " /one ", "First title", "Before anchor . inner"),
        (1, 2, "a & b", True, "/two", "", "inner"),
        (1, 3, "a & b", True, "/three", "never closed", "open"),
        (4, 1, None, False, "/x", "t", ""),
    ]


def test_search_results_are_links_of_their_page(spark, mid_dir):
    found = pages.search_results(spark, mid_dir)
    links = pages.result_links(spark, mid_dir).select("page_id", "href")
    assert found.count() > 100
    assert found.join(links, (found.page_id == links.page_id) & (found.url == links.href), "left_anti").count() == 0
    queries = pages.search_form_inputs(spark, mid_dir).select("page_id", "query")
    assert found.join(queries, "page_id").filter(~found["query"].eqNullSafe(queries["query"])).count() == 0


def test_site_visibility_counts_the_newest_capture_of_each_address(spark):
    def page(*blocks):
        return "".join(f'<div class="{kind}"><a href="{url}">t</a></div>' for kind, url in blocks)

    old, new = page(("result", "http://gone.example/")), page(("ad", "HTTPS://Www.A.example:8080/x"), ("result", "http://www.a.example"), ("result", "/local"), ("result", "http:///x"))
    rows = [(1, "u", 1, old), (2, "u", 2, old), (3, "u", 2, new), (4, "u", 3, None), (5, "u", 4, ""), (6, "v", 1, new), (7, "w", 1, page(("result ad", "https://b.example?q")))]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at int, html string")
    got = {tuple(r) for r in pages.visibility(search_results(pages.newest_captures(captures))).collect()}
    assert got == {("www.a.example", 2, 2, 2, 2, 2.0), ("b.example", 1, 0, 1, None, None)}
