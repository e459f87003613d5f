"""Page jobs over the element table: nodes, tag counts, search form, ads, links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import html
from reelhouse.operators.html import html_nodes
from reelhouse.session import new_run_dir, record_run
from reelhouse.sources import tables


def page_nodes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every capture and write the nodes table; return it as written."""
    target = out_dir or new_run_dir(spark, "page_nodes", tables_dir)
    html_nodes(tables.page_captures(spark, tables_dir)).write.parquet(f"{target}/nodes")
    record_run(spark, "page_nodes", tables_dir, target)
    return spark.read.parquet(f"{target}/nodes")


def tag_counts(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("page_id", "tag").agg(F.count(F.lit(1)).alias("elements"))


def first_match(nodes: DataFrame, tag: str = "div", attr: str = "class", value: str = "ad") -> DataFrame:
    """First element per page whose tag and attribute value match exactly."""
    hit = nodes.filter((F.col("tag") == tag) & (F.col("attrs").getItem(attr) == value))
    first = hit.groupBy("page_id").agg(
        F.min_by(F.struct("node_id", "text"), F.col("node_id")).alias("m")
    )
    return first.select("page_id", F.col("m.node_id").alias("node_id"), F.col("m.text").alias("text"))


def search_form(nodes: DataFrame) -> DataFrame:
    """Per page: the first ``q`` input's value, and the ``btnK`` inputs' count and first id."""
    is_input = F.col("tag") == "input"
    name = F.col("attrs").getItem("name")
    is_query = is_input & (name == "q")
    is_button = is_input & (name == "btnK")
    per_page = nodes.groupBy("page_id").agg(
        F.min_by(F.col("attrs").getItem("value"), F.when(is_query, F.col("node_id"))).alias("query"),
        F.count_if(is_button).cast("int").alias("search_buttons"),
        F.min(F.when(is_button, F.col("node_id"))).alias("first_button_id"),
    )
    return per_page


def page_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_counts(html_nodes(tables.page_captures(spark, tables_dir)))


def first_ad_block(
    spark: SparkSession, tables_dir: str, tag: str = "div", attr: str = "class", value: str = "ad"
) -> DataFrame:
    return first_match(html_nodes(tables.page_captures(spark, tables_dir)), tag, attr, value)


def search_form_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_form(html_nodes(tables.page_captures(spark, tables_dir)))


def result_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = html_nodes(tables.page_captures(spark, tables_dir), deep_text_tags=("a",))
    links = nodes.filter((F.col("tag") == "a") & F.map_contains_key("attrs", "href"))
    return links.select(
        "page_id",
        "node_id",
        F.col("attrs").getItem("href").alias("href"),
        F.col("inner_text").alias("link_text"),
    )


def search_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the results off every captured search page, write them as a table and return it."""
    target = out_dir or new_run_dir(spark, "search_results", tables_dir)
    html.search_results(tables.page_captures(spark, tables_dir)).write.parquet(f"{target}/results")
    record_run(spark, "search_results", tables_dir, target)
    return spark.read.parquet(f"{target}/results")


def newest_captures(captures: DataFrame) -> DataFrame:
    """The last capture with any markup of each address, the higher id of two at the same time."""
    filled = captures.filter("html <> ''")
    last = filled.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("last")).select("last.page_id")
    return filled.join(last, "page_id", "left_semi")


def visibility(results: DataFrame) -> DataFrame:
    """Per site of ``search_results`` rows: pages, unpaid results, ads, and the unpaid ones' positions."""
    site = F.lower(F.regexp_extract("url", r"(?i)^https?://([^/?#:]*)", 1))
    unpaid = F.when(~F.col("sponsored"), F.col("position"))
    return results.withColumn("site", site).filter("site <> ''").groupBy("site").agg(
        F.count_distinct("page_id").alias("pages"),
        F.count(unpaid).alias("results"),
        F.count_if("sponsored").alias("ads"),
        F.min(unpaid).alias("best_position"),
        F.avg(unpaid).alias("avg_position"),
    )


def site_visibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how high each site appears on the newest capture of every search page."""
    return visibility(html.search_results(newest_captures(tables.page_captures(spark, tables_dir))))
