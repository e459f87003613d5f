"""The operators applied to the standard tables, each over all rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import byte_bpe, domain_loss, exact_copies, languages, licenses, lines, near_copies, page_text, passages, site_quality, vector_curves
from reelhouse.llm.stored import light, stored
from reelhouse.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return both results' digests.

    The rank file is read from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.load_ranks(os.path.join(folder, RANK_FILE))
    return byte_bpe.encoding_digests(read_table(spark, tables_dir, "documents"), ranks)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark passages of 13 words."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = passages.contamination(docs, items)
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of license phrases and labels of license notices in every document."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.concat_ws(",", "phrase_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return near_copies.link_near_copies(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document.

    The field learns from the documents whose ``crc32(doc_id) % 4`` is not 2;
    the others are held out, so that its accuracy can be measured on them.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    field = languages.fit_languages(docs.filter(~held_out))
    return languages.identify_languages(docs, field, keep={"doc_id": F.col("doc_id"), "held_out": held_out})


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that another one, or itself, has already."""
    found = lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", "text")


def good_text_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close every document is to those labelled well written and harmless."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    good = docs.select("doc_id", "text").join(light(labels.filter("quality = 1 and toxic = 0").select("doc_id")), "doc_id", "left_semi")
    good = stored(good, "good_texts")  # so that texts shuffled to find them don't stay while words are counted
    return domain_loss.domain_losses(docs, good)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and toxicity of every document, with its source as site and its language as part of the site."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    judges = site_quality.fit_judges(docs, labels)
    return site_quality.judge_texts(docs, judges, F.col("source"), F.col("lang"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_articles(read_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return vector_curves.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays, for every document, with the text's digest."""
    found = exact_copies.find_copies(read_table(spark, tables_dir, "documents"), every_digest=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
