"""Clean a corpus stage by stage: language, repeated lines, near copies, benchmark passages, tokens.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last return the
columns of ``documents``. ``run`` writes each stage's rows to the shared folder and reads
them back for the next.

Columns of any other name pass through. Ids may repeat or be null, as rows are told apart by
their text, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import byte_bpe, languages, lines, near_copies, passages
from reelhouse.llm.queries import RANK_FILE
from reelhouse.llm.stored import stored
from reelhouse.sources.tables import read_table

CLEAR_SHARE = 0.65

def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep texts that are clearly in one known language; a missing language is filled in with the predicted one.

    Texts without a letter go, and so do those of which less than ``CLEAR_SHARE`` reads as one
    language: mixed, garbled or too short to tell. Where no row names a language, none is known
    and every text with a letter stays.
    """
    whole = {"doc": F.struct(*[F.col(f"`{c}`") for c in docs.columns])}
    found = languages.identify_languages(docs, languages.fit_languages(docs), keep=whole)
    found = found.filter(F.col("doc.text").rlike(r"\p{L}") & ((F.col("lang_pred") == "und") | (F.col("score") >= CLEAR_SHARE)))
    predicted = F.nullif("lang_pred", F.lit("und"))  # no text has one when no row names its language
    own = {c: F.col(f"doc.`{c}`") for c in docs.columns}
    return found.select(*[c.alias(name) for name, c in (own | {"lang": F.coalesce("doc.lang", predicted)}).items()])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one occurrence of each repeated line; texts of which nothing is left go."""
    found = lines.drop_repeated_lines(docs).filter("n_dropped = 0 or trim(text) <> ''")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the text with the smallest id of each group that shares four fifths of its runs of five words."""
    # Ids may repeat, so each row gets a number of its own, which has to be stored to stay the same.
    rows = stored(docs.withColumn("__place", F.struct("doc_id", F.monotonically_increasing_id().alias("n"))), "numbered_texts")
    copies = near_copies.link_near_copies(rows, "__place", size=5, percent=80).filter("__place <> component_id").select("__place")
    return rows.join(copies, "__place", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that repeat benchmark passages in one of twenty words or more."""
    key = F.xxhash64("text")
    found = passages.contamination(docs.select(key.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    hit = found.filter("contaminated").select(F.col("doc_id").alias("__hit")).distinct()
    return docs.join(hit, key == F.col("__hit"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text that is left, and the text that they decode to."""
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = byte_bpe.encode_texts(docs, ranks)
    return byte_bpe.decode_ids(ids.withColumn("ids", F.col("token_ids")), ranks, "ids")


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", keep_one_near_copy),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
