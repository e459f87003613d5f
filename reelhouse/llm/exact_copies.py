"""Exact copies by progressive refinement: equal size, equal beginning, equal digest.

A text can only have a copy if another one has its size; of those, only texts
that also begin alike are read in full. Both cheap keys are counted first, so
what is shuffled by digest is just the texts that still have a possible partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import light, stored

HEAD_CHARS = 256
# A single space is already what its run becomes, so only other runs are replaced.
OTHER_WHITE = r"[ \t-\r]{2,}|[\t-\r]"


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space made one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), OTHER_WHITE, " ")


def find_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: dict[str, Column] | None = None,
    every_digest: bool = False,
) -> DataFrame:
    """One row per row of ``docs``, saying which row of its group of equal texts stays.

    Texts are equal if they are the same after ``single_spaced``. Columns:
    those of ``keep`` (by default the id), then ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. The last one is null where a text had no
    possible partner and so was never digested, unless ``every_digest`` asks
    for all.

    The row with the smallest id stays. Of rows that repeat it exactly one does;
    rows without an id stay only if no equal text has one. Null and empty texts
    equal each other, and an empty table gives an empty result. Other columns
    of ``docs`` play no part, whatever their names.
    """
    content = single_spaced(F.col(text_column))
    keys = {"size": F.octet_length("content"), "head": F.xxhash64(F.substring("content", 1, HEAD_CHARS))}
    measured = stored(docs.select(content.alias("content")).select(*[k.alias(n) for n, k in keys.items()]), "text_sizes")
    sizes = stored(measured.groupBy("size").count().filter("count > 1").select("size"), "shared_sizes")
    heads = measured.join(light(sizes), "size", "left_semi").groupBy("size", "head").count().filter("count > 1")
    heads = stored(heads.select("size", "head", F.lit(True).alias("shared")), "shared_heads")

    kept_columns = F.struct(*[c.alias(n) for n, c in (keep or {id_column: F.col(id_column)}).items()])
    texts = docs.select(kept_columns.alias("row"), F.col(id_column).alias("id"), content.alias("content"))
    texts = texts.select("*", *[k.alias(n) for n, k in keys.items()])
    digest = F.sha2("content", 256)
    few = light(heads)
    if few is heads:  # too many to broadcast: digests travel to the join, texts don't
        texts = texts.select("row", "id", "size", "head", digest.alias("content"))
        digest = F.col("content")
    if not every_digest:
        digest = F.when(F.col("shared"), digest)
    texts = texts.join(few, ["size", "head"], "left").select(
        "row", "id", F.monotonically_increasing_id().alias("number"), "shared", digest.alias("digest")
    )
    texts = stored(texts, "digested_texts")

    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "number"))
    groups = texts.filter("shared").groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.filter("n > 1"), "copied_texts")
    marked = texts.join(light(groups), "digest", "left")
    return marked.select(
        "row.*",
        F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.number") == F.col("number"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    whole = {"doc": F.struct(*[F.col(f"`{c}`") for c in docs.columns])}
    return find_copies(docs, id_column, text_column, keep=whole).filter("kept").select("doc.*")
