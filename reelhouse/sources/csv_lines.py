"""Typed rows from exported CSV files received as lines, with a quarantine.

Lines arrive one row per physical line (``file_name, line_no, line``). A
byte-order mark at the start and a carriage return at the end are removed,
then each line is split into fields by regular expressions (a field is either
a quoted run, with doubled quotes inside, or a run free of commas and quotes). A line that the pattern does not cover from end to end, or with the
wrong number of fields, or with a malformed number, goes to quarantine with its
reason. Everything is column expressions; no row leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive runs: the matcher takes a long field in one step and a long line in a loop, without recursion.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
_SPLIT = rf"(?:^|,)({_FIELD})"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


ROW_COLUMNS = {
    "movies": ["movie_id", "title", "genres", "ratings_count", "ratings_avg"],
    "ratings": ["user_id", "movie_id", "rating", "rated_at"],
}


@dataclass
class Parsed:
    rows: DataFrame
    quarantine: DataFrame

    @staticmethod
    def split(tagged: DataFrame, columns: list[str]) -> Parsed:
        """Rows and quarantine of a tagged frame (one ``reason`` column, null when good)."""
        rows = tagged.filter(F.col("reason").isNull()).select("file_name", "line_no", *columns)
        quarantine = tagged.filter(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "line", "reason"
        )
        return Parsed(rows, quarantine)


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), "\r$", "")


def field_count(line: Column) -> Column:
    """Number of fields of a well-formed line."""
    return F.size(F.regexp_extract_all(line, F.lit(_SPLIT), 1))


def field_at(line: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a well-formed line, quotes removed and doubled quotes undone.

    One anchored expression per field keeps the parse inside generated code;
    lines have a handful of fields.
    """
    raw = F.regexp_extract(line, rf"^(?:(?:{_FIELD}),){{{index}}}({_FIELD})", 1)
    return F.when(
        raw.startswith('"'), F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(raw)


def _integer(field: Column, kind: str) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast(kind))


def _decimal(field: Column, kind: str) -> Column:
    """A plain decimal with '.', finite in the target type, else null."""
    value = field.try_cast(kind)
    return F.when(field.rlike(_DECIMAL) & (F.abs(value) < F.lit(float("inf"))), value)


def _prepare(lines: DataFrame, prefix: str) -> DataFrame:
    picked = lines.filter(F.col("file_name").startswith(prefix))
    cleaned = picked.select("file_name", "line_no", "line_id", clean_line(F.col("line")).alias("text"))
    well_formed = F.col("text").rlike(_LINE)
    return cleaned.select(
        "*",
        well_formed.alias("__ok"),
        F.when(well_formed, field_count(F.col("text"))).otherwise(F.lit(0)).alias("__fields"),
    )


def _tag(df: DataFrame, reason: Column, columns: list[Column]) -> DataFrame:
    """One projection holding the reason, the typed values and the cleaned line."""
    return df.select(
        "file_name", "line_no", F.col("text").alias("line"), reason.alias("reason"), *columns
    )


def parse_movie_lines(lines: DataFrame, prefix: str = "movies-") -> Parsed:
    """movie_id, title, genres, ratings_count, ratings_avg from movie export lines."""
    return Parsed.split(tag_movie_lines(lines, prefix), ROW_COLUMNS["movies"])


def parse_rating_lines(lines: DataFrame, prefix: str = "ratings-") -> Parsed:
    """user_id, movie_id, rating and optional epoch-second rated_at from rating lines."""
    return Parsed.split(tag_rating_lines(lines, prefix), ROW_COLUMNS["ratings"])


def tag_movie_lines(lines: DataFrame, prefix: str = "movies-") -> DataFrame:
    """Every movie line with its typed fields and the reason it fails, null when it parses.

    Writing this frame once and splitting the written table keeps the parse to
    one evaluation per line; filtering it lazily makes Spark repeat the parse in
    each filter.
    """
    df = _prepare(lines, prefix)
    text = F.col("text")
    movie_id = _integer(field_at(text, 0), "bigint")
    count = _integer(field_at(text, 3), "int")
    avg = _decimal(field_at(text, 4), "float")
    reason = (
        F.when(F.trim(F.col("text")) == "", F.lit("blank"))
        .when(~F.col("__ok"), F.lit("malformed_quotes"))
        .when(F.col("__fields") != 5, F.lit("field_count"))
        .when(movie_id.isNull() | count.isNull() | avg.isNull(), F.lit("bad_number"))
    )
    return _tag(
        df,
        reason,
        [
            movie_id.alias("movie_id"),
            field_at(text, 1).alias("title"),
            field_at(text, 2).alias("genres"),
            count.alias("ratings_count"),
            avg.alias("ratings_avg"),
        ],
    )


def tag_rating_lines(lines: DataFrame, prefix: str = "ratings-") -> DataFrame:
    """Every rating line with its typed fields and the reason it fails, null when it parses."""
    df = _prepare(lines, prefix)
    text = F.col("text")
    n = F.col("__fields")
    user_id = _integer(field_at(text, 0), "bigint")
    movie_id = _integer(field_at(text, 1), "bigint")
    rating = _decimal(field_at(text, 2), "float")
    epoch = _integer(field_at(text, 3), "bigint")
    has_time = n == 4
    reason = (
        F.when(F.trim(F.col("text")) == "", F.lit("blank"))
        .when(~F.col("__ok"), F.lit("malformed_quotes"))
        .when((n < 3) | (n > 4), F.lit("field_count"))
        .when(user_id.isNull() | movie_id.isNull() | rating.isNull(), F.lit("bad_number"))
        .when(has_time & epoch.isNull(), F.lit("bad_number"))
    )
    return _tag(
        df,
        reason,
        [
            user_id.alias("user_id"),
            movie_id.alias("movie_id"),
            rating.alias("rating"),
            F.when(has_time, F.timestamp_seconds(epoch)).alias("rated_at"),
        ],
    )
