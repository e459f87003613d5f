"""Text rendering of values: CSV fields, plain decimals and report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_field(value: Column) -> Column:
    """One CSV field: quoted when it holds a comma, quote, CR or LF, quotes doubled.

    Null becomes an empty field and the empty string a quoted empty field, so
    the two stay apart when the file is read back.
    """
    s = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(s.isNull(), F.lit(""))
        .when(s == "", F.lit('""'))
        .when(s.rlike('[,"\r\n]'), quoted)
        .otherwise(s)
    )


def plain_number(value: Column) -> Column:
    """A number as a plain decimal that reads back to the same value.

    Spark renders very small or large floating values in scientific notation;
    those go through a decimal to get their plain digits, trailing zeros cut.
    """
    s = value.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(s.cast("decimal(38,20)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    return F.when(s.contains("E"), plain).otherwise(s)


def csv_line(*fields: Column) -> Column:
    return F.concat_ws(",", *[csv_field(f) for f in fields])


def two_decimals(value: Column) -> Column:
    """A double as text, its exact stored value rounded to two decimals, halves away from zero.

    Spark's own rounding works from the shortest decimal that reads back to the same double
    (2.675 would give 2.68, though the stored value lies below the half). Here the
    fraction is taken as a whole number of 2^-60, which is exact wherever a half can
    lie, and multiplied by 100 in two parts of 30 bits. NaN gives null; from 2^63 on the
    digits are Spark's.
    """
    size = F.abs(value)
    whole = F.floor(size)
    units = ((size - whole) * float(1 << 60)).cast("long")
    high, low = F.shiftright(units, 30), units.bitwiseAND(F.lit((1 << 30) - 1))
    cents = F.shiftright(high * 100 + F.shiftright(low * 100, 30) + (1 << 29), 30)
    text = F.concat(F.when(value < 0, "-").otherwise(""), (whole + F.floor(cents / 100)).cast("string"), F.lit("."), F.lpad((cents % 100).cast("string"), 2, "0"))
    return F.when(F.isnan(value), None).when(size >= float(1 << 63), F.format_string("%.2f", value)).otherwise(text)


def report_line(title: Column, score: Column, count: Column, avg: Column) -> Column:
    """Fixed-width report line: title 40, two spaces, score 20, count 20, average 20.

    Values longer than their width push the rest to the right; nothing is cut.
    A null average prints as blank padding.
    """
    return F.format_string(
        "%-40s  %-20s %-20s %-20s",
        title,
        F.coalesce(two_decimals(score), F.lit("")),
        F.coalesce(count.cast("string"), F.lit("")),
        F.coalesce(two_decimals(avg), F.lit("")),
    )
