"""Column expressions over catalog text: title parts and genre terms.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Positions are 1-based character positions, 0 when absent.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_index(needle: str, text: Column | str, start: Column | int = 1) -> Column:
    """Position of ``needle`` in ``text`` at or after ``start``; 0 if absent.

    A start below 1 counts as 1, as a search from the beginning.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    return F.position(F.lit(needle), _col(text), F.greatest(start_col, F.lit(1)))


def between_positions(text: Column | str, open_pos: Column, close_pos: Column) -> Column:
    """Text strictly between two positions, null unless ``0 < open_pos < close_pos``."""
    return F.when(
        (open_pos > 0) & (close_pos > open_pos),
        F.substring(_col(text), open_pos + 1, close_pos - open_pos - 1),
    )


def parse_year(text: Column | str) -> Column:
    """Integer value of year text.

    Spaces around the text are ignored. An optional sign and ASCII digits within
    the 32-bit range give that integer, text that is empty after trimming gives
    0, anything else (``2016.0``, ``2007-``) gives null.
    """
    t = F.trim(_col(text))
    return (
        F.when(t == "", F.lit(0))
        .when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def title_year_parts(title: Column | str = "title") -> dict[str, Column]:
    """open_pos, close_pos, year_text and title_year of a title.

    The year is read from the first '(' and the first ')', so an alias in front
    of the year (``Name (Alias) (2016)``) yields the alias, which is not a year.
    """
    t = _col(title)
    open_pos = F.instr(t, "(")
    close_pos = F.instr(t, ")")
    year_text = between_positions(t, open_pos, close_pos)
    return {
        "open_pos": open_pos,
        "close_pos": close_pos,
        "year_text": year_text,
        "title_year": parse_year(year_text),
    }


def title_year(title: Column | str = "title") -> Column:
    return title_year_parts(title)["title_year"]


def second_bracket(title: Column | str = "title") -> Column:
    """Text between the second '[' and the first ']' after it, else null."""
    t = _col(title)
    first = char_index("[", t)
    second = F.when(first > 0, char_index("[", t, first + 1)).otherwise(F.lit(0))
    close = F.when(second > 0, char_index("]", t, second + 1)).otherwise(F.lit(0))
    return between_positions(t, second, close)


def genre_match(
    genres: Column | str,
    include: Iterable[str] = (),
    exclude: Iterable[str] = (),
) -> Column:
    """True when the genre string holds every include term and no exclude term.

    Terms are literal substrings compared without regard to case; a null genre
    string never matches, whatever the terms.
    """
    g = F.lower(_col(genres))
    cond = _col(genres).isNotNull()
    for term in include:
        cond = cond & g.contains(F.lower(F.lit(term)))
    for term in exclude:
        cond = cond & ~g.contains(F.lower(F.lit(term)))
    return cond


def normalized_title(title: Column | str) -> Column:
    """Title trimmed of surrounding white space and lower-cased, for near matches."""
    return F.lower(F.regexp_replace(_col(title), r"(?U)^\s+|\s+$", ""))
