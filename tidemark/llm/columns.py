"""Column expressions the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, as an array; null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An array that a lambda reads by position would otherwise be inlined into
    the lambda and computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def unused(rows: DataFrame, name: str) -> str:
    """``name``, or a longer name if ``rows`` has such a column; case doesn't tell columns apart."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
