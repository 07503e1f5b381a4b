"""Words of whole texts as column expressions.

A word is a longest run of characters other than the ASCII white space
``\\x20\\x09-\\x0D`` (what ``\\s`` matches here); every other character,
no-break spaces included, belongs to a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
