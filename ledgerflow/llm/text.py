"""Column expressions over words, where a word is a run without ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD_CHARACTER = "[^\\x20\\x09-\\x0D]"


def spaced(text: Column) -> Column:
    """A text with every white-space character as a plain space; empty for null."""
    out = F.coalesce(text, F.lit(""))
    for character in SPACES[1:]:
        out = F.replace(out, F.lit(character), F.lit(" "))
    return out


def words(text: Column) -> Column:
    """The words of a text in order; no words for a null, empty or blank text."""
    return F.array_remove(F.split(spaced(text), " "), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a bigint; 0 for a null text."""
    return F.size(words(text)).cast("bigint")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
