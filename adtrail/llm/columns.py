"""Column helpers that hold for any names the input may have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def col(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col(f"`{name}`")


def others(df: DataFrame, *replaced: str) -> list[Column]:
    """The columns of `df` but for those that a result replaces, in whatever case they are written."""
    gone = {name.lower() for name in replaced}
    return [col(c) for c in df.columns if c.lower() not in gone]


def unused(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
