"""Column expressions that clean raw cell text.

All of them are native Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.rules import DEFAULT_RULES, WHITESPACE_CHARS, Rules


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space and U+001C..U+001F).

    Plain ``trim`` only removes ASCII spaces; ``btrim`` with the full set of
    white-space characters also removes tabs and non-breaking spaces, without a regex.
    """
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def is_null_like(c: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when the raw cell is null or one of the exact null tokens (``N/A``, ``None`` ...)."""
    return c.isNull() | c.isin(*rules.null_tokens)


def is_present(c: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """A raw cell that a spreadsheet reader keeps as a value; whitespace-only text counts."""
    return ~is_null_like(c, rules)


def clean_text(c: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Cell text as used by every rule: '' for missing cells, else the stripped text."""
    return F.when(is_null_like(c, rules), F.lit("")).otherwise(strip(c))


def blank_to_null(c: Column) -> Column:
    """Empty text becomes null."""
    return F.when(c != "", c)


def padded(cells: Column, width: Column) -> Column:
    """The cell array padded with nulls to ``width`` entries."""
    fill = F.array_repeat(F.lit(None).cast("string"), F.greatest(width - F.size(cells), F.lit(0)))
    return F.concat(cells, fill)


def has_text(cells: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when at least one cell of the row is non-blank after cleaning."""
    return F.exists(cells, lambda x: clean_text(x, rules) != "")
