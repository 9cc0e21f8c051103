"""Value tests and extractors over cleaned cell text.

Each function takes a column of cleaned text (see ``clean_text``) and returns a
native Spark expression.  None of them calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.text import blank_to_null
from rosterline.rules import DEFAULT_RULES, Rules


BILLION = 1_000_000_000


def is_email(t: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The whole text is one email address."""
    return (t != "") & t.rlike(rules.email)


def digits_only(t: Column) -> Column:
    """The text with every non-digit removed, order kept."""
    return F.regexp_replace(t, r"(?U)\D", "")


def _valid_srt(d: Column, rules: Rules) -> Column:
    starts = None
    for p in rules.srt_prefixes:
        cond = d.startswith(p)
        starts = cond if starts is None else (starts | cond)
    return (F.length(d) >= rules.srt_min_digits) & starts


def is_srt_like(t: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """All the text's digits, joined, form a valid SRT ID (used to score sheets).

    One pattern looks past all that isn't a digit, so no text is rewritten for the test.
    """
    def digits(prefix: str) -> str:
        more = max(rules.srt_min_digits - len(prefix), 0)
        return "".join(rf"\D*+{re.escape(digit)}" for digit in prefix) + rf"(?:\D*+\d){{{more}}}"

    return t.rlike(f"(?U)^(?:{'|'.join(digits(prefix) for prefix in rules.srt_prefixes)})")


def _billions(number: Column) -> Column:
    """How many whole billions a positive long holds."""
    return F.call_function("div", number, F.lit(BILLION).cast("long"))


def _times(limbs: Column, factor: Column) -> Column:
    """A number in parts of nine digits, the lowest first, times a factor below 2^29."""
    empty = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<long>").alias("done"))

    def step(state: Column, limb: Column) -> Column:
        product = limb * factor + state["carry"]
        return F.struct(
            _billions(product).alias("carry"),
            F.array_append(state["done"], product % BILLION).alias("done"),
        )

    return F.aggregate(limbs, empty, step, lambda state: F.array_append(state["done"], state["carry"]))


def _huge_number(value: Column) -> Column:
    """All digits of a double of 2^95 or more: its leading bits as a whole number, times a power of two."""
    power = F.floor(F.log2(F.abs(value))).cast("int") - 54
    bits = (F.abs(value) / F.pow(F.lit(2.0), power)).cast("long")
    limbs = _times(F.array(bits % BILLION, _billions(bits)), F.pow(F.lit(2.0), power % 28).cast("long"))
    whole = F.aggregate(F.sequence(F.lit(1), F.floor(power / 28).cast("int")), limbs, lambda acc, _: _times(acc, F.lit(1 << 28)))
    digits = F.array_join(F.transform(F.reverse(whole), lambda limb: F.lpad(limb.cast("string"), 9, "0")), "")
    return F.concat(F.when(value < 0, "-").otherwise(""), F.ltrim(digits, F.lit("0")))


def _whole_number(value: Column) -> Column:
    """All digits of a whole double, as text; null if it is infinite or no number.

    A plain cast to decimal keeps 17 digits only, so values are split at a power of two, where
    both parts are exact.
    """
    high = F.floor(value / F.lit(2.0**32))
    low = value - high * F.lit(2.0**32)
    wide = high.cast("decimal(28,0)") * F.lit(2**32).cast("decimal(10,0)") + low.cast("bigint").cast("decimal(10,0)")
    return F.when(F.abs(value) < F.lit(2.0**95), wide.cast("decimal(38,0)").cast("string")).when(
        F.abs(value) < F.lit(float("inf")), _huge_number(value)
    )


def srt_source_text(t: Column, value: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Text an SRT ID is read from: a large stored number as a whole number, else the text.

    Spreadsheets store long IDs as floating-point numbers, so a number of at least
    1e12 is rounded half to even and written without a fraction or exponent.
    """
    whole = _whole_number(F.bround(value, 0))
    return F.when(
        value.isNotNull() & (F.abs(value) >= F.lit(rules.srt_float_min)) & whole.isNotNull(), whole
    ).otherwise(t)


def extract_srt(t: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Best valid SRT ID in the text, or null.

    Candidates are every run of six or more digits plus all the digits joined;
    of the valid ones the longest wins, then the greatest as text.
    """
    runs = F.regexp_extract_all(t, F.lit(rules.srt_run), 0)
    whole = digits_only(t)
    cands = F.array_append(runs, whole)
    valid = F.filter(cands, lambda d: _valid_srt(d, rules))
    best = F.array_max(F.transform(valid, lambda d: F.struct(F.length(d).alias("n"), d.alias("v"))))
    # Every valid candidate is made of the text's digits, so fewer digits than
    # the minimum means no ID; the array work only runs for the rest.
    enough = t.rlike(rf"(?U)(?:\d\D*+){{{rules.srt_min_digits}}}")
    return F.when((F.length(t) >= rules.srt_min_digits) & enough, best.getField("v"))


def is_person_name(t: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The text could be a person's name: letters, length >= 3, few digits, no 'project'."""
    n_digits = F.length(F.regexp_replace(t, "[^0-9]", ""))
    # The cheap test first; the word test only runs when 'project' occurs at all.
    mentions_project = F.lower(t).contains("project") & t.rlike(rules.name_project_word)
    return (
        (F.length(t) >= rules.name_min_length)
        & (n_digits / F.greatest(F.lit(1), F.length(t)) <= F.lit(rules.name_max_digit_share))
        & ~mentions_project
        & t.rlike(rules.name_letter)
    )


def is_status_word(t: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The text contains a known roster status word."""
    return (t != "") & t.rlike(rules.status_word)


def is_numeric_text(t: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """ASCII digits with an optional fraction; no sign or exponent."""
    return t.rlike(rules.numeric_text)


def is_prefixed_id(t: Column, prefix: str) -> Column:
    """The whole text is ``prefix`` followed by one or more ASCII letters or digits."""
    return t.rlike(r"(?i)^" + prefix + r"[a-z0-9]+$")


def extract_prefixed_id(t: Column, prefix: str) -> Column:
    """First word-bounded token ``prefix`` + letters/digits, original case kept; null if none."""
    return blank_to_null(F.regexp_extract(t, r"(?iU)\b(" + prefix + r"[a-z0-9]+)\b", 1))
