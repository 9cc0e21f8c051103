"""Rules over names: sheet names, header names and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.rules import DEFAULT_RULES, Rules


def sheet_name_classes(name: Column, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Name classes of a sheet and its additive keyword score.

    Terms match the lower-cased raw name with word boundaries; the name is not
    normalised, so 'Full_Roster' (underscore is a word character) matches nothing.
    """
    low = F.lower(F.coalesce(name, F.lit("")))
    is_roster = low.rlike(rules.roster_word)
    is_complete = low.rlike(rules.complete_words)
    is_active = low.rlike(rules.active_words)
    is_removed = low.rlike(rules.removed_words)
    non_roster = low.rlike(rules.non_roster_words)
    short = (F.length(low) <= rules.short_name_length) & (is_roster | is_active)

    def term(cond: Column, weight: float) -> Column:
        return F.when(cond, F.lit(weight)).otherwise(F.lit(0.0))

    score = F.lit(0.0)
    score = score + term(is_roster, rules.weight_roster)
    score = score + term(is_complete, rules.weight_complete)
    score = score + term(is_active, rules.weight_active)
    score = score + term(is_removed, rules.weight_removed)
    score = score + term(non_roster, rules.weight_non_roster)
    score = score + term(short, rules.weight_short)
    return {
        "is_roster": is_roster,
        "is_complete": is_complete,
        "is_active": is_active,
        "is_removed": is_removed,
        "name_score": score,
    }


def normalize_header(name: Column) -> Column:
    """Header text for synonym matching.

    Odd spaces, CR, LF and the separators / | , _ - : ; become spaces; runs of
    white space collapse to one; the result is stripped and lower-cased.
    """
    s = F.regexp_replace(name, r"[\x{00A0}\x{2007}\x{202F}\r\n]", " ")
    s = F.regexp_replace(s, r"[/|,_\-:;]+", " ")
    s = F.regexp_replace(s, r"(?U)[\s\x{1C}-\x{1F}]+", " ")
    s = F.regexp_replace(s, r"^ | $", "")
    return F.lower(s)


def file_name_of(path: Column) -> Column:
    """Last segment of a path, unchanged."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def extension_of(file_name: Column) -> Column:
    """Lower-cased text after the last '.', or '' when there is none."""
    return F.lower(F.regexp_extract(file_name, r"\.([^./]*)$", 1))


def output_name(file_name: Column) -> Column:
    """Roster output name: the file stem made safe, then '__roster.csv'.

    Each run of characters outside A-Z a-z 0-9 . _ - becomes '_', and leading
    and trailing underscores are removed: 'Team A (v2).xlsx' gives
    'Team_A_v2__roster.csv'.
    """
    stem = F.regexp_replace(file_name, r"(?<=.)\.[^.]*$", "")
    safe = F.regexp_replace(stem, r"[^A-Za-z0-9._-]+", "_")
    safe = F.regexp_replace(safe, r"^_+|_+$", "")
    return F.concat(safe, F.lit("__roster.csv"))
