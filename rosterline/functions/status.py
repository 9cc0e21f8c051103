"""Roster status rules: cell text and sheet names to one of four statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.rules import DEFAULT_RULES, OTHER_STATUS_RANK, STATUS_RANK, Rules


def normalize_status(t: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Free-text status (cleaned) to active / on_hold / inactive / removed, or null.

    Exact values are tried first, then a word search in the order removed,
    on_hold, inactive, active, so that 'Active - termed' is removed.
    """
    low = F.lower(t)
    return (
        F.when(t == "", F.lit(None).cast("string"))
        .when(low.isin(*rules.exact_active), "active")
        .when(low.isin(*rules.exact_inactive), "inactive")
        .when(low.isin(*rules.exact_on_hold), "on_hold")
        .when(low.isin(*rules.exact_removed), "removed")
        .when(low.rlike(rules.status_removed), "removed")
        .when(low.rlike(rules.status_hold), "on_hold")
        .when(low.rlike(rules.status_inactive), "inactive")
        .when(low.rlike(rules.status_active), "active")
    )


def sheet_default_status(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Status implied by a sheet name; 'active' when the name says nothing."""
    s = F.coalesce(name, F.lit(""))
    return (
        F.when(s.rlike(rules.status_removed), "removed")
        .when(s.rlike(rules.status_hold), "on_hold")
        .when(s.rlike(rules.status_inactive), "inactive")
        .otherwise("active")
    )


def status_rank(status: Column) -> Column:
    """Preference of a status when deduplicating: active 0 ... removed 3, other 9."""
    expr = None
    for value, rank in STATUS_RANK:
        expr = F.when(status == value, rank) if expr is None else expr.when(status == value, rank)
    return expr.otherwise(OTHER_STATUS_RANK)
