"""Roster ingest on Spark: messy spreadsheet grids in, one clean, audited roster table out."""

from rosterline.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
