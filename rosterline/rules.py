"""Every word list, weight and threshold the roster rules use, in one place.

The rules are plain data so that a deployment can tune them (for example, add
site-specific header synonyms) without touching the Spark code.  Patterns are
Java regular expressions, as evaluated by Spark's ``rlike`` and
``regexp_*`` functions.  ``(?U)`` makes ``\\b``, ``\\w``, ``\\d`` and ``\\s``
Unicode-aware, and ``(?i)`` ignores case.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def words(*terms: str) -> str:
    """A case-insensitive, Unicode-aware pattern matching any term as a whole word."""
    return r"(?iU)\b(" + "|".join(terms) + r")\b"


# Cell texts that a spreadsheet reader treats as missing values, compared exactly (unstripped).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "N/A", "n/a", "NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters stripped from both ends of a cell: every character that Python's
# str.isspace() accepts (Unicode white space plus U+001C to U+001F), derived by
# rule so that no list has to be maintained.
WHITESPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# The fixed output schema of a roster, in column order.
CANONICAL_COLUMNS = (
    "full_name", "first_name", "last_name", "email", "srt_id", "active_status",
    "term_reason", "contributor_project_id", "project_id", "contact_id",
    "source_file", "source_sheet",
)

# The ten fields a sheet's columns are mapped to, in report order.
MAPPED_FIELDS = (
    "email", "full_name", "first_name", "last_name", "srt_id", "active_status",
    "term_reason", "contributor_project_id", "project_id", "contact_id",
)

# Columns of the per-workbook audit report, in order.
REPORT_COLUMNS = (
    "file", "strategy", "chosen_sheets", "header_row_idx", "rows_extracted",
    "mapping_json", "warnings", "errors", "top_sheet_scores_json",
)

# Status values and their preference rank when deduplicating (lower wins).
STATUS_RANK = (("active", 0), ("on_hold", 1), ("inactive", 2), ("removed", 3))
OTHER_STATUS_RANK = 9


@dataclass(frozen=True)
class Rules:
    """Tunable roster-ingest rules.  The defaults reproduce the standard behaviour."""

    # --- people without a value in their workbook's key column: "merge" or "keep" them
    null_keys: str = "merge"

    # --- value tests -------------------------------------------------------
    email: str = r"(?i)^[A-Z0-9._%+\-]+@[A-Z0-9.\-]+\.[A-Z]{2,}$"
    srt_min_digits: int = 13
    srt_prefixes: tuple[str, ...] = ("10", "61")
    srt_run: str = r"(?U)\d{6,}"
    srt_float_min: float = 1e12
    name_letter: str = r"(?iu)[A-ZÀ-ÖØ-öø-ÿ]"
    name_project_word: str = words("project")
    name_min_length: int = 3
    name_max_digit_share: float = 0.30
    status_word: str = words(
        "active", "inactive", "termed", "terminated", "removed", "production", "training",
        "on.?hold", "hold", "paused", "deactivated", "offboard", "off.?board", "archived",
        "current", "enabled", "live", "suspended", "disabled",
    )
    numeric_text: str = r"^[0-9]+(\.[0-9]+)?$"
    project_prefix: str = "a01"
    contributor_prefix: str = "a02"
    contact_prefix: str = "003"

    # --- sheet choice --------------------------------------------------------
    preview_rows: int = 200
    min_nonempty_cells: int = 8
    roster_word: str = words("roster")
    complete_words: str = words("full", "complete", "master", "all", "total", "entire")
    active_words: str = words("active", "current")
    removed_words: str = words(
        "removed", "termed", "paused", "inactive", "hold", "archived", "offboard",
        "off-board", "deactivated",
    )
    non_roster_words: str = words(
        "pivot", "dashboard", "summary", "readme", "notes?", "instruction", "guide",
        "config", "setup", "lookup", "reference", "template",
    )
    weight_roster: float = 6.0
    weight_complete: float = 3.0
    weight_active: float = 1.5
    weight_removed: float = 1.0
    weight_non_roster: float = -4.0
    weight_short: float = 0.5
    short_name_length: int = 18
    sheet_keywords: str = words(
        "email", "e-mail", "mail", r"full\s*name", "first", "last", "srt", "tool", "id",
        "status", "state",
    )
    weight_keyword_density: float = 8.0
    weight_email_share: float = 6.0
    weight_srt_share: float = 4.0
    top_sheet_scores: int = 10

    # --- header detection ----------------------------------------------------
    header_scan_rows: int = 35
    header_min_cells: int = 3
    header_keywords: str = words(
        "email", "e-mail", "mail", r"full\s*name", "first", "last", "srt", "tool", "id",
        "status", "state", "contributor",
    )
    header_keyword_weight: float = 2.5
    header_short_length: int = 24
    header_short_weight: float = 2.0
    header_unique_weight: float = 1.5
    header_fill_weight: float = 2.0
    header_long_length: int = 50
    header_long_penalty: float = 0.7
    header_no_letters: str = r"(?U)^[\d\W]+$"
    header_no_letters_penalty: float = 2.0
    blank_header_share: float = 0.6

    # --- profiling -------------------------------------------------------------
    sample_size: int = 20
    mostly_constant_share: float = 0.85

    # --- column mapping: header synonyms, matched on normalised header text ----
    header_email: str = r"(?iU)\b(e-?mail|email|mail)\b"
    header_full_name: str = (
        r"(?iU)\b(full\s*name|name\s*\(full\)|contributor\s*name|worker\s*name|agent\s*name)\b"
    )
    header_first_name: str = r"(?iU)\b(first\s*name|given\s*name|fname)\b"
    header_last_name: str = r"(?iU)\b(last\s*name|family\s*name|surname|lname)\b"
    header_srt: str = r"(?iU)\bsrt\s*id\b|\bsrtid\b|\b(srt)\b.*\b(id)\b|\btool\s*id\b"
    header_status_excluded: str = r"(?iU)\b(srt\s*account\s*status|ac\s*status)\b"
    header_status_tier1: tuple[str, ...] = (r"roster\s*status", r"contributor\s*(project\s*)?status")
    header_status_tier2: tuple[str, ...] = (
        r"project\s*status", r"worker\s*status", r"active\s*status", r"participant\s*status",
        r"employment\s*status", r"engagement\s*status",
    )
    header_status_generic: str = words("status", "state")
    header_status_bad: str = words(
        "pass", "fail", "vpn", "completion", "tracking", "learning", "path", "certification",
        "quiz", "test", "exam", "access", "background", "check", "language", "skill",
        "quality", "score", "result", "grade", "performance",
    )
    header_term_reason: str = (
        r"(?iU)(term|terminat|offboard|off.?board|remov|deactivat|exit|separat)\w*\s*reason"
        r"|reason\s*(for\s*)?(term|terminat|offboard|remov|deactivat|exit|separat)\w*"
    )
    header_project_id: str = r"(?iU)\b(project\s*id|projectid)\b"
    header_contributor_id: str = (
        r"(?iU)\b(contributor\s*id|worker\s*id|agent\s*id|user\s*id|uid|cid)\b"
    )
    header_contact_id_terms: tuple[str, ...] = (r"contact\s*id", "contactid")
    # Site vocabulary: further header names that mean a contact id.
    header_contact_id_aliases: tuple[str, ...] = ()

    # --- column mapping: value routes ----------------------------------------
    value_route_id_share: float = 0.20
    value_route_status_share: float = 0.50
    value_route_srt_share: float = 0.20

    # --- SRT column choice -----------------------------------------------------
    srt_explicit: str = r"(?iU)\bsrt\s*id\b|\bsrtid\b"
    srt_explicit_min_ratio: float = 0.20

    # --- status ------------------------------------------------------------------
    status_removed: str = words(
        "removed", "termed", "terminated", "offboard", "off-board", "archived", "deactivated",
    )
    status_hold: str = words("hold", r"on\s*hold", "paused", "pause", "suspended", "pending")
    status_inactive: str = words("inactive", "disabled")
    status_active: str = words("active", "current", "enabled", "live")
    exact_active: tuple[str, ...] = ("active", "current", "enabled", "live")
    exact_inactive: tuple[str, ...] = ("inactive", "disabled")
    exact_on_hold: tuple[str, ...] = (
        "hold", "on hold", "on_hold", "paused", "pause", "suspended", "pending",
    )
    exact_removed: tuple[str, ...] = (
        "removed", "termed", "terminated", "offboard", "off-board", "archived", "deactivated",
    )

    # --- mapping validation --------------------------------------------------
    email_min_share: float = 0.30
    name_min_share: float = 0.30
    srt_min_share: float = 0.10

    # --- rows ------------------------------------------------------------------
    header_echo_emails: tuple[str, ...] = ("email", "e-mail")
    header_echo_names: tuple[str, ...] = ("name", "full name")
    null_tokens: tuple[str, ...] = field(default=NULL_TOKENS)

    @property
    def header_status_tier1_pattern(self) -> str:
        return words(*self.header_status_tier1)

    @property
    def header_status_tier2_pattern(self) -> str:
        return words(*self.header_status_tier2)

    @property
    def header_status_tiers_pattern(self) -> str:
        return words(*(self.header_status_tier1 + self.header_status_tier2))

    @property
    def header_contact_id(self) -> str:
        return words(*(self.header_contact_id_terms + self.header_contact_id_aliases))


DEFAULT_RULES = Rules()
