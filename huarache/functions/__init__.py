"""Column expressions shared by the jobs; all are built-in Spark functions."""

from huarache.functions.numeric import days_between, pct_text, round_half_away
from huarache.functions.status import canonical_status, is_pending
from huarache.functions.text import fold_ci_ai, joined_name, like_ci_ai, strict_name

__all__ = [
    "canonical_status",
    "days_between",
    "fold_ci_ai",
    "is_pending",
    "joined_name",
    "like_ci_ai",
    "pct_text",
    "round_half_away",
    "strict_name",
]
