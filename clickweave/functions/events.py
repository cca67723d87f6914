"""Event vocabulary and per-row expressions over the raw export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Funnel states kept in the clickstream, in the order that defines their
# integer codes 0..5.
STATES: tuple[str, ...] = (
    "page_view",
    "view_item",
    "add_to_cart",
    "view_search_results",
    "remove_from_cart",
    "purchase",
)

# Successor given to the last kept event of a session.
END_SESSION = "end_session"

# The four steps of the conversion funnel, in funnel order.
FUNNEL_STEPS: tuple[str, ...] = ("page_view", "view_item", "add_to_cart", "purchase")

# Display labels of the funnel steps.
STEP_LABELS: dict[str, str] = {
    "page_view": "Page views",
    "view_item": "Item views",
    "add_to_cart": "Cart adds",
    "purchase": "Purchases",
}

# Spellings of the login flag, compared after trimming and lower-casing.
TRUE_SPELLINGS = ("true", "t", "yes", "y", "1")
FALSE_SPELLINGS = ("false", "f", "no", "n", "0")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_param(key: str, field: str, params: str = "event_params") -> Column:
    """Typed value of the first ``key`` entry of a key/value parameter array.

    NULL when the key is absent.  A repeated key resolves to its first
    entry, so rows with duplicated parameters never fail the job.  The
    lookup is a position search in the extracted key array, which stays
    inside generated code (a lambda filter would be interpreted per row).
    """
    position = F.array_position(F.col(f"{params}.key"), F.lit(key)).cast("int")
    return F.get(F.col(f"{params}.value.{field}"), position - 1)


def parse_flag(text: str | Column) -> Column:
    """Boolean from loosely spelled text: true/t/yes/y/1 and false/f/no/n/0.

    Surrounding blanks and case are ignored; anything else is NULL.
    """
    norm = F.lower(F.trim(_col(text)))
    return (
        F.when(norm.isin(*TRUE_SPELLINGS), F.lit(True))
        .when(norm.isin(*FALSE_SPELLINGS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def state_code(name: str | Column, states: Sequence[str] = STATES) -> Column:
    """0-based position of an event name in ``states``; NULL when not listed."""
    pos = F.array_position(F.array(*[F.lit(s) for s in states]), _col(name))
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(F.lit(None).cast("int"))
