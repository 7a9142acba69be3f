"""Parse crew tokens such as `01 CPT 2003342 NAME` and build keys from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, substring, when

from crewbalance.config import CREW_TYPES, NONE
from crewbalance.functions import ColumnOrName, as_column, quote_identifier
from crewbalance.functions.times import month_key

# Ranks in order of match precedence.
RANKS = ("CPT", "FO", "FA1", "FA")

# A token starts with a two-digit seat and a space. The id follows the rank and another space.
SEAT_WIDTH = 3
ID_WIDTH = 7


def crew_rank(token: str) -> Column:
    """Return the first of `RANKS` that occurs anywhere in the token, even inside the name."""
    cases = " ".join(
        f"WHEN contains({quote_identifier(token)}, '{rank}') THEN '{rank}'"
        for rank in RANKS
    )
    return expr(f"CASE {cases} ELSE '{NONE}' END")


def id_start(token: str) -> Column:
    """Return the id's 1-based position, derived from the longest rank in the token; null if no rank matches."""
    cases = " ".join(
        f"WHEN contains({quote_identifier(token)}, '{rank}') THEN {SEAT_WIDTH + len(rank) + 2}"
        for rank in sorted(RANKS, key=len, reverse=True)
    )
    return expr(f"CASE {cases} END")


def id_field(token: str) -> Column:
    """Extract the untrimmed id at `id_start`; `0` if no rank matches."""
    return coalesce(substring(as_column(token), id_start(token), ID_WIDTH), lit(NONE))


def is_identified(crew_id: ColumnOrName = "crew_id") -> Column:
    """Return whether a crew id from the schedule is neither empty nor the `0` placeholder."""
    return ~as_column(crew_id).isin(NONE, "")


def crew_type(position: ColumnOrName) -> Column:
    """Map a position to `cockpit` or `cabin`; null for positions excluded from outlier detection."""
    position = as_column(position)
    return coalesce(
        *(
            when(position.isin(*positions), name)
            for name, positions in CREW_TYPES.items()
        )
    )


def crew_month_key(crew_id: ColumnOrName, period: ColumnOrName) -> Column:
    """Build the `id.month.year` key; null if any component is null."""
    return concat(crew_id, lit("."), month_key(period))


def cohort_key(
    base: ColumnOrName,
    aircraft: ColumnOrName,
    position: ColumnOrName,
    period: ColumnOrName,
) -> Column:
    """Build the `base.aircraft.position.month.year` key; null if any component is null."""
    dot = lit(".")
    return concat(base, dot, aircraft, dot, position, dot, month_key(period))
