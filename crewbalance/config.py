"""Report configuration: labels, crew types and outlier rules."""

from __future__ import annotations

from dataclasses import dataclass

# Report placeholder for a value that is unknown, masked or not applicable.
NONE = "0"

# The three labels a rule can assign, as they appear in the reports.
ABOVE = "outlierAbove"
BELOW = "outlierBelow"
WITHIN = "distributedExponent"

# Roster positions included in outlier detection, by crew type.
CREW_TYPES = {"cockpit": ("CPT", "FO"), "cabin": ("FA1", "FA")}

# Reporting cutoff: a month's report covers data received up to this many days after month end.
REPORTING_DAYS = 7


@dataclass(frozen=True)
class Rule:
    """An outlier rule: the allowed deviation from the peer average and the report columns for the result."""

    name: str
    amount: float
    view_column: str
    kpi_suffix: str
    band_column: str | None = None

    @property
    def in_sigmas(self) -> bool:
        """Whether `amount` is in standard deviations rather than hours. Only sigma rules have a band."""
        return self.band_column is not None

    @property
    def label_column(self) -> str:
        return f"label_{self.name}"


Rules = tuple[Rule, ...]


def make_rules(
    hours: float = 10.0, sigmas: tuple[float, float, float] = (1.28, 2.0, 3.0)
) -> Rules:
    """Return the fixed rule followed by the three sigma rules."""
    narrow, middle, wide = sigmas
    return (
        Rule("fixed", hours, "outlierTypeDV", "SDDV"),
        Rule("sd1", narrow, "outlierType1", "SD1", "distanceAverageToFlightHours"),
        Rule("sd2", middle, "outlierType2", "SD2", "distanceAverageToFlightHours2"),
        Rule("sd3", wide, "outlierType3", "SD3", "distanceAverageToFlightHours3"),
    )


STANDARD_RULES = make_rules()
FIXED_HOURS = STANDARD_RULES[0].amount
