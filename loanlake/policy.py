"""The lender's standard business definitions, used as default arguments by jobs and reports."""

from dataclasses import dataclass
from datetime import date

from loanlake.months import month_range

# Minimum days past due for a bad loan, and the months on book of the label and of the last instalment.
BAD_DPD = 30
LABEL_MOB = 6
FINAL_MOB = 10

# Minimum days past due for a loan to count as defaulted for accounting purposes.
DEFAULTED_DPD = 90

# Loans that started before this date have had time to reach maturity.
COMPLETED_BEFORE = date(2024, 1, 1)

# Default months for reports on raw source extracts. Lakes and streams are not limited to this range.
HISTORY_MONTHS = month_range("2023-01-01", "2024-12-01")
FIRST_YEAR = month_range("2023-01-01", "2023-12-01")
SECOND_YEAR = month_range("2024-01-01", "2024-12-01")

LABEL_NAME_FORMAT = "%ddpd_%dmob"


@dataclass(frozen=True)
class LabelRule:
    """A definition of default: at least ``dpd`` days past due at month on book ``mob``."""

    dpd: int = BAD_DPD
    mob: int = LABEL_MOB

    @property
    def name(self) -> str:
        return LABEL_NAME_FORMAT % (self.dpd, self.mob)


STANDARD_RULE = LabelRule()

# Numeric features used by default prediction models and tracked by monitoring.
RISK_FEATURES = (
    *(f"fe_{number}" for number in range(1, 11)),
    "stability_score",
    "interest_rate",
    "utilization_ratio",
    "late_payment_count",
    "bureau_score",
)
