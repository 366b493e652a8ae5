"""Default query parameters."""

import datetime
from decimal import Decimal

# The double space is intentional; the single-space name is a different account.
LOAN_ACCOUNT = "HALVERN FUND  Study Loan - Fixed"
LOAN_ACCOUNTS = (
    LOAN_ACCOUNT,
    "STUDY LOAN A",
    "STUDY LOAN B",
    "Campus Loan - Fixed",
    "Campus Loan - Variable",
    "STDY LN",
)
LOAN_INSTALMENT = Decimal("37.59")

DRILLDOWN_SUBCATEGORY = "Gifts & Donations"

WINDOW_START = datetime.date(2024, 3, 25)
WINDOW_END = datetime.date(2025, 5, 13)

RUN_DATE = datetime.date(2026, 7, 1)

# Models are trained on rows before this date and evaluated on rows on or after it.
TRAINING_CUTOFF = datetime.date(2025, 10, 1)

SEED = 42
