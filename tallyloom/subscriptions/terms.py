"""Plan and reporting year constants for the subscription service."""

from datetime import date

# Plan ids.
TRIAL = 0
BASIC_MONTHLY = 1
PRO_MONTHLY = 2
PRO_ANNUAL = 3
MONTHLY_PLANS = (BASIC_MONTHLY, PRO_MONTHLY)
PRO_PLANS = (PRO_MONTHLY, PRO_ANNUAL)
PAID_PLANS = (BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)

# Plan names. A cancellation is logged as a plan and is identified only by name.
TRIAL_NAME = "trial"
ANNUAL_NAME = "pro annual"
CHURN_NAME = "churn"

# Default year for reporting and billing.
REPORT_YEAR = 2020
YEAR_START = date(REPORT_YEAR, 1, 1)
YEAR_END = date(REPORT_YEAR, 12, 31)


def get_year_bounds(year: int) -> tuple[date, date]:
    """Return the first and last day of ``year``."""
    return date(year, 1, 1), date(year, 12, 31)
