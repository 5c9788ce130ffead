"""Scalar ``Column -> Column`` helpers.

Every helper is built from ``pyspark.sql.functions`` so Catalyst can see
through it and keep it inside whole-stage code generation.
"""

from loanpanel.functions.codes import (
    DEFAULT_ZERO_BALANCE_CODES,
    PERFORMING_STATUSES,
    delinquency_bucket,
    is_default,
    is_whole_number,
    months_past_due,
    quarter_token_parts,
)
from loanpanel.functions.dates import month_end, shift_months
from loanpanel.functions.finance import (
    logistic,
    monthly_int_rate,
    monthly_interest,
    monthly_payment,
    payment_ratio,
)

__all__ = [
    "DEFAULT_ZERO_BALANCE_CODES",
    "PERFORMING_STATUSES",
    "delinquency_bucket",
    "is_default",
    "is_whole_number",
    "logistic",
    "month_end",
    "monthly_int_rate",
    "monthly_interest",
    "monthly_payment",
    "months_past_due",
    "payment_ratio",
    "quarter_token_parts",
    "shift_months",
]
