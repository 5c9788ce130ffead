"""Loan-level mortgage portfolio analytics on Spark.

Loads quarterly origination and monthly performance releases, audits a
reload before publishing it, cleans the tables, labels current and one-year
defaults, scores default probability with a fixed additive scorecard, and
reports monthly principal, loan count, interest collected, realized loss and
portfolio risk.  Everything is a composable DataFrame function.
"""

__version__ = "0.1.0"
