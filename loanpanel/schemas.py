"""Layouts of the two loan-level tables.

Release files are headerless and pipe-delimited with 32 positional fields per
layout.  The load job stores each row with three lineage columns appended:
the vintage ``year`` and ``quarter`` of the archive it came from and the load
``date``.  Column order matters: parsing is positional, and "the greatest
version of a row" compares columns in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Origination layout: 32 file fields in file order, with their stored types.
ORIGINATION_FIELDS: list[tuple[str, str]] = [
    ("credit_score", "int"),
    ("first_payment_month", "string"),
    ("first_time_home_buyer_flag", "string"),
    ("maturity_date", "string"),
    ("metropolitan_area", "string"),
    ("mi_percentage", "double"),
    ("num_units", "int"),
    ("occupancy_status", "string"),
    ("cltv", "double"),
    ("dti", "double"),
    ("upb", "bigint"),
    ("ltv", "double"),
    ("int_rate", "double"),
    ("channel", "string"),
    ("prepay_penalty", "string"),
    ("amortization_type", "string"),
    ("property_state", "string"),
    ("property_type", "string"),
    ("zip_code", "string"),
    ("loan_num", "string"),
    ("loan_purpose", "string"),
    ("loan_term", "int"),
    ("num_borrowers", "int"),
    ("seller_name", "string"),
    ("servicer_name", "string"),
    ("sup_conf_flag", "string"),
    ("pre_ref_loan_num", "string"),
    ("program_indicator", "string"),
    ("ref_indicator", "string"),
    ("prop_val_method", "int"),
    ("int_only_indicator", "string"),
    ("mi_canc_indicator", "string"),
]

# Performance layout: 32 file fields in file order, with their stored types.
PERFORMANCE_FIELDS: list[tuple[str, str]] = [
    ("loan_num", "string"),
    ("month_reporting", "string"),
    ("current_actual_upb", "double"),
    ("current_delinquency_status", "string"),
    ("loan_age", "double"),
    ("remaining_months_to_legal_maturity", "double"),
    ("defect_settlement_date", "string"),
    ("modification_flag", "string"),
    ("zero_balance_code", "string"),
    ("zero_balance_effective_date", "string"),
    ("current_int_rate", "double"),
    ("current_non_int_upb", "double"),
    ("ddlpi", "string"),
    ("mi_recoveries", "double"),
    ("net_sale_proceeds", "double"),
    ("non_mi_recoveries", "double"),
    ("total_expenses", "double"),
    ("legal_costs", "double"),
    ("maintenance_and_preservation_costs", "double"),
    ("taxes_and_insurance", "double"),
    ("miscellaneous_expenses", "double"),
    ("actual_loss", "double"),
    ("cum_modification_cost", "double"),
    ("step_modification_flag", "string"),
    ("payment_deferral", "string"),
    ("eltv", "double"),
    ("zero_bal_removal_upb", "double"),
    ("delinquent_accrued_int", "double"),
    ("disaster_delinq_flag", "string"),
    ("borrower_assistance_status_code", "string"),
    ("curr_month_modification_cost", "double"),
    ("curr_int_upb", "double"),
]

# Lineage columns the load job appends to every stored row.
LINEAGE_FIELDS: list[tuple[str, str]] = [("year", "int"), ("quarter", "int"), ("date", "date")]

ORIGINATION_COLUMNS = [n for n, _ in ORIGINATION_FIELDS] + [n for n, _ in LINEAGE_FIELDS]
PERFORMANCE_COLUMNS = [n for n, _ in PERFORMANCE_FIELDS] + [n for n, _ in LINEAGE_FIELDS]

LAYOUTS = {"origination": ORIGINATION_FIELDS, "performance": PERFORMANCE_FIELDS}


def ddl(fields: list[tuple[str, str]]) -> str:
    """A DDL string such as ``"a int, b string"`` for ``fields``."""
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def parsed_ddl(kind: str) -> str:
    """The schema a raw line parses to: every number as double, text as string."""
    return ", ".join(
        f"`{n}` {'string' if t == 'string' else 'double'}" for n, t in LAYOUTS[kind]
    )


def stored_schema(kind: str) -> T.StructType:
    """The 35-column stored type of a raw table, in table order."""
    return T.StructType.fromDDL(ddl(LAYOUTS[kind] + LINEAGE_FIELDS))


def stored_columns(kind: str) -> list[str]:
    return ORIGINATION_COLUMNS if kind == "origination" else PERFORMANCE_COLUMNS
