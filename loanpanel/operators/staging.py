"""Row-for-row cleaning of the raw loan tables.

Release files carry "unknown" as in-band codes (9999, 999, '9', ...).  The
staged tables turn those codes into NULL, fill missing Y/N flags with 'N',
decode the valuation method, and turn reporting months into month-end dates.
No row is dropped or added, and column order is kept.  Each function is one
``select``, so Catalyst fuses it with the scan and the operators downstream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.functions.dates import month_end

# "Unknown" codes of the origination layout that become NULL when staged.
ORIGINATION_UNKNOWN_CODES: dict[str, list] = {
    "credit_score": [9999],
    "mi_percentage": [999],
    "num_units": [99],
    "cltv": [999],
    "dti": [999],
    "ltv": [999],
    "num_borrowers": [99],
    "first_time_home_buyer_flag": ["9"],
    "occupancy_status": ["9"],
    "channel": ["9"],
    "loan_purpose": ["9"],
    "property_type": ["99"],
    "zip_code": ["00"],
    "mi_canc_indicator": ["7", "9"],
}

# "Unknown" codes of the performance layout that become NULL when staged.
PERFORMANCE_UNKNOWN_CODES: dict[str, list] = {"eltv": [999]}

# Flags whose NULL means 'N'.
ORIGINATION_FLAGS_DEFAULT_N = ["sup_conf_flag", "ref_indicator"]
PERFORMANCE_FLAGS_DEFAULT_N = ["modification_flag"]

# Property valuation method codes and their names.
PROPERTY_VALUATION_METHODS = {1: "ACE", 2: "Full Appr.", 3: "Other Appr.", 4: "ACE+PDR"}


def null_sentinel(c: Column, codes: Sequence) -> Column:
    """NULL where ``c`` equals one of ``codes`` (exact comparison), else ``c``."""
    return F.when(~c.isin(list(codes)) | c.isNull(), c)


def decode(c: Column, mapping: Mapping) -> Column:
    """Map codes to labels; anything unlisted, NULL included, gives NULL."""
    out = None
    for code, label in mapping.items():
        out = (F.when(c == code, F.lit(label)) if out is None
               else out.when(c == code, F.lit(label)))
    return out


def fill_flag(c: Column, value: str = "N") -> Column:
    return F.coalesce(c, F.lit(value))


def _rewrite(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Replace the named columns in place, keeping column order."""
    return df.select(*[rules[c].alias(c) if c in rules else F.col(c) for c in df.columns])


def stage_origination(raw: DataFrame) -> DataFrame:
    """Clean the raw origination table row for row (35 columns in and out)."""
    rules: dict[str, Column] = {
        c: null_sentinel(F.col(c), codes) for c, codes in ORIGINATION_UNKNOWN_CODES.items()
    }
    rules.update({c: fill_flag(F.col(c)) for c in ORIGINATION_FLAGS_DEFAULT_N})
    rules["prop_val_method"] = decode(F.col("prop_val_method"), PROPERTY_VALUATION_METHODS)
    return _rewrite(raw, rules)


def stage_performance(raw: DataFrame) -> DataFrame:
    """Clean the raw performance table row for row (35 columns in and out)."""
    rules: dict[str, Column] = {
        c: null_sentinel(F.col(c), codes) for c, codes in PERFORMANCE_UNKNOWN_CODES.items()
    }
    rules.update({c: fill_flag(F.col(c)) for c in PERFORMANCE_FLAGS_DEFAULT_N})
    rules["month_reporting"] = month_end(F.col("month_reporting"))
    return _rewrite(raw, rules)
