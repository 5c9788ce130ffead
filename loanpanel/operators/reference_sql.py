"""Reference SQL for the report queries, for DuckDB over the raw tables.

Each constant states in plain SQL what the matching DataFrame function
returns, over views named ``origination``, ``performance``,
``origination_reload``, ``performance_reload`` and ``release_pages``.  They
are written independently of the Spark code (window ``row_number`` for the
version pick, a native variable-bound frame for paid interest) and serve as
test oracles.
"""

from __future__ import annotations

from loanpanel.schemas import ORIGINATION_COLUMNS, PERFORMANCE_COLUMNS


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


_PERF_ORDER = [c for c in PERFORMANCE_COLUMNS if c not in ("loan_num", "month_reporting", "date")]
_ORIG_ORDER = [c for c in ORIGINATION_COLUMNS if c not in ("loan_num", "date")]

STAGED_ORIGINATION_SQL = """
SELECT
  CASE WHEN credit_score = 9999 THEN NULL ELSE credit_score END AS credit_score,
  first_payment_month,
  CASE WHEN first_time_home_buyer_flag = '9' THEN NULL ELSE first_time_home_buyer_flag END
    AS first_time_home_buyer_flag,
  maturity_date, metropolitan_area,
  CASE WHEN mi_percentage = 999 THEN NULL ELSE mi_percentage END AS mi_percentage,
  CASE WHEN num_units = 99 THEN NULL ELSE num_units END AS num_units,
  CASE WHEN occupancy_status = '9' THEN NULL ELSE occupancy_status END AS occupancy_status,
  CASE WHEN cltv = 999 THEN NULL ELSE cltv END AS cltv,
  CASE WHEN dti = 999 THEN NULL ELSE dti END AS dti,
  upb,
  CASE WHEN ltv = 999 THEN NULL ELSE ltv END AS ltv,
  int_rate,
  CASE WHEN channel = '9' THEN NULL ELSE channel END AS channel,
  prepay_penalty, amortization_type, property_state,
  CASE WHEN property_type = '99' THEN NULL ELSE property_type END AS property_type,
  CASE WHEN zip_code = '00' THEN NULL ELSE zip_code END AS zip_code,
  loan_num,
  CASE WHEN loan_purpose = '9' THEN NULL ELSE loan_purpose END AS loan_purpose,
  loan_term,
  CASE WHEN num_borrowers = 99 THEN NULL ELSE num_borrowers END AS num_borrowers,
  seller_name, servicer_name,
  coalesce(sup_conf_flag, 'N') AS sup_conf_flag,
  pre_ref_loan_num, program_indicator,
  coalesce(ref_indicator, 'N') AS ref_indicator,
  CASE prop_val_method WHEN 1 THEN 'ACE' WHEN 2 THEN 'Full Appr.' WHEN 3 THEN 'Other Appr.'
    WHEN 4 THEN 'ACE+PDR' END AS prop_val_method,
  int_only_indicator,
  CASE WHEN mi_canc_indicator IN ('7', '9') THEN NULL ELSE mi_canc_indicator END
    AS mi_canc_indicator,
  year, quarter, date
FROM origination
"""

STAGED_PERFORMANCE_SQL = """
SELECT * REPLACE (
  last_day(CAST(try_strptime(substr(month_reporting, 1, 6), '%Y%m') AS DATE)) AS month_reporting,
  CASE WHEN eltv = 999 THEN NULL ELSE eltv END AS eltv,
  coalesce(modification_flag, 'N') AS modification_flag)
FROM performance
"""

# Shared CTEs: staged tables and the greatest version per key.
_BASE = f"""
WITH sp AS ({STAGED_PERFORMANCE_SQL}),
so AS ({STAGED_ORIGINATION_SQL}),
lm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_num, month_reporting
                                 ORDER BY {_desc(_PERF_ORDER)}) AS rn
    FROM sp) WHERE rn = 1),
lo AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_num ORDER BY {_desc(_ORIG_ORDER)}) AS rn
    FROM so) WHERE rn = 1),
lab AS (
  SELECT loan_num, month_reporting, current_actual_upb, current_delinquency_status,
         payment_deferral, borrower_assistance_status_code, curr_default,
         CASE WHEN month_reporting > (SELECT max(month_reporting) FROM sp) - INTERVAL 12 MONTH
              THEN NULL
              ELSE max(curr_default) OVER (PARTITION BY loan_num ORDER BY month_reporting
                                           ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) END
           AS ever_bad_one_year_default
  FROM (SELECT *, CASE WHEN (current_delinquency_status IS NOT NULL
                             AND current_delinquency_status NOT IN ('0', '1', '2'))
                         OR zero_balance_code IN ('02', '03', '09', '15') THEN 1 ELSE 0 END
                    AS curr_default FROM lm)),
feat AS (
  SELECT p.loan_num, p.month_reporting, p.borrower_assistance_status_code, p.payment_deferral,
         o.prepay_penalty, o.cltv, o.credit_score,
         CASE WHEN o.upb = 0 THEN NULL
              ELSE (o.upb - p.current_actual_upb) / CAST(o.upb AS DOUBLE) END AS payment_ratio,
         CAST(p.current_delinquency_status AS INTEGER) AS delinquency_status,
         o.num_borrowers,
         max(CAST(p.current_delinquency_status AS INTEGER)) OVER w AS max_delinquency_status_yoy,
         sum(CASE WHEN p.current_delinquency_status = '2' THEN 1 ELSE 0 END) OVER w
           AS delinquency_status_2_count_yoy,
         p.curr_default, p.ever_bad_one_year_default
  FROM lab p JOIN lo o ON p.loan_num = o.loan_num
  WHERE p.curr_default = 0 AND p.month_reporting >= DATE '2021-01-31'
  WINDOW w AS (PARTITION BY p.loan_num ORDER BY p.month_reporting
               ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
terms AS (
  SELECT loan_num, month_reporting, curr_default, ever_bad_one_year_default,
    CAST(-2.82531915031764 AS DOUBLE) AS intercept,
    CASE WHEN borrower_assistance_status_code = 'R' THEN CAST(1.1300736179557895 AS DOUBLE) ELSE 0.0 END AS t1,
    CASE WHEN payment_deferral = 'Y' THEN CAST(0.7102330370749436 AS DOUBLE) ELSE 0.0 END AS t2,
    CASE WHEN prepay_penalty = 'Y' THEN CAST(0.2445560085700683 AS DOUBLE) ELSE 0.0 END AS t3,
    CASE WHEN cltv IS NULL THEN CAST(0.6243996910665761 AS DOUBLE) ELSE 0.0 END AS t4,
    CASE WHEN credit_score <= 700 THEN CAST(0.342532931496905 AS DOUBLE) ELSE 0.0 END AS t5,
    CASE WHEN credit_score <= 750 THEN CAST(0.30011853258974325 AS DOUBLE) ELSE 0.0 END AS t6,
    CASE WHEN credit_score <= 800 THEN CAST(0.6754464719390741 AS DOUBLE) ELSE 0.0 END AS t7,
    CASE WHEN payment_ratio <= 0.04 THEN CAST(0.2275324032429015 AS DOUBLE) ELSE 0.0 END AS t8,
    CASE WHEN payment_ratio <= 0.06 THEN CAST(0.24891666097736245 AS DOUBLE) ELSE 0.0 END AS t9,
    CASE WHEN payment_ratio <= 0.11 THEN CAST(0.453543993793661 AS DOUBLE) ELSE 0.0 END AS t10,
    CASE WHEN delinquency_status <= 1 THEN CAST(-1.7910298493949692 AS DOUBLE) ELSE 0.0 END AS t11,
    CASE WHEN num_borrowers <= 2 THEN CAST(0.6485398699883044 AS DOUBLE) ELSE 0.0 END AS t12,
    CASE WHEN max_delinquency_status_yoy <= 2 THEN CAST(-1.86271968782344 AS DOUBLE) ELSE 0.0 END AS t13,
    CASE WHEN delinquency_status_2_count_yoy <= 1 THEN CAST(-0.5157846201670598 AS DOUBLE) ELSE 0.0 END AS t14
  FROM feat),
pred AS (
  SELECT *, intercept + t1 + t2 + t3 + t4 + t5 + t6 + t7 + t8 + t9 + t10 + t11 + t12 + t13 + t14
            AS logit FROM terms),
paid AS (
  SELECT loan_num, month_reporting, interest_due,
    CASE WHEN cur > prev THEN 0.0
         ELSE sum(interest_due) OVER (PARTITION BY loan_num ORDER BY month_reporting
                                      ROWS BETWEEN prev PRECEDING AND cur PRECEDING) END
      AS paid_interest
  FROM (
    SELECT loan_num, month_reporting, cur,
      coalesce(lag(cur) OVER w, 0) AS prev,
      coalesce(lag(curr_int_upb) OVER w, curr_int_upb)
        * (coalesce(lag(current_int_rate) OVER w, current_int_rate) / 100) / 12 AS interest_due
    FROM (SELECT *, TRY_CAST(current_delinquency_status AS BIGINT) AS cur FROM lm
          WHERE regexp_full_match(current_delinquency_status, '[0-9]+')
            AND TRY_CAST(current_delinquency_status AS BIGINT) IS NOT NULL)
    WINDOW w AS (PARTITION BY loan_num ORDER BY month_reporting)))
"""

MONTHLY_PRINCIPAL_SQL = _BASE + """
SELECT month_reporting, sum(current_actual_upb) AS total_current_upb FROM lm GROUP BY 1
"""

MONTHLY_LOAN_COUNT_SQL = _BASE + """
SELECT month_reporting, CAST(count(DISTINCT loan_num) AS BIGINT) AS total_loans FROM lm GROUP BY 1
"""

MONTHLY_LOSS_SQL = _BASE + """
SELECT month_reporting, sum(actual_loss) AS total_monthly_loss
FROM lm WHERE actual_loss IS NOT NULL GROUP BY 1
"""

ACTUAL_DEFAULTS_SQL = _BASE + """
SELECT loan_num, month_reporting, CAST(curr_default AS INTEGER) AS curr_default,
       CAST(ever_bad_one_year_default AS INTEGER) AS ever_bad_one_year_default
FROM lab
"""

DEFAULT_FEATURES_SQL = _BASE + """
SELECT loan_num, month_reporting, borrower_assistance_status_code, payment_deferral,
       prepay_penalty, cltv, credit_score, payment_ratio, delinquency_status, num_borrowers,
       max_delinquency_status_yoy, CAST(delinquency_status_2_count_yoy AS BIGINT)
         AS delinquency_status_2_count_yoy
FROM feat
"""

SCORECARD_TERMS_SQL = _BASE + """
SELECT loan_num, month_reporting, intercept, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11, t12,
       t13, t14, logit
FROM pred
"""

PREDICT_DEFAULT_SQL = _BASE + """
SELECT loan_num, month_reporting, 1.0 / (1.0 + exp(-logit)) AS prediction FROM pred
"""

PORTFOLIO_RISK_SQL = _BASE + """
SELECT month_reporting, avg(curr_default) AS current_default_rate,
       avg(ever_bad_one_year_default) AS ever_bad_one_year_default_rate,
       avg(1.0 / (1.0 + exp(-logit))) AS predicted_ever_bad_one_year_default_rate
FROM pred GROUP BY 1
"""

PORTFOLIO_RISK_ALL_LOANS_SQL = _BASE + """
SELECT l.month_reporting, avg(l.curr_default) AS current_default_rate,
       avg(CASE WHEN p.loan_num IS NOT NULL THEN l.ever_bad_one_year_default END)
         AS ever_bad_one_year_default_rate,
       avg(1.0 / (1.0 + exp(-p.logit))) AS predicted_ever_bad_one_year_default_rate
FROM lab l LEFT JOIN pred p
  ON l.loan_num = p.loan_num AND l.month_reporting = p.month_reporting
GROUP BY 1
"""

PAID_INTEREST_SQL = _BASE + """
SELECT loan_num, month_reporting, interest_due, paid_interest FROM paid
"""

MONTHLY_INTEREST_PAID_SQL = _BASE + """
SELECT month_reporting, sum(paid_interest) AS total_monthly_interest FROM paid
GROUP BY 1 ORDER BY 1
"""

INTEREST_SHORTFALL_SQL = _BASE + """
SELECT loan_num, sum(interest_due) AS total_due, sum(paid_interest) AS total_paid,
       sum(interest_due) - sum(paid_interest) AS shortfall
FROM paid GROUP BY 1
"""

ATTACH_ORIGINATION_SQL = _BASE + """
SELECT p.loan_num, p.month_reporting, p.current_actual_upb, p.current_delinquency_status,
       o.prepay_penalty, o.cltv, o.credit_score, o.num_borrowers, o.upb
FROM lm p JOIN lo o ON p.loan_num = o.loan_num
"""

DELINQUENCY_TRANSITIONS_SQL = _BASE + """
SELECT month_reporting, from_bucket, to_bucket, count(*) AS loans FROM (
  SELECT month_reporting, bucket AS to_bucket,
         lag(bucket) OVER (PARTITION BY loan_num ORDER BY month_reporting) AS from_bucket
  FROM (SELECT loan_num, month_reporting,
          CASE WHEN current_delinquency_status = 'RA' THEN 'reo'
               WHEN NOT coalesce(regexp_full_match(current_delinquency_status, '[0-9]+'), false)
                 THEN 'unknown'
               WHEN CAST(current_delinquency_status AS DECIMAL(38, 0)) = 0 THEN 'current'
               WHEN CAST(current_delinquency_status AS DECIMAL(38, 0)) = 1 THEN '30'
               WHEN CAST(current_delinquency_status AS DECIMAL(38, 0)) = 2 THEN '60'
               ELSE '90+' END AS bucket
        FROM lm))
WHERE from_bucket IS NOT NULL
GROUP BY 1, 2, 3
"""

LOAN_OUTCOMES_SQL = _BASE + """
SELECT loan_num, month_reporting AS last_month, rows,
       current_delinquency_status AS last_status, zero_balance_code,
       CASE WHEN zero_balance_code IS NULL THEN 'active'
            WHEN zero_balance_code IN ('02', '03', '09', '15') THEN 'defaulted'
            WHEN zero_balance_code = '01' THEN 'paid_off' ELSE 'other' END AS outcome
FROM (SELECT *, count(*) OVER (PARTITION BY loan_num) AS rows,
             row_number() OVER (PARTITION BY loan_num ORDER BY month_reporting DESC) AS rn
      FROM lm) WHERE rn = 1
"""

LOSS_SEVERITY_BY_VINTAGE_SQL = _BASE + """
SELECT year, count(*) AS loss_rows, sum(actual_loss) AS total_loss,
       sum(zero_bal_removal_upb) AS removal_upb,
       CASE WHEN sum(zero_bal_removal_upb) = 0 THEN NULL
            ELSE -sum(actual_loss) / sum(zero_bal_removal_upb) END AS severity
FROM lm WHERE actual_loss IS NOT NULL GROUP BY 1
"""

SERVICER_DELINQUENCY_SQL = _BASE + """
SELECT servicer, month_reporting, count(DISTINCT p.loan_num) AS loans,
       count(DISTINCT CASE WHEN (regexp_full_match(current_delinquency_status, '[0-9]+')
                                 AND CAST(current_delinquency_status AS DECIMAL(38, 0)) >= 2)
                             OR current_delinquency_status = 'RA' THEN p.loan_num END)
         AS delinquent_loans,
       count(DISTINCT CASE WHEN (regexp_full_match(current_delinquency_status, '[0-9]+')
                                 AND CAST(current_delinquency_status AS DECIMAL(38, 0)) >= 2)
                             OR current_delinquency_status = 'RA' THEN p.loan_num END)
         / count(DISTINCT p.loan_num) AS rate
FROM lm p JOIN (
  SELECT loan_num,
         regexp_replace(regexp_replace(lower(servicer_name), '^\\s+|\\s+$', '', 'g'),
                        '\\s+', ' ', 'g') AS servicer
  FROM lo) o ON p.loan_num = o.loan_num
GROUP BY 1, 2
"""

SCHEDULED_PAYMENT_SQL = _BASE + """
SELECT loan_num,
  CASE WHEN upb IS NULL OR int_rate IS NULL OR loan_term IS NULL OR loan_term <= 0 THEN NULL
       WHEN int_rate = 0 THEN upb / loan_term
       ELSE upb * (int_rate / 100 / 12) * pow(1 + int_rate / 100 / 12, loan_term)
            / (pow(1 + int_rate / 100 / 12, loan_term) - 1) END AS monthly_payment
FROM lo
"""

ORPHAN_PERFORMANCE_LOANS_SQL = """
SELECT loan_num, count(*) AS rows, min(month_reporting) AS first_month,
       max(month_reporting) AS last_month
FROM performance
WHERE loan_num NOT IN (SELECT loan_num FROM origination WHERE loan_num IS NOT NULL)
GROUP BY 1
"""

LOAN_MONTH_DUPLICATES_SQL = """
SELECT loan_num, month_reporting, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT * EXCLUDE (date), count(*) AS n FROM performance GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) > 1
"""

VINTAGE_DEFAULT_SUMMARY_SQL = _BASE + """
SELECT year, quarter, count(*) AS loans, CAST(sum(d) AS BIGINT) AS defaulted_loans,
       sum(d) / count(*) AS default_rate
FROM (SELECT year, quarter, loan_num,
             max(CASE WHEN (current_delinquency_status IS NOT NULL
                            AND current_delinquency_status NOT IN ('0', '1', '2'))
                        OR zero_balance_code IN ('02', '03', '09', '15') THEN 1 ELSE 0 END) AS d
      FROM lm GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

APPROX_MONTHLY_LOAN_COUNT_SQL = None  # an estimate: tested against the exact count instead

MONTHLY_PORTFOLIO_SUMMARY_SQL = _BASE + """,
pr AS (SELECT month_reporting, sum(current_actual_upb) AS total_current_upb FROM lm GROUP BY 1),
lc AS (SELECT month_reporting, count(DISTINCT loan_num) AS total_loans FROM lm GROUP BY 1),
it AS (SELECT month_reporting, sum(paid_interest) AS total_monthly_interest FROM paid GROUP BY 1),
ls AS (SELECT month_reporting, sum(actual_loss) AS total_monthly_loss FROM lm
       WHERE actual_loss IS NOT NULL GROUP BY 1),
rk AS (SELECT month_reporting, avg(curr_default) AS current_default_rate,
              avg(ever_bad_one_year_default) AS ever_bad_one_year_default_rate,
              avg(1.0 / (1.0 + exp(-logit))) AS predicted_ever_bad_one_year_default_rate
       FROM pred GROUP BY 1),
months AS (SELECT month_reporting FROM pr UNION SELECT month_reporting FROM lc
           UNION SELECT month_reporting FROM it UNION SELECT month_reporting FROM ls
           UNION SELECT month_reporting FROM rk)
SELECT m.month_reporting, pr.total_current_upb, CAST(lc.total_loans AS BIGINT) AS total_loans,
       it.total_monthly_interest, ls.total_monthly_loss, rk.current_default_rate,
       rk.ever_bad_one_year_default_rate, rk.predicted_ever_bad_one_year_default_rate
FROM months m LEFT JOIN pr USING (month_reporting) LEFT JOIN lc USING (month_reporting)
  LEFT JOIN it USING (month_reporting) LEFT JOIN ls USING (month_reporting)
  LEFT JOIN rk USING (month_reporting)
"""

SCORECARD_CALIBRATION_SQL = _BASE + """
SELECT band_lower, band_upper, count(*) AS rows, avg(prediction) AS mean_prediction,
       avg(ever_bad_one_year_default) AS observed_rate
FROM (SELECT *, CASE WHEN prediction >= 0.2 THEN 0.2 WHEN prediction >= 0.1 THEN 0.1
                     WHEN prediction >= 0.05 THEN 0.05 WHEN prediction >= 0.02 THEN 0.02
                     WHEN prediction >= 0.01 THEN 0.01 WHEN prediction >= 0.005 THEN 0.005
                     ELSE 0.0 END AS band_lower,
                CASE WHEN prediction >= 0.2 THEN 1.0 WHEN prediction >= 0.1 THEN 0.2
                     WHEN prediction >= 0.05 THEN 0.1 WHEN prediction >= 0.02 THEN 0.05
                     WHEN prediction >= 0.01 THEN 0.02 WHEN prediction >= 0.005 THEN 0.01
                     ELSE 0.005 END AS band_upper
      FROM (SELECT *, 1.0 / (1.0 + exp(-logit)) AS prediction FROM pred
            WHERE ever_bad_one_year_default IS NOT NULL))
GROUP BY 1, 2
"""

_RELOAD_YEARS = "(SELECT DISTINCT year FROM origination_reload WHERE year IS NOT NULL)"

MISSING_LOANS_SQL = f"""
SELECT loan_num, year, count(*) AS rows
FROM origination o
WHERE year IN {_RELOAD_YEARS}
  AND NOT EXISTS (SELECT 1 FROM origination_reload r WHERE r.loan_num = o.loan_num)
GROUP BY 1, 2
"""

MISSING_LOAN_MONTHS_SQL = f"""
SELECT loan_num, month_reporting, year, count(*) AS rows
FROM performance p
WHERE year IN {_RELOAD_YEARS}
  AND NOT EXISTS (SELECT 1 FROM performance_reload r
                  WHERE r.loan_num = p.loan_num AND r.month_reporting = p.month_reporting)
GROUP BY 1, 2, 3
"""

AUDIT_EXCEPTIONS_LOANS_SQL = f"""
SELECT year, CAST(sum(rows) AS BIGINT) AS num_exceptions FROM ({MISSING_LOANS_SQL}) GROUP BY 1
"""

AUDIT_EXCEPTIONS_LOAN_MONTHS_SQL = f"""
SELECT year, CAST(sum(rows) AS BIGINT) AS num_exceptions FROM ({MISSING_LOAN_MONTHS_SQL})
GROUP BY 1
"""

AUDIT_AND_PUBLISH_SQL = f"""
SELECT 'loans' AS "check", year, num_exceptions FROM ({AUDIT_EXCEPTIONS_LOANS_SQL})
UNION ALL
SELECT 'loan_months' AS "check", year, num_exceptions FROM ({AUDIT_EXCEPTIONS_LOAN_MONTHS_SQL})
"""

ASSERT_NO_ROWS_SQL = f"""
SELECT count(*) > 0 AS failed, count(*) AS n_rows FROM ({AUDIT_EXCEPTIONS_LOANS_SQL})
"""

ASSERT_ALL_TRUE_SQL = f"""
SELECT count(*) > 0 AND coalesce(bool_and(coalesce(total_current_upb > 0, true)), true) AS passed
FROM ({MONTHLY_PRINCIPAL_SQL})
"""

LATEST_LOADED_QUARTER_SQL = """
SELECT year, quarter FROM origination WHERE year IS NOT NULL AND quarter IS NOT NULL
ORDER BY year DESC, quarter DESC LIMIT 1
"""

LATEST_PUBLISHED_QUARTER_SQL = """
SELECT CAST(substr(t, 1, 4) AS INTEGER) AS year, CAST(substr(t, 6, 1) AS INTEGER) AS quarter
FROM (SELECT max(t) AS t FROM (
  SELECT unnest(regexp_extract_all(html, 'download.php\\?f=historical_data_([0-9]{4}Q[0-9])', 1))
    AS t FROM release_pages WHERE html IS NOT NULL))
"""

PLAN_BACKFILL_SQL = f"""
WITH pub AS ({LATEST_PUBLISHED_QUARTER_SQL}),
     ld AS ({LATEST_LOADED_QUARTER_SQL}),
     cur AS (SELECT pub.year AS py, pub.quarter AS pq, ld.year AS ly, ld.quarter AS lq
             FROM pub LEFT JOIN ld ON true)
SELECT CAST(y AS INTEGER) AS year,
       CAST(CASE WHEN y = py THEN pq ELSE 4 END AS INTEGER) AS last_quarter
FROM cur CROSS JOIN range(2015, 10000) r(y)
WHERE py IS NOT NULL AND pq IS NOT NULL AND y <= py
  AND (ly IS NULL OR py > ly OR (py = ly AND pq > lq))
"""

CHECK_UNIQUE_SQL = f"""
SELECT 'stg_origination' AS table_name, 'loan_num' AS "column", loan_num AS value,
       count(*) AS rows
FROM ({STAGED_ORIGINATION_SQL}) WHERE loan_num IS NOT NULL GROUP BY loan_num HAVING count(*) > 1
"""

CHECK_ODD_SQL = f"""
SELECT 'stg_origination' AS table_name, 'num_units' AS "column", CAST(num_units AS VARCHAR) AS value,
       count(*) AS rows
FROM ({STAGED_ORIGINATION_SQL}) WHERE num_units % 2 = 0 GROUP BY num_units
"""

CHECK_EVEN_SQL = f"""
SELECT 'stg_origination' AS table_name, 'loan_term' AS "column", CAST(loan_term AS VARCHAR) AS value,
       count(*) AS rows
FROM ({STAGED_ORIGINATION_SQL}) WHERE abs(loan_term % 2) = 1 GROUP BY loan_term
"""

CHECK_POSITIVE_SQL = f"""
SELECT 'stg_origination' AS table_name, 'credit_score' AS "column",
       CAST(credit_score AS VARCHAR) AS value, count(*) AS rows
FROM ({STAGED_ORIGINATION_SQL}) WHERE credit_score <= 0 GROUP BY credit_score
UNION ALL
SELECT 'stg_origination', 'upb', CAST(upb AS VARCHAR), count(*)
FROM ({STAGED_ORIGINATION_SQL}) WHERE upb <= 0 GROUP BY upb
"""

CHECK_NOT_NULL_SQL = f"""
SELECT * FROM (
  SELECT 'stg_performance' AS table_name, 'loan_num' AS "column", CAST(NULL AS VARCHAR) AS value,
         count_if(loan_num IS NULL) AS rows FROM ({STAGED_PERFORMANCE_SQL})
  UNION ALL
  SELECT 'stg_performance', 'month_reporting', NULL, count_if(month_reporting IS NULL)
  FROM ({STAGED_PERFORMANCE_SQL})
  UNION ALL
  SELECT 'stg_origination', 'loan_num', NULL, count_if(loan_num IS NULL)
  FROM ({STAGED_ORIGINATION_SQL}))
WHERE rows > 0
"""

CLEAR_VINTAGE_YEARS_SQL = """
SELECT year, quarter, count(*) AS rows FROM performance WHERE year NOT IN (2015, 2016) GROUP BY 1, 2
"""

RELOAD_VINTAGE_QUARTER_SQL = """
SELECT year, quarter, count(*) AS rows FROM (
  SELECT year, quarter FROM performance WHERE NOT (year = 2024 AND quarter = 1)
  UNION ALL
  SELECT year, quarter FROM performance_reload WHERE year = 2024 AND quarter = 1)
GROUP BY 1, 2
"""

PUBLISH_VINTAGE_YEARS_SQL = """
SELECT year, quarter, count(*) AS rows FROM (
  SELECT year, quarter FROM performance
  WHERE year NOT IN (SELECT DISTINCT year FROM performance_reload WHERE year IS NOT NULL)
  UNION ALL
  SELECT year, quarter FROM performance_reload WHERE year IS NOT NULL)
GROUP BY 1, 2
"""

MATERIALIZE_STAGING_SQL = """
SELECT 'stg_origination' AS table_name, count(*) AS rows FROM origination
UNION ALL
SELECT 'stg_performance', count(*) FROM performance
"""

MONTHLY_PREPAYMENT_RATE_SQL = _BASE + """
SELECT month_reporting, prepaid_upb, prior_upb,
       CASE WHEN prior_upb > 0 THEN prepaid_upb / prior_upb END AS smm,
       1.0 - pow(1.0 - CASE WHEN prior_upb > 0 THEN prepaid_upb / prior_upb END, 12.0) AS cpr
FROM (
  SELECT month_reporting,
         sum(CASE WHEN zero_balance_code = '01' THEN prior ELSE 0.0 END) AS prepaid_upb,
         sum(prior) AS prior_upb
  FROM (SELECT *, lag(current_actual_upb) OVER (PARTITION BY loan_num ORDER BY month_reporting)
                    AS prior FROM lm)
  WHERE prior IS NOT NULL
  GROUP BY 1)
"""

VINTAGE_STATUS_MIX_SQL = _BASE + """
SELECT year, quarter, loan_age, state, loans,
       loans / sum(loans) OVER (PARTITION BY year, quarter, loan_age) AS share
FROM (
  SELECT year, quarter, CAST(trunc(loan_age) AS INTEGER) AS loan_age,
         CASE WHEN zero_balance_code = '01' THEN 'paid_off'
              WHEN zero_balance_code IN ('02', '03', '09', '15') THEN 'defaulted'
              WHEN current_delinquency_status = 'RA' THEN 'reo'
              WHEN NOT coalesce(regexp_full_match(current_delinquency_status, '[0-9]+'), false)
                THEN 'unknown'
              WHEN CAST(current_delinquency_status AS DECIMAL(38, 0)) = 0 THEN 'current'
              WHEN CAST(current_delinquency_status AS DECIMAL(38, 0)) = 1 THEN '30'
              WHEN CAST(current_delinquency_status AS DECIMAL(38, 0)) = 2 THEN '60'
              ELSE '90+' END AS state,
         count(*) AS loans
  FROM lm GROUP BY 1, 2, 3, 4)
"""

_METRICS = _BASE + """,
m_principal AS (SELECT month_reporting, sum(current_actual_upb) AS total_current_upb
                FROM lm GROUP BY 1),
m_loans_number AS (SELECT month_reporting, count(DISTINCT loan_num) AS total_loans
                   FROM lm GROUP BY 1),
m_interest AS (SELECT month_reporting, sum(paid_interest) AS total_monthly_interest
               FROM paid GROUP BY 1),
m_loss AS (SELECT month_reporting, sum(actual_loss) AS total_monthly_loss FROM lm
           WHERE actual_loss IS NOT NULL GROUP BY 1),
predictions AS (SELECT loan_num, month_reporting, 1.0 / (1.0 + exp(-logit)) AS prediction,
                       curr_default, ever_bad_one_year_default FROM pred),
m_portfolio_risk AS (
  SELECT month_reporting, avg(curr_default) AS current_default_rate,
         avg(ever_bad_one_year_default) AS ever_bad_one_year_default_rate,
         avg(prediction) AS predicted_ever_bad_one_year_default_rate
  FROM predictions GROUP BY 1)
"""

CHECK_ACCEPTED_VALUES_SQL = _BASE + """
SELECT 'actual_defaults' AS table_name, 'curr_default' AS "column",
       CAST(curr_default AS VARCHAR) AS value, count(*) AS rows
FROM lab WHERE curr_default NOT IN (0, 1) GROUP BY curr_default
"""

CHECK_ACCEPTED_VALUES_WITH_NULL_SQL = _BASE + """
SELECT 'actual_defaults' AS table_name, 'ever_bad_one_year_default' AS "column",
       CAST(ever_bad_one_year_default AS VARCHAR) AS value, count(*) AS rows
FROM lab WHERE ever_bad_one_year_default IS NOT NULL AND ever_bad_one_year_default NOT IN (0, 1)
GROUP BY ever_bad_one_year_default
"""

CHECK_NOT_NEGATIVE_SQL = f"""
SELECT 'stg_origination' AS table_name, 'int_rate' AS "column", CAST(int_rate AS VARCHAR) AS value,
       count(*) AS rows
FROM ({STAGED_ORIGINATION_SQL}) WHERE int_rate < 0 GROUP BY int_rate
"""

CHECK_NEGATIVE_OR_ZERO_SQL = _METRICS + """
SELECT 'm_loss' AS table_name, 'total_monthly_loss' AS "column",
       CAST(total_monthly_loss AS VARCHAR) AS value, count(*) AS rows
FROM m_loss WHERE total_monthly_loss > 0 GROUP BY total_monthly_loss
"""

CHECK_VALID_PROBABILITY_SQL = _METRICS + """
SELECT 'predictions' AS table_name, 'prediction' AS "column", CAST(prediction AS VARCHAR) AS value,
       count(*) AS rows
FROM predictions WHERE prediction < 0 OR prediction > 1 GROUP BY prediction
"""

BUILD_METRICS_SQL = _METRICS + """
SELECT 'total_current_upb' AS metric, month_reporting, CAST(total_current_upb AS DOUBLE) AS value
FROM m_principal
UNION ALL SELECT 'total_loans', month_reporting, CAST(total_loans AS DOUBLE) FROM m_loans_number
UNION ALL SELECT 'total_monthly_loss', month_reporting, total_monthly_loss FROM m_loss
UNION ALL SELECT 'total_monthly_interest', month_reporting, total_monthly_interest FROM m_interest
UNION ALL SELECT 'current_default_rate', month_reporting, current_default_rate
          FROM m_portfolio_risk
UNION ALL SELECT 'ever_bad_one_year_default_rate', month_reporting, ever_bad_one_year_default_rate
          FROM m_portfolio_risk
UNION ALL SELECT 'predicted_ever_bad_one_year_default_rate', month_reporting,
                 predicted_ever_bad_one_year_default_rate FROM m_portfolio_risk
"""

EXPORT_METRICS_SQL = _METRICS + """
SELECT 'm_principal' AS table_name, (SELECT count(*) FROM m_principal) AS rows,
       'month_reporting,total_current_upb' AS column_names
UNION ALL SELECT 'm_loans_number', (SELECT count(*) FROM m_loans_number),
                 'month_reporting,total_loans'
UNION ALL SELECT 'm_loss', (SELECT count(*) FROM m_loss), 'month_reporting,total_monthly_loss'
UNION ALL SELECT 'm_interest', (SELECT count(*) FROM m_interest),
                 'month_reporting,total_monthly_interest'
UNION ALL SELECT 'm_portfolio_risk', (SELECT count(*) FROM m_portfolio_risk),
                 'month_reporting,current_default_rate,ever_bad_one_year_default_rate,'
                 || 'predicted_ever_bad_one_year_default_rate'
"""

RUN_DECLARED_CHECKS_SQL = _METRICS + """
SELECT * FROM (
  SELECT 'stg_origination' AS table_name, 'loan_num' AS "column", 'unique' AS "check",
         (SELECT count(*) FROM (SELECT loan_num FROM so WHERE loan_num IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_origination', 'loan_num', 'not_null', count_if(loan_num IS NULL) FROM so
  UNION ALL SELECT 'stg_origination', 'int_rate', 'not_negative', count_if(int_rate < 0) FROM so
  UNION ALL SELECT 'stg_origination', 'credit_score', 'positive', count_if(credit_score <= 0) FROM so
  UNION ALL SELECT 'stg_origination', 'upb', 'positive', count_if(upb <= 0) FROM so
  UNION ALL SELECT 'stg_performance', 'loan_num', 'not_null', count_if(loan_num IS NULL) FROM sp
  UNION ALL SELECT 'stg_performance', 'month_reporting', 'not_null',
                   count_if(month_reporting IS NULL) FROM sp
  UNION ALL SELECT 'actual_defaults', 'loan_num', 'not_null', count_if(loan_num IS NULL) FROM lab
  UNION ALL SELECT 'actual_defaults', 'curr_default', 'accepted_values',
                   count_if(curr_default NOT IN (0, 1)) FROM lab
  UNION ALL SELECT 'actual_defaults', 'ever_bad_one_year_default', 'accepted_values_with_null',
                   count_if(ever_bad_one_year_default NOT IN (0, 1)) FROM lab
  UNION ALL SELECT 'predictions', 'loan_num', 'not_null', count_if(loan_num IS NULL) FROM predictions
  UNION ALL SELECT 'predictions', 'prediction', 'not_null', count_if(prediction IS NULL)
            FROM predictions
  UNION ALL SELECT 'predictions', 'prediction', 'valid_probability',
                   count_if(prediction < 0 OR prediction > 1) FROM predictions
  UNION ALL SELECT 'm_principal', 'month_reporting', 'not_null', count_if(month_reporting IS NULL)
            FROM m_principal
  UNION ALL SELECT 'm_principal', 'total_current_upb', 'not_null',
                   count_if(total_current_upb IS NULL) FROM m_principal
  UNION ALL SELECT 'm_principal', 'total_current_upb', 'positive', count_if(total_current_upb <= 0)
            FROM m_principal
  UNION ALL SELECT 'm_loans_number', 'month_reporting', 'not_null',
                   count_if(month_reporting IS NULL) FROM m_loans_number
  UNION ALL SELECT 'm_loans_number', 'total_loans', 'not_null', count_if(total_loans IS NULL)
            FROM m_loans_number
  UNION ALL SELECT 'm_loans_number', 'total_loans', 'positive', count_if(total_loans <= 0)
            FROM m_loans_number
  UNION ALL SELECT 'm_interest', 'month_reporting', 'not_null', count_if(month_reporting IS NULL)
            FROM m_interest
  UNION ALL SELECT 'm_interest', 'total_monthly_interest', 'not_null',
                   count_if(total_monthly_interest IS NULL) FROM m_interest
  UNION ALL SELECT 'm_interest', 'total_monthly_interest', 'not_negative',
                   count_if(total_monthly_interest < 0) FROM m_interest
  UNION ALL SELECT 'm_loss', 'month_reporting', 'not_null', count_if(month_reporting IS NULL)
            FROM m_loss
  UNION ALL SELECT 'm_loss', 'total_monthly_loss', 'not_null', count_if(total_monthly_loss IS NULL)
            FROM m_loss
  UNION ALL SELECT 'm_loss', 'total_monthly_loss', 'negative_or_zero',
                   count_if(total_monthly_loss > 0) FROM m_loss
  UNION ALL SELECT 'm_portfolio_risk', 'current_default_rate', 'valid_probability',
                   count_if(current_default_rate < 0 OR current_default_rate > 1)
            FROM m_portfolio_risk
  UNION ALL SELECT 'm_portfolio_risk', 'ever_bad_one_year_default_rate', 'valid_probability',
                   count_if(ever_bad_one_year_default_rate < 0
                            OR ever_bad_one_year_default_rate > 1) FROM m_portfolio_risk
  UNION ALL SELECT 'm_portfolio_risk', 'predicted_ever_bad_one_year_default_rate',
                   'valid_probability',
                   count_if(predicted_ever_bad_one_year_default_rate < 0
                            OR predicted_ever_bad_one_year_default_rate > 1) FROM m_portfolio_risk
  UNION ALL SELECT 'm_portfolio_risk', 'current_default_rate', 'not_null',
                   count_if(current_default_rate IS NULL) FROM m_portfolio_risk
  UNION ALL SELECT 'm_portfolio_risk', 'predicted_ever_bad_one_year_default_rate', 'not_null',
                   count_if(predicted_ever_bad_one_year_default_rate IS NULL) FROM m_portfolio_risk)
"""

STREAM_RELEASE_WATCH_SQL = """
WITH pages AS (
  SELECT page_id, fetched_at,
         list_max(regexp_extract_all(html, 'download.php\\?f=historical_data_([0-9]{4}Q[0-9])', 1))
           AS token
  FROM release_pages WHERE html IS NOT NULL),
firsts AS (
  SELECT token, fetched_at, page_id FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY fetched_at, page_id) AS rn
    FROM pages WHERE token IS NOT NULL) WHERE rn = 1)
SELECT CAST(substr(token, 1, 4) AS INTEGER) AS year, CAST(substr(token, 6, 1) AS INTEGER) AS quarter,
       timezone('UTC', fetched_at) AS first_seen_at, page_id
FROM firsts a
WHERE NOT EXISTS (SELECT 1 FROM firsts b WHERE b.token > a.token
                  AND (b.fetched_at < a.fetched_at
                       OR (b.fetched_at = a.fetched_at AND b.page_id < a.page_id)))
"""
