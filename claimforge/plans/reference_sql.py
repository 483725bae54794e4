"""DuckDB SQL that states what the reports return, used to test them.

The tables are registered as views under their own names.  ``FEED`` restates
the claim rules in plain SQL (one CASE per field) so the Spark expressions are
checked against an independent formulation; every other statement builds on it.
Shares and averages are rounded half up through DECIMAL, like the reports.
"""

# Rules, parsed values, reason codes, lake rows and silver rows of the raw feed.
FEED = r"""
WITH rules AS (SELECT DISTINCT policy_type, provider_code, max_amount FROM coverage_rules),
caps AS (SELECT policy_type, max(max_amount) AS cap FROM rules GROUP BY policy_type),
parsed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(trim(r.claim_id, ' '), '[0-9]+(\.0+)?')
         THEN try_cast(regexp_extract(trim(r.claim_id, ' '), '^([0-9]+)', 1) AS BIGINT) END AS id_value,
    CASE WHEN regexp_full_match(r.accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(r.accident_date, 1, 4) <> '0000'
          AND (length(r.accident_date) = 10
               OR try_strptime(substr(r.accident_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)
         THEN CAST(try_strptime(substr(r.accident_date, 1, 10), '%Y-%m-%d') AS DATE) END AS date_value,
    CASE WHEN regexp_full_match(trim(r.amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(trim(r.amount, ' ') AS DOUBLE))
         THEN try_cast(trim(r.amount, ' ') AS DOUBLE) END AS amount_value,
    c.cap AS cap,
    c.policy_type IS NOT NULL AS type_ok,
    EXISTS (SELECT 1 FROM rules x WHERE x.policy_type = r.policy_type AND x.provider_code = r.provider_code) AS provider_ok
  FROM raw_claims r LEFT JOIN caps c ON r.policy_type = c.policy_type
),
feed AS (
  SELECT *, list_filter([
    CASE WHEN claim_id IS NULL THEN 'id_missing'
         WHEN NOT regexp_full_match(trim(claim_id, ' '), '[0-9]+(\.0+)?') THEN 'id_not_integer'
         WHEN id_value IS NULL OR id_value NOT BETWEEN 10000 AND 99999 THEN 'id_out_of_range' END,
    CASE WHEN accident_date IS NULL THEN 'date_missing'
         WHEN date_value IS NULL THEN 'date_unparseable'
         WHEN date_value > DATE '2027-01-01' THEN 'date_in_future' END,
    CASE WHEN policy_type IS NULL THEN 'type_missing'
         WHEN NOT type_ok THEN 'type_not_allowed' END,
    CASE WHEN amount IS NULL THEN 'amount_missing'
         WHEN amount_value IS NULL THEN 'amount_not_numeric'
         WHEN amount_value <= 0 THEN 'amount_not_positive'
         WHEN type_ok AND amount_value > cap THEN 'amount_over_cap' END,
    CASE WHEN national_id IS NULL THEN 'nid_missing'
         WHEN length(national_id) <> 9 THEN 'nid_length'
         WHEN NOT regexp_full_match(national_id, '[0-9]{8}[A-Z]') THEN 'nid_format'
         WHEN substr(national_id, 9, 1) <> substr('TRWAGMYFPDXBNJZSQVHLCKE',
              (try_cast(substr(national_id, 1, 8) AS INTEGER) % 23) + 1, 1) THEN 'nid_check_letter' END,
    CASE WHEN provider_code IS NOT NULL AND type_ok AND NOT provider_ok THEN 'provider_not_allowed' END
  ], lambda x: x IS NOT NULL) AS codes
  FROM parsed
),
lake AS (
  SELECT batch_id, line_no, CAST(id_value AS INTEGER) AS claim_id, date_value AS accident_date, policy_type,
         amount_value AS amount, national_id, provider_code,
         coalesce(strftime(date_value, '%Y'), 'unknown') AS accident_year,
         CASE WHEN amount_value < 1000 THEN 'bajo' WHEN amount_value < 5000 THEN 'medio' ELSE 'alto' END AS amount_band
  FROM feed WHERE len(codes) = 0
),
silver AS (
  SELECT *,
    CASE WHEN amount IS NULL THEN 'SIN_CLASIFICAR' WHEN amount < 1000 THEN 'BAJO'
         WHEN amount <= 5000 THEN 'MEDIO' ELSE 'ALTO' END AS amount_category,
    strftime(accident_date, '%m') AS accident_month,
    strftime(accident_date, '%Y-%m') AS year_month,
    coalesce(amount > 10000, false) AS is_high_amount,
    upper(trim(policy_type)) AS policy_type_norm
  FROM lake WHERE amount > 0 AND claim_id IS NOT NULL
),
errors AS (
  SELECT batch_id, line_no, policy_type, unnest(codes) AS code FROM feed
)
"""


def _r(x: str, places: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,10)), {places}) AS DOUBLE)"


def _rate(num: str, den: str, places: int) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE {_r(f'({num}) / ({den})', places)} END"


CLAIM_RULE_CODES = FEED + "SELECT batch_id, line_no, codes FROM feed"

VALIDATION_ERROR_LIST = FEED + """
SELECT batch_id, line_no,
  CASE WHEN code LIKE 'id_%' THEN 'claim_id' WHEN code LIKE 'date_%' THEN 'accident_date'
       WHEN code LIKE 'type_%' THEN 'policy_type' WHEN code LIKE 'amount_%' THEN 'amount'
       WHEN code LIKE 'nid_%' THEN 'national_id' ELSE 'provider_code' END AS field,
  code,
  CASE WHEN code LIKE 'id_%' THEN claim_id WHEN code LIKE 'date_%' THEN accident_date
       WHEN code LIKE 'type_%' THEN policy_type WHEN code LIKE 'amount_%' THEN amount
       WHEN code LIKE 'nid_%' THEN national_id ELSE provider_code END AS input
FROM (SELECT f.*, unnest(codes) AS code FROM feed f)
"""

REJECTION_REASON_COUNTS = FEED + "SELECT code, count(*) AS errors FROM errors GROUP BY code"

VALIDATION_RUN_METRICS = FEED + f"""
SELECT count(*) AS rows_in, count(*) FILTER (WHERE len(codes) = 0) AS valid,
       count(*) FILTER (WHERE len(codes) > 0) AS invalid, CAST(coalesce(sum(len(codes)), 0) AS BIGINT) AS errors,
       {_rate("count(*) FILTER (WHERE len(codes) > 0)", "count(*)", 4)} AS rejection_rate
FROM feed
"""

BATCH_QUALITY_REPORT = FEED + f"""
, per AS (SELECT batch_id, count(*) AS rows_in, count(*) FILTER (WHERE len(codes) = 0) AS valid,
                 count(*) FILTER (WHERE len(codes) > 0) AS invalid FROM feed GROUP BY batch_id),
codes_n AS (SELECT batch_id, code, count(*) AS n FROM errors GROUP BY batch_id, code),
top AS (SELECT batch_id, code AS top_code FROM (
          SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, code) AS rk FROM codes_n) WHERE rk = 1)
SELECT b.batch_id, b.source_system, coalesce(p.rows_in, 0) AS rows_in, coalesce(p.valid, 0) AS valid,
       coalesce(p.invalid, 0) AS invalid, {_rate("p.invalid", "coalesce(p.rows_in, 0)", 4)} AS rejection_rate,
       b.configured_error_rate, t.top_code
FROM claim_batches b LEFT JOIN per p USING (batch_id) LEFT JOIN top t USING (batch_id)
WHERE b.source_format = 'table'
"""

REJECTIONS_BY_TYPE_AND_CODE = FEED + "SELECT policy_type, code, count(*) AS errors FROM errors GROUP BY ALL"

INTAKE_RECONCILIATION_BY_TYPE = FEED + """
SELECT policy_type, count(*) AS ingested, count(*) FILTER (WHERE len(codes) = 0) AS validated,
       count(*) FILTER (WHERE len(codes) > 0) AS rejected
FROM feed GROUP BY policy_type
"""

REJECTION_RATE_BY_MONTH = FEED + f"""
SELECT strftime(timezone('UTC', received_at), '%Y-%m') AS month, count(*) AS rows_in,
       count(*) FILTER (WHERE len(codes) > 0) AS invalid,
       {_rate("count(*) FILTER (WHERE len(codes) > 0)", "count(*)", 4)} AS rejection_rate
FROM feed GROUP BY 1 ORDER BY 1
"""

PROVIDER_MISMATCH_RAW = FEED + """
SELECT policy_type, provider_code, count(*) AS total FROM parsed
WHERE type_ok AND provider_code IS NOT NULL AND NOT provider_ok GROUP BY ALL
"""

GOLD_INTAKE_SUMMARY = FEED + """
SELECT metric, value FROM (
  SELECT 'TOTAL INGESTADOS' AS metric, count(*) AS value, 1 AS o FROM feed
  UNION ALL SELECT 'TOTAL VALIDADOS', count(*), 2 FROM lake
  UNION ALL SELECT 'TOTAL RECHAZADOS', (SELECT count(*) FROM feed) - (SELECT count(*) FROM lake), 3)
ORDER BY o
"""

# Bronze: id and amount parsed, range not checked.
_BRONZE = FEED + """, bronze AS (
  SELECT batch_id, line_no, id_value AS claim_id, accident_date, policy_type, amount_value AS amount,
         national_id, provider_code FROM parsed)
"""
_ALLOWED = "policy_type IN ('HOGAR', 'COCHE', 'SALUD')"

BRONZE_OVERVIEW = _BRONZE + "SELECT * FROM bronze WHERE policy_type IS NOT NULL"
BRONZE_STATUS_COUNTS = _BRONZE + f"""
SELECT CASE WHEN coalesce({_ALLOWED}, false) THEN 'VALIDO' ELSE 'INVALIDO' END AS status, count(*) AS total
FROM bronze GROUP BY 1
"""
BRONZE_BAD_POLICY_TYPE = _BRONZE + f"""
SELECT batch_id, line_no, claim_id, policy_type, provider_code, amount, national_id FROM bronze
WHERE policy_type IS NULL OR NOT ({_ALLOWED})
"""
BRONZE_SUSPECT_PROVIDER = _BRONZE + """
SELECT batch_id, line_no, claim_id, policy_type, provider_code FROM bronze
WHERE provider_code IS NULL OR provider_code IN ('INVALIDO', 'CODIGO_FALSO')
"""
BRONZE_BAD_AMOUNT = _BRONZE + """
SELECT batch_id, line_no, claim_id, policy_type, amount FROM bronze WHERE amount IS NULL OR amount <= 0
"""
BRONZE_ERROR_RATE = _BRONZE + f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE policy_type IS NOT NULL AND NOT ({_ALLOWED})) AS invalid_rows,
       {_rate("100.0 * count(*) FILTER (WHERE policy_type IS NOT NULL AND NOT (" + _ALLOWED + "))", "count(*)", 2)}
         AS error_pct
FROM bronze
"""

SILVER_BASE = FEED + """
SELECT claim_id, policy_type, accident_date, CAST(year(accident_date) AS INTEGER) AS accident_year,
       CAST(month(accident_date) AS INTEGER) AS accident_month, amount, national_id, provider_code FROM lake
"""
SILVER_AMOUNT_BY_TYPE_YEAR = FEED + """
SELECT policy_type, CAST(year(accident_date) AS INTEGER) AS year, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM lake GROUP BY ALL ORDER BY year DESC, policy_type
"""
SILVER_SEASONALITY = FEED + """
SELECT CAST(month(accident_date) AS INTEGER) AS month, policy_type, count(*) AS claims
FROM lake GROUP BY ALL ORDER BY month, policy_type
"""
SILVER_PROVIDER_ACTIVITY = FEED + """
SELECT policy_type, provider_code, count(*) AS claims, sum(amount) AS total_amount
FROM lake GROUP BY ALL ORDER BY policy_type, claims DESC
"""
SILVER_AMOUNT_SEGMENTS = FEED + """
SELECT policy_type,
  CASE WHEN amount < 1000 THEN 'BAJO (<1k)' WHEN amount <= 5000 THEN 'MEDIO (1k-5k)'
       WHEN amount <= 20000 THEN 'ALTO (5k-20k)' ELSE 'MUY ALTO (>20k)' END AS segment,
  count(*) AS total
FROM lake GROUP BY ALL ORDER BY policy_type, segment
"""
SILVER_PROVIDER_MISMATCH = FEED + """
SELECT l.policy_type, l.provider_code, count(*) AS total FROM lake l
WHERE l.provider_code IS NOT NULL AND l.policy_type IN (SELECT policy_type FROM rules)
  AND NOT EXISTS (SELECT 1 FROM rules x WHERE x.policy_type = l.policy_type AND x.provider_code = l.provider_code)
GROUP BY ALL
"""
COUNT_BY_POLICY_TYPE = FEED + "SELECT policy_type, count(*) AS total FROM lake GROUP BY policy_type"
MONTHLY_SEASONAL_INDEX = FEED + f"""
SELECT policy_type, month, amount_total,
       {_rate("100 * amount_total", "sum(amount_total) OVER (PARTITION BY policy_type)", 2)} AS seasonal_index
FROM (SELECT policy_type, CAST(month(accident_date) AS INTEGER) AS month, sum(amount) AS amount_total
      FROM lake GROUP BY ALL)
"""
MACRO_AMOUNT_BAND_COUNTS = FEED + """
SELECT policy_type,
  CASE WHEN amount < 1000 THEN 'BAJO' WHEN amount < 5000 THEN 'MEDIO' ELSE 'ALTO' END AS band,
  count(*) AS claims, sum(amount) AS amount_total
FROM lake GROUP BY ALL
"""
LAKE_PARTITION_PROFILE = FEED + """
SELECT policy_type, accident_year, count(*) AS rows, sum(amount) AS amount_total,
       count(*) / sum(count(*)) OVER () AS row_share
FROM lake GROUP BY ALL
"""
SILVER_CLAIMS_MODEL = FEED + """
SELECT batch_id, line_no, claim_id, accident_date, policy_type, amount, national_id, provider_code,
       accident_year, amount_band, amount_category, accident_month, year_month, is_high_amount, policy_type_norm
FROM silver
"""
DUPLICATE_CLAIM_IDS = FEED + """
SELECT claim_id, count(*) AS n FROM silver WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1
"""

GOLD_COST_BY_TYPE = FEED + f"""
SELECT policy_type, count(*) AS claims, sum(amount) AS total_cost, {_r("avg(amount)", 2)} AS avg_cost,
       {_rate("100 * sum(amount)", "sum(sum(amount)) OVER ()", 2)} AS pct_of_total
FROM lake GROUP BY policy_type ORDER BY total_cost DESC
"""
GOLD_YEARLY_CHANGE = FEED + f"""
SELECT policy_type, accident_year, claims, total_cost,
       {_rate("(total_cost - prev) * 100", "prev", 2)} AS change_pct
FROM (SELECT *, lag(total_cost) OVER (PARTITION BY policy_type ORDER BY accident_year) AS prev
      FROM (SELECT policy_type, CAST(year(accident_date) AS INTEGER) AS accident_year, count(*) AS claims,
                   sum(amount) AS total_cost FROM lake GROUP BY ALL))
ORDER BY policy_type, accident_year
"""
GOLD_PROVIDER_RANK = FEED + """
SELECT policy_type, provider_code, claims, total_cost,
       CAST(rank() OVER (PARTITION BY policy_type ORDER BY total_cost DESC) AS INTEGER) AS rank
FROM (SELECT policy_type, provider_code, count(*) AS claims, sum(amount) AS total_cost
      FROM lake GROUP BY policy_type, provider_code)
ORDER BY policy_type, rank
"""
GOLD_OUTLIERS_2SIGMA = FEED + f"""
SELECT l.batch_id, l.line_no, l.claim_id, l.policy_type, l.amount, {_r("s.m", 2)} AS type_mean,
       {_r("s.sd", 2)} AS type_stddev
FROM lake l JOIN (SELECT policy_type, avg(amount) AS m, stddev_samp(amount) AS sd FROM lake GROUP BY 1) s
  USING (policy_type)
WHERE l.amount > s.m + 2 * s.sd ORDER BY l.policy_type, l.amount DESC
"""

MONTHLY_KPI_MART = FEED + """
SELECT year_month, policy_type_norm AS policy_type, accident_month, count(*) AS claims,
       sum(amount) AS amount_total, avg(amount) AS amount_avg, min(amount) AS amount_min,
       max(amount) AS amount_max, quantile_cont(amount, 0.5) AS amount_median,
       count(*) FILTER (WHERE amount_category = 'ALTO') AS claims_high,
       count(*) FILTER (WHERE amount_category = 'MEDIO') AS claims_medium,
       count(*) FILTER (WHERE amount_category = 'BAJO') AS claims_low,
       count(*) FILTER (WHERE is_high_amount) AS claims_over_10k,
       count(DISTINCT provider_code) AS distinct_providers
FROM silver GROUP BY year_month, policy_type_norm, accident_month
ORDER BY year_month DESC, policy_type
"""
PROVIDER_SCORECARD_MART = FEED + f"""
SELECT provider_code, policy_type_norm AS policy_type, count(*) AS claims, sum(amount) AS amount_total,
       avg(amount) AS amount_avg, max(amount) AS amount_max, count(DISTINCT year_month) AS months_with_claims,
       min(accident_date) AS first_claim, max(accident_date) AS last_claim,
       {_rate("100 * count(*)", "sum(count(*)) OVER (PARTITION BY policy_type_norm)", 2)} AS pct_of_type
FROM silver GROUP BY provider_code, policy_type_norm ORDER BY policy_type, amount_total DESC
"""
OUTLIERS_3SIGMA = FEED + """
SELECT * FROM (
  SELECT s.batch_id, s.line_no, s.claim_id, s.policy_type_norm, s.amount, s.provider_code,
         t.m AS mean_amount, t.sd AS stddev_amount,
         CASE WHEN s.amount > t.m + 3 * t.sd THEN 'OUTLIER_SUPERIOR'
              WHEN s.amount < t.m - 3 * t.sd THEN 'OUTLIER_INFERIOR' END AS outlier_type
  FROM silver s JOIN (SELECT policy_type_norm, avg(amount) AS m, stddev_samp(amount) AS sd
                      FROM silver GROUP BY 1) t USING (policy_type_norm))
WHERE outlier_type IS NOT NULL ORDER BY amount DESC
"""
TOP_PROVIDERS = FEED + """
SELECT provider_code, policy_type_norm AS policy_type, count(*) AS claims, sum(amount) AS amount_total
FROM silver GROUP BY ALL ORDER BY amount_total DESC, provider_code ASC NULLS LAST, policy_type LIMIT 10
"""
AUDIT_PARTITIONS = FEED + """
SELECT policy_type, list_sort(list_distinct(list(accident_year))) AS years, count(*) AS rows
FROM lake GROUP BY policy_type
"""
CHECK_ACCEPTED_VALUES = FEED + """
SELECT 'policy_type_norm' AS column_name, policy_type_norm AS value, count(*) AS n FROM silver
WHERE policy_type_norm IS NOT NULL AND policy_type_norm NOT IN ('HOGAR', 'COCHE', 'SALUD') GROUP BY ALL
UNION ALL
SELECT 'amount_category', amount_category, count(*) FROM silver
WHERE amount_category IS NOT NULL AND amount_category NOT IN ('BAJO', 'MEDIO', 'ALTO') GROUP BY ALL
"""
CHECK_NOT_NULL = FEED + """
, kpi AS (SELECT year_month, count(*) AS claims FROM silver GROUP BY year_month, policy_type_norm, accident_month),
card AS (SELECT provider_code FROM silver GROUP BY provider_code, policy_type_norm)
SELECT 'silver_claims_model' AS model, 'claim_id' AS column_name, count(*) FILTER (WHERE claim_id IS NULL) AS null_rows FROM silver
UNION ALL SELECT 'silver_claims_model', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM silver
UNION ALL SELECT 'monthly_kpi_mart', 'year_month', count(*) FILTER (WHERE year_month IS NULL) FROM kpi
UNION ALL SELECT 'monthly_kpi_mart', 'claims', count(*) FILTER (WHERE claims IS NULL) FROM kpi
UNION ALL SELECT 'provider_scorecard_mart', 'provider_code', count(*) FILTER (WHERE provider_code IS NULL) FROM card
"""

# Corrections run the same rules over claim_corrections.
LATEST_VALID_CORRECTIONS = FEED.replace("FROM raw_claims r", "FROM claim_corrections r") + """
SELECT claim_id, correction_id, corrected_at, accident_date, policy_type, amount, national_id, provider_code
FROM (SELECT CAST(id_value AS INTEGER) AS claim_id, correction_id, corrected_at, date_value AS accident_date,
             policy_type, amount_value AS amount, national_id, provider_code,
             row_number() OVER (PARTITION BY id_value ORDER BY corrected_at DESC, correction_id DESC) AS rk
      FROM feed WHERE len(codes) = 0)
WHERE rk = 1
"""

BY_REPORT = {
    "claim_rule_codes": CLAIM_RULE_CODES,
    "validation_error_list": VALIDATION_ERROR_LIST,
    "rejection_reason_counts": REJECTION_REASON_COUNTS,
    "validation_run_metrics": VALIDATION_RUN_METRICS,
    "batch_quality_report": BATCH_QUALITY_REPORT,
    "rejections_by_type_and_code": REJECTIONS_BY_TYPE_AND_CODE,
    "intake_reconciliation_by_type": INTAKE_RECONCILIATION_BY_TYPE,
    "rejection_rate_by_month": REJECTION_RATE_BY_MONTH,
    "provider_mismatch_raw": PROVIDER_MISMATCH_RAW,
    "gold_intake_summary": GOLD_INTAKE_SUMMARY,
    "bronze_overview": BRONZE_OVERVIEW,
    "bronze_status_counts": BRONZE_STATUS_COUNTS,
    "bronze_bad_policy_type": BRONZE_BAD_POLICY_TYPE,
    "bronze_suspect_provider": BRONZE_SUSPECT_PROVIDER,
    "bronze_bad_amount": BRONZE_BAD_AMOUNT,
    "bronze_error_rate": BRONZE_ERROR_RATE,
    "silver_base": SILVER_BASE,
    "silver_amount_by_type_year": SILVER_AMOUNT_BY_TYPE_YEAR,
    "silver_seasonality": SILVER_SEASONALITY,
    "silver_provider_activity": SILVER_PROVIDER_ACTIVITY,
    "silver_amount_segments": SILVER_AMOUNT_SEGMENTS,
    "silver_provider_mismatch": SILVER_PROVIDER_MISMATCH,
    "count_by_policy_type": COUNT_BY_POLICY_TYPE,
    "monthly_seasonal_index": MONTHLY_SEASONAL_INDEX,
    "macro_amount_band_counts": MACRO_AMOUNT_BAND_COUNTS,
    "lake_partition_profile": LAKE_PARTITION_PROFILE,
    "silver_claims_model": SILVER_CLAIMS_MODEL,
    "duplicate_claim_ids": DUPLICATE_CLAIM_IDS,
    "gold_cost_by_type": GOLD_COST_BY_TYPE,
    "gold_yearly_change": GOLD_YEARLY_CHANGE,
    "gold_provider_rank": GOLD_PROVIDER_RANK,
    "gold_outliers_2sigma": GOLD_OUTLIERS_2SIGMA,
    "monthly_kpi_mart": MONTHLY_KPI_MART,
    "provider_scorecard_mart": PROVIDER_SCORECARD_MART,
    "outliers_3sigma": OUTLIERS_3SIGMA,
    "top_providers": TOP_PROVIDERS,
    "audit_partitions": AUDIT_PARTITIONS,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_not_null": CHECK_NOT_NULL,
    "latest_valid_corrections": LATEST_VALID_CORRECTIONS,
}


def _corrections_chain() -> str:
    """The FEED chain (parsed .. lake) over claim_corrections, with CTE names ending in _c."""
    import re

    chain = FEED[FEED.index("parsed AS ("):FEED.index("silver AS (")].rstrip().rstrip(",")
    for name in ("parsed", "feed", "lake"):
        chain = re.sub(rf"\b{name}\b", f"{name}_c", chain)
    chain = chain.replace("FROM raw_claims r", "FROM claim_corrections r")
    return chain.replace("SELECT batch_id, line_no, CAST(id_value AS INTEGER) AS claim_id",
                         "SELECT correction_id, corrected_at, CAST(id_value AS INTEGER) AS claim_id")


VALID_CLAIMS = FEED + """
SELECT batch_id, line_no, claim_id, accident_date, policy_type, amount, national_id, provider_code FROM lake
"""
LAKE_ROWS = FEED + "SELECT * FROM lake"
LAKE_PARTITION_SALUD_2025 = FEED + "SELECT * FROM lake WHERE policy_type = 'SALUD' AND accident_year = '2025'"
LAYER_VIEW_SIZES = FEED + """
SELECT 'bronze' AS view, count(*) AS rows FROM raw_claims
UNION ALL SELECT 'silver', count(*) FROM lake
UNION ALL SELECT 'gold', count(*) FROM lake
"""
MODEL_TABLE_SIZES = FEED + """
SELECT 'silver_claims_model' AS model, count(*) AS rows FROM silver
UNION ALL SELECT 'monthly_kpi_mart', count(*) FROM (SELECT DISTINCT year_month, policy_type_norm, accident_month FROM silver)
UNION ALL SELECT 'provider_scorecard_mart', count(*) FROM (SELECT DISTINCT provider_code, policy_type_norm FROM silver)
"""
DATA_TEST_RESULTS = FEED + """
, kpi AS (SELECT year_month, count(*) AS claims FROM silver GROUP BY year_month, policy_type_norm, accident_month),
card AS (SELECT provider_code FROM silver GROUP BY provider_code, policy_type_norm),
t AS (
  SELECT 'silver_claims_model' AS model, 'claim_id' AS column_name, 'unique' AS test,
         (SELECT count(*) FROM (SELECT claim_id FROM silver WHERE claim_id IS NOT NULL
                                GROUP BY claim_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'silver_claims_model', 'claim_id', 'not_null', (SELECT count(*) FROM silver WHERE claim_id IS NULL)
  UNION ALL SELECT 'silver_claims_model', 'amount', 'not_null', (SELECT count(*) FROM silver WHERE amount IS NULL)
  UNION ALL SELECT 'silver_claims_model', 'policy_type_norm', 'accepted_values',
            (SELECT count(*) FROM silver WHERE policy_type_norm NOT IN ('HOGAR', 'COCHE', 'SALUD'))
  UNION ALL SELECT 'silver_claims_model', 'amount_category', 'accepted_values',
            (SELECT count(*) FROM silver WHERE amount_category NOT IN ('BAJO', 'MEDIO', 'ALTO'))
  UNION ALL SELECT 'monthly_kpi_mart', 'year_month', 'not_null', (SELECT count(*) FROM kpi WHERE year_month IS NULL)
  UNION ALL SELECT 'monthly_kpi_mart', 'claims', 'not_null', (SELECT count(*) FROM kpi WHERE claims IS NULL)
  UNION ALL SELECT 'provider_scorecard_mart', 'provider_code', 'not_null',
            (SELECT count(*) FROM card WHERE provider_code IS NULL))
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""
_LOADS = FEED + """
, loaded AS (SELECT batch_id, loaded_at FROM claim_batches WHERE source_format = 'table' AND loaded_at IS NOT NULL),
per AS (SELECT batch_id, count(*) AS rows_in, count(*) FILTER (WHERE len(codes) = 0) AS valid,
               count(*) FILTER (WHERE len(codes) > 0) AS invalid FROM feed GROUP BY batch_id),
j AS (SELECT l.batch_id, l.loaded_at, coalesce(p.rows_in, 0) AS rows_in, coalesce(p.valid, 0) AS valid,
             coalesce(p.invalid, 0) AS invalid, coalesce(p.valid, 0) > 0 AS written
      FROM loaded l LEFT JOIN per p USING (batch_id)),
loads AS (SELECT *, row_number() OVER (ORDER BY loaded_at, batch_id) AS load_seq,
                 sum(CASE WHEN written THEN 1 ELSE 0 END) OVER (ORDER BY loaded_at, batch_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS writes
          FROM j)
"""
REPLAYED_LOADS = _LOADS + """
SELECT CAST(load_seq AS INTEGER) AS load_seq, batch_id, rows_in, valid, invalid, written,
       CAST(CASE WHEN writes > 0 THEN writes - 1 END AS BIGINT) AS lake_version
FROM loads ORDER BY load_seq
"""
LAKE_VERSION_HISTORY = _LOADS + """
SELECT CAST(writes - 1 AS BIGINT) AS lake_version, CAST(load_seq AS INTEGER) AS load_seq, batch_id, loaded_at,
       valid AS rows, 'WRITE' AS operation
FROM loads WHERE written ORDER BY lake_version
"""
LAKE_AT_2025_06_30 = _LOADS + """
SELECT * FROM lake WHERE batch_id = (
  SELECT batch_id FROM loads WHERE written AND loaded_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
  ORDER BY load_seq DESC LIMIT 1)
"""
UPSERTED_LAKE = FEED + ", " + _corrections_chain() + """,
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id
                                                  ORDER BY corrected_at DESC, correction_id DESC) AS rk
                           FROM lake_c) WHERE rk = 1)
SELECT batch_id, line_no, CAST(NULL AS BIGINT) AS correction_id, claim_id, accident_date, policy_type, amount,
       national_id, provider_code, accident_year, amount_band
FROM lake WHERE claim_id NOT IN (SELECT claim_id FROM winners)
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), correction_id, claim_id, accident_date, policy_type, amount,
       national_id, provider_code, accident_year, amount_band
FROM winners
"""
_FIELD_OF = """CASE WHEN e.code LIKE 'id_%' THEN 'claim_id' WHEN e.code LIKE 'date_%' THEN 'accident_date'
       WHEN e.code LIKE 'type_%' THEN 'policy_type' WHEN e.code LIKE 'amount_%' THEN 'amount'
       WHEN e.code LIKE 'nid_%' THEN 'national_id' ELSE 'provider_code' END"""
_INPUT_OF = """CASE WHEN e.code LIKE 'id_%' THEN q.claim_id WHEN e.code LIKE 'date_%' THEN q.accident_date
       WHEN e.code LIKE 'type_%' THEN q.policy_type WHEN e.code LIKE 'amount_%' THEN q.amount
       WHEN e.code LIKE 'nid_%' THEN q.national_id ELSE q.provider_code END"""
QUARANTINED_ROWS = FEED + f"""
, q AS (SELECT row_number() OVER () AS rid, * FROM feed WHERE len(codes) > 0),
e AS (SELECT rid, unnest(codes) AS code, unnest(range(1, len(codes) + 1)) AS pos FROM q)
SELECT q.batch_id, q.line_no, q.claim_id AS raw_claim_id,
       list({{'field': {_FIELD_OF}, 'code': e.code, 'input': {_INPUT_OF}}} ORDER BY e.pos) AS errors,
       {{'claim_id': q.claim_id, 'accident_date': q.accident_date, 'policy_type': q.policy_type,
         'amount': q.amount, 'national_id': q.national_id, 'provider_code': q.provider_code}} AS original
FROM q JOIN e USING (rid)
GROUP BY q.rid, q.batch_id, q.line_no, q.claim_id, q.accident_date, q.policy_type, q.amount, q.national_id,
         q.provider_code
"""
FIRST_REJECTED_SAMPLES = FEED + """
SELECT batch_id, line_no, claim_id AS raw_claim_id, codes FROM feed WHERE len(codes) > 0
ORDER BY batch_id, line_no LIMIT 3
"""

# Distinct trail lines that are JSON objects, with their first trace_line.
_TRAIL = r"""
WITH d AS (SELECT line, min(trace_line) AS trace_line FROM run_trace GROUP BY line),
r AS (SELECT trace_line, line FROM d WHERE json_valid(line) AND json_type(line) = 'OBJECT')
"""
TRAIL_HISTORY = _TRAIL + r"""
SELECT trace_line, line->>'fase' AS phase, CAST(line->>'timestamp' AS TIMESTAMP) AS logged_at,
  CAST(CASE WHEN line->>'fase' = 'ingesta' THEN coalesce(line->>'registros_generados', line->>'registros_entrada')
            ELSE line->>'registros_entrada' END AS BIGINT) AS rows_in,
  CAST(line->>'registros_validos' AS BIGINT) AS rows_valid, CAST(line->>'registros_invalidos' AS BIGINT) AS rows_invalid,
  CAST(line->>'registros_salida' AS BIGINT) AS rows_out, CAST(line->>'tasa_rechazo' AS DOUBLE) AS rejection_rate,
  line->>'output_path' AS output_path, line->>'formato' AS format, CAST(line->>'delta_version' AS BIGINT) AS version,
  line->>'delta_operacion' AS operation, line->>'estado' AS status,
  CASE WHEN json_type(line, '$.motivos_rechazo') = 'OBJECT' THEN
    list_sort(list_transform(json_keys(line, '$.motivos_rechazo'),
      lambda k: {'message': k, 'n': CAST(json_extract(json_extract(line, '$.motivos_rechazo'), '$."' || k || '"') AS BIGINT)}))
  END AS reasons
FROM r
"""
LATEST_LAKE_LOADS = _TRAIL + r"""
, w AS (SELECT line->>'output_path' AS output_path, CAST(line->>'timestamp' AS TIMESTAMP) AS ts,
               CAST(line->>'delta_version' AS BIGINT) AS v, line->>'delta_operacion' AS op, line->>'estado' AS estado
        FROM r WHERE starts_with(line->>'fase', 'transformacion') AND line->>'output_path' IS NOT NULL),
best AS (SELECT output_path, v, op FROM (
           SELECT *, row_number() OVER (PARTITION BY output_path ORDER BY v DESC, ts DESC, op DESC) AS rk
           FROM w WHERE estado = 'ok' AND v IS NOT NULL) WHERE rk = 1)
SELECT p.output_path, coalesce(b.v, 0) AS latest_version, coalesce(b.op, 'WRITE') AS operation, p.last_write_at
FROM (SELECT output_path, max(ts) AS last_write_at FROM w GROUP BY output_path) p LEFT JOIN best b USING (output_path)
"""

BY_REPORT["run_trace_history"] = TRAIL_HISTORY
BY_REPORT["audit_latest_load"] = LATEST_LAKE_LOADS
BY_REPORT["quarantine_claims"] = QUARANTINED_ROWS
BY_REPORT["audit_samples"] = FIRST_REJECTED_SAMPLES

# Every record once, however often it was delivered; its copies are equal.
LAKE_WITHOUT_COPIES = FEED + "SELECT DISTINCT * FROM lake"

# Jobs that write, and streams: each returns rows the statements state.
BY_JOB = {
    "validate_claim_batch": VALID_CLAIMS,
    "write_claims_jsonl": VALID_CLAIMS,
    "stream_validate_claims": VALID_CLAIMS,
    "load_claims_lake": LAKE_ROWS,
    "stream_load_lake": LAKE_ROWS,
    "read_lake_partitions": LAKE_PARTITION_SALUD_2025,
    "layer_views": LAYER_VIEW_SIZES,
    "build_claim_models": MODEL_TABLE_SIZES,
    "run_data_tests": DATA_TEST_RESULTS,
    "claims_end_to_end": GOLD_INTAKE_SUMMARY,
    "stream_rejection_counts": REJECTION_REASON_COUNTS,
    "stream_cost_by_type": GOLD_COST_BY_TYPE,
    "stream_monthly_kpis": MONTHLY_KPI_MART,
    "replay_batch_loads": REPLAYED_LOADS,
    "lake_snapshot_as_of": LAKE_AT_2025_06_30,
    "lake_version_history": LAKE_VERSION_HISTORY,
    "upsert_claim_corrections": UPSERTED_LAKE,
    "stream_upsert_corrections": UPSERTED_LAKE,
    "stream_intake_once": LAKE_WITHOUT_COPIES,
}
