"""Jobs over the card-payment log.

Each job takes a session and the folder holding the campus tables and returns
a DataFrame.  The SQL constants state the same results in portable SQL over
the raw tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslens import config
from campuslens.operators import cleaning, spending
from campuslens.plans.common import Workspace
from campuslens.sources.tables import read_table

# ------------------------------------------------- results stated in plain SQL

# Payments with the parsed time: exact yyyy-MM-dd HH:mm:ss text only.
PARSED_PAYMENTS_SQL = r"""
SELECT *, CASE WHEN regexp_full_match(op_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               THEN try_strptime(op_time, '%Y-%m-%d %H:%M:%S') END AS ts
FROM card_txns
"""

# Classified payments: valid time, non-null description, one of nine categories.
CLASSIFIED_PAYMENTS_SQL = f"""
SELECT *, CASE
    WHEN description = '餐费支出' THEN CASE
        WHEN hour(ts) BETWEEN 5 AND 9 THEN 'breakfast'
        WHEN hour(ts) BETWEEN 10 AND 15 THEN 'lunch'
        WHEN hour(ts) BETWEEN 16 AND 22 THEN 'dinner'
        ELSE 'irregular_meal' END
    WHEN description IN ('用水支出', '购冷水支出', '购热水支出') THEN 'water'
    WHEN description = '商场购物' THEN 'shopping'
    WHEN description = '淋浴支出' THEN 'shower'
    WHEN description = '医疗支出' THEN 'medical'
    ELSE 'other' END AS category
FROM ({PARSED_PAYMENTS_SQL}) p
WHERE ts IS NOT NULL AND description IS NOT NULL
"""

# Spending events: meals merged per day, other payments per clock hour.
SPEND_EVENTS_SQL = f"""
SELECT student_id, min(ts) AS ts, CAST(sum(amount_cents) AS BIGINT) AS amount_cents, category
FROM ({CLASSIFIED_PAYMENTS_SQL}) c
GROUP BY student_id, category,
         CASE WHEN category IN ('breakfast', 'lunch', 'dinner', 'irregular_meal')
              THEN date_trunc('day', ts) ELSE date_trunc('hour', ts) END
"""

SPEND_BY_CATEGORY_SQL = f"""
SELECT student_id, category, CAST(sum(amount_cents) AS DOUBLE) / 100 AS total_yuan,
       CAST(count(*) AS BIGINT) AS frequency
FROM ({SPEND_EVENTS_SQL}) e
GROUP BY student_id, category
"""

SPEND_TOTALS_SQL = f"""
SELECT student_id, CAST(coalesce(sum(amount_cents), 0) AS DOUBLE) / 100 AS total_yuan,
       CAST(count(*) AS BIGINT) AS frequency
FROM ({SPEND_EVENTS_SQL}) e
GROUP BY student_id
"""

MEAL_MERGE_SQL = f"""
SELECT student_id, CAST(ts AS DATE) AS day, category, min(ts) AS ts,
       CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM ({CLASSIFIED_PAYMENTS_SQL}) c
WHERE description = '餐费支出'
GROUP BY student_id, CAST(ts AS DATE), category
"""

NON_MEAL_MERGE_SQL = f"""
SELECT student_id, date_trunc('hour', ts) AS hour, category, min(ts) AS ts,
       CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM ({CLASSIFIED_PAYMENTS_SQL}) c
WHERE description <> '餐费支出'
GROUP BY student_id, date_trunc('hour', ts), category
"""

SPEND_SUMMARY_SQL = f"""
SELECT student_id,
  CAST(coalesce(sum(amount_cents) FILTER (WHERE category IN ('breakfast', 'lunch', 'dinner', 'irregular_meal')), 0) AS DOUBLE) / 100 AS meal_yuan,
  CAST(count(*) FILTER (WHERE category IN ('breakfast', 'lunch', 'dinner', 'irregular_meal')) AS BIGINT) AS meal_count,
  CAST(coalesce(sum(amount_cents) FILTER (WHERE category = 'breakfast'), 0) AS DOUBLE) / 100 AS breakfast_yuan,
  CAST(count(*) FILTER (WHERE category = 'breakfast') AS BIGINT) AS breakfast_count,
  CAST(coalesce(sum(amount_cents) FILTER (WHERE category = 'lunch'), 0) AS DOUBLE) / 100 AS lunch_yuan,
  CAST(count(*) FILTER (WHERE category = 'lunch') AS BIGINT) AS lunch_count,
  CAST(coalesce(sum(amount_cents) FILTER (WHERE category = 'dinner'), 0) AS DOUBLE) / 100 AS dinner_yuan,
  CAST(count(*) FILTER (WHERE category = 'dinner') AS BIGINT) AS dinner_count,
  CAST(coalesce(sum(amount_cents) FILTER (WHERE category = 'water'), 0) AS DOUBLE) / 100 AS water_yuan,
  CAST(count(*) FILTER (WHERE category = 'water') AS BIGINT) AS water_count,
  CAST(coalesce(sum(amount_cents) FILTER (WHERE category = 'shopping'), 0) AS DOUBLE) / 100 AS shopping_yuan,
  CAST(count(*) FILTER (WHERE category = 'shopping') AS BIGINT) AS shopping_count
FROM ({SPEND_EVENTS_SQL}) e
GROUP BY student_id
"""

# Cohort of a student number and the payment-log term count of that cohort.
_PAYMENT_COHORT_SQL = r"""
CASE WHEN regexp_full_match(student_id, '\d{4}.{8}') THEN CAST(substr(student_id, 1, 4) AS INTEGER) END
"""
_PAYMENT_TERMS_SQL = f"""
CASE {_PAYMENT_COHORT_SQL} WHEN 2013 THEN 8 WHEN 2014 THEN 7 WHEN 2015 THEN 5
     WHEN 2016 THEN 3 WHEN 2017 THEN 1 ELSE 1 END
"""


def _half_away_sql(hundredths: str, divisor: str) -> str:
    return (f"(CASE WHEN ({hundredths}) < 0 THEN -1 ELSE 1 END * "
            f"((2 * abs({hundredths}) + ({divisor})) // (2 * ({divisor})))) / 100.0")


PER_TERM_SPEND_SQL = f"""
SELECT student_id, {_PAYMENT_COHORT_SQL} AS cohort,
       {_half_away_sql('cents', _PAYMENT_TERMS_SQL)} AS total_per_term,
       {_half_away_sql('100 * frequency', _PAYMENT_TERMS_SQL)} AS frequency_per_term
FROM (SELECT student_id, coalesce(sum(amount_cents), 0) AS cents, count(*) AS frequency
      FROM ({SPEND_EVENTS_SQL}) e GROUP BY student_id) t
"""

ROUTINE_FEATURES_SQL = f"""
SELECT student_id,
       {_half_away_sql('100 * b', _PAYMENT_TERMS_SQL)} AS breakfast_per_term,
       {_half_away_sql('100 * l', _PAYMENT_TERMS_SQL)} AS lunch_per_term,
       {_half_away_sql('100 * d', _PAYMENT_TERMS_SQL)} AS dinner_per_term,
       {_half_away_sql('100 * w', _PAYMENT_TERMS_SQL)} AS water_per_term,
       {_half_away_sql('100 * s', _PAYMENT_TERMS_SQL)} AS shopping_per_term
FROM (SELECT student_id,
             count(*) FILTER (WHERE category = 'breakfast') AS b,
             count(*) FILTER (WHERE category = 'lunch') AS l,
             count(*) FILTER (WHERE category = 'dinner') AS d,
             count(*) FILTER (WHERE category = 'water') AS w,
             count(*) FILTER (WHERE category = 'shopping') AS s
      FROM ({SPEND_EVENTS_SQL}) e GROUP BY student_id) t
WHERE b > 0 AND l > 0 AND d > 0 AND w > 0 AND s > 0
"""

SPEND_CLASSIFICATION_SQL = f"""
SELECT student_id, op_time, op_count, amount_cents, description, terminal_id, ts, category
FROM ({CLASSIFIED_PAYMENTS_SQL}) c
"""

NON_MEAL_PAYMENTS_SQL = """
SELECT student_id, op_time, op_count, amount_cents, description, terminal_id
FROM card_txns WHERE description <> '餐费支出'
"""

PERIOD_PAYMENTS_SQL = f"""
SELECT student_id, op_time, op_count, amount_cents, description, terminal_id, ts
FROM ({PARSED_PAYMENTS_SQL}) p
WHERE CAST(ts AS DATE) BETWEEN DATE '2013-09-01' AND DATE '2018-01-20'
"""

COMPLETE_PAYMENTS_SQL = """
SELECT * FROM card_txns
WHERE student_id IS NOT NULL AND op_time IS NOT NULL AND op_count IS NOT NULL
  AND amount_cents IS NOT NULL AND description IS NOT NULL AND terminal_id IS NOT NULL
"""

STUDENT_PAYMENT_PREVIEW_SQL = """
SELECT student_id, op_time, op_count, amount_cents, description, terminal_id
FROM card_txns WHERE student_id = '201603000000'
ORDER BY op_time NULLS LAST, op_count NULLS LAST, amount_cents NULLS LAST,
         description NULLS LAST, terminal_id NULLS LAST
LIMIT 10
"""

PAYMENT_VALIDATION_SQL = f"""
SELECT student_id, op_time, op_count, amount_cents, description, terminal_id,
  CASE
    WHEN length(student_id) <> 12 OR substr(student_id, 1, 4) NOT IN ('2013', '2014', '2015', '2016', '2017', '2018') THEN 'bad_id'
    WHEN student_id NOT IN (SELECT student_id FROM students WHERE reader_type = 'undergraduate') THEN 'not_undergraduate'
    WHEN ts IS NULL THEN 'bad_time'
    WHEN CAST(ts AS DATE) NOT BETWEEN DATE '2013-09-01' AND DATE '2018-01-20' THEN 'out_of_period'
    WHEN amount_cents IS NULL OR description IS NULL THEN 'missing_value'
    WHEN amount_cents <= 0 THEN 'bad_amount'
  END AS reject_reason
FROM ({PARSED_PAYMENTS_SQL}) p
"""

# ------------------------------------------------------------------------ jobs


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def spend_detail_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending events, written as the payment detail table."""
    ws = Workspace(spark, "spend-detail")
    events = spending.spend_events(_payments(spark, data_dir))
    return ws.write(events, "consume_detail")


def spend_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (student, category) yuan and events; stored, then appended to the result database."""
    ws = Workspace(spark, "spend-statistics")
    stats = ws.write(spending.spend_by_category(spending.spend_events(_payments(spark, data_dir))),
                     "consume_student")
    ws.results.append(stats, "consume_student_result")
    return stats


def spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-student yuan and events; stored, then appended to the result database."""
    ws = Workspace(spark, "spend-totals")
    totals = ws.write(spending.spend_totals(spending.spend_events(_payments(spark, data_dir))),
                      "consume_total")
    ws.results.append(totals, "consume_total_result")
    return totals


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yuan spent and spending events per student and category."""
    return spending.spend_by_category(spending.spend_events(_payments(spark, data_dir)))


def meal_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meal swipes merged per student, day and meal category."""
    return spending.merge_meals(_payments(spark, data_dir))


def non_meal_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-meal swipes merged per student, clock hour and category."""
    return spending.merge_non_meals(_payments(spark, data_dir))


def spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per student: yuan and events for meals and each routine category."""
    return spending.spend_summary(spending.spend_events(_payments(spark, data_dir)))


def per_term_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-student spending and events divided by the cohort's observed terms."""
    return (spending.per_term_spend(spending.spend_events(_payments(spark, data_dir)))
            .select("student_id", "cohort", "total_per_term", "frequency_per_term"))


def routine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-term breakfast, lunch, dinner, water and shopping events per student."""
    return spending.routine_features(spending.spend_events(_payments(spark, data_dir)))


def spend_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its spending category."""
    return spending.classify_spend(_payments(spark, data_dir))


def non_meal_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose description is not the meal text (nulls excluded)."""
    return cleaning.filter_category(_payments(spark, data_dir), "description", config.MEAL,
                                    negate=True)


def period_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments inside the payment analysis period."""
    return cleaning.filter_period(spending.with_payment_time(_payments(spark, data_dir)),
                                  "ts", *config.PAYMENT_PERIOD)


def complete_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with no null field."""
    return cleaning.drop_incomplete(_payments(spark, data_dir))


def student_payment_preview(spark: SparkSession, data_dir: str,
                            student_id: str = "201603000000", n: int = 10) -> DataFrame:
    """The first ``n`` payments of one student in time order."""
    return cleaning.preview(_payments(spark, data_dir), student_id,
                            ["op_time", "op_count", "amount_cents", "description", "terminal_id"],
                            n)


def payment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with the first reason it is rejected, or null when valid.

    Valid rows go to the clean payment table and the others, with their reason,
    to the quarantine table; the returned frame is both, read back.
    """
    ws = Workspace(spark, "payment-validation")
    checked = cleaning.validate_payments(_payments(spark, data_dir),
                                         read_table(spark, data_dir, "students"))
    return ws.write_checked(checked, "payments")
