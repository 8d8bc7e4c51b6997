"""Jobs that follow students across the payment, loan and gate logs."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from campuslens.operators import forecasts, release, spending, students
from campuslens.plans.library import (GATE_SWIPE_VALIDATION_SQL, PARSED_LOANS_SQL,
                                      PARSED_SWIPES_SQL)
from campuslens.plans.payments import (PARSED_PAYMENTS_SQL, PAYMENT_VALIDATION_SQL,
                                       SPEND_EVENTS_SQL, SPEND_SUMMARY_SQL)
from campuslens.sources.tables import read_table

# ------------------------------------------------- results stated in plain SQL


def term_sql(day: str) -> str:
    return f"""CASE WHEN month({day}) >= 9 THEN format('{{}}-{{}}-01', year({day}), year({day}) + 1)
            WHEN month({day}) = 1 THEN format('{{}}-{{}}-01', year({day}) - 1, year({day}))
            ELSE format('{{}}-{{}}-02', year({day}) - 1, year({day})) END"""


ACTIVITY_GAPS_SQL = f"""
WITH seen AS (SELECT student_id, CAST(ts AS DATE) AS day FROM ({PARSED_PAYMENTS_SQL}) p
              UNION SELECT student_id, CAST(ts AS DATE) FROM ({PARSED_LOANS_SQL}) l
              UNION SELECT student_id, CAST(ts AS DATE) FROM ({PARSED_SWIPES_SQL}) g),
steps AS (SELECT student_id, day, lag(day) OVER (PARTITION BY student_id ORDER BY day) AS before
          FROM seen WHERE day IS NOT NULL)
SELECT student_id, department, {term_sql('day')} AS term, before AS last_seen, day AS next_seen,
       CAST(day - before - 1 AS INTEGER) AS silent_days
FROM steps JOIN students USING (student_id)
WHERE day - before - 1 >= 14 AND {term_sql('day')} = {term_sql('before')}
"""

AID_CANDIDATES_SQL = f"""
WITH m AS (SELECT student_id, {term_sql('ts')} AS term, CAST(substr(student_id, 1, 4) AS INTEGER) AS cohort,
                  count(*) AS meals, sum(amount_cents) / count(*) AS mean
           FROM ({SPEND_EVENTS_SQL}) e
           WHERE category IN ('breakfast', 'lunch', 'dinner', 'irregular_meal') AND amount_cents > 0
             AND student_id IN (SELECT student_id FROM students WHERE reader_type = 'undergraduate')
             AND regexp_full_match(student_id, '\\d{{4}}.{{8}}')
           GROUP BY 1, 2, 3),
r AS (SELECT *, count(*) OVER (PARTITION BY cohort, term ORDER BY mean) AS place,
             count(*) OVER (PARTITION BY cohort, term) AS peers,
             median(meals) OVER (PARTITION BY cohort, term) AS usual FROM m)
SELECT student_id, term, cohort, meals, mean / 100 AS mean_meal_yuan, peers
FROM r WHERE 10 * place <= peers AND meals >= usual
"""

# The spending summary of valid payments: the same SQL over those rows alone.
_VALID_SUMMARY_SQL = SPEND_SUMMARY_SQL.replace("FROM card_txns", "FROM valid_payments")

_SPENDING = [f"{group}_{measure}" for group in ("meal", *spending.ROUTINE_CATEGORIES)
             for measure in ("yuan", "count")]

STUDENT_FEATURE_TABLE_SQL = f"""
WITH valid_payments AS (SELECT * FROM ({PAYMENT_VALIDATION_SQL}) v WHERE reject_reason IS NULL),
dated AS (SELECT student_id, title, ts FROM ({PARSED_LOANS_SQL}) l
          WHERE CAST(ts AS DATE) BETWEEN DATE '2015-09-01' AND DATE '2019-01-20'),
kept AS (SELECT student_id, min(ts) AS ts FROM dated WHERE title <> '' GROUP BY student_id, title
         UNION ALL SELECT student_id, ts FROM dated WHERE title IS NULL OR title = ''),
borrowed AS (SELECT student_id, count(*) AS loans, count(DISTINCT CAST(ts AS DATE)) AS loan_days
             FROM kept GROUP BY 1),
entered AS (SELECT student_id, count(*) AS gate_entries FROM ({GATE_SWIPE_VALIDATION_SQL}) g
            WHERE reject_reason IS NULL GROUP BY 1)
SELECT s.student_id, CAST(substr(s.student_id, 1, 4) AS INTEGER) AS cohort,
       {', '.join(f'coalesce({c}, 0) AS {c}' for c in _SPENDING)},
       coalesce(loans, 0) AS loans, coalesce(loan_days, 0) AS loan_days,
       coalesce(gate_entries, 0) AS gate_entries
FROM students s LEFT JOIN ({_VALID_SUMMARY_SQL}) p USING (student_id)
LEFT JOIN borrowed USING (student_id) LEFT JOIN entered USING (student_id)
WHERE reader_type = 'undergraduate' AND length(s.student_id) = 12
  AND substr(s.student_id, 1, 4) IN ('2013', '2014', '2015', '2016', '2017', '2018')
"""

# ------------------------------------------------------------------------ jobs


def activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students without a trace for two weeks or more within a term, for a welfare follow-up."""
    return students.activity_gaps(*(read_table(spark, data_dir, name) for name in
                                    ("students", "card_txns", "loans", "gate_swipes")))


def aid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undergraduates who eat on campus regularly for far less money than their cohort."""
    events = spending.spend_events(read_table(spark, data_dir, "card_txns"))
    return students.aid_candidates(events, read_table(spark, data_dir, "students"))


def student_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every undergraduate with all spending, loan and library-entry measures."""
    return students.student_feature_table(*(read_table(spark, data_dir, name) for name in
                                            ("students", "card_txns", "loans", "gate_swipes")))


def next_term_readers(spark: SparkSession, data_dir: str, term: str = "2018-2019-01") -> DataFrame:
    """How likely each undergraduate is to borrow in a term, so that the library can invite the others."""
    return forecasts.next_term_readers(*(read_table(spark, data_dir, name) for name in
                                         ("students", "loans", "gate_swipes")), term=term)


def research_release(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Student measures for outside researchers: pseudonyms, and no rare combination of traits.

    Pseudonyms stay the same between runs with the same ``secret``, which may also come from
    the setting ``spark.campuslens.release.secret``.  Without either, every run draws a new one.
    """
    secret = secret or spark.conf.get("spark.campuslens.release.secret", None) or secrets.token_hex(32)
    return release.release_students(student_feature_table(spark, data_dir),
                                    read_table(spark, data_dir, "students"), secret)
