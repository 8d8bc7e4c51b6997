"""Dashboard jobs: approximate popularity and spread, term and province views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslens.operators import insights, library, spending
from campuslens.plans.common import Workspace
from campuslens.plans.library import PARSED_SWIPES_SQL
from campuslens.plans.payments import SPEND_EVENTS_SQL, SPEND_TOTALS_SQL
from campuslens.plans.students import term_sql
from campuslens.sources.sinks import save_table
from campuslens.sources.tables import read_table

# ------------------------------------------------- results stated in plain SQL

TERM_CATEGORY_SPEND_SQL = f"""
SELECT CASE WHEN month(ts) >= 9 THEN format('{{}}-{{}}-01', year(ts), year(ts) + 1)
            WHEN month(ts) = 1 THEN format('{{}}-{{}}-01', year(ts) - 1, year(ts))
            ELSE format('{{}}-{{}}-02', year(ts) - 1, year(ts)) END AS term,
       category, CAST(coalesce(sum(amount_cents), 0) AS DOUBLE) / 100 AS total_yuan,
       count(*) AS events, count(DISTINCT student_id) AS students
FROM ({SPEND_EVENTS_SQL}) e GROUP BY 1, 2
"""

PROVINCE_SPEND_SQL = f"""
SELECT p.province, count(*) AS students, CAST(sum(t.total_yuan * 100) AS DOUBLE) / 100 AS total_yuan,
       CAST(sum(t.total_yuan * 100) AS DOUBLE) / 100 / count(*) AS mean_yuan
FROM ({SPEND_TOTALS_SQL}) t
JOIN students s ON s.student_id = t.student_id AND s.reader_type = 'undergraduate'
LEFT JOIN provinces p ON p.province_id = s.province_id
GROUP BY p.province
"""

SPENDING_SPIKES_SQL = f"""
WITH w AS (SELECT student_id, CAST(date_trunc('week', ts) AS DATE) AS week,
                  coalesce(sum(amount_cents), 0) AS cents
           FROM ({SPEND_EVENTS_SQL}) e GROUP BY 1, 2),
u AS (SELECT student_id, median(cents / 100.0) AS median_week_yuan, count(*) AS weeks
      FROM w GROUP BY 1)
SELECT w.student_id, w.week, w.cents / 100.0 AS week_yuan, u.median_week_yuan,
       (w.cents / 100.0) / u.median_week_yuan AS ratio
FROM w JOIN u USING (student_id)
WHERE u.weeks >= 4 AND u.median_week_yuan > 0 AND w.cents / 100.0 >= 3.0 * u.median_week_yuan
"""

# Exact counterparts of the approximate jobs, for checking their error.
EXACT_TITLE_READERS_SQL = """
SELECT title, count(DISTINCT student_id) AS readers FROM loans WHERE title <> '' GROUP BY title
"""

EXACT_DAILY_GATE_VISITORS_SQL = r"""
SELECT CAST(ts AS DATE) AS day, count(DISTINCT student_id) AS visitors, count(*) AS swipes
FROM (SELECT *, CASE WHEN regexp_full_match(read_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(read_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM gate_swipes) g
WHERE ts IS NOT NULL AND student_id IS NOT NULL GROUP BY 1
"""

EXACT_VISITORS_BY_SPAN_SQL = f"""
WITH days AS (SELECT student_id, CAST(ts AS DATE) AS day FROM ({PARSED_SWIPES_SQL}) g WHERE ts IS NOT NULL AND student_id IS NOT NULL),
spans AS (SELECT 'month' AS kind, strftime(day, '%Y-%m') AS span, * FROM days
          UNION ALL SELECT 'term', {term_sql('day')}, * FROM days UNION ALL SELECT 'all', 'all', * FROM days)
SELECT kind, span, min(day) AS first_day, max(day) AS last_day, count(DISTINCT student_id) AS visitors FROM spans GROUP BY 1, 2
"""

# ------------------------------------------------------------------------ jobs


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.spend_events(read_table(spark, data_dir, "card_txns"))


def approx_title_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct readers per title."""
    return insights.approx_readers_per_title(read_table(spark, data_dir, "loans"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of total spending per cohort."""
    return insights.approx_spend_quantiles(spending.spend_totals(_events(spark, data_dir)))


def approx_daily_gate_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct students entering the library per day."""
    return insights.approx_daily_visitors(
        library.with_swipe_time(read_table(spark, data_dir, "gate_swipes")))


def term_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yuan, events and distinct students per school term and category."""
    return insights.term_category_spend(_events(spark, data_dir))


def province_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undergraduate spending by home province."""
    return insights.province_spend(spending.total_cents(_events(spark, data_dir)),
                                   read_table(spark, data_dir, "students"),
                                   read_table(spark, data_dir, "provinces"))


def spending_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a student spent at least three times their own median week."""
    return insights.spending_spikes(_events(spark, data_dir))


def visitor_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct library visitors of months, terms and all days, from stored daily summaries.

    Every load adds its own summaries to the table, so older swipes are never read again.
    """
    ws = Workspace(spark, "visitor-sketches")
    swipes = library.with_swipe_time(read_table(spark, data_dir, "gate_swipes"))
    save_table(insights.daily_visitor_sketches(swipes), ws.table("daily_visitors"), mode="append")
    return insights.visitors_by_span(spark.read.parquet(ws.table("daily_visitors")))
