"""Jobs over the loan and gate logs.

Each job takes a session and the folder holding the campus tables and returns
a DataFrame; the SQL constants state the same results over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslens import config
from campuslens.functions import pack_items, unpack_items
from campuslens.operators import cleaning, insights, library, titles
from campuslens.plans.common import Workspace
from campuslens.session import reliable_checkpoint
from campuslens.sources.tables import read_table

# ------------------------------------------------- results stated in plain SQL

_TIME_SQL = r"""CASE WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"""

PARSED_LOANS_SQL = f"SELECT *, {_TIME_SQL.format(col='loan_time')} AS ts FROM loans"
PARSED_SWIPES_SQL = f"SELECT *, {_TIME_SQL.format(col='read_time')} AS ts FROM gate_swipes"

BORROW_VISITS_SQL = f"""
SELECT student_id, CAST(ts AS DATE) AS day, count(*) AS loans
FROM ({PARSED_LOANS_SQL}) l
WHERE ts IS NOT NULL AND substr(student_id, 1, 4) IN ('2013', '2014', '2015', '2016', '2017', '2018')
  AND term <> '2018-2019-02'
GROUP BY student_id, CAST(ts AS DATE)
"""

BORROW_TOTALS_SQL = f"""
SELECT student_id, CAST(sum(loans) AS BIGINT) AS loan_total, count(*) AS loan_days
FROM ({BORROW_VISITS_SQL}) v GROUP BY student_id
"""

GATE_ENTRY_MERGE_SQL = f"""
SELECT student_id, name, date_trunc('minute', ts) AS minute, min(ts) AS ts
FROM ({PARSED_SWIPES_SQL}) g
WHERE ts IS NOT NULL AND student_id IS NOT NULL
GROUP BY student_id, name, date_trunc('minute', ts)
"""

GATE_SWIPE_VALIDATION_SQL = f"""
WITH checked AS (SELECT *, CASE
    WHEN student_id IS NULL OR length(student_id) <> 12 OR substr(student_id, 1, 4) NOT IN ('2013', '2014', '2015', '2016', '2017', '2018') THEN 'bad_id'
    WHEN student_id NOT IN (SELECT student_id FROM students WHERE reader_type = 'undergraduate') THEN 'not_undergraduate'
    WHEN ts IS NULL THEN 'bad_time'
    WHEN CAST(ts AS DATE) NOT BETWEEN DATE '2015-09-01' AND DATE '2019-01-20' THEN 'out_of_period' END AS reason
  FROM ({PARSED_SWIPES_SQL}) g)
SELECT log_id, read_time, student_id, name, card_type, assoc_info, memo,
  CASE WHEN reason IS NOT NULL THEN reason
       WHEN row_number() OVER (PARTITION BY reason, student_id, name, date_trunc('minute', ts)
                               ORDER BY ts, log_id) > 1 THEN 'repeated_swipe' END AS reject_reason
FROM checked
"""

GATE_ENTRY_COUNTS_SQL = f"""
SELECT student_id, count(*) AS entries FROM ({GATE_ENTRY_MERGE_SQL}) m GROUP BY student_id
"""

VISIT_BASKETS_SQL = f"""
SELECT student_id, CAST(ts AS DATE) AS day,
       list_sort(list_distinct(list(title))) AS titles,
       list_sort(list_distinct(list(class_code))) AS class_codes
FROM ({PARSED_LOANS_SQL}) l
WHERE ts IS NOT NULL AND title <> '' AND class_code <> ''
GROUP BY student_id, CAST(ts AS DATE)
"""

TITLE_RECOMMENDATIONS_SQL = f"""
WITH visit AS (SELECT DISTINCT student_id, CAST(ts AS DATE) AS day, title FROM ({PARSED_LOANS_SQL}) l
               WHERE ts IS NOT NULL AND title <> '' AND class_code <> ''),
pairs AS (SELECT a.title AS own, b.title, count(*) AS visits
          FROM visit a JOIN visit b ON a.student_id = b.student_id AND a.day = b.day AND a.title <> b.title
          GROUP BY 1, 2),
borrowed AS (SELECT DISTINCT student_id, title FROM loans WHERE title <> ''),
scored AS (SELECT o.student_id, p.title, CAST(sum(visits) AS BIGINT) AS score
           FROM borrowed o JOIN pairs p ON p.own = o.title GROUP BY 1, 2),
ranked AS (SELECT student_id, title, score, row_number() OVER (PARTITION BY student_id ORDER BY score DESC, title) AS rank
           FROM scored ANTI JOIN borrowed USING (student_id, title))
SELECT student_id, rank, title, score FROM ranked WHERE rank <= 10
"""

STUDENT_BASKETS_SQL = """
SELECT student_id, list_sort(list_distinct(list(title))) AS titles,
       list_sort(list_distinct(list(class_code))) AS class_codes
FROM loans WHERE title <> '' AND class_code <> ''
GROUP BY student_id
"""

STUDY_FEATURE_MAXIMA_SQL = f"""
SELECT (SELECT max(loan_total) FROM ({BORROW_TOTALS_SQL}) a) AS max_loan_total,
       (SELECT max(loan_days) FROM ({BORROW_TOTALS_SQL}) b) AS max_loan_days,
       (SELECT max(entries) FROM ({GATE_ENTRY_COUNTS_SQL}) c) AS max_gate_entries
"""

_STUDY_TERMS_SQL = r"""
CASE CASE WHEN regexp_full_match(student_id, '\d{4}.{8}') THEN CAST(substr(student_id, 1, 4) AS INTEGER) END
     WHEN 2013 THEN 4 WHEN 2014 THEN 6 WHEN 2015 THEN 7 WHEN 2016 THEN 5 WHEN 2017 THEN 3
     WHEN 2018 THEN 1 ELSE 1 END
"""


def _per_term_sql(count: str) -> str:
    return f"((200 * {count} + {_STUDY_TERMS_SQL}) // (2 * {_STUDY_TERMS_SQL})) / 100.0"


STUDY_FEATURES_SQL = f"""
WITH f AS (
  SELECT t.student_id,
         {_per_term_sql('t.loan_total')} AS loan_total_per_term,
         {_per_term_sql('t.loan_days')} AS loan_days_per_term,
         {_per_term_sql('g.entries')} AS gate_total_per_term
  FROM ({BORROW_TOTALS_SQL}) t JOIN ({GATE_ENTRY_COUNTS_SQL}) g USING (student_id)
), m AS ({STUDY_FEATURE_MAXIMA_SQL})
SELECT student_id, loan_total_per_term, loan_days_per_term, gate_total_per_term,
       CASE WHEN max_loan_total <> 0 THEN loan_total_per_term / max_loan_total END AS loan_total_scaled,
       CASE WHEN max_loan_days <> 0 THEN loan_days_per_term / max_loan_days END AS loan_days_scaled,
       CASE WHEN max_gate_entries <> 0 THEN gate_total_per_term / max_gate_entries END AS gate_total_scaled
FROM f, m
"""

_LOAN_COLUMNS = ("student_id, reader_type, gender, department, title, book_kind, class_code, "
                 "loan_time, term")

COHORT_LOANS_SQL = f"""
SELECT {_LOAN_COLUMNS} FROM loans
WHERE substr(student_id, 1, 4) IN ('2013', '2014', '2015', '2016', '2017', '2018')
"""

STUDY_PERIOD_LOANS_SQL = f"SELECT {_LOAN_COLUMNS} FROM loans WHERE term <> '2018-2019-02'"

COMPLETE_LOANS_SQL = f"SELECT {_LOAN_COLUMNS} FROM loans WHERE title <> '' AND class_code <> ''"

LOAN_GAP_FILL_SQL = """
SELECT student_id, reader_type, gender, department, coalesce(nullif(title, ''), 'other') AS title,
       book_kind, coalesce(nullif(class_code, ''), 'other') AS class_code, loan_time, term
FROM loans
"""

LOAN_COHORTS_SQL = rf"""
SELECT {_LOAN_COLUMNS},
       CASE WHEN regexp_full_match(student_id, '\d{{4}}.{{8}}') THEN CAST(substr(student_id, 1, 4) AS INTEGER) END AS cohort
FROM loans
"""

LOAN_FIRST_BORROW_SQL = f"""
SELECT {_LOAN_COLUMNS}, ts FROM (
  SELECT *, row_number() OVER (
    PARTITION BY student_id, title
    ORDER BY ts, class_code NULLS LAST, reader_type NULLS LAST, gender NULLS LAST,
             department NULLS LAST, book_kind NULLS LAST, loan_time NULLS LAST, term NULLS LAST) AS r
  FROM ({PARSED_LOANS_SQL}) l WHERE ts IS NOT NULL AND title <> ''
) x WHERE r = 1
"""

PERIOD_GATE_SWIPES_SQL = f"""
SELECT log_id, read_time, student_id, name, card_type, assoc_info, memo, ts
FROM ({PARSED_SWIPES_SQL}) g
WHERE CAST(ts AS DATE) BETWEEN DATE '2015-09-01' AND DATE '2019-01-20'
"""

DAILY_LIBRARY_TRAFFIC_SQL = f"""
SELECT CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS entries,
       count(DISTINCT student_id) AS students
FROM ({GATE_ENTRY_MERGE_SQL}) m GROUP BY 1, 2
"""

LANDED_ROW_DEDUPE_SQL = """
SELECT DISTINCT log_id, read_time, student_id, name, card_type, assoc_info, memo FROM gate_swipes
"""

DEPARTMENT_READING_SQL = """
SELECT department, book_kind, count(*) AS loans, count(DISTINCT student_id) AS readers,
       count(DISTINCT CASE WHEN title <> '' THEN title END) AS titles
FROM loans GROUP BY department, book_kind
"""

LIBRARY_LOAN_CLEANING_SQL = rf"""
SELECT {_LOAN_COLUMNS}, ts FROM (
  SELECT *, row_number() OVER (
    PARTITION BY student_id, title
    ORDER BY ts, class_code NULLS LAST, reader_type NULLS LAST, gender NULLS LAST,
             department NULLS LAST, book_kind NULLS LAST, loan_time NULLS LAST, term NULLS LAST) AS r
  FROM ({PARSED_LOANS_SQL}) l
  WHERE ts IS NOT NULL AND title <> '' AND reader_type = 'undergraduate'
    AND regexp_full_match(student_id, '\d{{4}}.{{8}}')
    AND CAST(substr(student_id, 1, 4) AS INTEGER) BETWEEN 2013 AND 2018
    AND CAST(ts AS DATE) BETWEEN DATE '2015-09-01' AND DATE '2019-01-20'
) x WHERE r = 1
"""

LIBRARY_VISIT_CONVERSION_SQL = f"""
WITH v AS (SELECT DISTINCT student_id, CAST(ts AS DATE) AS day FROM ({GATE_ENTRY_MERGE_SQL}) m),
l AS (SELECT DISTINCT student_id, CAST(ts AS DATE) AS day FROM ({PARSED_LOANS_SQL}) p
      WHERE ts IS NOT NULL)
SELECT v.student_id, count(*) AS visit_days, count(l.day) AS loan_visit_days,
       CAST(count(l.day) AS DOUBLE) / count(*) AS conversion
FROM v LEFT JOIN l ON l.student_id = v.student_id AND l.day = v.day
GROUP BY v.student_id
"""

TITLE_VARIANTS_SQL = r"""
WITH RECURSIVE t AS (SELECT title, count(*) AS loans,
                            trim(regexp_replace(lower(title), '[\s　 ]+', ' ', 'g')) AS form
                     FROM loans WHERE title <> '' GROUP BY title),
f AS (SELECT DISTINCT form, regexp_replace(form, '[^0-9一二三四五六七八九十]', '', 'g') AS numerals FROM t),
links AS (SELECT a.form AS a, b.form AS b FROM f a JOIN f b USING (numerals)
          WHERE length(a.form) >= 12 AND length(b.form) >= 12 AND a.form <> b.form
            AND abs(length(a.form) - length(b.form)) <= 2 AND levenshtein(a.form, b.form) <= 2),
reach AS (SELECT form, form AS other FROM f UNION SELECT reach.form, links.b FROM reach JOIN links ON links.a = reach.other),
books AS (SELECT form, min(other) AS book FROM reach GROUP BY form)
SELECT title, first_value(title) OVER (PARTITION BY book ORDER BY loans DESC, title) AS book_title,
       count(*) OVER (PARTITION BY book) AS spellings, loans
FROM t JOIN books USING (form) QUALIFY spellings > 1
"""

# ------------------------------------------------------------------------ jobs


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def _swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gate_swipes")


def borrow_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows per student and day, for the analysed cohorts and terms."""
    return library.borrow_visits(_loans(spark, data_dir))


def borrow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows and loan days per student; stored and published (overwrite)."""
    ws = Workspace(spark, "borrow-totals")
    totals = ws.write(library.borrow_totals(library.borrow_visits(_loans(spark, data_dir))),
                      "bookborrow_means")
    ws.results.overwrite(totals, "bookborrow_total_result")
    return totals


def gate_entry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged gate entries; stored and published (overwrite)."""
    ws = Workspace(spark, "gate-merge")
    entries = ws.write(library.merge_gate_swipes(_swipes(spark, data_dir)),
                       "entranceguard_merge")
    ws.results.overwrite(entries, "entranceguard_result")
    return entries


def gate_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library entries per student after merging repeated swipes."""
    return library.gate_counts(library.merge_gate_swipes(_swipes(spark, data_dir)))


def _stored_baskets(spark: SparkSession, baskets: DataFrame, label: str, keys: list[str]) -> DataFrame:
    """Store baskets as tab-joined text, publish them, and return them decoded."""
    ws = Workspace(spark, label)
    packed = baskets.select(*keys, pack_items("titles").alias("book_items"),
                            pack_items("class_codes").alias("cat_items"))
    stored = ws.write(packed, label)
    ws.results.overwrite(stored, f"{label}_result")
    return stored.select(*keys, unpack_items("book_items").alias("titles"),
                         unpack_items("cat_items").alias("class_codes"))


def visit_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student and day, sorted distinct titles and class codes; stored as text."""
    return _stored_baskets(spark, library.visit_baskets(_loans(spark, data_dir)),
                           "once_items", ["student_id", "day"])


def student_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student, sorted distinct titles and class codes of the whole history."""
    return _stored_baskets(spark, library.student_baskets(_loans(spark, data_dir)),
                           "student_items", ["student_id"])


def study_inputs(spark: SparkSession, data_dir: str,
                 reused: bool = True) -> tuple[DataFrame, DataFrame]:
    """Per-student loan totals and gate entry counts.

    Study features read each of them twice (joined, and for the global
    maxima), so with ``reused`` they are checkpointed: the logs are scanned
    and aggregated once, and the per-student tables are read twice.
    """
    totals = library.borrow_totals(library.borrow_visits(_loans(spark, data_dir)))
    counts = library.gate_counts(library.merge_gate_swipes(_swipes(spark, data_dir)))
    if reused:
        totals, counts = reliable_checkpoint(totals), reliable_checkpoint(counts)
    return totals, counts


def study_feature_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maxima of loan total, loan days and gate entries, each over its own table."""
    return library.feature_maxima(*study_inputs(spark, data_dir, reused=False))


def study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-term and scaled study features of students in both library logs."""
    return library.study_features(*study_inputs(spark, data_dir))


def student_loan_history(spark: SparkSession, data_dir: str,
                         student_id: str = "201603000000") -> DataFrame:
    """All loans of one reader, unchanged."""
    return cleaning.student_lookup(_loans(spark, data_dir), student_id)


def cohort_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans of students whose number begins with an analysed cohort year."""
    return cleaning.filter_cohorts(_loans(spark, data_dir))


def study_period_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans outside the term after the study period."""
    return cleaning.exclude_terms(_loans(spark, data_dir))


def complete_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with both a title and a class code."""
    return cleaning.filter_complete_loans(_loans(spark, data_dir))


def loan_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with missing titles and class codes filled with 'other'."""
    return cleaning.fill_loan_gaps(_loans(spark, data_dir), "other")


def loan_first_borrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's earliest loan of each title."""
    return cleaning.first_borrows(_loans(spark, data_dir))


def loan_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan with its student's cohort."""
    return library.loan_cohorts(_loans(spark, data_dir))


def period_gate_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate swipes inside the library analysis period."""
    return cleaning.filter_period(library.with_swipe_time(_swipes(spark, data_dir)), "ts",
                                  *config.LIBRARY_PERIOD)


def daily_library_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged library entries and distinct students per day and hour of day."""
    return library.daily_traffic(library.merge_gate_swipes(_swipes(spark, data_dir)))


def landed_row_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gate record id; written as the de-duplicated gate table."""
    ws = Workspace(spark, "gate-dedupe")
    return ws.write(cleaning.dedupe_records(_swipes(spark, data_dir), ["log_id"]),
                    "gate_swipes_dedup")


def department_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, distinct readers and distinct non-empty titles per department and book kind."""
    return insights.department_reading(_loans(spark, data_dir))


def library_loan_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans ready for analysis: undergraduates of cohorts 2013-2018, inside the
    library period, first loan of each title per student; written as a table."""
    ws = Workspace(spark, "loan-cleaning")
    return ws.write(library.clean_loans(_loans(spark, data_dir)), "bookborrow_clean")


def library_visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: library-entry days, those with a loan the same day, and the share."""
    entries = library.merge_gate_swipes(_swipes(spark, data_dir))
    return library.visit_conversion(entries, _loans(spark, data_dir))


def gate_swipe_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gate swipe with the first reason it is rejected, or null when valid.

    Valid entries go to the clean gate table and the others, with their reason, to the
    quarantine table; the returned frame is both, read back.
    """
    ws = Workspace(spark, "gate-validation")
    return ws.write_checked(cleaning.validate_swipes(read_table(spark, data_dir, "gate_swipes"),
                                                     read_table(spark, data_dir, "students")), "gate")


def title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten titles for each reader that most often accompany their own on one visit."""
    return library.title_recommendations(read_table(spark, data_dir, "loans"))


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of titles that mean the same book, with the one to use."""
    return titles.title_variants(read_table(spark, data_dir, "loans"))
