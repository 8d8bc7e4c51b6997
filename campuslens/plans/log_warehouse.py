"""Lands the payment, loan and gate logs as text files, for the job that loads such files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.plans.loads import load_log_files
from campuslens.session import run_folder
from campuslens.sources import schemas
from campuslens.sources.delimited import format_delimited
from campuslens.sources.sinks import write_parts
from campuslens.sources.tables import read_table

LOG_WAREHOUSE_BUILD_SQL = r"""
WITH gate AS (SELECT CASE WHEN f[2] <> '\N' THEN f[2] END AS time, CASE WHEN f[3] <> '\N' THEN f[3] END AS student_id
              FROM (SELECT string_split(line, chr(9)) AS f FROM gate_lines) g),
logs AS (SELECT 'card_txns' AS table_name, NULL AS term, student_id, op_time AS time FROM card_txns
         UNION ALL SELECT 'loans', term, student_id, loan_time FROM loans
         UNION ALL SELECT 'gate_swipes', NULL, student_id, time FROM gate)
SELECT table_name, term, count(*) AS rows, count(DISTINCT student_id) AS students,
       count(CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END) AS dated_rows
FROM logs GROUP BY 1, 2
"""


def log_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the logs as text (payments in two parts, loans by term), then loads the files."""
    landing = run_folder(spark, "landing")
    line = format_delimited(schemas.CARD_TXNS.names).alias("value")
    write_parts(read_table(spark, data_dir, "card_txns").select(line)
                .withColumn("part", F.pmod(F.xxhash64("value"), F.lit(2))), f"{landing}/card_txns", "part")
    write_parts(read_table(spark, data_dir, "loans")
                .select(format_delimited(schemas.LOAN_FILE.names).alias("value"), "term"), f"{landing}/loans", "term")
    read_table(spark, data_dir, "gate_lines").select("line").write.text(f"{landing}/gate_lines")
    return load_log_files(spark, [f"{landing}/card_txns"], f"{landing}/loans",
                          f"{landing}/gate_lines")
