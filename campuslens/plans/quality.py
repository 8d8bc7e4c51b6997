"""Data-quality jobs over landed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators import quality
from campuslens.plans.common import Workspace
from campuslens.sources.delimited import parse_delimited
from campuslens.sources.schemas import GATE_SWIPES
from campuslens.sources.tables import read_table

# ------------------------------------------------- results stated in plain SQL

_OK_TIME = r"""(regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
  AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""


def _reason_counts_sql(log: str, reasons: dict[str, str]) -> str:
    parts = [f"SELECT '{log}' AS log, 'repeated_row' AS reason, "
             f"(SELECT count(*) FROM {log}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {log}) d) AS rows"]
    for reason, cond in reasons.items():
        parts.append(f"SELECT '{log}', '{reason}', count(*) FILTER (WHERE {cond}) FROM {log}")
    return " UNION ALL ".join(parts)


def _common_reasons(time_col: str) -> dict[str, str]:
    return {
        "null_time": f"{time_col} IS NULL",
        "bad_time": f"{time_col} IS NOT NULL AND NOT {_OK_TIME.format(c=time_col)}",
        "null_student": "student_id IS NULL",
        "bad_id": r"student_id IS NOT NULL AND NOT regexp_full_match(student_id, '\d{4}.{8}')",
    }


DATA_QUALITY_REPORT_SQL = "SELECT log, reason, CAST(rows AS BIGINT) AS rows FROM (" + " UNION ALL ".join([
    _reason_counts_sql("card_txns", {**_common_reasons("op_time"),
                                     "null_amount": "amount_cents IS NULL",
                                     "non_positive_amount": "amount_cents <= 0"}),
    _reason_counts_sql("loans", {**_common_reasons("loan_time"),
                                 "missing_title": "title IS NULL OR title = ''",
                                 "missing_class": "class_code IS NULL OR class_code = ''"}),
    _reason_counts_sql("gate_swipes", _common_reasons("read_time")),
]) + ") x WHERE rows > 0"

GATE_LINES_VALIDATION_SQL = rf"""
SELECT line, CAST(len(f) AS INTEGER) AS fields,
  CASE WHEN line = '' THEN 'empty_line'
       WHEN len(f) <> 7 THEN 'wrong_field_count'
       WHEN suffix(line, chr(13)) THEN 'carriage_return'
       WHEN f[2] = '\N' OR NOT {_OK_TIME.format(c='f[2]')} THEN 'bad_time'
       WHEN f[3] = '\N' OR f[3] = '' THEN 'missing_student'
  END AS reason
FROM (SELECT line, string_split(line, chr(9)) AS f FROM gate_lines) g
"""


# ------------------------------------------------------------------------ jobs


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem rows per log and reason."""
    return quality.quality_report(read_table(spark, data_dir, "card_txns"),
                                  read_table(spark, data_dir, "loans"),
                                  read_table(spark, data_dir, "gate_swipes"))


def gate_lines_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks a landed gate file line by line.

    Well-formed lines are parsed and loaded into the gate table; the others
    are written with their reason to a quarantine folder.  Returns every line
    with its field count and reason, as stored by the check.
    """
    ws = Workspace(spark, "gate-lines-validation")
    checked = ws.write(quality.validate_gate_lines(read_table(spark, data_dir, "gate_lines")),
                       "checked_lines")
    good = checked.where(F.col("reason").isNull())
    ws.write(parse_delimited(good, GATE_SWIPES, column="line"), "gate_swipes", mode="append")
    ws.write(checked.where(F.col("reason").isNotNull()), "quarantine", mode="append")
    return checked
