"""Jobs whose input comes as text files: cluster labels, baskets and vectors.

Each first lands such a file from the logs, as another system would deliver it, and then
works from the file alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens import config
from campuslens.functions import parse_log_time, school_term, tag_items
from campuslens.operators import clustering, mining, spending
from campuslens.plans.common import Workspace
from campuslens.plans.payments import PARSED_PAYMENTS_SQL, SPEND_EVENTS_SQL
from campuslens.plans.rules import rules_sql
from campuslens.plans.students import STUDENT_FEATURE_TABLE_SQL, student_feature_table, term_sql
from campuslens.session import reliable_checkpoint
from campuslens.sources.delimited import read_baskets, read_cluster_labels, read_vectors
from campuslens.sources.tables import read_table

RULE_COLUMNS = ("antecedent", "consequent", "confidence", "support")
HOURS = range(24)

# ------------------------------------------------- results stated in plain SQL

_QUARTERS = ", ".join(f"'{tag}' || CAST(4 * (rank() OVER (ORDER BY {m}) - 1) // count(*) OVER () AS VARCHAR)" for tag, m in (
    ("2", "meal_yuan"), ("3", "breakfast_count"), ("4", "gate_entries")))
LABEL_FILE_RULES_SQL = f"""
SELECT antecedent, consequent, confidence, support
FROM ({rules_sql(f"SELECT [{_QUARTERS}] AS items FROM ({STUDENT_FEATURE_TABLE_SQL}) s", 0.001, 0.6)}) r
"""
TERM_SPENDING_RULES_SQL = f"""
SELECT antecedent, consequent, confidence, support
FROM ({rules_sql(f"SELECT list_sort(list(DISTINCT category)) AS items FROM ({SPEND_EVENTS_SQL}) e GROUP BY student_id, {term_sql('ts')}", 0.2, 0.8)}) r
"""
# The terminals and their vectors; which cluster gets which number is open.
_SHARES = ", ".join(f"count(*) FILTER (hour(ts) = {h}) / count(*)" for h in HOURS)
TERMINAL_HOURS_SQL = f"""
SELECT terminal_id, count(*) AS payments, [{_SHARES}] AS hour_shares
FROM ({PARSED_PAYMENTS_SQL}) t WHERE ts IS NOT NULL AND terminal_id IS NOT NULL GROUP BY terminal_id
"""

# ------------------------------------------------------------------------ jobs


def _rules(ws: Workspace, baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    return mining.mine(baskets, "items", min_support, min_confidence, ws.write).rules.select(*RULE_COLUMNS)


def quarter_of(df: DataFrame, measure: str) -> Column:
    """0 to 3: in which quarter of all rows a value lies, by the share of smaller values."""
    ends = df.agg(*(F.expr(f"percentile_disc({q / 4}) WITHIN GROUP (ORDER BY {measure})") for q in (1, 2, 3))).first()
    return sum(((F.col(measure) > end).cast("int") for end in ends if end is not None), F.lit(0))


def label_file_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between spending, routine and study labels that come as a text file."""
    ws = Workspace(spark, "label-file-rules")
    students = reliable_checkpoint(student_feature_table(spark, data_dir))
    labels = [quarter_of(students, m).cast("string") for m in ("meal_yuan", "breakfast_count", "gate_entries")]
    students.select(F.concat_ws("\t", *labels)).write.text(ws.path("label_file"))
    baskets = read_cluster_labels(spark, ws.path("label_file")).select(
        tag_items(config.BEHAVIOUR_PREFIXES).alias("items"))
    return _rules(ws, baskets, 0.001, 0.6)


def term_spending_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of spending that go together within a term, from a text file of baskets."""
    ws = Workspace(spark, "term-spending-rules")
    (spending.spend_events(read_table(spark, data_dir, "card_txns"))
     .groupBy("student_id", school_term("ts")).agg(F.collect_set("category").alias("items"))
     .select(F.array_join("items", " ")).write.text(ws.path("basket_file")))
    return _rules(ws, read_baskets(spark, ws.path("basket_file")), 0.2, 0.8)


def terminal_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of payment terminals by the hours of their use, from a text file of vectors."""
    ws = Workspace(spark, "terminal-hours")
    hour = F.hour(parse_log_time("op_time"))
    counts = (read_table(spark, data_dir, "card_txns").where("terminal_id is not null")
              .select("terminal_id", hour.alias("hour")).where("hour is not null").groupBy("terminal_id")
              .agg(F.count(F.lit(1)).alias("payments"), *(F.count_if(F.col("hour") == h).alias(f"h{h}") for h in HOURS)))
    terminals = reliable_checkpoint(counts.select(
        "terminal_id", "payments", F.array(*(F.col(f"h{h}") / F.col("payments") for h in HOURS)).alias("hour_shares")))
    terminals.select(F.array_join(F.col("hour_shares").cast("array<string>"), " ")).write.text(ws.path("vector_file"))
    columns = [f"h{h}" for h in HOURS]
    vectors = read_vectors(spark, ws.path("vector_file")).select(
        F.col("features").alias("hour_shares"), *(F.col("features")[h].alias(f"h{h}") for h in HOURS))
    assigned, _ = clustering.kmeans_clusters(vectors, columns, k=4, max_iter=800)
    return terminals.join(assigned.select("hour_shares", "cluster").distinct(), "hour_shares").select(
        "terminal_id", "payments", "hour_shares", "cluster")
