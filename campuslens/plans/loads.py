"""Load, extract, publish and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens import config
from campuslens.functions import parse_log_time
from campuslens.operators import library, mining, quality, spending
from campuslens.plans import clusters
from campuslens.plans.common import Workspace
from campuslens.plans.library import PARSED_SWIPES_SQL
from campuslens.plans.payments import PARSED_PAYMENTS_SQL
from campuslens.plans.quality import GATE_LINES_VALIDATION_SQL
from campuslens.plans.rules import loan_visit_baskets
from campuslens.sources import files, jdbc, loaders, schemas
from campuslens.sources.delimited import field, parse_delimited, split_fields
from campuslens.session import reliable_checkpoint
from campuslens.sources.results import ResultStore
from campuslens.sources.sinks import save_table
from campuslens.sources.tables import read_table

# ------------------------------------------------- results stated in plain SQL

PAYMENT_LOAD_SQL = f"""
SELECT student_id, op_time, ts, op_count, amount_cents, description, terminal_id
FROM ({PARSED_PAYMENTS_SQL}) p
"""

LOAN_TERM_LOAD_SQL = """
SELECT student_id, reader_type, gender, department, title, book_kind, class_code, loan_time, term
FROM loans WHERE term = '2016-2017-01'
"""

GATE_LOG_LOAD_SQL = r"""
SELECT CASE WHEN f[1] <> '\N' THEN f[1] END AS log_id,
       CASE WHEN f[2] <> '\N' THEN f[2] END AS read_time,
       CASE WHEN f[3] <> '\N' THEN f[3] END AS student_id,
       CASE WHEN f[4] <> '\N' THEN f[4] END AS name,
       CASE WHEN f[5] <> '\N' THEN f[5] END AS card_type,
       CASE WHEN f[6] <> '\N' THEN f[6] END AS assoc_info,
       CASE WHEN f[7] <> '\N' THEN f[7] END AS memo
FROM (SELECT string_split(line, chr(9)) AS f FROM gate_lines) g
"""

GATE_LOG_REFRESH_SQL = rf"""
WITH good AS (SELECT line, string_split(line, chr(9)) AS f FROM ({GATE_LINES_VALIDATION_SQL}) v
              WHERE reason IS NULL AND line IS NOT NULL),
new AS (SELECT line FROM (SELECT nullif(f[1], '\N') AS id, min(line) AS line FROM good GROUP BY 1) n
        WHERE NOT EXISTS (SELECT 1 FROM gate_swipes g WHERE g.log_id IS NOT DISTINCT FROM n.id)),
added AS (SELECT nullif(f[3], '\N') AS student_id, nullif(f[4], '\N') AS name, CAST(f[2] AS TIMESTAMP) AS ts
          FROM (SELECT string_split(line, chr(9)) AS f FROM new) n),
entries AS (SELECT student_id, name, date_trunc('minute', ts) AS minute, bool_or(held) AS held
            FROM (SELECT student_id, name, ts, true AS held FROM ({PARSED_SWIPES_SQL}) g
                  UNION ALL SELECT *, false FROM added) s
            WHERE ts IS NOT NULL AND student_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(minute AS DATE) AS day, count(*) FILTER (held) AS entries_before, count(*) AS entries_after,
       count(DISTINCT student_id) FILTER (held) AS visitors_before, count(DISTINCT student_id) AS visitors_after
FROM entries GROUP BY 1 HAVING NOT bool_and(held)
"""

PROVINCE_PUBLISH_SQL = "SELECT province_id, province FROM provinces"

PAYMENT_EXTRACT_SQL = f"""
SELECT student_id, ts, amount_cents, description
FROM ({PARSED_PAYMENTS_SQL}) p
WHERE CAST(ts AS DATE) BETWEEN DATE '2013-09-01' AND DATE '2018-01-20'
"""

# ------------------------------------------------------------------------ jobs


def payment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landed payment file into the payment table (append).

    The table's schema is declared first; the time is parsed at load and no
    row is dropped.  Returns the rows added by this load.
    """
    landed = spending.with_payment_time(read_table(spark, data_dir, "card_txns"))
    loaders.load_append(spark, landed, Workspace(spark, "payment-load").table("card_txns"),
                        schemas.PAYMENT_TABLE)
    return landed.select(*schemas.PAYMENT_TABLE.names)


def gate_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the landed gate file and replaces the whole gate table with it."""
    ws = Workspace(spark, "gate-load")
    rows = parse_delimited(read_table(spark, data_dir, "gate_lines"), schemas.GATE_SWIPES,
                           column="line")
    table = ws.table("gate_swipes")
    loaders.load_overwrite(rows, table)
    return spark.read.schema(schemas.GATE_SWIPES).parquet(table)


def gate_log_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds a landed gate file to the lasting gate log; reports days whose entries grew.

    The first run starts the log from the gate table.  A log id is loaded once: lines whose
    id the log holds add nothing, and of new lines with one id the smallest is taken.  So a
    file may be loaded again, also after a failure.  Rejected lines of the latest file lie
    beside the log with their reason.
    """
    ws = Workspace(spark, "gate-refresh")
    table = ws.table("gate_log")
    save_table(read_table(spark, data_dir, "gate_swipes"), table, mode="ignore")
    held = spark.read.schema(schemas.GATE_SWIPES).parquet(table)

    lines = quality.validate_gate_lines(read_table(spark, data_dir, "gate_lines")).where("line is not null")
    loaders.load_overwrite(lines.where("reason is not null"), ws.table("gate_log_rejected"))
    log_id = field(split_fields("line"), 0)
    new = lines.where("reason is null").groupBy(log_id.alias("id")).agg(F.min("line").alias("line"))
    known = held.select(F.col("log_id").alias("known")).distinct()
    added = reliable_checkpoint(parse_delimited(
        new.join(known, F.col("id").eqNullSafe(F.col("known")), "left_anti"), schemas.GATE_SWIPES, "line"))
    save_table(added, table, mode="append")
    return library.grown_days(held, added)


def loan_term_load(spark: SparkSession, data_dir: str, term: str = "2016-2017-01") -> DataFrame:
    """Loads one term's loan file into its partition of the loan table.

    The landed file for the term is the loan rows of that term, without the
    term column; the term comes from the caller.  Returns partition ``term``
    after the load.
    """
    ws = Workspace(spark, "loan-term-load")
    landed = (read_table(spark, data_dir, "loans").where(F.col("term") == term)
              .select(*[f.name for f in schemas.LOAN_FILE.fields]))
    table = ws.table("loans")
    loaders.load_partition(landed, table, "term", term)
    return (loaders.read_partitioned(spark, table, schemas.LOANS)
            .where(F.col("term") == term))


def load_log_files(spark: SparkSession, payments: list[str], loans: str, gate_log: str) -> DataFrame:
    """Builds the payment, loan and gate tables from landed text files; reports their contents.

    ``payments`` are tab-separated files or folders that together make up the payment
    table; ``loans`` is a folder with one subfolder ``term=<T>`` for each school term, whose
    files become that term's partition; ``gate_log`` replaces the gate table.  Payments
    and loans have escaped fields.  Whatever the tables held before is replaced, so the
    job can be repeated after a failure.

    Returns for each table, and for each term of the loan table: rows, distinct students and
    rows with a valid time.
    """
    ws = Workspace(spark, "log-warehouse")

    def lines(paths: str | list[str], columns: str = "value string") -> DataFrame:
        return spark.read.schema(columns).text(paths, lineSep="\n")

    paid = parse_delimited(lines(payments), schemas.CARD_TXNS, escaped=True)
    lent = parse_delimited(lines(loans, "value string, term string"), schemas.LOAN_FILE,
                           escaped=True, keep=["term"])
    swiped = parse_delimited(lines(gate_log), schemas.GATE_SWIPES)
    loaders.load_overwrite(spending.with_payment_time(paid).select(*schemas.PAYMENT_TABLE.names),
                           ws.table("card_txns"))
    loaders.load_partitions(lent, ws.table("loans"), "term")
    loaders.load_overwrite(swiped, ws.table("gate_swipes"))

    def contents(name: str, schema: T.StructType, time: str, term) -> DataFrame:
        return (spark.read.schema(schema).parquet(ws.table(name))
                .groupBy(F.lit(name).alias("table_name"), term.alias("term"))
                .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("student_id").alias("students"),
                     F.count(parse_log_time(time)).alias("dated_rows")))

    whole = F.lit(None).cast("string")
    return (contents("card_txns", schemas.PAYMENT_TABLE, "op_time", whole)
            .unionByName(contents("loans", schemas.LOANS, "loan_time", F.col("term")))
            .unionByName(contents("gate_swipes", schemas.GATE_SWIPES, "read_time", whole)))


def province_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the typed province list to the result database, replacing it."""
    ws = Workspace(spark, "province-publish")
    provinces = read_table(spark, data_dir, "provinces").select(
        F.col("province_id").cast(T.LongType()), F.col("province").cast(T.StringType()))
    ws.results.overwrite(provinces, "province")
    return ws.results.read(spark, "province")


def payment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrates payments keeping the analysed columns and rows inside the period.

    With a source database in the session settings (``sources.jdbc``) its table
    ``card_txns`` is read in parallel ranges of the operation counter, else the files of
    ``data_dir`` in parallel splits.  The extract is written as a table.
    """
    ws = Workspace(spark, "payment-extract")
    payments = jdbc.source_table(spark, "card_txns", "op_count")
    if payments is None:
        payments = read_table(spark, data_dir, "card_txns")
    extracted = jdbc.extract(spending.with_payment_time(payments), ["student_id", "ts", "amount_cents", "description"], "ts",
                             *config.PAYMENT_PERIOD)
    return ws.write(extracted, "consume_extract")


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file under the data folder, with path, name, length and rows of the logs."""
    return files.with_row_counts(files.file_inventory(spark, data_dir),
                                 [read_table(spark, data_dir, name) for name in schemas.TABLES])


def result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports statistics (append), spending-level clusters (append) and class rules
    (overwrite) to the result database; returns what each table holds afterwards."""
    ws = Workspace(spark, "result-export")
    store: ResultStore = ws.results
    events = spending.spend_events(read_table(spark, data_dir, "card_txns"))
    stats = ws.write(spending.spend_by_category(events), "statistics")
    labels = ws.write(clusters.spend_level_assignments(spark, data_dir)
                      .select("student_id", "total_yuan", "frequency", "cluster"), "clusters")
    res = mining.mine(loan_visit_baskets(spark, data_dir), "class_codes", 0.005, 0.04,
                      lambda df, name: ws.write(df, f"rules_{name}"))
    rules = res.rules.select(F.concat_ws("\t", "antecedent").alias("pre_items"),
                             F.col("consequent").alias("latter_items"), "confidence")
    exports = [(stats, "consume_student_result", "append"),
               (labels, "consume_total_kmeans", "append"),
               (rules, "bookcat_apriori", "overwrite")]
    summaries = []
    for df, table, mode in exports:
        store.write(df, table, mode)
        summaries.append(store.read(spark, table).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(table).alias("table"), F.lit(mode).alias("mode"), "rows"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
