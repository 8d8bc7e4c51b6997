"""Declared schemas of the campus logs and their derived tables.

Nothing is inferred from data: every load states its schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L = T.StringType(), T.LongType()

STUDENTS = T.StructType([
    T.StructField("student_id", S), T.StructField("name", S), T.StructField("gender", S),
    T.StructField("department", S), T.StructField("reader_type", S),
    T.StructField("province_id", L),
])

PROVINCES = T.StructType([T.StructField("province_id", L), T.StructField("province", S)])

CARD_TXNS = T.StructType([
    T.StructField("student_id", S), T.StructField("op_time", S), T.StructField("op_count", L),
    T.StructField("amount_cents", L), T.StructField("description", S),
    T.StructField("terminal_id", S),
])

# The payment table as loaded: the landed columns plus the parsed time.
PAYMENT_TABLE = T.StructType([
    T.StructField("student_id", S), T.StructField("op_time", S),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("op_count", L),
    T.StructField("amount_cents", L), T.StructField("description", S),
    T.StructField("terminal_id", S),
])

LOAN_FILE = T.StructType([
    T.StructField("student_id", S), T.StructField("reader_type", S), T.StructField("gender", S),
    T.StructField("department", S), T.StructField("title", S), T.StructField("book_kind", S),
    T.StructField("class_code", S), T.StructField("loan_time", S),
])

LOANS = T.StructType(LOAN_FILE.fields + [T.StructField("term", S)])

GATE_SWIPES = T.StructType([
    T.StructField("log_id", S), T.StructField("read_time", S), T.StructField("student_id", S),
    T.StructField("name", S), T.StructField("card_type", S), T.StructField("assoc_info", S),
    T.StructField("memo", S),
])

GATE_LINES = T.StructType([T.StructField("line", S)])

TABLES = {
    "students": STUDENTS,
    "provinces": PROVINCES,
    "card_txns": CARD_TXNS,
    "loans": LOANS,
    "gate_swipes": GATE_SWIPES,
    "gate_lines": GATE_LINES,
}
