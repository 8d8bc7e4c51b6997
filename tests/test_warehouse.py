"""Tables that last between runs, and logs landed as text."""

import tempfile

import pytest
from pyspark.sql import functions as F

from campuslens.plans import loads, payments, streams
from campuslens.sources import delimited, schemas
from campuslens.sources.tables import read_table


@pytest.fixture
def warehouse(spark):
    folder = tempfile.mkdtemp(prefix="run-warehouse-")
    spark.conf.set("spark.campuslens.warehouse", folder)
    yield folder
    spark.conf.unset("spark.campuslens.warehouse")


def test_payments_append_and_gate_log_replaces(spark, sf0001, warehouse):
    landed = read_table(spark, sf0001, "card_txns").count()
    for run in (1, 2):
        assert loads.payment_load(spark, sf0001).count() == landed
        assert spark.read.parquet(f"{warehouse}/card_txns").count() == run * landed
        lines = loads.gate_log_load(spark, sf0001).count()
        assert lines == read_table(spark, sf0001, "gate_lines").count()


def test_terms_add_up_to_the_loan_table(spark, sf0001, warehouse):
    loans = read_table(spark, sf0001, "loans")
    for (term,) in loans.select("term").distinct().collect():
        loads.loan_term_load(spark, sf0001, term)
    table = spark.read.schema(schemas.LOANS).parquet(f"{warehouse}/loans")
    assert table.count() == loans.count() and table.exceptAll(loans).count() == 0


def test_a_stream_run_twice_counts_once(spark, sf0001, warehouse):
    want = sorted(map(str, payments.meal_merge(spark, sf0001).collect()))
    for _ in range(2):
        assert sorted(map(str, streams.stream_meal_merge(spark, sf0001).collect())) == want


# Made-up values that a careless text format would change.
ODD_TEXTS = [None, "", "\\N", "\\", "\\\\t", "a\tb", "a\nb\r\n", "\\n", " x ", "餐费支出"]


def test_text_files_keep_every_value_and_replace_tables(spark, warehouse):
    landing = tempfile.mkdtemp(prefix="run-landing-")
    paid = spark.createDataFrame([("201500000001", "2016-03-01 10:00:00", k, None, t, t)
                                  for k, t in enumerate(ODD_TEXTS)], schemas.CARD_TXNS)
    lent = spark.createDataFrame([("201500000001", None, t, "", t, "x", "A", "2016-03-01", f"t{k % 2}")
                                  for k, t in enumerate(ODD_TEXTS)], schemas.LOANS)
    paid.select(delimited.format_delimited(paid.columns)).write.text(f"{landing}/paid")
    lent.select(delimited.format_delimited(schemas.LOAN_FILE.names), "term").write.partitionBy(
        "term").text(f"{landing}/lent")
    spark.createDataFrame([("1\t2016-03-01 10:00:00\t\\N\tx\r",), ("",)], "line string").write.text(
        f"{landing}/gate")
    for _ in range(2):
        report = loads.load_log_files(spark, [f"{landing}/paid"], f"{landing}/lent", f"{landing}/gate")
        assert sorted(map(tuple, report.collect()), key=str) == [
            ("card_txns", None, 10, 1, 10), ("gate_swipes", None, 2, 0, 1),
            ("loans", "t0", 5, 1, 0), ("loans", "t1", 5, 1, 0)]
    table = spark.read.parquet(f"{warehouse}/card_txns").drop("ts")
    assert table.exceptAll(paid).count() == 0
    assert spark.read.schema(schemas.LOANS).parquet(f"{warehouse}/loans").exceptAll(lent).count() == 0
    assert spark.read.parquet(f"{warehouse}/gate_swipes").where(F.col("name") == "x\r").count() == 1
