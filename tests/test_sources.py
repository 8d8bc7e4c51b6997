"""Sources and sinks: delimited text, loads, term partitions, result store, listings.

Lines and values below are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campuslens.sources import delimited, files, loaders, schemas, sinks
from campuslens.sources.results import ResultStore
from campuslens.sources.tables import read_table


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-sources-")


def test_hive_text_conventions(spark):
    lines = ["a\t\\N\t\tx", "b\t1", "", "c\t2\t3\t4\t5\t6\t7\t8\t9\r"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = delimited.parse_delimited(df, schemas.GATE_SWIPES, column="line").collect()
    assert tuple(rows[0]) == ("a", None, "", "x", None, None, None)
    assert tuple(rows[1]) == ("b", "1", None, None, None, None, None)
    assert tuple(rows[2]) == ("", None, None, None, None, None, None)
    assert rows[3].memo == "7"


def test_only_fields_with_a_backslash_are_unescaped(spark, capsys):
    texts = [None, "", "plain", "\\N", "\\", "a\\\\tb", "a\tb\r\n", "\\n"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("line", delimited.escape_text(F.col("text")))
    back = df.select("text", delimited.unescape_text(F.col("line")).alias("back"))
    assert [r.back for r in back.collect()] == texts
    back.explain()
    assert "WHEN Contains(" in capsys.readouterr().out


def test_read_delimited_files_with_types(spark):
    folder = _folder()
    with open(os.path.join(folder, "provinces.txt"), "w", encoding="utf-8") as fh:
        fh.write("1\tNorth\n2\t\\N\nx\tBad id\n")
    rows = delimited.read_delimited(spark, folder, schemas.PROVINCES).collect()
    assert [tuple(r) for r in rows] == [(1, "North"), (2, None), (None, "Bad id")]


def test_vectors_baskets_and_labels(spark):
    folder = _folder()
    with open(os.path.join(folder, "v.txt"), "w") as fh:
        fh.write("0.0 0.0 0.0\n0.1 0.1 0.1\n\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("r z h z\n z \n")
    with open(os.path.join(folder, "l.txt"), "w") as fh:
        fh.write("1\t0\t3\n")
    assert [r.features for r in delimited.read_vectors(spark, f"{folder}/v.txt").collect()] == [
        [0.0, 0.0, 0.0], [0.1, 0.1, 0.1]]
    assert [r["items"] for r in delimited.read_baskets(spark, f"{folder}/b.txt").collect()] == [
        ["r", "z", "h"], ["z"]]
    assert tuple(delimited.read_cluster_labels(spark, f"{folder}/l.txt").collect()[0]) == (1, 0, 3)


def test_append_keeps_existing_rows(spark, sf0001):
    table = _folder() + "/payments"
    landed = read_table(spark, sf0001, "card_txns").withColumn("ts", F.lit(None).cast("timestamp_ntz"))
    loaders.load_append(spark, landed, table, schemas.PAYMENT_TABLE)
    loaders.load_append(spark, landed, table, schemas.PAYMENT_TABLE)
    assert spark.read.parquet(table).count() == 2 * landed.count()
    assert spark.read.parquet(table).columns == [f.name for f in schemas.PAYMENT_TABLE.fields]


def test_overwrite_replaces_everything(spark):
    table = _folder() + "/gate"
    df = spark.createDataFrame([("1",), ("2",)], "log_id string")
    loaders.load_overwrite(df, table)
    loaders.load_overwrite(df.limit(1), table)
    assert spark.read.parquet(table).count() == 1


def test_term_loads_are_idempotent_and_keep_other_terms(spark, sf0001):
    table = _folder() + "/loans"
    landed = read_table(spark, sf0001, "loans")
    terms = ["2018-2019-02", "2015-2016-01", "2016-2017-01", "2015-2016-02", "2016-2017-02",
             "2017-2018-01", "2017-2018-02", "2018-2019-01"]
    for term in terms + ["2016-2017-01"]:
        rows = landed.where(F.col("term") == term).drop("term")
        loaders.load_partition(rows, table, "term", term)
    loaded = loaders.read_partitioned(spark, table, schemas.LOANS)
    expected = landed.where(F.col("term").isin(*terms))
    assert loaded.count() == expected.count()
    assert loaded.exceptAll(expected.select(*loaded.columns)).count() == 0


def test_result_store_modes(spark):
    store = ResultStore(folder=_folder())
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    store.append(df, "t")
    store.append(df, "t")
    assert store.read(spark, "t").count() == 2
    store.overwrite(df, "t")
    assert store.read(spark, "t").count() == 1


def test_file_inventory_skips_contents(spark):
    folder = _folder()
    os.makedirs(os.path.join(folder, "a", "b"))
    for name, text in [("a/x.txt", "12345"), ("a/b/y.txt", "1")]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    rows = {r.name: r.length for r in files.file_inventory(spark, folder).collect()}
    assert rows == {"x.txt": 5, "y.txt": 1}


def test_inventory_counts_the_rows_of_every_log_file(spark, sf0001):
    from campuslens.plans.loads import file_inventory
    rows = {r.name: r.rows for r in file_inventory(spark, sf0001).collect()}
    for name in schemas.TABLES:
        assert rows[f"{name}.parquet"] == read_table(spark, sf0001, name).count() > 0


def test_catalog_partition_overwrite_keeps_other_terms(spark, sf0001):
    landed = read_table(spark, sf0001, "loans")
    spark.sql("DROP TABLE IF EXISTS loan_terms")
    landed.limit(0).write.partitionBy("term").format("parquet").saveAsTable("loan_terms")
    for term in ("2015-2016-01", "2016-2017-01", "2015-2016-01"):
        loaders.insert_overwrite_partition(landed.where(F.col("term") == term).drop("term"),
                                           "loan_terms", "term", term)
    loaded = spark.table("loan_terms")
    expected = landed.where(F.col("term").isin("2015-2016-01", "2016-2017-01"))
    assert loaded.count() == expected.count()
    assert loaded.exceptAll(expected.select(*loaded.columns)).count() == 0


def test_result_store_reads_session_settings(spark):
    spark.conf.set("spark.campuslens.results.batchsize", "250")
    try:
        store = ResultStore.from_session(spark, _folder())
        assert store.url is None and store.batch_size == 250 and store.varchar_width is None
    finally:
        spark.conf.unset("spark.campuslens.results.batchsize")


def test_catalog_sinks_round_trip(spark):
    from campuslens.sources.sinks import insert_into, save_as_table
    from campuslens.sources.tables import scan_table
    spark.sql("DROP TABLE IF EXISTS spend_stats_sink")
    df = spark.createDataFrame([("201500000001", "lunch", 1.5, 2)],
                               "student_id string, category string, total_yuan double, frequency bigint")
    save_as_table(df, "spend_stats_sink", mode="error")
    insert_into(df, "spend_stats_sink")
    assert scan_table(spark, "spend_stats_sink").count() == 2
    with pytest.raises(Exception, match="INSERT_COLUMN_ARITY_MISMATCH"):
        insert_into(df.withColumn("surplus", F.lit(1)), "spend_stats_sink")
    save_as_table(df, "spend_stats_sink", mode="overwrite")
    assert scan_table(spark, "spend_stats_sink").count() == 1


def test_an_empty_term_file_empties_its_partition(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "title string, n int")
    folder = _folder() + "/loans"
    for term, landed in (("t1", rows), ("t2", rows), ("t1", rows.limit(0))):
        loaders.load_partition(landed, folder, "term", term)
    assert {r.term for r in spark.read.parquet(folder).collect()} == {"t2"}


def test_payments_come_from_the_source_database_if_there_is_one(spark, sf0001, monkeypatch):
    """No database runs in tests: the reader's options are checked, and its rows are made up."""
    from campuslens.plans import loads
    from campuslens.sources import jdbc

    asked = []

    class Reader:
        def __getattr__(self, name):
            return lambda *args, **kwargs: asked.append((name, *args, *kwargs.items())) or self

        def load(self):
            columns = "low long, high long"
            rows = [(3, 90)]
            if any("partitionColumn" in a for a in asked):
                columns = "student_id string, op_time string, op_count long, amount_cents long, description string, terminal_id string"
                rows = [("a", "2016-03-01 10:00:00", 3, 5, "x", "t"), ("a", "2011-03-01 10:00:00", 90, 5, "x", "t")]
            return spark.createDataFrame(rows, columns)

    monkeypatch.setattr(type(spark), "read", property(lambda self: Reader()))
    spark.conf.set("spark.campuslens.source.url", "jdbc:made-up")
    try:
        table = jdbc.source_table(spark, "card_txns", "op_count")
    finally:
        monkeypatch.undo()
        spark.conf.unset("spark.campuslens.source.url")
    options = dict(a[1:3] for a in asked if a[0] == "option")
    assert (options["partitionColumn"], options["lowerBound"], options["upperBound"], options["numPartitions"]) == ("op_count", "3", "91", 32)
    monkeypatch.setattr(jdbc, "source_table", lambda *_: table)
    assert [(r.student_id, r.amount_cents) for r in loads.payment_extract(spark, sf0001).collect()] == [("a", 5)]


def test_parts_hold_their_lines_in_order(spark):
    lines = spark.createDataFrame([(f"line {k}", f"p{k % 3}") for k in range(30)], "value string, part string").coalesce(1)
    folder, setting = _folder(), "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    sinks.write_parts(lines, f"{folder}/parts", "part")
    for k in range(3):
        assert [r.value for r in spark.read.text(f"{folder}/parts/part=p{k}").collect()] == [f"line {x}" for x in range(k, 30, 3)]
    assert spark.conf.get(setting) == before
