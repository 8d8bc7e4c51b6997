"""Clustering jobs: spending level, daily routine and study intensity.

Features are built per student, checkpointed to the shared checkpoint folder
(so fitting and scoring read files rather than recomputing the logs), and
clustered with K-Means.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from campuslens import config
from campuslens.operators import clustering, library, spending
from campuslens.plans.common import Workspace
from campuslens.plans.library import study_inputs
from campuslens.plans.payments import PER_TERM_SPEND_SQL
from campuslens.session import reliable_checkpoint
from campuslens.sources.tables import read_table

SPEND_FEATURES = ["total_per_term", "frequency_per_term"]
ROUTINE_FEATURES = [f"{c}_per_term" for c in spending.ROUTINE_CATEGORIES]
STUDY_PER_TERM = ["loan_total_per_term", "loan_days_per_term", "gate_total_per_term"]
STUDY_SCALED = ["loan_total_scaled", "loan_days_scaled", "gate_total_scaled"]

# Centres used to assign students to spending levels without fitting.
GIVEN_SPEND_CENTRES = [(0.0, 0.0), (50.0, 50.0), (200.0, 150.0), (600.0, 300.0)]

# Tags of study clusters, from the most to the least intense.
READER_TAGS = ("very active reader", "active reader", "ordinary reader", "inactive reader")

# ------------------------------------------------- results stated in plain SQL

# Assignment to the given centres and its cost, over per-term spending features.
_GIVEN_DISTANCES_SQL = """
  (total_per_term - 0) ** 2 + (frequency_per_term - 0) ** 2 AS d0,
  (total_per_term - 50) ** 2 + (frequency_per_term - 50) ** 2 AS d1,
  (total_per_term - 200) ** 2 + (frequency_per_term - 150) ** 2 AS d2,
  (total_per_term - 600) ** 2 + (frequency_per_term - 300) ** 2 AS d3
"""


def _given_assign_sql(per_term_sql: str) -> str:
    return f"""
SELECT student_id,
  CAST(CASE WHEN d0 <= d1 AND d0 <= d2 AND d0 <= d3 THEN 0
            WHEN d1 <= d2 AND d1 <= d3 THEN 1
            WHEN d2 <= d3 THEN 2 ELSE 3 END AS INTEGER) AS cluster,
  sqrt(least(d0, d1, d2, d3)) AS distance
FROM (SELECT student_id, {_GIVEN_DISTANCES_SQL} FROM ({per_term_sql}) f) d
"""


def _given_cost_sql(per_term_sql: str) -> str:
    return f"""
SELECT coalesce(sum(least(d0, d1, d2, d3)), 0.0) AS cost, count(*) AS students
FROM (SELECT {_GIVEN_DISTANCES_SQL} FROM ({per_term_sql}) f) d
"""


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def _events(spark: SparkSession, data_dir: str, events: DataFrame | None) -> DataFrame:
    return events if events is not None else spending.spend_events(_payments(spark, data_dir))


def spend_events_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending events checkpointed, for jobs that derive several feature sets from them."""
    return reliable_checkpoint(spending.spend_events(_payments(spark, data_dir)))


def spend_features(spark: SparkSession, data_dir: str,
                   events: DataFrame | None = None) -> DataFrame:
    """Per student: cohort, per-term total and frequency, raw total and frequency."""
    return spending.per_term_spend(_events(spark, data_dir, events))


def _study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = library.study_features(*study_inputs(spark, data_dir))
    # A zero maximum leaves the scaled value undefined; every value of that
    # measure is then 0, so it carries no information for the clustering.
    return feats.fillna(0.0, STUDY_SCALED)


# ------------------------------------------------------------------------ jobs


def spend_level_assignments(spark: SparkSession, data_dir: str, k: int = 4,
                            max_iter: int = 800, events: DataFrame | None = None) -> DataFrame:
    """Spending features of every student with an event, plus its spending-level cluster."""
    feats = reliable_checkpoint(spend_features(spark, data_dir, events))
    assigned, _ = clustering.kmeans_clusters(feats, SPEND_FEATURES, k, max_iter)
    return assigned


def routine_assignments(spark: SparkSession, data_dir: str, k: int = 4,
                        max_iter: int = 800, events: DataFrame | None = None) -> DataFrame:
    """Per-term routine counts of students with all five, plus the routine cluster."""
    feats = spending.routine_features(_events(spark, data_dir, events))
    assigned, _ = clustering.kmeans_clusters(reliable_checkpoint(feats), ROUTINE_FEATURES, k,
                                             max_iter)
    return assigned


def study_assignments(spark: SparkSession, data_dir: str, k: int = 4,
                      max_iter: int = 800) -> DataFrame:
    """Study features of students in both library logs, plus the study cluster."""
    feats = reliable_checkpoint(_study_features(spark, data_dir))
    assigned, _ = clustering.kmeans_clusters(feats, STUDY_SCALED, k, max_iter)
    return assigned


def spend_level_clusters(spark: SparkSession, data_dir: str, k: int = 4,
                         max_iter: int = 800) -> DataFrame:
    """Spending levels from per-term total and frequency; raw totals reported."""
    ws = Workspace(spark, "spend-level-clusters")
    assigned = spend_level_assignments(spark, data_dir, k, max_iter)
    out = ws.write(assigned.select("student_id", "total_yuan", "frequency", "cluster"),
                   "consume_total_kmeans")
    ws.results.append(out, "consume_total_kmeans")
    return out


def spend_cluster_centres(spark: SparkSession, data_dir: str, k: int = 4,
                          max_iter: int = 800) -> DataFrame:
    """Centres (member means), members and cost of each spending-level cluster."""
    assigned = spend_level_assignments(spark, data_dir, k, max_iter)
    return clustering.cluster_summary(assigned, SPEND_FEATURES,
                                      ["total_centre", "frequency_centre"])


def routine_clusters(spark: SparkSession, data_dir: str, k: int = 4,
                     max_iter: int = 800) -> DataFrame:
    """Daily-routine groups from five per-term event counts."""
    ws = Workspace(spark, "routine-clusters")
    assigned = routine_assignments(spark, data_dir, k, max_iter)
    out = ws.write(assigned.select("student_id", *ROUTINE_FEATURES, "cluster"),
                   "consume_freq_kmeans")
    ws.results.append(out, "consume_freq_kmeans")
    return out


def cohort_routine_drift(spark: SparkSession, data_dir: str, k: int = 4,
                         max_iter: int = 800) -> DataFrame:
    """Per cohort and school term, the share of students in each daily-routine cluster.

    One clustering covers the terms of all students, so clusters mean the same in every
    term; each row carries its cluster's centre.
    """
    names = [f"{c}_centre" for c in spending.ROUTINE_CATEGORIES]
    terms = reliable_checkpoint(spending.term_routines(_events(spark, data_dir, None)))
    assigned, _ = clustering.kmeans_clusters(terms, spending.ROUTINE_CATEGORIES, k, max_iter)
    assigned = reliable_checkpoint(assigned)
    centres = clustering.cluster_summary(assigned, spending.ROUTINE_CATEGORIES, names)
    groups = assigned.groupBy("cohort", "term", "cluster").agg(F.count(F.lit(1)).alias("students"))
    everyone = F.sum("students").over(Window.partitionBy("cohort", "term"))
    return (groups.withColumn("share", F.col("students") / everyone)
            .join(F.broadcast(centres.drop("members", "cost")), "cluster")
            .select("cohort", "term", "cluster", "students", "share", *names))


def _study_model(spark: SparkSession, data_dir: str, ws: Workspace, k: int, max_iter: int):
    feats = reliable_checkpoint(_study_features(spark, data_dir))
    model = clustering.fit_kmeans(feats, STUDY_SCALED, k, max_iter)
    path = ws.path("study_model")
    if model is not None:
        clustering.save_model(model, path)
    return feats, model, path


def study_clusters(spark: SparkSession, data_dir: str, k: int = 4,
                   max_iter: int = 800) -> DataFrame:
    """Study-intensity groups on scaled per-term loans, loan days and entries.

    The model is saved, loaded back, and the loaded copy scores the students.
    """
    ws = Workspace(spark, "study-clusters")
    feats, model, path = _study_model(spark, data_dir, ws, k, max_iter)
    loaded = clustering.load_model(path) if model is not None else None
    assigned = clustering.assign(feats, loaded, STUDY_SCALED)
    out = ws.write(assigned.select("student_id", *STUDY_PER_TERM, "cluster"), "study_kmeans")
    ws.results.overwrite(out, "study_kmeans")
    return out


def kmeans_model_roundtrip(spark: SparkSession, data_dir: str, k: int = 4,
                           max_iter: int = 800) -> DataFrame:
    """Scores students with the fitted model and with its saved-and-loaded copy."""
    ws = Workspace(spark, "kmeans-roundtrip")
    feats, model, path = _study_model(spark, data_dir, ws, k, max_iter)
    loaded = clustering.load_model(path) if model is not None else None
    fitted = clustering.assign(feats, model, STUDY_SCALED, "cluster_fitted")
    both = clustering.assign(fitted, loaded, STUDY_SCALED, "cluster_loaded")
    return both.select("student_id", "cluster_fitted", "cluster_loaded")


def kmeans_assign_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the given spending centres and the distance to it."""
    feats = spend_features(spark, data_dir)
    assigned = clustering.assign_given(feats, SPEND_FEATURES, GIVEN_SPEND_CENTRES)
    return assigned.select("student_id", "cluster", F.sqrt("sq_distance").alias("distance"))


def kmeans_cost_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed squared distance to the nearest given spending centre."""
    return clustering.cost_given(spend_features(spark, data_dir), SPEND_FEATURES,
                                 GIVEN_SPEND_CENTRES)


def kmeans_fixed_start(spark: SparkSession, data_dir: str, k: int = 4,
                       steps: int = 20) -> DataFrame:
    """Reproducible K-Means on per-term spending features."""
    feats = spend_features(spark, data_dir)
    out = clustering.lloyd_fixed_start(feats, SPEND_FEATURES, k, steps)
    return out.select("student_id", "cluster", "sq_distance")


def cohort_spend_clusters(spark: SparkSession, data_dir: str, k: int = 5,
                          max_iter: int = 400) -> DataFrame:
    """A separate spending model per cohort 2013-2017 on raw total and frequency."""
    feats = spend_features(spark, data_dir).where(F.col("cohort").between(2013, 2017))
    assigned = clustering.per_group_clusters(feats, "cohort", range(2013, 2018),
                                             ["total_yuan", "frequency"], k, max_iter)
    return assigned.select("student_id", "cohort", "total_yuan", "frequency", "cluster")


def cohort_reading_clusters(spark: SparkSession, data_dir: str, k: int = 4,
                            max_iter: int = 200) -> DataFrame:
    """A separate reading-interest model per cohort 2013-2018 on loan days and total."""
    totals = library.borrow_totals(library.borrow_visits(read_table(spark, data_dir, "loans")))
    feats = library.with_cohort(totals).where(F.col("cohort").isin(*config.ANALYSED_COHORTS))
    assigned = clustering.per_group_clusters(feats, "cohort", config.ANALYSED_COHORTS,
                                             ["loan_days", "loan_total"], k, max_iter)
    return assigned.select("student_id", "cohort", "loan_days", "loan_total", "cluster")


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student with all three cluster ids (students in all three).

    The three clusterings are independent distributed fits; they are
    submitted together so that their small per-iteration jobs overlap.
    """
    events = spend_events_once(spark, data_dir)
    with ThreadPoolExecutor(max_workers=3) as pool:
        spend_f = pool.submit(spend_level_assignments, spark, data_dir, events=events)
        routine_f = pool.submit(routine_assignments, spark, data_dir, events=events)
        study_f = pool.submit(study_assignments, spark, data_dir)
        spend, routine, study = spend_f.result(), routine_f.result(), study_f.result()
    return (spend.select("student_id", F.col("cluster").alias("spend_cluster"))
            .join(routine.select("student_id", F.col("cluster").alias("routine_cluster")),
                  "student_id")
            .join(study.select("student_id", F.col("cluster").alias("study_cluster")),
                  "student_id"))


def cluster_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending-level, routine and study cluster ids side by side per student."""
    return cluster_labels(spark, data_dir)


def cluster_naming(spark: SparkSession, data_dir: str, k: int = 4,
                   max_iter: int = 800) -> DataFrame:
    """Study clusters tagged from very active to inactive reader by mean score.

    The score of a student is the sum of the three scaled study features.
    """
    assigned = study_assignments(spark, data_dir, k, max_iter)
    scored = assigned.withColumn("score", sum(F.col(c) for c in STUDY_SCALED))
    return name_clusters(scored, "score", READER_TAGS).select(
        "student_id", "cluster", "score", "cluster_rank", "tag")


def name_clusters(assigned: DataFrame, score: str, tags, cluster: str = "cluster") -> DataFrame:
    """Ranks clusters by mean score (highest first) and tags each row.

    Clusters beyond the tag list share its last tag.  The ranking runs over
    one row per cluster, so its single-partition window holds at most k rows.
    """
    means = assigned.groupBy(cluster).agg(F.avg(score).alias("_mean"))
    ranked = means.withColumn(
        "cluster_rank",
        F.row_number().over(Window.orderBy(F.col("_mean").desc(), F.col(cluster))))
    tag_expr = None
    for i, tag in enumerate(tags, start=1):
        cond = F.col("cluster_rank") == i
        tag_expr = F.when(cond, F.lit(tag)) if tag_expr is None else tag_expr.when(cond, F.lit(tag))
    ranked = ranked.withColumn("tag", tag_expr.otherwise(F.lit(tags[-1])))
    return assigned.join(F.broadcast(ranked.drop("_mean")), cluster)


KMEANS_ASSIGN_GIVEN_SQL = _given_assign_sql(PER_TERM_SPEND_SQL)
KMEANS_COST_GIVEN_SQL = _given_cost_sql(PER_TERM_SPEND_SQL)
