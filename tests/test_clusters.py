"""Clustering jobs: the cluster laws, the given-centre arithmetic and a known answer."""

import math
from collections import defaultdict

import pytest

from campuslens.operators import clustering
from campuslens.plans import clusters as C
from campuslens.plans import library as L
from campuslens.plans import payments as P
from tests.compare import assert_same


def assert_cluster_law(rows, key, features, k, group=None):
    """Ids in 0..k-1, and each row nearest to the mean of its own cluster."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[group] if group else None].append(r)
    for members in groups.values():
        by_cluster = defaultdict(list)
        for r in members:
            assert 0 <= r["cluster"] < k
            by_cluster[r["cluster"]].append([float(features[r[key]][i])
                                             for i in range(len(features[r[key]]))])
        means = {c: [sum(v[i] for v in vs) / len(vs) for i in range(len(vs[0]))]
                 for c, vs in by_cluster.items()}
        for r in members:
            x = features[r[key]]
            own = sum((a - b) ** 2 for a, b in zip(x, means[r["cluster"]]))
            best = min(sum((a - b) ** 2 for a, b in zip(x, m)) for m in means.values())
            assert own <= best + 1e-9 * max(1.0, best)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    import os
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _per_term(spark, data_dir):
    return {r.student_id: (r.total_per_term, r.frequency_per_term)
            for r in P.per_term_spend(spark, data_dir).collect()}


def test_spend_level_law(spark, tables):
    rows = [r.asDict() for r in C.spend_level_clusters(spark, tables).collect()]
    assert_cluster_law(rows, "student_id", _per_term(spark, tables), 4)
    totals = {r.student_id: (r.total_yuan, r.frequency)
              for r in P.spend_totals(spark, tables).collect()}
    assert {r["student_id"] for r in rows} == set(totals)


def test_routine_law(spark, tables):
    rows = [r.asDict() for r in C.routine_clusters(spark, tables).collect()]
    feats = {r["student_id"]: [r[c] for c in C.ROUTINE_FEATURES] for r in rows}
    assert_cluster_law(rows, "student_id", feats, 4)


def test_study_law_on_scaled_features(spark, tables):
    rows = [r.asDict() for r in C.study_clusters(spark, tables).collect()]
    scaled = {r.student_id: [r[c] or 0.0 for c in C.STUDY_SCALED]
              for r in L.study_features(spark, tables).collect()}
    assert_cluster_law(rows, "student_id", scaled, 4)


def test_cohort_clusters_law_within_cohort(spark, tables):
    rows = [r.asDict() for r in C.cohort_spend_clusters(spark, tables).collect()]
    feats = {r["student_id"]: (r["total_yuan"], r["frequency"]) for r in rows}
    assert {r["cohort"] for r in rows} <= set(range(2013, 2018))
    assert_cluster_law(rows, "student_id", feats, 5, group="cohort")
    rows = [r.asDict() for r in C.cohort_reading_clusters(spark, tables).collect()]
    feats = {r["student_id"]: (r["loan_days"], r["loan_total"]) for r in rows}
    assert_cluster_law(rows, "student_id", feats, 4, group="cohort")


def test_centres_are_member_means(spark, tables):
    centres = C.spend_cluster_centres(spark, tables).collect()
    feats = _per_term(spark, tables)
    assert sum(c.members for c in centres) == len(feats)
    everyone = [sum(v[i] for v in feats.values()) / len(feats) for i in range(2)]
    single_cost = sum((a - everyone[0]) ** 2 + (b - everyone[1]) ** 2 for a, b in feats.values())
    assert sum(c.cost for c in centres) <= single_cost + 1e-6


def test_roundtrip_scores_equal(spark, tables):
    rows = C.kmeans_model_roundtrip(spark, tables).collect()
    assert rows and all(r.cluster_fitted == r.cluster_loaded for r in rows)


def test_given_centres_match_sql(spark, sf001):
    assert_same(C.kmeans_assign_given(spark, sf001), sf001, C.KMEANS_ASSIGN_GIVEN_SQL)
    assert_same(C.kmeans_cost_given(spark, sf001), sf001, C.KMEANS_COST_GIVEN_SQL)


def test_fixed_start_matches_a_plain_lloyd_loop(spark, tables):
    feats = sorted(_per_term(spark, tables).items())
    centres = []
    for _, x in feats:
        if x not in centres:
            centres.append(x)
        if len(centres) == 4:
            break
    centres = [list(c) for c in centres]

    def nearest(x):
        d = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centres]
        return d.index(min(d))

    for _ in range(20):
        labels = {s: nearest(x) for s, x in feats}
        for i in range(len(centres)):
            members = [x for s, x in feats if labels[s] == i]
            if members:
                centres[i] = [sum(m[j] for m in members) / len(members) for j in range(2)]
    got = {r.student_id: (r.cluster, r.sq_distance)
           for r in C.kmeans_fixed_start(spark, tables).collect()}
    for s, x in feats:
        cluster, sq = got[s]
        assert cluster == labels[s]
        want = sum((a - b) ** 2 for a, b in zip(x, centres[cluster]))
        assert math.isclose(sq, want, rel_tol=1e-9, abs_tol=1e-9)


def test_two_groups_of_points(spark):
    # Made-up points on the diagonal: two groups of four, 1 apart.
    values = [2.0, 3.0, 4.0, 5.0, 40.0, 41.0, 42.0, 43.0]
    df = spark.createDataFrame([(v, v, v) for v in values], "x double, y double, z double")
    model = clustering.fit_kmeans(df, ["x", "y", "z"], k=2, max_iter=20, seed=1)
    centres = sorted(tuple(round(float(v), 9) for v in c) for c in model.clusterCenters())
    assert centres == [(3.5, 3.5, 3.5), (41.5, 41.5, 41.5)]
    frame = clustering.centres_frame(spark, model, ["cx", "cy", "cz"]).orderBy("cluster").collect()
    assert [(r.cluster, round(r.cx, 9)) for r in frame] == [(0, 3.5), (1, 41.5)]
    labels = {r.x: r.cluster for r in clustering.assign(df, model, ["x", "y", "z"]).collect()}
    assert labels[2.0] == labels[5.0] == 0 and labels[40.0] == labels[43.0] == 1
    cost = clustering.cluster_summary(clustering.assign(df, model, ["x", "y", "z"]),
                                      ["x", "y", "z"], ["cx", "cy", "cz"]).agg({"cost": "sum"})
    assert cost.collect()[0][0] == pytest.approx(30.0)


def test_assign_given_breaks_ties_to_smaller_index(spark):
    # A made-up point exactly between two centres.
    df = spark.createDataFrame([(1.0, 0.0)], "a double, b double")
    out = clustering.assign_given(df, ["a", "b"], [(0.0, 0.0), (2.0, 0.0)]).collect()[0]
    assert out.cluster == 0 and out.sq_distance == 1.0
