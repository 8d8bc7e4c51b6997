"""K-Means clustering of per-student features.

Fitting uses ``pyspark.ml.clustering.KMeans``: every iteration is one
distributed pass that sums members per centre, and only the k centres travel
to the driver.  A fit stops when no centre moves by more than a tiny tolerance, which
sums that arrive in another order do not exceed (or at ``max_iter``): each centre is then its members'
mean and each student sits with the nearest centre.  Cluster ids are
renumbered by sorted centre so that equal models give equal ids.

Given centres, assignment and cost are plain column expressions with no join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.session import reliable_checkpoint

FEATURES = "features"


def assemble_features(df: DataFrame, cols: Sequence[str], output: str = FEATURES) -> DataFrame:
    """Casts the measures to double and packs them into a dense vector column."""
    casted = df.select(*df.columns, *[F.col(c).cast("double").alias(f"_f{i}")
                                      for i, c in enumerate(cols)])
    inputs = [f"_f{i}" for i in range(len(cols))]
    return (VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="error")
            .transform(casted).drop(*inputs))


def _relabel(raw: Column, order: Sequence[int]) -> Column:
    expr = None
    for new_id, old_id in enumerate(order):
        expr = (F.when(raw == old_id, F.lit(new_id)) if expr is None
                else expr.when(raw == old_id, F.lit(new_id)))
    return expr.cast("int") if expr is not None else raw.cast("int")


def centre_order(model: KMeansModel) -> list[int]:
    """Model cluster indexes sorted by their centres, coordinate by coordinate."""
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    return sorted(range(len(centres)), key=lambda i: centres[i])


def fit_kmeans(df: DataFrame, cols: Sequence[str], k: int, max_iter: int, seed: int = 42,
               tol: float = 1e-8) -> KMeansModel | None:
    """Fits K-Means on the columns; ``None`` when there are no rows.

    The assembled features are persisted for the iterations and released
    afterwards.
    """
    assembled = assemble_features(df.select(*cols), cols).select(FEATURES)
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if assembled.isEmpty():
            return None
        km = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, featuresCol=FEATURES,
                    predictionCol="_raw_cluster")
        return km.fit(assembled)
    finally:
        assembled.unpersist()


def assign(df: DataFrame, model: KMeansModel | None, cols: Sequence[str],
           output: str = "cluster") -> DataFrame:
    """Labels each row with its nearest centre, ids renumbered by sorted centre."""
    if model is None:
        return df.withColumn(output, F.lit(None).cast("int"))
    scored = model.transform(assemble_features(df, cols))
    return (scored.withColumn(output, _relabel(F.col("_raw_cluster"), centre_order(model)))
            .drop("_raw_cluster", FEATURES))


def kmeans_clusters(df: DataFrame, cols: Sequence[str], k: int = 4, max_iter: int = 800,
                    seed: int = 42, output: str = "cluster") -> tuple[DataFrame, KMeansModel | None]:
    """Fits on ``cols`` and returns every row with its cluster, plus the model."""
    model = fit_kmeans(df, cols, k, max_iter, seed)
    return assign(df, model, cols, output), model


def centres_frame(spark, model: KMeansModel, names: Sequence[str]) -> DataFrame:
    """The k centres as rows (cluster, one column per feature), ids as in :func:`assign`."""
    centres = model.clusterCenters()
    rows = [(new_id, *[float(v) for v in centres[old_id]])
            for new_id, old_id in enumerate(centre_order(model))]
    schema = "cluster int, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def squared_distance(cols: Sequence[str], centre: Sequence[float | Column]) -> Column:
    total = None
    for c, v in zip(cols, centre):
        term = F.pow(F.col(c).cast("double") - (v if isinstance(v, Column) else F.lit(float(v))), 2)
        total = term if total is None else total + term
    return total


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """struct(sq_distance, cluster) of the nearest centre; ties go to the smaller index."""
    candidates = [F.struct(squared_distance(cols, c).alias("sq_distance"),
                           F.lit(i).alias("cluster"))
                  for i, c in enumerate(centres)]
    return F.array_min(F.array(*candidates))


def assign_given(df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Each row's nearest given centre (ties to the smaller index) and its squared distance."""
    return (df.withColumn("_nearest", nearest_centre(cols, centres))
            .withColumn("cluster", F.col("_nearest.cluster").cast("int"))
            .withColumn("sq_distance", F.col("_nearest.sq_distance"))
            .drop("_nearest"))


def cost_given(df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """One row: the summed squared distance to the nearest centre, and the row count."""
    return (assign_given(df, cols, centres)
            .agg(F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("cost"),
                 F.count(F.lit(1)).alias("students")))


def cluster_summary(assigned: DataFrame, cols: Sequence[str], names: Sequence[str],
                    cluster: str = "cluster") -> DataFrame:
    """Per non-empty cluster: member mean (the centre), member count and cost.

    The per-cluster means are at most k rows, so broadcasting them back to the
    members is bounded by k.
    """
    means = (assigned.groupBy(cluster)
             .agg(*[F.avg(F.col(c).cast("double")).alias(n) for c, n in zip(cols, names)],
                  F.count(F.lit(1)).alias("members")))
    joined = assigned.select(cluster, *cols).join(F.broadcast(means), cluster)
    cost = joined.groupBy(cluster).agg(
        F.sum(squared_distance(cols, [F.col(n) for n in names])).alias("cost"))
    return means.join(cost, cluster).select(cluster, *names, "members", "cost")


def lloyd_fixed_start(df: DataFrame, cols: Sequence[str], k: int = 4, steps: int = 20,
                      order_by: str = "student_id") -> DataFrame:
    """Reproducible K-Means: fixed start and a fixed number of Lloyd steps.

    The start centres are the first k distinct feature vectors in order of
    ``order_by``.  Each step assigns every row to the nearest centre (ties to
    the smaller index) and moves each centre to its members' mean; an empty
    cluster keeps its centre.  Each step is one aggregation whose result is at
    most k rows.  The input is checkpointed once, so the steps re-read it
    instead of recomputing its lineage.  Returns every row with ``cluster``
    (from the last step) and ``sq_distance`` to its centre after that step.
    """
    data = reliable_checkpoint(df.select(order_by, *cols))
    first = (data.groupBy(*cols).agg(F.min(order_by).alias("_first"))
             .orderBy("_first").limit(k).collect())
    centres = [[float(r[c]) for c in cols] for r in first]
    if not centres:
        return data.withColumn("cluster", F.lit(None).cast("int")).withColumn(
            "sq_distance", F.lit(None).cast("double"))
    assigned = None
    for _ in range(steps):
        assigned = assign_given(data, cols, centres)
        means = (assigned.groupBy("cluster")
                 .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).collect())
        for row in means:
            centres[row["cluster"]] = [float(row[c]) for c in cols]
    labels = assigned.select(order_by, *cols, "cluster")
    dist = None
    for i, centre in enumerate(centres):
        d = squared_distance(cols, centre)
        dist = F.when(F.col("cluster") == i, d) if dist is None else dist.when(F.col("cluster") == i, d)
    return labels.withColumn("sq_distance", dist)


def save_model(model: KMeansModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> KMeansModel:
    return KMeansModel.load(path)


def per_group_clusters(df: DataFrame, group: str, groups: Iterable, cols: Sequence[str],
                       k: int, max_iter: int, seed: int = 42,
                       concurrent_fits: int = 4) -> DataFrame:
    """A separate K-Means model for each listed group value, results unioned.

    The input is checkpointed once and each group's fit reads only its rows.
    Each fit is a distributed job; up to ``concurrent_fits`` of them are
    submitted at once, so small groups do not leave the cluster idle while
    they iterate one after another.
    """
    data = reliable_checkpoint(df)
    values = list(groups)

    def fit_one(value):
        subset = data.where(F.col(group) == F.lit(value))
        return subset, fit_kmeans(subset, cols, k, max_iter, seed)

    with ThreadPoolExecutor(max_workers=max(1, min(concurrent_fits, len(values)))) as pool:
        fitted = list(pool.map(fit_one, values))
    parts = [assign(subset, model, cols) for subset, model in fitted if model is not None]
    if not parts:
        return data.withColumn("cluster", F.lit(None).cast("int")).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def features_array(df: DataFrame, column: str = FEATURES) -> DataFrame:
    """Vector column as ``array<double>``, for sinks that take no vectors."""
    return df.withColumn(column, vector_to_array(F.col(column)))
