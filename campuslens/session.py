"""Session settings and the shared working folder.

Jobs that write tables, save models or keep streaming state do so under the
folder that ``spark.checkpoint.dir`` names.  On a cluster that setting must
point at shared storage (HDFS, S3, ...) so that a lost executor or a restarted
job finds the files again.  Only when it is unset, as in a local session, a
private folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for a session that runs these jobs; a cluster deployment sets its
# own partition counts and memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # MLlib's FP-Growth and rule derivation shuffle RDDs of item arrays.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Streaming state (one row per open event) off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "campuslens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``; if the session has none, a local session
    gets a private folder (registered so that ``DataFrame.checkpoint`` works
    too) and a cluster session is refused.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir returns <root>/<application uuid>.
            root = current.rsplit("/", 1)[0]
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="campuslens-")
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...): executors "
                "on other machines cannot reach a folder local to this one")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_folder(spark: SparkSession) -> str | None:
    """The shared folder for tables that last between runs: ``spark.campuslens.warehouse``."""
    folder = spark.conf.get("spark.campuslens.warehouse", None)
    return folder.rstrip("/") if folder else None


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of one job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/campuslens/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the checkpoint folder and cuts its lineage.

    A lost executor then re-reads the files instead of recomputing the
    chain.  The checkpoint folder is set up first if the session has none.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
