"""Session helpers: building a tuned session and materialising intermediate results."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings every analysis relies on: UTC wall clock (timestamps are zone-less anyway), adaptive
# execution for runtime coalescing and skew splitting, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Raised when tables or stream state of lasting folders change their layout.
STATE_VERSION = 2

# Intermediate tables that this process wrote, in order.
_written: list[str] = []


def build_session(master: str | None = None, app_name: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings above; an explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for state or outputs of one run."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass explicit output and checkpoint paths instead"
        )
    return f"{root.rstrip('/')}/quarry/{purpose}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder where results and state of ``purpose`` over ``source`` stay from one run to the next.

    It lies below the shared folder that spark.checkpoint.dir names, and depends on nothing but the
    two arguments, so a rerun replaces its tables and a restarted stream goes on where it stopped.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output folder instead")
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/quarry/{purpose}-v{STATE_VERSION}-{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse by several later plans.

    The rows are written as Parquet below the shared checkpoint folder and read back: later
    readers prune columns, see exactly the same rows (even for plans with sampled range
    boundaries), and survive lost executors because the lineage is cut.  The folder is removed
    when the session's JVM ends.  Without a configured folder this raises, rather than fall
    back to executor-local storage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    _remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """``materialize`` what ``step`` returns, then remove the tables that were written on the way there.

    So a long chain of steps holds no more than their results and the intermediate tables of one.
    """
    before = len(_written)
    result = materialize(step())
    for path in _written[before:-1]:
        _hadoop_file(spark, path)[0].delete(_hadoop_file(spark, path)[1], True)
    del _written[before:-1]
    return result


def _hadoop_file(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it knows it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    """Let the file system that holds ``path``, which this run wrote, delete it when the JVM ends."""
    system, folder = _hadoop_file(spark, path)
    system.deleteOnExit(folder)
    _written.append(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured shuffle width, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
