"""Spark session helpers shared by jobs, tests and command-line entry points."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_fallback_roots: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "roofkit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions are coalesced at runtime and the
    partition of a hot site is split in skewed sort-merge joins.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting points at shared storage and is used as is (a
    checkpoint folder already set on the Spark context counts too).  Only when
    neither is set (local runs and tests) is a scratch folder made, once per
    Spark context.
    """
    root = (spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        key = id(spark.sparkContext)
        if key not in _fallback_roots:
            _fallback_roots[key] = tempfile.mkdtemp(prefix="roofkit-ckpt-")
        root = _fallback_roots[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str) -> str:
    """A fixed folder under the shared checkpoint root where a job's outputs live.

    Re-running the job replaces what it wrote there before.
    """
    return f"{checkpoint_root(spark)}/outputs/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


@contextmanager
def new_folder_for(spark: SparkSession, target: str) -> Iterator[str]:
    """A new folder to fill, which takes the place of ``target`` once the block ends without an error.

    What ``target`` held moves to ``<target>.before-<id>`` and is not deleted.
    After an error the new folder goes and ``target`` is as it was.
    """
    target, run = target.rstrip("/"), uuid.uuid4().hex[:12]
    path = spark._jvm.org.apache.hadoop.fs.Path
    new, place, before = path(f"{target}.new-{run}"), path(target), path(f"{target}.before-{run}")
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        yield new.toString()
        replaced = fs.exists(place)
        if replaced and not fs.rename(place, before):
            raise OSError(f"cannot move {target} aside")
        if not fs.rename(new, place):
            if replaced:
                fs.rename(before, place)
            raise OSError(f"cannot move the new output to {target}")
    except BaseException:
        fs.delete(new, True)
        raise
