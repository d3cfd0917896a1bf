"""Where jobs read their inputs and keep the tables they write.

Inputs are Parquet tables named ``<data_dir>/<name>.parquet``.  Tables that a
job writes live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that they survive the loss of any executor and
can cut long lineages.  Each run takes a fresh sub-folder; nothing is ever
written into, or removed from, a folder the caller did not hand over.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without the setting a private temporary folder is
    created and registered as the checkpoint folder, so that tests and laptops
    work; a cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage "
                "(HDFS, S3, ...) so that job state survives executor loss"
            )
        root = tempfile.mkdtemp(prefix="lakeshore-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run's tables."""
    return f"{shared_root(spark)}/lakeshore-runs/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, S3, ...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` on its file system unless it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files below ``path`` (recursively), skipping hidden and marker files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if suffix and not name.endswith(suffix):
            continue
        out.append(status.getPath().toString())
    return sorted(out)
