"""Session settings and shared work folders.

Jobs that write intermediate topics, keyed tables or streaming state put them
under the folder named by ``spark.checkpoint.dir``: on a cluster that is shared
storage every executor can reach, so a lost executor never loses written state.
Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job in this library assumes: UTC time, adaptive query
# execution with skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's rows in a join even where what follows then needs a shuffle of its own.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state on local disk of each executor, checkpointed with the query.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "rowtide", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's recommended settings.

    Master and shuffle partitions are set only when given; otherwise those of
    the submit command or of Spark's own configuration hold.
    """
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). A local session without one gets a new temporary folder; a
    cluster session without one is an error, because a machine-local folder
    would vanish with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rowtide jobs")
    root = tempfile.mkdtemp(prefix="rowtide-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    fs, folder = _located(spark, path)
    fs.mkdirs(folder)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back, so that several readers do not repeat its work."""
    path = os.path.join(new_run_folder(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(spark: SparkSession, path: str):
    """The file system that Spark resolves a path to, and the path there."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty if it is missing."""
    fs, path = _located(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this process wrote (callers guarantee that)."""
    fs, path = _located(spark, folder)
    fs.delete(path, True)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, where = _located(spark, path)
    if not fs.exists(where):
        return None
    return spark.read.text(path, wholetext=True).first()[0]


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see either the old text or the new one.

    The text is written beside its place and moved there in one step, which
    replaces a file of that name.
    """
    jvm = spark.sparkContext._jvm
    fs, where = _located(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(where.getParent(), f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        draft.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fs.makeQualified(draft), fs.makeQualified(where), options)
