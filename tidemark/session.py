"""Session settings and shared work folders.

Jobs that write intermediate or exported tables put them under the shared
folder that the cluster names in ``spark.checkpoint.dir``.  A session that has
none gets a private folder only when it runs in local mode; on a cluster the
setting is required, because a machine-local folder is not visible to all
executors and does not survive their loss.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: The folders of tables that ``saved`` wrote in this process.
_SAVED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark", **conf) -> SparkSession:
    """A session configured the way the operators expect: UTC, ANSI, AQE."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sync jobs on a cluster")
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, reusing the configured folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Write a table under the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs one file read and not a
    recomputation, and tells the optimizer the table's true size.  A join with
    a saved table also gets shuffles of its own, which adaptive execution can
    split where one key has many rows; one that follows an aggregation can't be.
    ``codec`` compresses the files otherwise than the session's setting says.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _SAVED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned, once nothing is left that reads them; others stay."""
    for table in tables:
        if path := _SAVED.pop(table, None):
            fs, folder = hadoop_fs(table.sparkSession, path)
            fs.delete(folder, True)


def read_table(spark: SparkSession, root: str, name: str):
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small state file atomically: write aside, then rename.

    An existing file is never replaced; state that changes is written as a
    new file with a newer name instead.
    """
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # The store may refuse to rename onto a file that another writer has just published.
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
