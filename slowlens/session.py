"""Session helpers: time zone, shared work folders and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Folders that lineage cuts of this process wrote and that are still there.
_cuts: list[str] = []


def use_utc(spark: SparkSession) -> None:
    """Times in the log are UTC; ISO formatting and day bins must not shift.

    Of a key that occurs twice in a JSON object, the last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir``; when the session names none, the
    checkpoint folder already set on the context is used. A local session may
    do without either and gets a folder under its SQL warehouse; on a cluster
    that could be one machine's disk, so there it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_slowlens_work"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/slowlens/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in a fresh folder under the shared root.

    Used where a result feeds several sinks or a merge reads and writes the
    same table: the plan runs once, later readers get columnar files with the
    same schema, and a lost executor does not force a recomputation from the
    raw landing files.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, f"lineage-{label}")
    _cuts.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the folders that lineage cuts wrote inside it.

    Results that read them must be written before the block ends.
    """
    first = len(_cuts)
    try:
        yield
    finally:
        for path in _cuts[first:]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        del _cuts[first:]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Give a finished folder its final name in one step, so readers see all of it or nothing."""
    source, final = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (staged, target))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, final):
        raise OSError(f"could not publish {staged} as {target}")
