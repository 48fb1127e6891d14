"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a "small" side is no longer broadcast and the join falls
# back to a shuffle that AQE may still turn into a broadcast at run time.
DEFAULT_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Job outputs, restart markers and materialised intermediates live below it,
    so every executor and a restarted driver see the same files.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs"
        )
    spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str, *params) -> str:
    """A stable folder for one job, input folder, parameter set and library version.

    Reruns with the same parameters find their state there, also after new
    files have arrived.
    """
    from wattmap import __version__

    digest = hashlib.sha1("|".join([__version__, data_dir, *map(str, params)]).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/wattmap/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for intermediates of one run."""
    return f"{shared_dir(spark)}/wattmap/_runs/{job}-{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for intermediates, removed when the block ends."""
    path = run_dir(spark, job)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    Meant for fixed-size reference data (lookups, boundary edges). The frame is
    cached so that the check and the join share one computation; the check
    reads at most ``max_rows + 1`` rows. Beyond the bound the frame is returned
    as it is and the join shuffles (AQE may still broadcast it once the real
    size is known).
    """
    df = df.cache()
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def in_ranges(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out in ranges of the columns, for writing a table partitioned by the first one.

    A partition gets few files and a large one several tasks. The number of
    ranges is given, because Spark would otherwise merge small ones into one
    task, which then writes the files of all partitions one after the other.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *columns)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` (a folder of this run) and read it back.

    Cuts lineage so that a lost executor re-reads finished work instead of
    recomputing it, and lets several reports share one computation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
