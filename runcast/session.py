"""Session-level helpers: where durable intermediate tables and stream
checkpoints live.

Jobs never invent a machine-local folder.  They read the shared folder the
cluster names in ``spark.checkpoint.dir`` and create uniquely named
sub-folders below it, so a lost executor or a restarted driver still finds
everything it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from runcast.sources.sinks import write_table


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # On a single machine, the session's warehouse can hold them.
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write intermediates"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/runcast/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a fresh folder under the
    shared checkpoint folder and return a DataFrame that reads it back.

    Recomputation after a lost executor starts from the table rather than
    from the raw inputs, and the read-back is split by bytes
    (``spark.sql.files.maxPartitionBytes``), so a small intermediate becomes
    a few tasks and a large one stays spread over the cluster."""
    return write_table(df, run_folder(df.sparkSession, "stage"))


def row_tasks(df: DataFrame, rows: int = 200_000) -> int:
    """How many partitions hold ``df`` at about ``rows`` rows each. Counting
    an input table reads only the footers of its files."""
    return max(1, -(-df.count() // rows))


def small_values(df: DataFrame, column: str, limit: int = 100_000) -> list:
    """Collect the distinct values of one column of a small dimension
    (class labels, sensor names) to the driver, failing loudly if the
    dimension is larger than ``limit`` instead of silently pulling a fact
    table through the driver."""
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(r[0] for r in rows if r[0] is not None)


def ship_with_tasks(module) -> None:
    """Serialise ``module``'s functions by value when they run inside
    Python workers, so executors need no installed copy of this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
