"""Session-level helpers: shared scratch folders and table loading.

Jobs never invent machine-local temporary folders.  Anything a job writes on
its own behalf (staged copies, exports, checkpoints, saved models) goes under
the shared folder the cluster names in ``spark.checkpoint.dir``.  When that
setting is absent the job falls back to the session's warehouse folder, which
is the cluster's table storage, and records the choice as the checkpoint
folder so that later ``checkpoint()`` calls agree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SCRATCH_SUBFOLDER = "_quarry_scratch"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate output, setting it only where unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + SCRATCH_SUBFOLDER
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job.

    Nothing is created here; writers create the folder.  Because the name is new,
    an overwrite into it can only replace output of this same run.
    """
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session sharing this one's data and cache whose column names are case-sensitive.

    The setting lives on the new session only, so it cannot leak to other jobs.
    """
    other = spark.newSession()
    other.conf.set("spark.sql.caseSensitive", "true")
    return other


#: Rows for one partition, about, when a job decides how many there are.
PARTITION_ROWS = 1_000_000


def partitions_for(df: DataFrame) -> int:
    """The session's number of shuffle partitions, or more if they would hold over PARTITION_ROWS rows each."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // PARTITION_ROWS))
