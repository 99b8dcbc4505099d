"""Where jobs keep their state, and the small helpers that write it safely.

All state (split tables, landed batches, rejects, models, registry, run log,
commits, streaming checkpoints) lives under one root on shared storage:
``spark.checkpoint.dir`` when the cluster names one, else the SQL warehouse.
Each dataset gets its own workspace below that root, keyed by its location,
so jobs over different datasets never mix state.
"""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


STATE_DIR_CONF = "spark.txscore.stateDir"


def state_root(spark: SparkSession) -> str:
    """Shared folder for everything the jobs write.

    ``spark.txscore.stateDir`` names it explicitly; otherwise it lies under the
    cluster's ``spark.checkpoint.dir``, else under the SQL warehouse.  On a cluster,
    a warehouse on a local disk is refused: executors elsewhere could not read it.
    """
    explicit = spark.conf.get(STATE_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and urlparse(root).scheme in ("", "file"):
            raise ValueError(f"{root} is local to one machine: set spark.checkpoint.dir or {STATE_DIR_CONF} "
                             "to a folder that all executors share")
    return root.rstrip("/") + "/txscore"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet to a new folder under the shared state root and read it back.

    This cuts the lineage, gives the planner true sizes, and survives lost executors.  The folder stays:
    the frame returned reads from it whenever it is used.
    """
    path = f"{state_root(df.sparkSession)}/_intermediate/{new_id(name)}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` and MLlib a checkpoint folder if the session has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(state_root(spark) + "/_checkpoints")


# Version of the state layout; a new layout starts from fresh workspaces.
STATE_LAYOUT = 3


def workspace(spark: SparkSession, data_dir: str) -> str:
    """Workspace folder of one dataset, stable across jobs and sessions."""
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{state_root(spark)}/v{STATE_LAYOUT}/ws-{key}"


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A text that changes when any file of a table does: over names, sizes and times, reading no content."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    n, size, digest = files.agg(F.count("*"), F.sum("length"),
                                F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{n}-{size}-{digest}"


def new_id(prefix: str) -> str:
    """A fresh identifier for a run, model or output folder."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or return None when nothing was written there yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
        if schema is None:
            df.schema  # forces resolution so a missing path raises here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a state table; an absent table reads as empty with the given schema."""
    df = read_or_none(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def append_new(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows whose key is not yet in the table at ``path``; return those rows.

    Replaying the same write appends nothing, which makes run logs, registries
    and ledgers safe to rewrite after a failed or repeated job.  The existing
    files are listed once, when the check is planned, so a retried task and
    the returned frame both see the table as it was before this append.
    """
    spark = rows.sparkSession
    existing = read_or_none(spark, path, rows.schema)
    if existing is not None:
        rows = rows.join(existing.select(*key).distinct(), key, "left_anti")
    rows.write.mode("append").parquet(path)
    return rows
