"""Session helpers: the shared folder, per-run output folders and the runs log.

Jobs never delete or overwrite what is already stored. Each run writes into a
new folder below ``<shared>/reelhouse/<job>/<hash of the input>/runs/``, and
when it has finished appends a row to that job's runs log; the latest
finished run is the current output, so a rerun replaces earlier outputs
without removing them. Old runs are left for a retention policy to prune.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, and the context's checkpoint folder.

    It is ``spark.checkpoint.dir`` when set. Otherwise the parent of a
    checkpoint folder already set on the context is used, and failing that, in
    local mode only, a folder below the session's warehouse; the context's
    checkpoint folder is then set below it, so that ``DataFrame.checkpoint``
    and ALS checkpointing work. On a cluster a missing setting is an error, as
    executors might not see each other's files.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if conf:
        base = conf.rstrip("/")
    elif current:
        base = current.rstrip("/").rsplit("/", 1)[0]
    elif sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        base = f"{warehouse}/_reelhouse_shared"
    if not current:
        sc.setCheckpointDir(f"{base}/checkpoints")
    return base


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of one job for one input location."""
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/reelhouse/{job}/{tag}"


def fresh_dir(base: str) -> str:
    """A folder below ``base`` that no earlier run used: UTC time plus a random suffix."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str, source: str) -> str:
    """This run's output folder below the job's ``runs`` folder."""
    return fresh_dir(f"{job_dir(spark, job, source)}/runs")


def _runs_log(spark: SparkSession, job: str, source: str) -> str:
    return f"{job_dir(spark, job, source)}/runs_log"


def record_run(spark: SparkSession, job: str, source: str, run_dir: str) -> None:
    """Append the finished run to the job's runs log (append only, nothing replaced)."""
    row = [(job, source, run_dir, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    schema = "job string, source string, run_dir string, finished_at timestamp_ntz"
    log = spark.createDataFrame(row, schema).coalesce(1)
    log.write.mode("append").parquet(_runs_log(spark, job, source))


def runs(spark: SparkSession, job: str, source: str) -> DataFrame:
    """The finished runs of a job for an input, newest first."""
    return spark.read.parquet(_runs_log(spark, job, source)).orderBy(F.desc("finished_at"))


def latest_run(spark: SparkSession, job: str, source: str) -> str | None:
    """Folder of the latest finished run, or None when the job never finished."""
    try:
        first = runs(spark, job, source).select("run_dir").first()
    except AnalysisException:
        return None
    return None if first is None else first[0]
