"""Session creation and the shared work folder that jobs write into."""

from __future__ import annotations

import contextlib
import contextvars
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions are coalesced and skewed
    join partitions split at run time; the session time zone is UTC because every
    timestamp in the inputs is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# With these a task reads and holds some hundred thousand rows, however large the tables are.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}
ROWS_PER_PARTITION = 500_000


def small_task_session(spark: SparkSession, rows: int) -> SparkSession:
    """A session with ``spark``'s settings, but tasks whose memory does not grow with the
    tables, of which the largest has ``rows`` rows.

    Spark sizes tasks by compressed bytes.  Ids compress so well that a task of the usual
    size would sort and hash many millions of them at once.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    for name, value in SMALL_TASKS.items():
        session.conf.set(name, value)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION))
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def work_dir(spark: SparkSession) -> str:
    """The shared folder where jobs keep outputs, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh temporary folder of its own; a cluster session without it
    is refused, because a machine-local folder is not visible to other executors.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="marketlens-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


_temporary: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("temporary", default=None)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the work folder that no earlier run has used."""
    path = f"{work_dir(spark)}/marketlens/{job}/{uuid.uuid4().hex}"
    if (made := _temporary.get()) is not None:
        made.append(path)
    return path


@contextlib.contextmanager
def temporary_runs(spark: SparkSession) -> Iterator[None]:
    """Remove at the block's end the run folders that jobs started in it, intermediate tables
    and outputs without a folder of their own alike.

    Results are read from these folders, so save what is needed inside the block.  Folders of
    earlier runs, other threads and other programs stay, as does everything that was written
    to a folder given by the caller.
    """
    token = _temporary.set([])
    try:
        yield
    finally:
        made = _temporary.get()
        _temporary.reset(token)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
