"""Run settings and shared storage locations.

Intermediate tables go to the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach, so a lost executor or a restarted job finds the same
files. A local session without that setting gets a private temporary folder; a cluster
session must set it. Published tables go to ``spark.quarry.warehouse.dir``, so that the
other folder can be cleared; without that setting they share it.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Run date and load time used for reproducible runs and comparisons.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)
DEFAULT_LOAD_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0)


@dataclasses.dataclass(frozen=True)
class RunSettings:
    """What one warehouse run depends on besides its inputs.

    ``as_of`` stands in for today's date (future birth dates, checks) and
    ``load_time`` stamps every silver row of the run.
    """

    as_of: _dt.date = DEFAULT_AS_OF
    load_time: _dt.datetime = DEFAULT_LOAD_TIME

    @classmethod
    def now(cls) -> RunSettings:
        """Settings for a live run: today's date and the current time, captured once."""
        now = _dt.datetime.now().replace(microsecond=0)
        return cls(as_of=now.date(), load_time=now)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir``. Only a local session without it gets
    a fresh temporary folder, which is also registered as the checkpoint
    folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="quarry-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """The folder for published tables: ``spark.quarry.warehouse.dir``, or else the shared folder."""
    configured = spark.conf.get("spark.quarry.warehouse.dir", None)
    return configured.rstrip("/") if configured else shared_dir(spark)


#: Join settings of :func:`hash_joins`: how large a partition may be that a join holds as a hash
#: table, and from what size on a partition that a frequent key fills is split.
_JOIN_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def hash_joins(spark: SparkSession) -> None:
    """Let lookups hash the small side of a join instead of sorting both, unless the session has settings of its own.

    A sort holds all lines of a frequent key, such as a customer with a tenth of the sales, in
    one task's memory or spills them; a hashed lookup passes them through.
    """
    for name, value in _JOIN_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/quarry/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
