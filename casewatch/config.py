"""Run-time settings shared by all jobs: the default run time, session
settings that suit the workload, and the shared folder for intermediate and
published data."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Run time used when a caller gives none: a naive local timestamp.
DEFAULT_AS_OF = dt.datetime(2022, 1, 26, 12, 0)


def session_settings(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings for a session that runs these jobs.

    Adaptive execution re-plans joins from run-time sizes, coalesces small
    shuffle partitions and splits skewed ones; windows and aggregations here
    are keyed by location, so skew comes from unusually large locations.

    ``shuffle_partitions`` is the starting count before coalescing: about
    the shuffled bytes of the largest stage divided by 128 MiB (for a year
    of county lines collapsed per file, a few hundred on a large cluster).
    Scan splits of 256 MiB keep the task count of a full-table read in the
    hundreds of thousands rather than millions; post-shuffle partitions aim
    at 128 MiB so that a partition's window buffer fits executor memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job outputs.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh private folder, which is then also registered
    as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a folder that "
            "every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="casewatch-")
    sc.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder."""
    return f"{shared_dir(spark)}/casewatch/{name}-{uuid.uuid4().hex[:12]}"


def as_of_key(as_of: dt.datetime) -> str:
    """Folder-safe text for a run time, such as ``20220126T120000``."""
    return as_of.strftime("%Y%m%dT%H%M%S")
