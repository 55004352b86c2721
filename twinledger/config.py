"""Run configuration and session-level settings.

A regression run covers a set of markets (BSP codes) over a range of days, and
compares the candidate system's output tree with a stored baseline tree.  The
defaults describe the standard replay campaign; every job accepts its own
``RunConfig`` so a campaign is changed by passing another one.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Markets replayed by the standard campaign.
DEFAULT_MARKETS = ("QX", "ZV", "KT", "NR", "WB", "HJ")
# First and last run day of the standard campaign, inclusive.
DEFAULT_FIRST_DAY = dt.date(2026, 3, 2)
DEFAULT_LAST_DAY = dt.date(2026, 3, 29)
# Market and day used for single-scope reports.
DEFAULT_MARKET = "QX"
DEFAULT_DAY = dt.date(2026, 3, 16)
DEFAULT_PERIOD = "2026032"

# Root of the candidate system's output tree; a region folder
# ('AsiaPacific' or 'Europe') follows it, then market/day/name.
CANDIDATE_ROOT = "/srv/bspout/online"
# Root of the stored baseline tree; market/day/name follows it.
BASELINE_ROOT = "/srv/bspout/baseline/r7"
# Region folders that sit between the candidate root and the market folder.
REGION_FOLDERS = ("AsiaPacific", "Europe")

# Record widths of the two fixed-width formats.
RECORD_WIDTH = {"HOT": 136, "CSI": 168}

# Spark settings read by twinledger (all optional).
OUTPUT_DIR_CONF = "twinledger.output.dir"
SCAN_CHUNK_CONF = "twinledger.scan.chunkLines"
DEFAULT_SCAN_CHUNK = 1 << 14


@dataclass(frozen=True)
class RunConfig:
    """Scope and layout of one regression campaign."""

    markets: tuple[str, ...] = DEFAULT_MARKETS
    first_day: dt.date = DEFAULT_FIRST_DAY
    last_day: dt.date = DEFAULT_LAST_DAY
    market: str = DEFAULT_MARKET
    day: dt.date = DEFAULT_DAY
    candidate_root: str = CANDIDATE_ROOT
    baseline_root: str = BASELINE_ROOT
    regions: tuple[str, ...] = field(default=REGION_FOLDERS)


DEFAULT_RUN = RunConfig()


def scan_chunk_lines(spark: SparkSession) -> int:
    """Line-number span of one chunk in segmented scans (see operators.scan)."""
    value = spark.conf.get(SCAN_CHUNK_CONF, None)
    return int(value) if value else DEFAULT_SCAN_CHUNK


def shared_dir(spark: SparkSession) -> str:
    """A folder every executor can reach, for results and stored intermediates.

    Uses ``twinledger.output.dir`` if set, else a folder under the cluster's
    ``spark.checkpoint.dir``.  A local session without either gets a fresh
    local folder, recorded in the session so later calls reuse it; any other
    session must name a shared folder.
    """
    out = spark.conf.get(OUTPUT_DIR_CONF, None)
    if out:
        return out.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared:
        out = shared.rstrip("/") + "/twinledger"
    elif re.match(r"local($|\[)", spark.sparkContext.master):
        out = tempfile.mkdtemp(prefix="twinledger-")
    else:
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    spark.conf.set(OUTPUT_DIR_CONF, out)
    return out


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Folders that ``materialize`` has made in this process and not yet removed.
_stored: list[str] = []


def materialize(df: DataFrame, name: str = "stored") -> DataFrame:
    """Store ``df`` as Parquet in the shared folder and return the stored table.

    For an intermediate with several readers: they read the columns they need
    instead of recomputing it, and a lost executor does not send the job back
    to the raw input.  The folder is removed at the end of the enclosing
    ``temporary_tables`` block, else when the session's JVM ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    _stored.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` stores inside the block when it ends.

    For one step of a long job: write the step's result inside the block.
    """
    before = len(_stored)
    try:
        yield
    finally:
        while len(_stored) > before:
            folder = spark._jvm.org.apache.hadoop.fs.Path(_stored.pop())
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
