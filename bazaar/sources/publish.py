"""Publishing named results as CSV folders and reading them back.

Each result is written by the executors to ``root/<name>`` as headered
CSV (no index column), replacing earlier output; rows are counted by an
observation during the write.  A result counts as published only when its
folder holds the ``_SUCCESS`` marker of a committed write, so a folder left
half-written by a stopped run is treated as missing and replaced.

Every batch records one manifest row per result (name, status, rows),
finishes even when a result fails, writes the manifest to a new folder
``root/_manifests/<YYYYmmdd_HHMMSS>-<id>``, and only then raises if
anything failed.  Result folders are replaced on purpose: publishing a
result means overwriting its previous version.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar.session import join_path
from bazaar.sources.files import exists
from bazaar.tables import Tables

log = logging.getLogger(__name__)

# Text keeps its padding, and wall-clock times their microseconds.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
MANIFEST_SCHEMA = "name string, status string, rows bigint"
REVENUE_BY_STATE_SCHEMA = "state string, total_revenue decimal(28,2)"


class PublishError(RuntimeError):
    """Raised after a publishing batch in which some results failed."""

    def __init__(self, failed: list[str], manifest: DataFrame):
        super().__init__(f"results failed to publish: {failed}")
        self.failed = failed
        self.manifest = manifest


def export_csv(df: DataFrame, root: str, name: str) -> int:
    """Write ``df`` to ``root/name`` as headered CSV, overwriting; returns the rows written.

    NULL is an empty field.  In a single column that would be a blank line, which readers skip, so
    there it is an empty text in quotes.
    """
    seen = Observation(f"publish_{name}")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    null = '""' if len(df.columns) == 1 else ""
    observed.write.mode("overwrite").options(header=True, nullValue=null, **CSV_OPTIONS).csv(join_path(root, name))
    return int(seen.get["rows"])


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    """True when ``root/name`` holds a complete, committed write."""
    return exists(spark, join_path(root, name, "_SUCCESS"))


def _publish(
    t: Tables,
    root: str,
    results: dict[str, Callable[[Tables], DataFrame]],
    names: Sequence[str] | None,
    skip_present: bool,
) -> DataFrame:
    spark = t.spark
    manifest, failed = [], []
    names = names or list(results)
    present = {name for name in names if skip_present and is_published(spark, root, name)}
    # A single result reads only the columns that it needs.
    with t.kept() if len(names) - len(present) > 1 else nullcontext(t) as tables:
        for name in names:
            if name in present:
                manifest.append((name, "skipped", None))
                continue
            try:
                rows = export_csv(results[name](tables), root, name)
                manifest.append((name, "written", rows))
            except Exception:  # a failing result is recorded and the batch goes on
                log.exception("publishing %s failed", name)
                manifest.append((name, "failed", None))
                failed.append(name)
    frame = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    run = f"{dt.datetime.now():%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
    frame.coalesce(1).write.option("header", True).csv(join_path(root, "_manifests", run))
    if failed:
        raise PublishError(failed, frame)
    return frame


def export_all(t: Tables, root: str, results: dict, names: Sequence[str] | None = None) -> DataFrame:
    """Compute and publish every named result, overwriting; returns the manifest."""
    return _publish(t, root, results, names, skip_present=False)


def export_new(t: Tables, root: str, results: dict, names: Sequence[str] | None = None) -> DataFrame:
    """Publish only results without a committed write at ``root``; present ones are left untouched."""
    return _publish(t, root, results, names, skip_present=True)


def load_result(spark: SparkSession, root: str, name: str, schema: str, missing_ok: bool = False) -> DataFrame:
    """Read a published result back with a fixed schema; a missing result raises unless ``missing_ok``."""
    if not is_published(spark, root, name):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no published result {name!r} under {root}")
    return spark.read.schema(schema).options(header=True, mode="FAILFAST", **CSV_OPTIONS).csv(join_path(root, name))


def revenue_kpi(published: DataFrame) -> DataFrame:
    """Sum of a published ``total_revenue`` column; 0 when it has no value."""
    return published.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue")
    )


def revenue_kpi_from_export(spark: SparkSession, root: str) -> DataFrame:
    """The revenue KPI from the published ``revenue_by_state`` result."""
    return revenue_kpi(load_result(spark, root, "revenue_by_state", REVENUE_BY_STATE_SCHEMA))
