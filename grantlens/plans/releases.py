"""History of a patents table that is delivered whole, release after release.

Each release is compared with the state that the releases before it left, and only the
differences are stored: a new version of a patent, or the mark that it is gone. A release
is one commit, so a load that stops goes on at the next release, and the work for a
release doesn't grow with the number of those before it but with what changed in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.schemas import PATENTS
from grantlens.sources.fs import work_dir
from grantlens.sources.tables import AppendLog

_VALUES = [f.name for f in PATENTS.fields if f.name != "patent_id"]
_TYPES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PATENTS.fields)
CHANGES = f"release int, change string, {_TYPES}"
COUNTS = "release int, added long, changed long, dropped long, restored long"
KINDS = ("added", "changed", "dropped", "restored")


def changes_of(release: DataFrame, number: int, earlier: DataFrame) -> DataFrame:
    """The rows of CHANGES that lead from the ``earlier`` changes to ``release``. A dropped
    patent has no values."""
    values = lambda: F.struct(*_VALUES)
    last = earlier.groupBy("patent_id").agg(F.max_by(F.struct("change", values().alias("old")), "release").alias("last"))
    new = release.select("patent_id", values().alias("new"))
    both = new.join(last.select("patent_id", "last.*"), "patent_id", "full")
    here, gone = F.col("new").isNotNull(), F.col("change") == "dropped"
    change = (
        F.when(here & F.col("change").isNull(), "added")
        .when(here & gone, "restored")
        .when(here & ~F.col("new").eqNullSafe(F.col("old")), "changed")
        .when(~here & ~gone, "dropped")
    )
    found = both.withColumn("change", change).where(F.col("change").isNotNull())
    return found.select(F.lit(number).alias("release"), "change", "patent_id", *[F.col(f"new.{c}").alias(c) for c in _VALUES])


def apply_release(log: AppendLog, release: DataFrame, number: int) -> None:
    """Add the patents table ``release`` to the history as its release ``number``.

    Patent ids must be unique; rows without one are left out. A number that was applied is
    skipped, and one below the newest is an error, as history can't be changed."""
    label = f"{number:08d}"
    applied = log.applied()
    if label in applied:
        return
    if applied and label < applied[-1]:
        raise ValueError(f"release {number} comes after release {int(applied[-1])}, which is applied")
    work_dir(log.spark)
    changes = changes_of(release.where("patent_id IS NOT NULL"), number, log.read("changes", CHANGES)).checkpoint()
    counts = changes.agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in KINDS])
    log.append(label, {"changes": changes, "counts": counts.select(F.lit(number).alias("release"), *KINDS)})


def release_counts(log: AppendLog) -> DataFrame:
    """(release, added, changed, dropped, restored) of every release."""
    return log.read("counts", COUNTS)


def release_history(log: AppendLog) -> DataFrame:
    """One row per version of a patent: its number, the first release that had it, the
    release that ended it (null while it lasts) and its values."""
    order = Window.partitionBy("patent_id").orderBy("release")
    spans = log.read("changes", CHANGES).withColumn("ended_release", F.lead("release").over(order))
    spans = spans.where("change <> 'dropped'").withColumn("version", F.row_number().over(order))
    return spans.select("patent_id", "version", F.col("release").alias("first_release"), "ended_release", *_VALUES)


def load_releases(spark: SparkSession, releases: dict[int, DataFrame], target: str) -> DataFrame:
    """Apply ``releases`` in the order of their numbers; returns the whole history."""
    log = AppendLog(spark, f"{target}/releases")
    for number in sorted(releases):
        apply_release(log, releases[number], number)
    return release_history(log)
