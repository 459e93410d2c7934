"""Building blocks shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import isqrt
from threading import Timer

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changemart.session import new_run_folder

#: ASCII white space, and a word: a run of anything else. In Spark's patterns \s and \S mean just that.
SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"\s+"
WORD_PATTERN = r"\S+"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps then read the stored rows: nothing is computed twice, and a
    lost executor costs a file read instead of the whole lineage.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_releases: dict[Callable, Timer] = {}


@contextmanager
def released_when_idle(cached: Callable, seconds: float = 5.0) -> Iterator[None]:
    """Clear what an ``lru_cache`` holds once no task of this Python worker has used it for some seconds.

    Spark keeps idle workers for later tasks, and their memory counts as the
    executor's: what one step remembers would otherwise be missing in the next.
    """
    if cached in _releases:
        _releases.pop(cached).cancel()
    try:
        yield
    finally:
        _releases[cached] = timer = Timer(seconds, cached.cache_clear)
        timer.daemon = True
        timer.start()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_count(text: Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hash_bin(hashed: Column, rows: int) -> Column:
    """Spread uniform 64-bit hashes over about sqrt(rows) bins that keep the order of the hashes.

    With that many bins neither the rows of one bin nor the list of bins outgrows a task.
    """
    bins = isqrt(max(rows, 1)) + 1
    return F.floor((F.shiftrightunsigned(hashed.bitwiseXOR(F.lit(-(2**63))), 32) * bins) / F.lit(2**32)).cast("long")


def running_total(
    rows: DataFrame, groups: Sequence[str], bin_of: Column, order: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over all earlier rows of the same group.

    A group may hold most of the table. It is cut into bins that follow the
    order; each bin is summed on its own and shifted by the total of the bins
    before it, so no task sees a whole group. Group columns must not be NULL.
    """
    cut = rows.withColumn("_bin", bin_of).withColumn("_value", value)
    earlier_bins = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*groups, "_bin")
        .agg(F.sum("_value").alias("_sum"))
        .select(*groups, "_bin", F.coalesce(F.sum("_sum").over(earlier_bins), F.lit(0)).alias("_bin_start"))
    )
    earlier_rows = Window.partitionBy(*groups, "_bin").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn("_within", F.coalesce(F.sum("_value").over(earlier_rows), F.lit(0)))
        .join(starts, [*groups, "_bin"])
        .withColumn(name, F.col("_bin_start") + F.col("_within"))
        .drop("_bin", "_value", "_within", "_bin_start")
    )
