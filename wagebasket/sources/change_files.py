"""Tables that are merged on reading: small change files now, one compacted base later.

A table under ``path`` is a log of committed folders. A merge adds a folder with
the rows of its batch and reads nothing that is there already, so its cost follows
the batch and not the table. Readers put the latest base and the changes after it
together; what that means for rows of the same key is up to the caller.

A folder counts once its commit row is written, after all of its files. One that a
stopped run left behind is never read, and a batch that is merged again under its
number changes nothing. Folders that a base replaced stay on disk for readers that
still use them; :func:`superseded_folders` names them for a retention job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagebasket.sources.tables import fresh_folder

COMMIT = "kind string, batch long, folder string"


def _commits(spark: SparkSession, path: str) -> list[Row]:
    """Committed folders, one row per merge or compaction; none for a table that doesn't exist yet."""
    try:
        return sorted(spark.read.schema(COMMIT).parquet(f"{path}/commits").collect())
    except AnalysisException:
        return []


def _commit(rows: DataFrame, path: str, kind: str, batch: int) -> None:
    spark, folder = rows.sparkSession, fresh_folder(f"{path}/{kind}", str(batch))
    rows.write.parquet(folder)
    spark.range(1, numPartitions=1).select(F.lit(kind).alias("kind"), F.lit(batch).cast("long").alias("batch"), F.lit(folder).alias("folder")) \
        .write.mode("append").parquet(f"{path}/commits")


def live_folders(spark: SparkSession, path: str) -> tuple[str | None, dict[int, str]]:
    """The latest base, if any, and the folder of each batch merged after it."""
    commits = _commits(spark, path)
    base = max((c for c in commits if c.kind == "base"), key=lambda c: (c.batch, c.folder), default=None)
    changes = {c.batch: c.folder for c in commits if c.kind == "changes" and (base is None or c.batch > base.batch)}
    return base and base.folder, changes


def append_changes(rows: DataFrame, path: str, batch: int) -> int:
    """Commit the rows of a numbered batch, unless it is committed already; returns how many batches wait for compaction."""
    commits = _commits(rows.sparkSession, path)
    if not any(c.batch >= batch if c.kind == "base" else c.batch == batch for c in commits):
        _commit(rows, path, "changes", batch)
    return len(live_folders(rows.sparkSession, path)[1])


def replace_base(rows: DataFrame, path: str, batch: int) -> None:
    """Commit ``rows`` as the table's state after ``batch``."""
    _commit(rows, path, "base", batch)


def read_live(spark: SparkSession, path: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """The latest base and the changes after it (of batches below ``before``); no rows for a new table."""
    base, changes = live_folders(spark, path)
    folders = [*([base] if base else []), *(f for n, f in changes.items() if before is None or n < before)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def compact_before(spark: SparkSession, path: str, schema: str, batch: int, merge: Callable[[DataFrame], DataFrame],
                   after: int = 16) -> None:
    """Merge the changes of batches below ``batch`` into a new base once ``after`` of them have gathered.

    ``batch`` itself stays apart, so it can still be run again as if it were new.
    """
    if sum(n < batch for n in live_folders(spark, path)[1]) >= after:
        replace_base(merge(read_live(spark, path, schema, batch)), path, batch - 1)


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Committed folders that no new reader uses."""
    base, changes = live_folders(spark, path)
    return [c.folder for c in _commits(spark, path) if c.folder not in {base, *changes.values()}]
