"""Fact tables bucketed by key: joins and windows on that key need no shuffle.

Bucketing moves the facts once, when they are stored. Every later join on the key,
or window over it, reads matching buckets side by side.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wagebasket.sources.tables import fresh_folder, table_root


def store_bucketed(df: DataFrame, label: str, keys: Sequence[str], buckets: int | None = None, root: str | None = None) -> DataFrame:
    """Store ``df`` as a new catalogue table of ``buckets`` buckets by ``keys``, one file each, and read it back.

    The number of buckets defaults to the session's shuffle partitions, so the
    table also meets shuffled tables without being shuffled itself.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys) \
        .option("path", fresh_folder(table_root(spark, root), label)).saveAsTable(name)
    return spark.table(name)
