"""Reading sources, and storing or naming derived tables.

Sources are one Parquet file (or folder) per table under a data folder, read
with the declared schemas of :mod:`wagebasket.sources.schemas`. Derived tables
are Parquet folders under a table root that every executor can reach: an
explicit argument, else the session's ``spark.checkpoint.dir``, else its
``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wagebasket.sources.schemas import SOURCE_SCHEMAS


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(data_dir, name))


class Sources:
    """The nine raw tables of one data folder, each read on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    @property
    def food_prices(self) -> DataFrame:
        return self._read("food_prices")

    @property
    def payroll(self) -> DataFrame:
        return self._read("payroll")

    @property
    def food_categories(self) -> DataFrame:
        return self._read("food_categories")

    @property
    def price_regions(self) -> DataFrame:
        return self._read("price_regions")

    @property
    def industry_branches(self) -> DataFrame:
        return self._read("industry_branches")

    @property
    def payroll_codes(self) -> DataFrame:
        return self._read("payroll_codes")

    @property
    def economies(self) -> DataFrame:
        return self._read("economies")

    @property
    def countries(self) -> DataFrame:
        return self._read("countries")

    @property
    def food_basket(self) -> DataFrame:
        return self._read("food_basket")


def table_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder under which derived tables are stored; on a cluster it must be shared storage.

    ``root``, else ``spark.checkpoint.dir``, else the context's checkpoint
    folder, else the warehouse. The warehouse is a folder of the machine unless it
    was set, so a cluster refuses a local one.
    """
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared:
        return shared.rstrip("/") + "/wagebasket"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if is_machine_local(warehouse) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to storage that all executors share")
    return warehouse.rstrip("/") + "/wagebasket"


def is_machine_local(path: str) -> bool:
    return path.startswith(("file:", "/")) or ":" not in path


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path``, replacing the earlier table whole.

    The write commits through Spark's output committer, so a stopped run
    leaves no ``_SUCCESS`` marker and the next run replaces the folder again;
    a table never mixes rows of two runs. Returns the stored table, which
    also cuts the lineage of ``df``.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing rows (a session-scoped view)."""
    df.createOrReplaceTempView(name)
    return df


def materialize(df: DataFrame, label: str, root: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder under the table root and read it back.

    For a small intermediate result that a query uses several times (the
    panel): the facts behind it are scanned and aggregated once, and the plan
    that reads it back starts from the stored rows.
    """
    spark = df.sparkSession
    path = fresh_folder(f"{table_root(spark, root)}/scratch", label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fresh_folder(root: str, prefix: str) -> str:
    """A new, unused folder name under ``root`` for one run's output."""
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
