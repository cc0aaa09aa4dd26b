"""The study's tables and views under names that outlive the session.

The rows of a table lie in a folder of their own run; the name is pointed at
that folder only when it is complete, so a reader never meets rows of two runs
and a stopped run leaves the earlier table in place. The views are stored as SQL
over the named panel and follow it. A session that has read a table before it was
replaced sees the new one after ``REFRESH TABLE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.plans.economies import peer_economies
from wagebasket.plans.panel import HOME_COUNTRY, build_panel, panel_years
from wagebasket.sources.tables import Sources, fresh_folder, replace_table, table_root

FOOD_PRICE_CHANGES_VIEW = """
WITH entries AS (SELECT DISTINCT food_name, year, avg_price FROM {panel}),
pairs AS (
  SELECT a.food_name, a.year AS year_from, a.avg_price AS old, b.year AS year_to, b.avg_price AS new,
         try_divide(b.avg_price - a.avg_price, a.avg_price) * 100D AS change
  FROM entries a JOIN entries b ON b.food_name = a.food_name AND b.year = a.year + 1)
SELECT food_name, year_from, round(old * 100D) / 100D AS price_from, year_to, round(new * 100D) / 100D AS price_to,
       round(change * 100D) / 100D AS change_pct
FROM pairs ORDER BY change ASC NULLS FIRST
"""

GDP_WAGE_PRICE_LAGGED_VIEW = """
WITH wages AS (
  SELECT year, round(avg(avg_wage)) AS avg_wage
  FROM (SELECT DISTINCT year, industry_code, industry_name, avg_wage FROM {panel}) GROUP BY year),
prices AS (
  SELECT year, round(avg(avg_price) * 100D) / 100D AS avg_price
  FROM (SELECT DISTINCT year, food_code, avg_price FROM {panel}) GROUP BY year),
incomes AS (SELECT year, max(gdp) AS gdp FROM {panel} GROUP BY year)
SELECT year, avg_wage, avg_price, gdp, lag(gdp) OVER preceding AS prev_gdp, lag(avg_wage) OVER preceding AS prev_wage,
       lag(avg_price) OVER preceding AS prev_price
FROM wages JOIN prices USING (year) JOIN incomes USING (year)
WINDOW preceding AS (ORDER BY {order_by} ASC NULLS FIRST, year ASC)
"""

YEARS = {"food_price_changes": ("year_from", "year_to")}


def publish_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Store ``df`` in a new folder under ``root`` and let the catalog name ``name`` mean that folder."""
    spark = df.sparkSession
    path = fresh_folder(root, "table")
    stored = replace_table(df, path)
    if spark.catalog.tableExists(name):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return stored


def publish_study_catalog(spark: SparkSession, data_dir: str, database: str = "wagebasket",
                          country: str = HOME_COUNTRY, continent: str = "Europe", order_by: str = "avg_wage",
                          table_dir: str | None = None) -> DataFrame:
    """Publish the panel, the peer economies and two views over the panel in ``database``.

    Returns what another session finds there: name, kind, n_rows, first_year, last_year.
    """
    if order_by not in ("avg_wage", "year"):
        raise ValueError("order_by must be 'avg_wage' or 'year'")
    src = Sources(spark, data_dir)
    schema = "`" + database.replace("`", "``") + "`"
    root = f"{table_root(spark, table_dir)}/published"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    panel = publish_table(build_panel(src, country), f"{schema}.affordability_panel", root)
    publish_table(peer_economies(src.economies, src.countries, panel_years(panel), continent),
                  f"{schema}.peer_economies", root)
    views = {"food_price_changes": FOOD_PRICE_CHANGES_VIEW, "gdp_wage_price_lagged": GDP_WAGE_PRICE_LAGGED_VIEW}
    for name, text in views.items():
        query = text.format(panel=f"{schema}.affordability_panel", order_by=order_by)
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")

    reader = spark.newSession()
    found = None
    for name in ("affordability_panel", "peer_economies", *views):
        first, last = YEARS.get(name, ("year", "year"))
        row = reader.table(f"{schema}.{name}").agg(
            F.count("*").alias("n_rows"), F.min(first).cast("int").alias("first_year"),
            F.max(last).cast("int").alias("last_year"),
        ).select(F.lit(name).alias("name"), F.lit("view" if name in views else "table").alias("kind"),
                 "n_rows", "first_year", "last_year")
        found = row if found is None else found.unionByName(row)
    return found
