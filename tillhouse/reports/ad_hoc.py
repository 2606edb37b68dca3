"""Ad hoc SQL queries over the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports.view import VIEW_NAME, sales_analytics
from tillhouse.sources.warehouse import read_tables

# The prefix avoids collisions with other session views (e.g. ``region``) and SQL keywords (``order``).
TABLE_PREFIX = "retail_"

SALES_BY_SEGMENT_AND_SHIP_MODE = f"""
    SELECT segment_name, ship_mode_name, count(*) AS line_count, cast(sum(sales) AS decimal(18,2)) AS total_sales,
           count_if(profit_status = 'Loss') AS loss_count, avg(days_to_ship) AS mean_days_to_ship
    FROM {VIEW_NAME}
    GROUP BY segment_name, ship_mode_name
    ORDER BY total_sales DESC
"""


def register_views(
    spark: SparkSession, source: str, prefix: str = TABLE_PREFIX
) -> None:
    """Register the ``sales_analytics`` temp view and a ``<prefix><table>`` temp view for each table."""
    sales_analytics(spark, source)
    for name, df in read_tables(spark, source).items():
        df.createOrReplaceTempView(f"`{prefix}{name}`")


def query_warehouse(
    spark: SparkSession, source: str, statement: str = SALES_BY_SEGMENT_AND_SHIP_MODE
) -> DataFrame:
    """Register the sales view and tables as temp views, and run an SQL statement against them.

    The default query reports sales, losses and shipping time for each segment and ship mode.
    """
    register_views(spark, source)
    return spark.sql(statement)
