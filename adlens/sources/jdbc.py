"""Relational tables over JDBC.

Connection details (URL, user, password, driver) come from the caller; none
are stored here. Writes append in batches, one connection per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str,
               options: dict[str, str] | None = None) -> DataFrame:
    """Scan a database table; extra ``options`` go to Spark's JDBC source."""
    return spark.read.format("jdbc").options(url=url, dbtable=table, **(options or {})).load()


def write_table(report: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append a report to a database table in batches of ``batch_size`` rows."""
    (report.write.format("jdbc")
     .options(url=url, dbtable=table, batchsize=str(batch_size), **(options or {}))
     .mode("append").save())
