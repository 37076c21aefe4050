"""File sinks for reports."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlens.functions.funnel import MEASURES


def write_json(report: DataFrame, path: str, files: int = 4, mode: str = "errorifexists") -> None:
    """Write a (small) report as JSON lines spread over ``files`` files."""
    report.repartition(files).write.mode(mode).json(path)


def write_partitioned(report: DataFrame, path: str, keys: list[str], mode: str = "append") -> None:
    """Write a report as Parquet partitioned by ``keys``."""
    report.write.mode(mode).partitionBy(*keys).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str, keys: list[str]) -> DataFrame:
    """Read back a report partitioned by text ``keys``, exactly as it was written.

    Without the schema, a key of digits would come back as a number. An empty key
    is stored like a missing one; report keys are never NULL, so it is restored.
    """
    return spark.read.schema(schema).parquet(path).fillna("", keys)


def replace_partitions(report: DataFrame, path: str, keys: list[str]) -> None:
    """Write a report partitioned by ``keys``, replacing only the partitions it holds.

    Re-running for the same input replaces its partitions instead of adding
    duplicates, and leaves other partitions alone.
    """
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def report_lines(report: DataFrame, keys: list[str],
                 measures: list[str] | None = None) -> DataFrame:
    """One text line per group: keys comma-joined, a space, then the measures space-separated."""
    measures = measures or MEASURES
    key_text = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    measure_text = F.concat_ws(" ", *[F.col(m).cast("string") for m in measures])
    return report.select(F.concat_ws(" ", key_text, measure_text).alias("line"))


def iter_lines(lines: DataFrame) -> Iterator[str]:
    """Stream report lines to the caller one partition at a time."""
    for row in lines.toLocalIterator():
        yield row["line"]
