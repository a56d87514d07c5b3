"""Parquet table sources and sinks with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.contracts import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one Parquet table under ``root`` with its declared schema.

    The declared schema is applied instead of inferring one, so a file whose
    columns drift fails loudly and only the columns a query needs are scanned.
    """
    ddl = schema or RAW_SCHEMAS.get(name)
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(table_path(root, name))


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw banking tables and the rule table of a landing folder."""
    return {name: read_table(spark, root, name) for name in RAW_SCHEMAS}


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> None:
    """Write a frame as Parquet, replacing or appending.

    ``sort_within`` orders rows inside each file, which tightens row-group
    statistics so later range filters skip more of the file.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    # static: an overwrite replaces the whole table, whatever the session's partition overwrite mode
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a database table over JDBC, split into parallel range reads on a numeric key when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None, truncate: bool = True) -> None:
    """Write a frame to a database table over JDBC.

    Overwrites truncate by default, so the table keeps its declared columns,
    constraints and dependent views instead of being dropped and recreated.
    """
    (
        df.write.mode(mode)
        .option("truncate", "true" if truncate else "false")
        .jdbc(url, table, properties=properties or {})
    )
