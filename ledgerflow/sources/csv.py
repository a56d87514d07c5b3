"""Headered UTF-8 CSV in the raw file format of the load job.

Raw files carry a header line, an empty field for NULL, timestamps as
``yyyy-MM-dd HH:mm:ss``, booleans as ``True``/``False``, and double quotes
around fields holding a comma, quote or line break, with inner quotes doubled.
Reads always use a declared schema; types are never inferred, so ids keep
their width, money stays decimal and digit-only text keeps leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerflow.session import cut_lineage
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampNTZType, TimestampType

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
#: How the text of one record is parsed.
RECORD_OPTIONS = {
    "quote": '"', "escape": '"', "nullValue": "", "multiLine": "true", "mode": "PERMISSIVE",
    "timestampNTZFormat": TIMESTAMP_TEXT, "timestampFormat": TIMESTAMP_TEXT,
}


def raw_text(df: DataFrame) -> DataFrame:
    """Every column rendered as raw-file text (NULL stays NULL)."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.date_format(c, TIMESTAMP_TEXT)
        elif isinstance(f.dataType, BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a folder of headered raw-format CSV files."""
    (
        raw_text(df).write.mode(mode)
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escapeQuotes", "true")
        .option("lineSep", "\n")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str | StructType, **options) -> DataFrame:
    """Read headered CSV with a declared schema; an empty field is NULL.

    Quoted fields may span lines, so files are parsed whole per file.
    """
    reader = (
        spark.read.options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("nullValue", "")
        .options(**options)
        .schema(schema)
    )
    return reader.csv(path)


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV with every column as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return read_csv(spark, path, schema)


CORRUPT = "_corrupt_record"


def read_landing_files(spark: SparkSession, folder: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """Read every CSV file below a landing folder with the declared schema.

    Returns (rows, rejects). Rows gain ``source_file``, the file path relative
    to the folder. Lines that fail to parse go to rejects with their file
    name and raw text instead of stopping the read. The parsed lines are
    checkpointed once, so both outputs come from one parse of the files.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with_corrupt = StructType(declared.fields + [StructField(CORRUPT, StringType())])
    df = read_csv(
        spark, folder, with_corrupt,
        recursiveFileLookup="true", pathGlobFilter="*.csv", columnNameOfCorruptRecord=CORRUPT,
    )
    base = folder.rstrip("/") + "/"
    base = base.split("://", 1)[-1] if "://" in base else base.removeprefix("file:")
    # paths come URL-encoded, but with a plain + for itself
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.substring(full, F.locate(base, full) + F.lit(len(base)), F.length(full))
    tagged = cut_lineage(df.withColumn("source_file", relative))
    rows = tagged.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejects = tagged.filter(F.col(CORRUPT).isNotNull()).select("source_file", F.col(CORRUPT).alias("line"))
    return rows, rejects


def ingest_landing_files(spark: SparkSession, folder: str, schema: str, rejects_path: str) -> DataFrame:
    """Read a landing folder, write unparseable lines to a reject table, return the parsed rows."""
    rows, rejects = read_landing_files(spark, folder, schema)
    rejects.write.mode("append").parquet(rejects_path)
    return rows
