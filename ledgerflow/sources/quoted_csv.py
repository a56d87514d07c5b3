"""Headered CSV whose quoted fields may hold line breaks, read by many tasks per file.

Spark's own reader gives a file to a single task once fields may span lines, since
a line break inside quotes looks like any other. Here a file is read as plain lines
in splits of the usual size. A line starts a record if an even number of quotes comes
before it in its file. Quotes are first counted per split; each split then knows
from the counts before it whether it begins inside quotes, and joins its lines to
records. Only the pieces of records that cross from one split into the next, at most
two a split, are shuffled. Spark parses the records with the declared types.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import ship_package
from ledgerflow.sources.csv import RECORD_OPTIONS

#: A complete record has no place; pieces of one that crosses splits have the place of their split in the file.
PIECE = "file string, split bigint, opens boolean, record string"


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the lines of each split, which come in order, to records and pieces of records.

    The first record of a file is its header and is left out.
    A piece with ``opens`` false continues a record of an earlier split. The last
    record of a split is held back as a piece only if its quotes are still open.
    """
    split, held, within, opens, header = None, [], False, True, False

    def piece(file: str, place: int) -> pd.DataFrame:
        return pd.DataFrame({"file": [file], "split": [place], "opens": [opens], "record": ["\n".join(held)]}, dtype=object)

    for frame in frames:
        for key, lines in frame.groupby(["file", "split"], sort=False):
            if key != split:
                if held:
                    yield piece(*split)
                split, held, within = key, [], bool(lines["within"].iat[0])
                opens, header = not within, key[1] == 0
            text = lines["value"].to_numpy(object)
            after = (np.cumsum(lines["quotes"].to_numpy(np.int64)) + within) % 2 == 1
            ends = np.flatnonzero(~after) + 1
            within = bool(after[-1])
            if len(ends):
                starts = np.append(0, ends[:-1])
                held.extend(text[: ends[0]])
                done = [text[a] if b == a + 1 else "\n".join(text[a:b]) for a, b in zip(starts[1:], ends[1:])]
                if not opens:
                    yield piece(*split)
                elif not header:
                    done.insert(0, "\n".join(held))
                yield pd.DataFrame({"file": None, "split": None, "opens": True, "record": done}, dtype=object)
                held, opens, header, text = [], True, False, text[ends[-1] :]
            held.extend(text)
    if held:
        yield piece(*split)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record below ``path`` in column ``record``, without headers and blank lines."""
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        _quotes(F.col("value")).alias("quotes"),
    )
    # one row per split, so about ten megabytes for every ten terabytes of files
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.groupBy("file", "split").agg(F.sum("quotes").alias("in_split"))
    begins = counted.select("file", "split", (F.coalesce(F.sum("in_split").over(earlier), F.lit(0)) % 2 == 1).alias("within"))
    found = lines.join(F.broadcast(begins), ["file", "split"]).mapInPandas(_records, PIECE)
    whole = found.filter("file IS NULL").select("record")
    ordered = Window.partitionBy("file").orderBy("split", "opens")
    crossing = found.filter("file IS NOT NULL").withColumn("number", F.sum(F.col("opens").cast("int")).over(ordered))
    parts = F.sort_array(F.collect_list(F.struct("split", "opens", "record")))
    joined = crossing.groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record"))
    return whole.union(joined.select("record")).filter(~F.col("record").isin("", "\r"))


def read_quoted_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the headered CSV files below ``path`` with declared types, columns in the schema's order.

    An empty field is NULL, and so is a value that doesn't fit its type.
    """
    record = F.regexp_replace("record", "\r\\z", "")
    return read_records(spark, path).select(F.from_csv(record, schema, RECORD_OPTIONS).alias("row")).select("row.*")
