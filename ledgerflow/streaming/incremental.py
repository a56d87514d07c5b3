"""Incremental, resumable loading of landing files into the curated transactions table.

Each run takes the landing files not yet recorded as processed, in ascending
file-name order, curates their rows and merges them into the table by trimmed
reference: a row replaces the stored one only when it has a lower id, or the
same id and an earlier arrival. Because the merge keeps a minimum, the table
after all files equals a single curation of the whole feed, however the files
were split into runs.

The table is merge-on-read. A run writes only its own winners, one per
reference, as a new layer; the current table is the per-reference minimum
over the layers from the newest base up to the newest committed run. Every
``compact_every`` runs the layers are folded into a new base, so reads stay
bounded while a run's write cost follows the size of its files rather than
the size of the table.

A run writes its layer, then records its files in the processed log, which is
the commit. A run that stops before committing leaves its files unprocessed;
the next run redoes it under the same run id and replaces the partial layer,
so no file is merged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerflow.contracts import CURATED_COLUMNS, CURATED_SCHEMAS, types_of
from ledgerflow.operators.dedup import keep_first_per_key
from ledgerflow.plans.curate import TRANSACTION_SURVIVOR_ORDER, cleanse_transactions

STORED_COLUMNS = CURATED_COLUMNS["transactions"] + ["source_file", "received_at"]
COMPACT_EVERY = 8


def _path(state: str, name: str) -> str:
    return f"{state.rstrip('/')}/{name}"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_runs(spark: SparkSession, state: str) -> tuple[int, int]:
    """(newest committed run, its newest base run); (0, 0) before the first run."""
    log = _read_or_none(spark, _path(state, "processed"))
    if log is None:
        return 0, 0
    top = log.agg(F.max("run_id"), F.max("base_run")).first()
    return int(top[0] or 0), int(top[1] or 0)


def committed_run(spark: SparkSession, state: str) -> int:
    """Id of the newest committed run (0 before the first)."""
    return committed_runs(spark, state)[0]


def _fold(layers: DataFrame) -> DataFrame:
    return keep_first_per_key(layers.select(*STORED_COLUMNS), "reference_id", TRANSACTION_SURVIVOR_ORDER)


def current_table(spark: SparkSession, state: str) -> DataFrame | None:
    """The stored curated table of the newest committed run, with arrival columns."""
    run, base = committed_runs(spark, state)
    if run == 0:
        return None
    layers = spark.read.parquet(_path(state, "layers"))
    return _fold(layers.filter((F.col("run_id") >= base) & (F.col("run_id") <= run)))


def pending_files(spark: SparkSession, feed: DataFrame, state: str, max_files: int | None = None) -> list[str]:
    """Landing files of the feed not yet processed, in ascending name order.

    File names are metadata (one per landing file), so the list of a run is
    collected to the Spark driver; the rows never are.
    """
    files = feed.select("source_file").distinct()
    log = _read_or_none(spark, _path(state, "processed"))
    if log is not None:
        files = files.join(log.select("source_file"), "source_file", "left_anti")
    ordered = files.orderBy("source_file")
    if max_files:
        ordered = ordered.limit(max_files)
    return [r["source_file"] for r in ordered.collect()]


def run_rows(feed: DataFrame, files: list[str]) -> DataFrame:
    """The curated winners of the given files alone, with arrival columns."""
    wanted = feed.sparkSession.createDataFrame([(f,) for f in files], "source_file STRING")
    rows = cleanse_transactions(feed.join(F.broadcast(wanted), "source_file", "left_semi"))
    return _fold(rows)


def merge_run(feed: DataFrame, files: list[str], stored: DataFrame | None) -> DataFrame:
    """The stored table merged with the curated rows of the given files."""
    rows = run_rows(feed, files)
    return rows if stored is None else _fold(stored.unionByName(rows))


def run_once(spark: SparkSession, feed: DataFrame, state: str, max_files: int | None = None,
             compact_every: int = COMPACT_EVERY) -> int:
    """Process one run of pending files; returns the number of files merged."""
    files = pending_files(spark, feed, state, max_files)
    if not files:
        return 0
    last, base = committed_runs(spark, state)
    run_id = last + 1
    compact = run_id - base >= compact_every
    layer = merge_run(feed, files, current_table(spark, state)) if compact else run_rows(feed, files)
    layer.write.mode("overwrite").parquet(_path(state, f"layers/run_id={run_id}"))
    new_base = run_id if compact else base
    log = spark.createDataFrame([(f, run_id, new_base) for f in files], "source_file STRING, run_id INT, base_run INT")
    log.write.mode("append").parquet(_path(state, "processed"))
    return len(files)


def incremental_load(spark: SparkSession, feed: DataFrame, state: str, files_per_run: int | None = None,
                     compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run until every landing file is merged; return the curated table."""
    while run_once(spark, feed, state, files_per_run, compact_every):
        pass
    table = current_table(spark, state)
    if table is None:
        types = types_of(CURATED_SCHEMAS["transactions"])
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in types.items()))
    return table.select(*CURATED_COLUMNS["transactions"])
