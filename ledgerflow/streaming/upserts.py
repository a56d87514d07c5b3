"""Streaming curation of the transaction feed as an upsert change log.

Each micro-batch is cleansed row by row (trim, positive amounts, default
currency) and reduced to its best row per trimmed reference (lowest id, then
earliest arrival, then smallest file name). The log keeps these rows as
``upsert``. Jobs that maintain sums also log a ``retract`` of the row that an
upsert replaces, which is looked up in the log for the references of the batch.
The winner rule is a minimum, so the result does not depend on arrival order,
batch sizes or restarts; nothing expires, so rows arriving months late still apply.

Every micro-batch's changes are written under their batch id, replacing any
earlier attempt of that batch, so a replayed batch after a failure writes the
same files once. Readers fold the log: the curated table is the smallest
upsert per reference, and signed sums of changes give per-day and
per-account measures.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.contracts import CURATED_COLUMNS, RAW_SCHEMAS
from ledgerflow.plans.curate import TRANSACTION_SURVIVOR_ORDER, cleanse_transactions
from ledgerflow.operators.dedup import keep_first_per_key

UPSERT, RETRACT = "upsert", "retract"

CHANGE_SCHEMA = (
    "change STRING, id BIGINT, account_id BIGINT, transaction_type STRING, amount DECIMAL(15,2), "
    "currency STRING, transaction_date TIMESTAMP_NTZ, description STRING, status STRING, reference_id STRING, "
    "source_file STRING, received_at TIMESTAMP_NTZ"
)
ROW_COLUMNS = [c.strip().split(" ")[0] for c in CHANGE_SCHEMA.split(", ")][1:]


def read_feed(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw transaction feed as a stream of the Parquet files landing in a folder."""
    reader = spark.readStream.schema(RAW_SCHEMAS["account_txns"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def batch_upserts(feed: DataFrame) -> DataFrame:
    """The best row per reference of one micro-batch, as upserts."""
    best = keep_first_per_key(cleanse_transactions(feed), "reference_id", TRANSACTION_SURVIVOR_ORDER, columns=ROW_COLUMNS)
    return best.select(F.lit(UPSERT).alias("change"), *ROW_COLUMNS)


def batch_changes(feed: DataFrame, logged: DataFrame | None, measures: Sequence[str]) -> DataFrame:
    """Upserts of one micro-batch that improve on the ``logged`` changes, each with a retraction of the row it replaces.

    Rows hold the reference, the columns that rank rows and the ``measures``. Of the log, only rows whose
    reference occurs in the batch are grouped; a small batch is sent to the log's files, not the log to it.
    """
    order = TRANSACTION_SURVIVOR_ORDER
    row = F.struct(*order, *measures)
    arrived = cleanse_transactions(feed)
    rows = arrived.select("reference_id", row.alias("_new"))
    if logged is None:
        rows = rows.withColumn("_old", F.lit(None).cast(rows.schema["_new"].dataType))
    else:
        touched = arrived.select(F.col("reference_id").alias("_touched")).distinct()
        known = logged.filter(F.col("change") == UPSERT).select("reference_id", row.alias("_old"))
        known = known.join(touched, F.col("reference_id").eqNullSafe(F.col("_touched")), "left_semi")
        rows = rows.unionByName(known, allowMissingColumns=True)
    best = rows.groupBy("reference_id").agg(F.min("_new").alias("_new"), F.min("_old").alias("_old"))
    better = best.filter(F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new") < F.col("_old"))))
    changes = F.array(*[
        F.struct(F.lit(change).alias("change"), F.col(side).alias("row")) for change, side in ((UPSERT, "_new"), (RETRACT, "_old"))
    ])
    return better.select("reference_id", F.inline(changes)).filter("row IS NOT NULL").select("change", "reference_id", "row.*")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], name: str | None = None
) -> None:
    """Process everything that has landed, in micro-batches, then stop.

    Progress is recorded in ``checkpoint``; a later run with the same
    checkpoint resumes with the files not yet processed.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def read_changes(spark: SparkSession, changelog: str) -> DataFrame:
    """The change log; the declared schema holds even while no batch has written a row.

    Columns that a job does not log are NULL.
    """
    return spark.read.schema(f"{CHANGE_SCHEMA}, batch_id BIGINT").parquet(changelog)


def log_changes(spark: SparkSession, feed: DataFrame, changelog: str, batch_id: int, measures: Sequence[str]) -> DataFrame:
    """Log a micro-batch's upserts and retractions, and return them as logged."""
    logged = None
    if _read_or_none(spark, changelog) is not None:
        logged = read_changes(spark, changelog).filter(F.col("batch_id") < batch_id)
    write_batch(batch_changes(feed, logged, measures), changelog, batch_id)
    return read_changes(spark, changelog).filter(F.col("batch_id") == batch_id)


def fold_curated(changes: DataFrame) -> DataFrame:
    """The curated transactions table from a change log: the best upsert per reference."""
    upserts = changes.filter(F.col("change") == UPSERT).select(*ROW_COLUMNS)
    best = keep_first_per_key(upserts, "reference_id", TRANSACTION_SURVIVOR_ORDER)
    return best.select(*CURATED_COLUMNS["transactions"])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.sql.utils import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def curated_as_of(spark: SparkSession, changelog: str, upto: int | None = None) -> DataFrame:
    """The curated table after batch ``upto`` (all batches when None).

    Reads the newest snapshot at or before ``upto`` and only the changes
    after it, so the read does not grow with the stream's whole history.
    """
    changes = read_changes(spark, changelog)
    snaps = _read_or_none(spark, f"{changelog.rstrip('/')}_snapshots")
    if upto is not None:
        changes = changes.filter(F.col("batch_id") <= upto)
    base = None
    if snaps is not None:
        eligible = snaps if upto is None else snaps.filter(F.col("batch_id") <= upto)
        top = eligible.agg(F.max("batch_id")).first()[0]
        if top is not None:
            base = eligible.filter(F.col("batch_id") == top).drop("batch_id")
            changes = changes.filter(F.col("batch_id") > top)
    upserts = changes.filter(F.col("change") == UPSERT).select(*ROW_COLUMNS)
    if base is not None:
        upserts = base.select(*ROW_COLUMNS).unionByName(upserts)
    best = keep_first_per_key(upserts, "reference_id", TRANSACTION_SURVIVOR_ORDER)
    return best.select(*CURATED_COLUMNS["transactions"])


def snapshot_curated(spark: SparkSession, changelog: str, batch_id: int) -> None:
    """Write the folded winners after a batch, with arrival columns, as a snapshot of the log."""
    changes = read_changes(spark, changelog).filter(F.col("batch_id") <= batch_id)
    snaps = _read_or_none(spark, f"{changelog.rstrip('/')}_snapshots")
    upserts = changes.filter(F.col("change") == UPSERT).select(*ROW_COLUMNS)
    if snaps is not None:
        top = snaps.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if top is not None:
            base = snaps.filter(F.col("batch_id") == top).select(*ROW_COLUMNS)
            upserts = base.unionByName(
                changes.filter((F.col("batch_id") > top) & (F.col("change") == UPSERT)).select(*ROW_COLUMNS))
    folded = keep_first_per_key(upserts, "reference_id", TRANSACTION_SURVIVOR_ORDER)
    write_batch(folded, f"{changelog.rstrip('/')}_snapshots", batch_id)


def signed(changes: DataFrame) -> DataFrame:
    """Changes with sign +1 for upserts and -1 for retractions."""
    return changes.withColumn("_sign", F.when(F.col("change") == UPSERT, F.lit(1)).otherwise(F.lit(-1)))
