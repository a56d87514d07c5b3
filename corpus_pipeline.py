"""Turns raw documents into shards of token ids, in five stages.

Each stage takes ``(spark, docs, root)`` and reads everything that the stage
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, mixing, near_duplicates, quality, secrets
from ledgerflow.session import shared_scratch
from ledgerflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class stays."""
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Secrets are masked in the texts that hold them."""
    return secrets.mask_secrets(docs, f"{shared_scratch(spark, 'secret-ledger')}/blobs")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents appear as often as the mix takes them: not at all, once or twice."""
    return mixing.mix(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text of the mix."""
    ids = F.col("encoded.token_ids")
    listed = F.when(ids != "", F.split(ids, " ").cast("array<int>")).otherwise(F.array().cast("array<int>"))
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), bpe.default_vocabulary(), decode=False)
    return encoded.select("doc_id", "source", "encoded.n_tokens", listed.alias("token_ids"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_copy),
    ("secret masking", mask_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents under ``root``, writing each result to the shared checkpoint folder."""
    docs, scratch = read_table(spark, root, "documents"), shared_scratch(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{scratch}/{place}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
