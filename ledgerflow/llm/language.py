"""Language identification by multilingual mixture inference.

Each language is a distribution over hashed four-byte grams, counted over all
training documents. A text is taken as a mixture of languages: expectation
maximisation estimates the share of each from its gram likelihoods, and the
number of languages is the one with the best penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import slices
from ledgerflow.session import ship_package
from ledgerflow.sources.tables import read_table

#: Gram buckets per language; the model on the driver has this many numbers for each language.
BUCKETS = 1 << 15
STEPS = 6
#: Four overlapping grams carry about one gram's evidence, so each further language costs four times the usual half log.
PENALTY = 2.0
UNDETERMINED = "und"


def grams(text: bytes) -> np.ndarray:
    """Buckets of the four-byte windows of a lower-cased text, with spaces at both ends, so that every text has one."""
    b = np.frombuffer(b" " + text + b"   ", np.uint8).astype(np.uint32)
    window = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return (window * np.uint32(0x9E3779B1)) >> np.uint32(17)


def _lowered(texts: pd.Series) -> list[str]:
    return [(t or "").lower() for t in texts]


def _counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[str, np.ndarray] = {}
    for frame in frames:
        for lang, text in zip(frame["lang"], _lowered(frame["text"])):
            counts = held.setdefault(lang, np.zeros(BUCKETS, np.int64))
            counts += np.bincount(grams(text.encode("utf-8", "surrogatepass")), minlength=BUCKETS)
    for lang, counts in held.items():
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": at, "n": counts[at]})


class Model:
    """Learned languages and the log-free gram likelihoods of each, smoothed by half a count."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        self.langs = langs
        smooth = counts + 0.5
        self.likelihood = (smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32) if langs else np.zeros((BUCKETS, 0), np.float32)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Fit on all rows with a language; partitions send sums, so no language is gathered in one task."""
    ship_package(labelled.sparkSession)
    rows = labelled.filter(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sums = rows.mapInPandas(_counts, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toArrow().to_pandas()
    langs = sorted(table["lang"].unique())
    counts = np.zeros((len(langs), BUCKETS))
    counts[table["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(int), table["bucket"]] = table["n"]
    return Model(langs, counts)


def mixtures(model: Model, texts: list[bytes]) -> np.ndarray:
    """Share of each language in each text; rows add up to 1."""
    keys, weight = np.unique(
        np.concatenate([grams(t).astype(np.int64) + i * BUCKETS for i, t in enumerate(texts)]), return_counts=True
    )
    doc = keys // BUCKETS
    begins = np.searchsorted(doc, np.arange(len(texts)))
    likelihood, weight = model.likelihood[keys % BUCKETS], weight.astype(np.float32)
    total = np.add.reduceat(weight, begins)

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = (allowed / allowed.sum(axis=1, keepdims=True)).astype(np.float32)
        for _ in range(STEPS):
            part = share[doc] * likelihood
            part *= (weight / part.sum(axis=1))[:, None]
            share = np.add.reduceat(part, begins, axis=0) / total[:, None]
        fitted = np.log((share[doc] * likelihood).sum(axis=1)) * weight
        return share, np.add.reduceat(fitted.astype(float), begins)

    everything, _ = fit(np.ones((len(texts), len(model.langs))))
    rank = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1, kind="stable")
    best, value = fit(rank < 1)
    better = np.ones(len(texts), bool)
    for size in range(2, len(model.langs) + 1):
        share, fitted = fit(rank < size)
        fitted -= PENALTY * (size - 1) * np.log(total)
        # each text stops at its own first set that is no better, whatever texts it is read with
        better &= fitted > value
        best[better], value[better] = share[better], fitted[better]
        if not better.any():
            break
    return best


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add lang_pred and score, the share of the text in that language, and ``shares`` of all languages in it.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text under a model without languages. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        m, out = shared.value, []
        for _, part in slices(_lowered(texts), 1 << 18):
            for share in mixtures(m, part):
                top = int(share.argmax())
                found = {m.langs[i]: float(share[i]) for i in np.flatnonzero(share > 0.01)}
                out.append((m.langs[top], min(1.0, float(share[top])), found))
        return pd.DataFrame(out, columns=["lang_pred", "score", "shares"])

    known = F.pandas_udf(predict, "lang_pred string, score double, shares map<string,double>")
    readable = F.coalesce(F.rlike(F.col(text), F.lit("\\p{L}")), F.lit(False)) & F.lit(bool(model.langs))
    guessed = docs.withColumn("_guess", known(F.col(text))) if model.langs else docs.withColumn(
        "_guess", F.lit(None).cast("struct<lang_pred:string,score:double,shares:map<string,double>>")
    )
    return guessed.withColumns({
        "lang_pred": F.when(readable, F.col("_guess.lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(readable, F.col("_guess.score")).otherwise(0.0),
        "shares": F.when(readable, F.col("_guess.shares")),
    }).drop("_guess")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    model = learn(docs.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "shares")
