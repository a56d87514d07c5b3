"""Quality rules whose thresholds follow each language and source.

Every document gets counts over its whole text. Two fixed rules reject texts of
under ``MIN_WORDS`` words and texts that mostly repeat themselves. All other
limits are learned: mergeable quantile sketches of each measure are built per
language and source, merged per language, and turned into outlier fences. A
document is rejected when a measure lies outside both the fence of its own
source and that of its language, so neither a source with a style of its own
nor one with a handful of documents loses clean text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.joins import settled
from ledgerflow.llm.text import WORD_CHARACTER, let, spaced, words
from ledgerflow.session import cut_lineage, shared_scratch
from ledgerflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"
#: Fences lie this many interquartile ranges beyond the quartiles.
FENCE_WIDTH = 3.0
#: Measure: the least interquartile range assumed, so a measure that hardly varies tolerates small deviations.
MEASURES = {"symbol_share": 0.01, "dup_line_share": 0.15, "repeat_share": 0.15, "word_length": 0.5}
#: Entries per sketch level; the rank error is about 0.3 percent.
SKETCH_K = 1000
GROUP = ["lang", "source"]


def repeated_words(word_list: Column) -> Column:
    """Words inside three-word windows that occur twice or more, first occurrences included.

    Windows are compared by 64-bit hash. Only texts that repeat a window at all pay for sorting.
    """

    def positions(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda ordered, e, i: (F.get(ordered, i - 1)["h"] == e["h"]) | (F.get(ordered, i + 1)["h"] == e["h"])
        return let(placed, lambda o: F.transform(F.filter(o, lambda e, i: F.coalesce(same(o, e, i), F.lit(False))), lambda e: e["i"]))

    def covered(starts: Column) -> Column:
        return F.size(F.array_distinct(F.concat(starts, F.transform(starts, lambda p: p + 1), F.transform(starts, lambda p: p + 2))))

    def count(list_: Column) -> Column:
        starts = F.slice(list_, F.lit(1), F.greatest(F.size(list_) - 2, F.lit(0)))
        windows = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(list_, i + 1), F.get(list_, i + 2)))
        return let(windows, lambda v: F.when(F.size(F.array_distinct(v)) == F.size(v), F.lit(0)).otherwise(let(positions(v), covered)))

    return let(word_list, count).cast("bigint")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and shares that the rules read; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.rlike(x, F.lit(WORD_CHARACTER)))
    share = lambda part, whole: F.coalesce(part / F.nullif(F.col(whole).cast("double"), F.lit(0.0)), F.lit(0.0))
    return (
        docs.withColumns({
            "word_list": words(F.col(text)),
            "word_chars": F.length(F.replace(spaced(body), F.lit(" "), F.lit(""))).cast("bigint"),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("bigint"),
            "line_counts": let(lines, lambda x: F.array(F.size(x), F.size(F.array_distinct(x)))),
        })
        .withColumns({
            "n_words": F.size("word_list").cast("bigint"),
            "n_lines": F.get("line_counts", F.lit(0)).cast("bigint"),
            "n_dup_lines": (F.get("line_counts", F.lit(0)) - F.get("line_counts", F.lit(1))).cast("bigint"),
            "n_repeat_words": repeated_words(F.col("word_list")),
        })
        .drop("word_list", "line_counts")
        .withColumns({
            "symbol_share": share(F.col("n_symbols"), "word_chars"),
            "dup_line_share": share(F.col("n_dup_lines"), "n_lines"),
            "repeat_share": share(F.col("n_repeat_words"), "n_words"),
            "word_length": share(F.col("word_chars"), "n_words"),
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        })
    )


def _fences(sketches: DataFrame, prefix: str) -> list[Column]:
    out = []
    for name, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE_WIDTH * F.greatest(high - low, F.lit(least))
        out.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(f"{prefix}_{name}"))
    return out


def fences(measured: DataFrame) -> DataFrame:
    """Outlier fences per language and source, beside those of the whole language.

    Documents that fail the fixed rules don't shape the fences. One row per
    language and source; sketches are merged map-side, so a source that holds a
    third of all documents is never gathered in one task.
    """
    sketches = (
        measured.filter(~F.col("base_failed"))
        .groupBy(*GROUP)
        .agg(*[F.kll_sketch_agg_double(name, F.lit(SKETCH_K)).alias(name) for name in MEASURES])
    )
    languages = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(name, F.lit(SKETCH_K)).alias(name) for name in MEASURES])
    own = sketches.select(*GROUP, *_fences(sketches, "own"))
    wide = languages.select(F.col("lang").alias("wide_lang"), *_fences(languages, "wide"))
    return own.join(wide, own["lang"].eqNullSafe(wide["wide_lang"])).drop("wide_lang")


def _verdicts(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept`` to measured rows by the fences of their language and source."""
    limits = settled(limits.withColumnsRenamed({"lang": "of_lang", "source": "of_source"}))
    joined = measured.join(
        limits, measured["lang"].eqNullSafe(limits["of_lang"]) & measured["source"].eqNullSafe(limits["of_source"]), "left"
    )
    outside = F.lit(False)
    for name in MEASURES:
        own, wide = (
            (F.col(name) < F.col(f"{level}_{name}.low")) | (F.col(name) > F.col(f"{level}_{name}.high")) for level in ("own", "wide")
        )
        outside = outside | (own & wide)
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).drop(
        "of_lang", "of_source", *[f"{level}_{name}" for level in ("own", "wide") for name in MEASURES]
    )


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with its measures and verdict ``kept``.

    ``docs`` needs columns lang and source, which may be null: nulls form groups
    of their own. Columns named like a measure are replaced. The measures are
    written once to the shared checkpoint folder, so texts are read only once.
    """
    measured = cut_lineage(measure(docs, text).drop(text))
    return _verdicts(measured, fences(measured))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, columns unchanged.

    Texts are measured once: rows go to the shared checkpoint folder with their
    measures, and the fences are learned from the measures' columns alone.
    """
    spark, path = docs.sparkSession, f"{shared_scratch(docs.sparkSession, 'measured')}/rows"
    rows = docs.select(F.struct(*docs.columns).alias("row"), "lang", "source", F.col(text).alias("text"))
    measure(rows).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    return _verdicts(measured, fences(measured)).filter("kept").select("row.*")


def judge_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, with the verdict on its quality."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
