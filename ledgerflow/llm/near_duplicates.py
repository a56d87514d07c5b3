"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is a set of five-word shingles of equal weight. Each shingle sends
arrivals of a Poisson process to random registers; a register keeps the shingle
that arrives first, and a shingle stops once its next arrival is later than every
register's. Two documents agree in a register with the Jaccard similarity of their
sets, the measure that links are verified by. Documents that agree in a whole band
of registers are candidates.

Most near copies descend from one text, which shares more bands with each of them
than they do with each other. So every document is first verified against the
best connected document that it shares a band with. Candidates that are still in
different classes afterwards are compared by sketches of one byte a register, and
only those whose sketches could belong to similar texts are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import joined, mix, run_hashes, slices, word_hashes
from ledgerflow.llm.joins import settled
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import cut_lineage, freeing_memory, shared_scratch, ship_package
from ledgerflow.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 32 bands of 8 registers miss one pair in 400 at similarity 0.8, and fewer above; they compare few below 0.5.
BANDS, BAND_REGISTERS = 32, 8
#: Share of equal registers from which leftover texts are verified. The estimate is off by 0.025 on average, so it
#: keeps 98 in 100 pairs at similarity 0.8, and more above. First links don't depend on it.
LIKELY = 0.75
#: Members of a band group that are compared in one piece, and rows that a task holds beside them.
PART_ROWS, TASK_ROWS = 10_000, 20_000
#: Rows of one or two ids, up to 16 MB, that are sent to every executor.
PAIR_ROWS = 1_000_000
#: Candidates of a text in each other class that are verified first; later rounds take eight times as many.
FIRST_CANDIDATES = 64


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every shingle; a text of one to four words is a single shingle."""
    data, begins = joined(texts)
    words, starts = word_hashes(data)
    text = np.searchsorted(begins, starts, "right") - 1
    count = np.bincount(text, minlength=len(texts))
    first = np.cumsum(count) - count
    length = np.minimum(count, SHINGLE_WORDS)[text]
    at = np.arange(len(words))
    fits = at + length <= (first + count)[text]
    return run_hashes(words, at[fits], (at + length)[fits]), text[fits]


def signatures(texts: list[bytes], registers: int) -> np.ndarray:
    """The shingle that arrives first in each register, one row per text; zeros for a text without words."""
    hashes, text = shingles(texts)
    key = mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))
    _, at = np.unique(key, return_index=True)
    hashes, text = hashes[at], text[at]
    earliest = np.full(len(texts) * registers, np.inf)
    winner = np.zeros(len(texts) * registers, np.uint64)
    clock, turn = np.zeros(len(at)), 0
    while len(hashes):
        turn += 1
        seed = mix(hashes + np.uint64(turn * 0x2545F4914F6CDD1D % (1 << 64)))
        clock = clock - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))
        slot = text * registers + (mix(seed) % np.uint64(registers)).astype(np.int64)
        sooner = np.flatnonzero(clock < earliest[slot])
        sooner = sooner[np.argsort(-clock[sooner], kind="stable")]
        earliest[slot[sooner]], winner[slot[sooner]] = clock[sooner], hashes[sooner]
        going = clock < earliest.reshape(-1, registers).max(axis=1)[text]
        hashes, text, clock = hashes[going], text[going], clock[going]
    return winner.reshape(-1, registers)


def _bands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for first, texts in slices(frame["text"].tolist()):
            signature = signatures(texts, BANDS * BAND_REGISTERS)
            ends = np.arange(1, BANDS + 1) * BAND_REGISTERS
            out = frame.iloc[first : first + len(texts)][["node", "doc_id"]].copy()
            keys = [run_hashes(s, ends - BAND_REGISTERS, ends) for s in signature]
            out["sketch"] = [s.astype(np.uint8).tobytes() + k.astype(np.uint32).tobytes() for s, k in zip(signature, keys)]
            out["bands"] = [list(k.view(np.int64)) if s.any() else [] for s, k in zip(signature, keys)]
            yield out


def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaccard similarity of the shingle sets of two texts."""

    def one(x: str, y: str) -> float:
        p, q = (np.unique(shingles([t.encode("utf-8", "surrogatepass")])[0]) for t in (x, y))
        shared = len(np.intersect1d(p, q, assume_unique=True))
        return shared / max(1, len(p) + len(q) - shared)

    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=float)


def _node(text: str) -> Column:
    """Equal texts are one node; nodes are 64-bit text hashes."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _measured(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """The pairs (u, v) with the similarity of their texts.

    Both texts of a pair meet by the pair itself, so one text with very many partners is spread over all tasks.
    """
    left = pairs.join(bodies.toDF("u", "text_u"), "u")
    both = left.join(pairs.join(bodies.toDF("v", "text_v"), "v"), ["u", "v"])
    return cut_lineage(both.select("u", "v", F.pandas_udf(jaccard, "double")("text_u", "text_v").alias("similarity")))


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each text u with the best connected v of those that it shares a band with, unless that is itself.

    ``members`` has a row for every text and band group, with the group's size.
    """
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    ranked = members.join(reach, "node")
    hubs = ranked.groupBy("band", "key").agg(F.max(F.struct("reach", "node")).alias("hub"))
    met = ranked.join(hubs, ["band", "key"]).filter("node != hub.node")
    return met.groupBy(F.col("node").alias("u")).agg(F.max("hub")["node"].alias("v"))


def _undecided(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of band groups that reach into several components.

    Those outside a group's largest component ask all others whether they are similar.
    """
    placed = members.join(found, "node")
    counted = placed.groupBy("band", "key", "component").agg(F.count("*").alias("n"))
    split = counted.groupBy("band", "key").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("n"))
    return placed.join(split.filter("n > 1").drop("n"), ["band", "key"]).withColumn("asks", F.col("component") != F.col("main"))


def _likely_pairs(most: int):
    """Compares sketches within groups: for each asking text, its ``most`` likeliest partners in every other component.

    A pair is looked at in the first band that it shares. Two texts that were
    measured against the same third one can't be similar if those similarities
    lie too far apart, since one minus the Jaccard similarity is a distance.
    """

    def of_group(band: int, group: pd.DataFrame) -> Iterator[tuple[int, int, bool]]:
        asks = group["asks"].to_numpy(bool)
        columns = (group[c].to_numpy() for c in ("node", "component", "hub", "similarity"))
        data = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(len(group), -1)
        sketch, keys = data[:, : BANDS * BAND_REGISTERS], data[:, BANDS * BAND_REGISTERS :].copy().view(np.uint32)
        node, component, hub, similarity = columns
        others = np.flatnonzero(~asks)
        for i in np.flatnonzero(asks):
            able = others[component[others] != component[i]]
            able = able[(hub[able] != hub[i]) | (np.abs(similarity[able] - similarity[i]) <= 1.001 - SIMILARITY)]
            able = able[~(keys[able, :band] == keys[i, :band]).any(axis=1)]
            equal = (sketch[able] == sketch[i]).mean(axis=1)
            fit, equal = able[equal >= LIKELY], equal[equal >= LIKELY]
            order = np.lexsort((node[fit], -equal, component[fit]))
            fit = fit[order]
            place = np.arange(len(fit)) - np.searchsorted(component[fit], component[fit])
            for j in fit[place < most]:
                yield min(node[i], node[j]), max(node[i], node[j]), False
            if (place >= most).any():
                yield node[i], node[i], True

    def of_task(rows: pd.DataFrame) -> pd.DataFrame:
        groups = rows.groupby(["band", "key", "part"], sort=False)
        found = {pair for (band, _, _), group in groups for pair in of_group(band, group)}
        return pd.DataFrame(list(found), columns=["u", "v", "more"])

    return of_task


def _candidates(undecided: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """Likely pairs (u, v) of the undecided groups; a row with ``more`` tells that a text has further ones.

    Groups are cut into parts of bounded size, and asking texts visit every part of their group.
    """
    parts = F.ceil(F.col("size") / PART_ROWS).cast("int")
    rows = undecided.join(known, "node").withColumn("parts", parts)
    held = rows.withColumns({"part": F.pmod(F.xxhash64("node"), "parts").cast("int"), "asks": F.lit(False)})
    asking = rows.filter("asks").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    both = held.unionByName(asking)
    tasks = max(2 * undecided.sparkSession.sparkContext.defaultParallelism, undecided.count() // TASK_ROWS)
    task = F.pmod(F.xxhash64("band", "key", "part"), F.lit(tasks)).alias("task")
    return both.select(task, "band", "key", "part", "node", "component", "hub", "similarity", "sketch", "asks").groupBy("task").applyInPandas(
        _likely_pairs(most), "u bigint, v bigint, more boolean"
    )


def _components(signed: DataFrame, rows: DataFrame) -> DataFrame:
    """Every node with its component under all verified links between likely candidates.

    After the first round, most of a large family of copies is one component. The
    texts left over are compared with all other components of their groups, the
    likeliest partners first, until no likely pair between components is undecided.
    """
    bands = signed.select("node", F.posexplode("bands").alias("band", "key"))
    sizes = bands.groupBy("band", "key").agg(F.count("*").alias("size")).filter("size > 1")
    members = cut_lineage(bands.join(sizes, ["band", "key"]))
    nodes = members.select("node").distinct()

    # texts that share a band with another are few; later rounds read only them
    path = f"{shared_scratch(signed.sparkSession, 'candidate-texts')}/texts"
    held = rows.select("node", "text").join(settled(nodes, PAIR_ROWS), "node", "left_semi")
    held.groupBy("node").agg(F.first("text").alias("text")).write.parquet(path)
    bodies = signed.sparkSession.read.schema("node bigint, text string").parquet(path)
    central = _measured(settled(_central_pairs(members), PAIR_ROWS), bodies)
    hubs = central.select(F.col("u").alias("node"), F.col("v").alias("hub"), "similarity")
    own = {"hub": F.coalesce("hub", "node"), "similarity": F.coalesce("similarity", F.lit(1.0))}
    known = signed.select("node", "sketch").join(nodes, "node", "left_semi").join(hubs, "node", "left").withColumns(own)
    similar = F.col("similarity") >= SIMILARITY
    compared = central.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    links, most, more = central.filter(similar).select("u", "v"), FIRST_CANDIDATES, True
    found = cut_lineage(connected_components(nodes, links, "node"))
    undecided = cut_lineage(_undecided(members, found))
    while more and not undecided.isEmpty():
        likely = cut_lineage(_candidates(undecided, known, most))
        more, most = not likely.filter("more").isEmpty(), most * 8
        pairs = settled(likely.filter("NOT more").select("u", "v").distinct().join(compared, ["u", "v"], "left_anti"), PAIR_ROWS)
        compared, new = compared.union(pairs), _measured(pairs, bodies).filter(similar).select("u", "v")
        if not new.isEmpty():
            links = links.union(new)
            found = cut_lineage(connected_components(nodes, links, "node"))
            undecided = cut_lineage(_undecided(members, found))
    return signed.select("node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per distinct text: node, class_id and keeper.

    Texts are in one class if a chain of links of similarity ``SIMILARITY`` or
    more joins them. ``class_id`` is the smallest doc_id in the class, and
    ``keeper`` marks the text that stands for it. Null, empty and blank texts
    without words only match equal texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(_node(text).alias("node"), F.col("doc_id").cast("bigint"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = cut_lineage(
        rows.mapInPandas(freeing_memory(_bands), "node bigint, doc_id bigint, sketch binary, bands array<bigint>")
        .groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first(F.struct("sketch", "bands")).alias("signature"))
        .select("node", "doc_id", "signature.*")
    )
    found = _components(signed, rows).join(signed.select("node", "doc_id"), "node")
    firsts = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    return found.join(firsts, "component").select(
        "node", F.col("first.doc_id").alias("class_id"), (F.col("node") == F.col("first.node")).alias("keeper")
    )


def keep_one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate class: one row per class, columns unchanged."""
    keepers = classes(docs, text).filter("keeper").select(F.col("node").alias("_node"), F.col("class_id").alias("_class"))
    return (
        docs.withColumn("_node", _node(text)).join(keepers, "_node")
        .filter(F.col("doc_id").eqNullSafe(F.col("_class")))
        .dropDuplicates(["_node"]).drop("_node", "_class")
    )


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of its near-duplicate class."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = classes(docs)
    return docs.select("doc_id", _node("text").alias("node")).join(found, "node").select("doc_id", "class_id")
