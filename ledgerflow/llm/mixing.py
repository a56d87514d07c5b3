"""Mixing sources to target weights over output shards.

Documents of a source are permuted by a hash and cut into blocks. A source draws
whole passes over its blocks and then blocks of one more pass, in permuted
order, until its target is met; the block that crosses the target gives the
documents that fill the room left best. A splitting tree then deals the drawn blocks to output
shards: at each node the source quotas are divided between the left and the
right half of the shards by a multivariate hypergeometric draw, so the quotas
add up exactly and every shard is a uniform random share of the mix. All draws
hash fixed keys, so a rerun gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.joins import settled
from ledgerflow.llm.text import let, word_count
from ledgerflow.session import cut_lineage
from ledgerflow.sources.tables import read_table

#: Weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most often a document may be taken.
MIX_SHARE, MAX_PASSES = 1.5, 2
#: Documents per block on average; a block is the most that one task sorts or gathers.
BLOCK_ROWS = 1024
SHARD_WORDS = 4_000_000
#: Random orders tried to fill the last block of a source.
ORDERS = 32


def _draw(docs: DataFrame, seed: int) -> Column:
    """A document's place in the permutation of its source; rows equal in id, source and size are drawn together."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["source"], docs["size"])


def _block(draw: Column, blocks: Column) -> Column:
    """Equal ranges of the upper 32 bits of the permutation."""
    return F.floor(F.shiftrightunsigned(draw, 32) * blocks / F.lit(float(1 << 32))).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=MIX_SHARE, passes=MAX_PASSES) -> DataFrame:
    """Each source's size and target.

    Targets follow the weights, but stop at ``passes`` times the source's size;
    what a source can't hold is shared among the others by weight. With sources in
    order of capacity per weight, the common level of all that aren't full is the
    largest of (words left) / (weights left).
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("capacity_per_weight", "place")
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("place", F.row_number().over(order) - 1)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)))
        .withColumn("capacity", F.col("source_size") * float(passes))
        .withColumn("capacity_per_weight", F.col("capacity") / F.col("weight"))
        .withColumns({
            "words_left": F.sum("source_size").over(Window.partitionBy()) * share
            - F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, 0)) + F.col("capacity"),
            "weight_left": F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)),
        })
        .withColumn("level", F.max(F.col("words_left") / F.col("weight_left")).over(Window.partitionBy()))
        .withColumn("target", F.least("capacity", F.col("weight") * F.col("level")))
        .withColumn("blocks", F.ceil(F.col("documents") / BLOCK_ROWS))
        .select("source", "place", "source_size", "target", "blocks")
    )


def _drawn_blocks(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Units to take: (place, block, unit, room), room being the words that still fit into the crossing block, else null."""
    keyed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "place", "source_size", "target", "blocks", "size", _block(_draw(sizes, seed), F.col("blocks")).alias("block")
    )
    before = Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    passes = F.when(F.col("whole") > 0, F.sequence(F.lit(1), F.col("whole"))).otherwise(F.array().cast("array<bigint>"))
    extra = F.col("until") - F.col("block_size")
    return (
        keyed.groupBy("place", "source_size", "target", "blocks", "block")
        .agg(F.sum("size").alias("block_size"))
        .withColumn("until", F.sum("block_size").over(before))
        .withColumn("whole", whole.cast("bigint"))
        .withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumn("room", F.when(F.col("until") > F.col("rest"), F.col("rest") - extra).cast("bigint"))
        .withColumn(
            "takes",
            F.concat(
                F.transform(passes, lambda p: F.struct(p.alias("pass"), F.lit(None).cast("bigint").alias("room"))),
                F.when(extra < F.col("rest"), F.array(F.struct((F.col("whole") + 1).alias("pass"), F.col("room").alias("room"))))
                .otherwise(F.array().cast("array<struct<pass:bigint,room:bigint>>")),
            ),
        )
        .select("place", "block", F.inline("takes"))
        .withColumn("unit", F.row_number().over(Window.partitionBy("place").orderBy("pass", "block")).cast("bigint"))
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal block quotas (place, quota) to shards: rows (place, shard, blocks), adding up to every quota.

    Each node of the tree is one row with an array of quotas. Its blocks are
    visited once, each going left with probability (places left) / (blocks left),
    which draws the multivariate hypergeometric distribution exactly.
    """
    listed = F.sort_array(F.collect_list(F.struct("place", "quota")))
    nodes = quotas.agg(listed.alias("quotas")).select(
        F.lit(0).alias("low"),
        F.lit(shards).alias("high"),
        F.transform("quotas", lambda q: q["quota"]).alias("counts"),
        F.transform("quotas", lambda q: q["place"]).alias("places"),
    )

    def visit(state: Column, quota: Column) -> Column:
        def one(s: Column, _: Column) -> Column:
            chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "low", "high", s["pool"]), 11) / F.lit(float(1 << 53))
            left = F.when(chance * s["pool"] < s["need"], F.lit(1)).otherwise(F.lit(0)).cast("bigint")
            return F.struct((s["pool"] - 1).alias("pool"), (s["need"] - left).alias("need"))

        visited = F.when(quota > 0, F.sequence(F.lit(1).cast("bigint"), quota)).otherwise(F.array().cast("array<bigint>"))
        after = F.aggregate(visited, F.struct(state["pool"].alias("pool"), state["need"].alias("need")), one)
        return let(after, lambda a: F.struct(
            a["pool"].alias("pool"), a["need"].alias("need"), F.array_append(state["left"], state["need"] - a["need"]).alias("left")
        ))

    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        pool = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, c: a + c)
        need = F.round(pool * (middle - F.col("low")) / (F.col("high") - F.col("low"))).cast("bigint")
        start = F.struct(pool.alias("pool"), need.alias("need"), F.array().cast("array<bigint>").alias("left"))
        left = F.aggregate("counts", start, visit, lambda s: s["left"])
        halves = F.when(F.col("high") - F.col("low") == 1, F.array(F.struct("low", "high", "counts"))).otherwise(
            let(left, lambda x: F.array(
                F.struct(F.col("low"), middle.alias("high"), x.alias("counts")),
                F.struct(middle.alias("low"), F.col("high"), F.zip_with("counts", x, lambda c, l: c - l).alias("counts")),
            ))
        )
        nodes = nodes.select("places", halves.alias("halves")).select("places", F.inline("halves"))
    return nodes.select(F.col("low").alias("shard"), F.inline(F.arrays_zip("places", "counts"))).select(
        F.col("places").alias("place"), "shard", F.col("counts").alias("blocks")
    )


def _fitting(crossing: DataFrame, passes: int = MAX_PASSES) -> DataFrame:
    """For each block that crosses its target, the draws of the documents that fill its room.

    The documents are visited in several random orders, and the order that ends
    nearest to the target counts. Each takes the documents that fit. If this isn't
    the last pass over the source, documents are visited again from the largest down
    and may be taken twice. At last the smallest document passed over is taken as
    well if that comes nearer.
    """
    document = "struct<size:bigint,draw:bigint>"
    nothing = F.array().cast("array<bigint>")

    def pair(doc: Column) -> Column:
        return F.struct(doc["size"].alias("size"), doc["draw"].alias("draw"))

    def take(state: Column, doc: Column, passed: Column) -> Column:
        fits = doc["size"] <= state["room"]
        return F.struct(
            F.when(fits, state["room"] - doc["size"]).otherwise(state["room"]).alias("room"),
            F.when(fits, F.array_append(state["picked"], doc["draw"])).otherwise(state["picked"]).alias("picked"),
            F.when(fits, state["passed"]).otherwise(passed).cast(document).alias("passed"),
        )

    def finish(state: Column) -> Column:
        over = state["passed"]["size"] - state["room"]
        return F.when(over < state["room"], F.struct(
            over.alias("off"), F.array_append(state["picked"], state["passed"]["draw"]).alias("picked")
        )).otherwise(F.struct(state["room"].alias("off"), state["picked"].alias("picked")))

    def fill(turn: Column) -> Column:
        order = F.sort_array(F.transform(
            "docs", lambda d: F.struct(F.xxhash64(turn, d["draw"]).alias("turn"), d["size"].alias("size"), d["draw"].alias("draw"))
        ))
        start = F.struct(F.col("room"), nothing.alias("picked"), F.lit(None).cast(document).alias("passed"))
        once = F.aggregate(order, start, lambda s, d: take(s, d, F.least(s["passed"], pair(d))))
        return F.aggregate("again", once, lambda s, d: take(s, d, s["passed"]), finish)

    largest_first = F.sort_array(F.filter(F.transform("docs", pair), lambda d: d["size"] > 0), asc=False)
    return (
        crossing.groupBy("place", "block", "room", "pass", "draw").agg(F.sum("size").alias("size"))
        .groupBy("place", "block", "room", "pass")
        .agg(F.collect_list(F.struct("draw", "size")).alias("docs"))
        .withColumn("again", F.when(F.col("pass") < passes, largest_first).otherwise(F.array().cast(f"array<{document}>")))
        .select("place", "block", F.array_min(F.transform(F.sequence(F.lit(1), F.lit(ORDERS)), fill))["picked"].alias("picked"))
    )


def plan_mix(docs: DataFrame, text: str = "text", seed: int = 7, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add to every document its size in words, source_size, target, taken, and the shards it goes to.

    ``shards`` has one entry for each time the document is taken, so ``taken`` is
    ``size`` times its length. Documents are never cut. ``docs`` needs columns
    doc_id and source; both may be null, and ids may repeat. A null text has size
    0. Existing columns with the added names are replaced. Only ids, sources and
    sizes are shuffled to make the plan; texts stay where they are unless there
    are over ``joins.BROADCAST_ROWS`` blocks.
    """
    sized = docs.withColumn("size", word_count(F.col(text))).drop("source_size", "target", "taken", "shards")
    sizes = cut_lineage(sized.select("doc_id", "source", "size"))
    sources = settled(source_targets(sizes))
    units = cut_lineage(_drawn_blocks(sizes, sources, seed))
    words = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] * MIX_SHARE
    shards = max(1, math.ceil(words / shard_words))
    dealt = split_quotas(units.groupBy("place").agg(F.count("*").alias("quota")), shards, seed)
    upto = F.sum("blocks").over(Window.partitionBy("place").orderBy("shard"))
    numbered = (
        dealt.withColumn("upto", upto)
        .filter(F.col("blocks") > 0)
        .select("place", "shard", F.explode(F.sequence(F.col("upto") - F.col("blocks") + 1, F.col("upto"))).alias("unit"))
    )
    keyed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "place", _draw(sizes, seed).alias("draw"), sizes["size"], _block(_draw(sizes, seed), F.col("blocks")).alias("block")
    )
    crossing = units.filter(F.col("room").isNotNull()).select("place", "block", "room", "pass")
    blocks = settled(
        units.join(numbered, ["place", "unit"])
        .groupBy("place", "block")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("room").isNull(), F.col("shard")))).alias("full"),
            F.max(F.when(F.col("room").isNotNull(), F.col("shard"))).alias("part"),
        )
        .join(_fitting(keyed.join(crossing, ["place", "block"])), ["place", "block"], "left")
        .withColumnsRenamed({"place": "of_place", "block": "of_block"})
    )
    known = sources.withColumnRenamed("source", "of_source")
    placed = sized.join(known, sized["source"].eqNullSafe(known["of_source"])).withColumn("draw", _draw(sized, seed))
    placed = placed.withColumn("block", _block(F.col("draw"), F.col("blocks")))
    joined = placed.join(blocks, (F.col("place") == F.col("of_place")) & (F.col("block") == F.col("of_block")), "left")
    nowhere = F.array().cast("array<int>")
    partly = F.array_repeat("part", F.size(F.filter("picked", lambda d: d == F.col("draw"))))
    return (
        joined.withColumn("shards", F.concat(F.coalesce("full", nowhere), F.coalesce(partly, nowhere)))
        .withColumn("taken", F.col("size") * F.size("shards"))
        .drop("place", "blocks", "of_source", "of_place", "of_block", "block", "draw", "full", "part", "picked")
    )


def mix(docs: DataFrame, text: str = "text", seed: int = 7, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mixed corpus: a row for each time a document is taken, with its shard, shuffled within shards."""
    taken = plan_mix(docs, text, seed, shard_words).withColumn("shard", F.explode("shards"))
    return taken.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 1), "shard", "doc_id")).select(*docs.columns, "shard")


def mix_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "shards")
