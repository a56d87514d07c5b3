"""Customer search from an index of letter triples instead of a scan per term.

The index lists, for every run of three characters in a name or email, the customers
that have it. A search term is looked up by the rarest triple of its literal text, and
the customers found are then checked against the whole term. Texts are padded at
the end, so a literal of one or two characters is the beginning of some triple.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.curate import CURATED_TABLES_SQL

SEARCHED = ("name", "email")
GRAM = 3
PADDING = "\0" * (GRAM - 1)


def _grams(text: Column) -> Column:
    """All runs of ``GRAM`` characters of a text, none for shorter texts."""
    return F.when(
        F.length(text) >= GRAM, F.transform(F.sequence(F.lit(1), F.length(text) - GRAM + 1), lambda i: F.substring(text, i, F.lit(GRAM)))
    ).otherwise(F.array().cast("array<string>"))


def write_search_index(customers: DataFrame, path: str) -> None:
    """Write the searched columns of loaded customers and the posting lists of their triples.

    Postings are sorted by triple, so a lookup reads the files and row groups that may hold it.
    """
    customers.select("id", *SEARCHED).write.mode("overwrite").parquet(f"{path}/customers")
    texts = [F.coalesce(_grams(F.concat(F.lower(c), F.lit(PADDING))), F.array().cast("array<string>")) for c in SEARCHED]
    postings = customers.select("id", F.explode(F.array_distinct(F.concat(*texts))).alias("gram"))
    postings.repartitionByRange("gram", "id").sortWithinPartitions("gram", "id").write.mode("overwrite").parquet(f"{path}/postings")


def search_customers(spark: SparkSession, path: str, terms: DataFrame) -> DataFrame:
    """Customers whose name or email contains each term, ignoring case: term, id.

    ``terms`` has a column ``term`` and may have any number of rows; equal terms
    count once, and null or empty ones find nobody. ``%`` stands for any run of
    characters and ``_`` for any one. A backslash escapes these two and itself, and
    is dropped before other characters.
    """
    customers, postings = spark.read.parquet(f"{path}/customers"), spark.read.parquet(f"{path}/postings")
    pattern = F.regexp_replace("term", r"(\\[%_\\])|\\", "$1")
    # literal stretches between wildcards, without any that hold escapes
    pieces = F.split(F.regexp_replace(F.lower(pattern), r"\\.", "%"), "[%_]+")
    asked = terms.filter("term <> ''").select("term").distinct().select("term", pattern.alias("pattern"), pieces.alias("pieces"))
    grams = F.array_distinct(F.flatten(F.transform("pieces", _grams)))
    longest = F.array_max(F.transform("pieces", lambda p: F.struct(F.length(p).alias("n"), p.alias("text"))))["text"]
    keyed = asked.withColumn("keys", F.when(F.size(grams) > 0, grams).otherwise(F.array(longest)))

    found = None
    sizes = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    by_gram = keyed.select("term", "pattern", F.explode("keys").alias("gram")).filter(F.length("gram") == GRAM).join(sizes, "gram", "left")
    rarest = by_gram.groupBy("term", "pattern").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram"))["gram"].alias("key"))
    short = keyed.select("term", "pattern", F.col("keys")[0].alias("key")).filter(F.length("key") < GRAM)
    for length in range(GRAM + 1):
        wanted = rarest if length == GRAM else short.filter(F.length("key") == length)
        key = F.substring("gram", 1, length) if length else F.lit("")
        lists = (postings if length else customers).select("id", key.alias("key"))
        listed = wanted.join(lists if length == GRAM else lists.distinct(), "key").select("term", "pattern", "id")
        found = listed if found is None else found.union(listed)
    matches = " OR ".join(f"{c} ILIKE concat('%', pattern, '%')" for c in SEARCHED)
    return found.join(customers, "id").filter(F.expr(matches)).select("term", "id")


# Reference SQL (DuckDB) for every word of a name, also with its second character as a wildcard.
BATCH_CUSTOMER_SEARCH_SQL = CURATED_TABLES_SQL + r"""
, words AS (SELECT DISTINCT unnest(string_split(name, ' ')) AS word FROM curated_customers),
terms AS (
    SELECT word AS term FROM words WHERE word <> '' AND NOT contains(word, '\')
    UNION SELECT word[1] || '_' || word[3:] FROM words WHERE length(word) > 1 AND NOT contains(word, '\')
)
SELECT term, id FROM terms JOIN curated_customers
ON lower(name) LIKE '%' || lower(term) || '%' OR lower(email) LIKE '%' || lower(term) || '%'
"""
