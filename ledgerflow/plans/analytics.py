"""Analytics over the banking tables: identity resolution, loan schedules,
approximate distribution summaries, default scoring and transaction anomalies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.graph import connected_components
from ledgerflow.session import write_once

# --- identity clusters ---------------------------------------------------------

MIN_PHONE_DIGITS = 7


def identity_keys(customers: DataFrame) -> DataFrame:
    """(id, key) pairs that link customer records: normalised email and phone digits.

    Emails are compared without surrounding white space and in lower case;
    phones by their digits, when there are at least seven. Empty values never link.
    """
    email = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    phone = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    keys = customers.select(
        "id",
        F.array_compact(F.array(
            F.when(email != "", F.concat(F.lit("e:"), email)),
            F.when(F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), phone)),
        )).alias("keys"),
    )
    return keys.select("id", F.explode("keys").alias("key"))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Each raw customer with cluster_id, the smallest id among records linked to it transitively.

    Records sharing a key are linked to that key's smallest id (a star per
    key, so a key shared by a third of all rows still yields one edge per
    row), and the connected components of those edges are the clusters.
    """
    keys = identity_keys(customers)
    hub = keys.groupBy("key").agg(F.min("id").alias("hub"))
    edges = keys.join(hub, "key").filter(F.col("id") != F.col("hub")).select(
        F.col("id").alias("u"), F.col("hub").alias("v")
    )
    labels = connected_components(customers.select("id"), edges, "id")
    return labels.select(F.col("id").cast("bigint"), F.col("component").cast("bigint").alias("cluster_id"))


# --- loan amortization --------------------------------------------------------------

def balance_after(month: Column, principal: Column, rate: Column, months: Column) -> Column:
    """Balance left after a month of a schedule of level payments, in double.

    With g = 1 + rate this is P * g^k * (g^(n-k) - 1) / (g^n - 1), computed through
    ``log1p`` and ``expm1`` so no large terms cancel even at very high rates.
    """
    growth = F.log1p(rate)
    return principal * F.exp(month * growth) * F.expm1((months - month) * growth) / F.expm1(months * growth)


def loan_amortization_schedule(loans: DataFrame) -> DataFrame:
    """Monthly interest, principal repaid and closing balance of every loan with a positive installment.

    Interest is the opening balance times the monthly rate; principal repaid
    is the fall in balance, which equals the level payment minus the
    interest, so repayments sum to P and the last balance is exactly 0. Each
    loan expands to its n months inside one task, in Spark's own expressions.
    """
    r = F.col("interest_rate").cast("double") / 12.0 / 100.0
    eligible = loans.filter(F.col("emi_amount") > 0).select(
        F.col("id").alias("loan_id"),
        F.col("principal_amount").cast("double").alias("_p"),
        r.alias("_r"),
        (F.col("loan_duration_days") / F.lit(30)).cast("int").alias("_n"),
    ).filter(F.col("_n") >= 1)
    months = eligible.withColumn("month", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    opening, closing = (balance_after(k, F.col("_p"), F.col("_r"), F.col("_n")) for k in (F.col("month") - 1, F.col("month")))
    return months.select(
        "loan_id",
        F.col("month").cast("int"),
        (opening * F.col("_r")).alias("interest"),
        (opening - closing).alias("principal_paid"),
        closing.alias("closing_balance"),
    )


# --- approximate summaries ------------------------------------------------------------

QUANTILE_ACCURACY = 10000


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per transaction type, with exact row counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so each task
    summarises its rows before the shuffle; rank error is at most 1/accuracy.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = transactions.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "transaction_type", F.col("rows").cast("bigint"),
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


HLL_LG_K = 14


def approx_active_accounts_by_day(transactions: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per calendar day: exact transactions and a sketch estimate of distinct accounts.

    The DataSketches HLL sketch counts small days exactly (its coupon-list
    mode) and large ones with about 1.04 / sqrt(2^lg_k) relative error;
    sketches merge across tasks, so a busy day is summarised before the shuffle.
    """
    dated = transactions.filter(F.col("transaction_date").isNotNull())
    return dated.groupBy(F.to_date("transaction_date").alias("date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)).cast("double").alias("active_accounts"),
    )


# --- default model ------------------------------------------------------------------

DEFAULT_STATUS = "defaulted"


def loan_features(loans: DataFrame) -> DataFrame:
    """Model inputs from loan terms only: amounts, rate, term, installment and their ratios."""
    p = F.col("principal_amount").cast("double")
    o = F.col("outstanding_amount").cast("double")
    return loans.select(
        "id",
        F.coalesce(F.col("loan_type"), F.lit("unknown")).alias("loan_type"),
        (F.col("status") == DEFAULT_STATUS).cast("double").alias("label"),
        F.log1p(F.greatest(p, F.lit(0.0))).alias("log_principal"),
        F.coalesce(F.try_divide(o, p), F.lit(0.0)).alias("outstanding_share"),
        o.isNull().cast("double").alias("outstanding_missing"),
        F.col("interest_rate").cast("double").alias("rate"),
        F.coalesce(F.col("loan_duration_days").cast("double"), F.lit(0.0)).alias("duration"),
        F.coalesce(F.try_divide(F.col("emi_amount").cast("double"), p), F.lit(0.0)).alias("emi_share"),
    )


FEATURES = ["log_principal", "outstanding_share", "outstanding_missing", "rate", "duration", "emi_share"]


def loan_default_model(loans: DataFrame, seed: int = 7) -> DataFrame:
    """Train on loans whose id modulo 5 is not 0 and score every loan.

    Gradient-boosted trees over loan terms; the model sees only train labels.
    Returns id, split and default_probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = loan_features(loans).withColumn(
        "split", F.when(F.col("id") % 5 == 0, F.lit("test")).otherwise(F.lit("train"))
    )
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="loan_type", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["type_vec", *FEATURES], outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=3, stepSize=0.1,
                      seed=seed),
    ])
    model = pipeline.fit(feats.filter(F.col("split") == "train"))
    scored = model.transform(feats)
    return scored.select(
        F.col("id").cast("bigint"), "split",
        vector_to_array("probability")[1].cast("double").alias("default_probability"),
    )


# --- transaction anomalies -------------------------------------------------------------

ROBUST_Z = 3.5
RARE_HOUR_SHARE = 0.02
BURST_FACTOR = 5.0
#: Transactions' worth of the population's pattern that each account's own history is blended with.
PRIOR_WEIGHT = 10
QUARTILES = [0.25, 0.5, 0.75]


def _hour_prior_weight(profile: DataFrame, usual) -> float:
    """Transactions' worth of the population's hours in an account's own, at least ``PRIOR_WEIGHT``.

    Follows from how much more often two transactions of one account share their
    hour than any two do, as in a Dirichlet model of the accounts' hours.
    """
    pairs = F.aggregate("_hours", F.lit(0.0), lambda total, n: total + n.cast("double") * (n - 1))
    within = profile.filter("_n > 1").agg(F.sum(pairs / (F.col("_n") - 1)) / F.sum("_n")).first()[0] or 0.0
    anyhow = sum((n / max(1, usual["_n"])) ** 2 for n in usual["_hours"])
    return max(float(PRIOR_WEIGHT), (1 - anyhow) / max(within - anyhow, 1e-6) - 1)


def transaction_anomaly_flags(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag transactions far from their account's usual amounts, hours or daily volume.

    One profile row per account holds quartiles of log amounts (money amounts
    are long-tailed), counts per hour of day and active days. Each profile is
    drawn towards the pattern of all accounts by ``PRIOR_WEIGHT`` transactions,
    so every transaction is assessed, an account's first one included, and a long
    history speaks for itself. Hours are judged by the account's other transactions,
    and drawn harder to the common pattern the less accounts have hours of their own,
    so that a gap left by chance is no habit. ``amount_z`` is the robust z-score of the log
    amount. Profiles are grouped aggregates joined once by account, so a busy
    clearing account is reduced on the map side. The transactions are read several
    times, so their columns used here are written first.
    """
    known = transactions.join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
    t = write_once(known.select("id", "reference_id", "account_id", "amount", "transaction_date"), "assessed").select(
        "*",
        F.log(F.greatest(F.col("amount").cast("double"), F.lit(0.01))).alias("_amt"),
        F.hour("transaction_date").alias("_hour"),
        F.to_date("transaction_date").alias("_day"),
    )
    pattern = [
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_amt", QUARTILES, QUANTILE_ACCURACY).alias("_quartiles"),
        F.array(*[F.count_if(F.col("_hour") == h) for h in range(24)]).alias("_hours"),
    ]
    days = t.groupBy("account_id", "_day").agg(F.count(F.lit(1)).alias("_day_n"))
    usual = t.agg(*pattern).first()
    usual_day = days.agg(F.avg("_day_n")).first()[0] or 1.0
    low, middle, high = usual["_quartiles"] or (0.0, 0.0, 0.0)
    active = days.groupBy("account_id").agg(F.count(F.lit(1)).alias("_days"))
    profile = t.groupBy("account_id").agg(*pattern).join(active, "account_id")
    scored = t.join(days, ["account_id", "_day"], "left").join(profile, "account_id")

    def blended(own, population, weight="_n"):
        return (own * F.col(weight) + F.lit(float(population)) * PRIOR_WEIGHT) / (F.col(weight) + PRIOR_WEIGHT)

    quartile = lambda i: F.get("_quartiles", F.lit(i))
    spread = blended(quartile(2) - quartile(0), high - low) / 1.349
    z = F.abs(F.col("_amt") - blended(quartile(1), middle)) / F.greatest(spread, F.lit(0.05))
    in_hour = F.get("_hours", F.col("_hour"))
    own_share = in_hour / F.col("_n")
    usual_share = F.get(F.array(*[F.lit(n / max(1, usual["_n"])) for n in usual["_hours"]]), F.col("_hour"))
    weight = _hour_prior_weight(profile, usual)
    hour_share = (in_hour - 1 + usual_share * weight) / (F.col("_n") - 1 + weight)
    day_mean = blended(F.col("_n") / F.col("_days"), usual_day, "_days")
    flags = F.array_compact(F.array(
        F.when(z > ROBUST_Z, F.lit("amount")),
        F.when(hour_share < RARE_HOUR_SHARE, F.lit("hour")),
        F.when(F.col("_day_n") >= day_mean * BURST_FACTOR, F.lit("burst")),
    ))
    return scored.select(
        "id", "reference_id", "account_id", "transaction_date", "amount",
        z.cast("double").alias("amount_z"),
        own_share.cast("double").alias("hour_share"),
        F.col("_day_n").cast("bigint").alias("day_count"),
        flags.alias("flags"),
        (F.size(flags) > 0).alias("is_anomaly"),
    )
