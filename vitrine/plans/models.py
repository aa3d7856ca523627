"""Predictive models and clustering on the warehouse, trained with Spark ML.

Training and scoring are distributed (``pyspark.ml``); features are native
column expressions, and only model coefficients or five cluster centres reach
the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import coerce as C
from vitrine.operators.ranking import global_positions
from vitrine.plans.jobs import scratch_root
from vitrine.sources.store import TableStore

LEAD_SPLIT = dt.date(2018, 3, 1)
REVIEW_SPLIT = dt.date(2018, 1, 1)


def _fit_score(train: DataFrame, score: DataFrame, numeric: list[str], categorical: list[str], label: str) -> DataFrame:
    stages = []
    for c in categorical:
        stages += [
            StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"),
        ]
    stages.append(VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features",
                                  handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="_label", maxIter=100, regParam=0.01))
    model = Pipeline(stages=stages).fit(train.withColumn("_label", F.col(label).cast("double")))
    # A fitted model keeps its training summary, and with it the session, which can't be sent to tasks once it has
    # observed a query. The stored model has no summary.
    path = scratch_root(train.sparkSession, "model")
    model.write().save(path)
    scored = PipelineModel.load(path).transform(score)
    return scored.withColumn("_p", vector_to_array("probability")[1])


def lead_conversion_model(gold) -> DataFrame:
    """Conversion probability of leads first contacted on or after the split date, trained on earlier leads.

    The only feature known at first contact that carries signal is the
    marketing origin (case-folded); date parts and landing-page rates added
    noise on held-out leads and are left out.
    """
    f = gold["fact_marketing_funnel"]
    day = C.key_to_date(F.col("first_contact_date_key"))
    base = f.select(
        "mql_id", F.coalesce(F.lower("origin"), F.lit("none")).alias("origin"), day.alias("day"), "is_converted"
    )
    train = base.where(F.col("day") < F.lit(LEAD_SPLIT))
    score = base.where(F.col("day") >= F.lit(LEAD_SPLIT))
    scored = _fit_score(train, score, [], ["origin"], "is_converted")
    return scored.select("mql_id", F.col("_p").cast("double").alias("conversion_probability"))


def low_review_risk_model(gold) -> DataFrame:
    """Probability that a delivered order's review scores 1 or 2, from delivery and order facts only."""
    o = gold["fact_orders"].where(C.is_delivered(F.col("order_status")))
    items = gold["fact_order_items"]
    p = gold["dim_product"].select(F.col("product_key").alias("_pk"), "category_name_en")
    it = items.join(p, items["product_key"] == p["_pk"], "left")
    per_order = it.groupBy(F.col("order_id").alias("_oid")).agg(
        F.count(F.lit(1)).cast("double").alias("n_items"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("price_sum"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight_sum"),
        F.min(F.coalesce("category_name_en", F.lit("none"))).alias("category"),
    )
    c = gold["dim_customer"].select(F.col("customer_key").alias("_ck"), F.coalesce("customer_state", F.lit("none")).alias("state"))
    purchase = C.key_to_date(F.col("purchase_date_key"))
    delivered = C.key_to_date(F.col("delivered_date_key"))
    estimated = C.key_to_date(F.col("estimated_delivery_date_key"))
    feats = o.join(per_order, o["order_id"] == per_order["_oid"], "left").join(c, o["customer_key"] == c["_ck"], "left")
    feats = feats.select(
        "order_id", purchase.alias("purchase_day"),
        F.coalesce(F.datediff(delivered, estimated), F.lit(0)).cast("double").alias("delay"),
        F.coalesce(F.greatest(F.datediff(delivered, estimated), F.lit(0)), F.lit(0)).cast("double").alias("late_days"),
        F.coalesce(F.datediff(delivered, purchase), F.lit(0)).cast("double").alias("delivery_days"),
        F.col("delivered_date_key").isNull().cast("double").alias("not_delivered"),
        F.coalesce("n_items", F.lit(0.0)).alias("n_items"), F.coalesce("price_sum", F.lit(0.0)).alias("price_sum"),
        F.coalesce("freight_sum", F.lit(0.0)).alias("freight_sum"),
        F.coalesce("category", F.lit("none")).alias("category"), F.coalesce("state", F.lit("none")).alias("state"),
    )
    r = gold["fact_reviews"].where(F.col("review_score").isNotNull()).select(
        "review_id", F.col("order_id").alias("_roid"), (F.col("review_score") <= 2).alias("low")
    )
    ex = r.join(feats, r["_roid"] == feats["order_id"], "inner").drop("_roid")
    # Stored once: every training step reads the examples again.
    store = TableStore(ex.sparkSession, scratch_root(ex.sparkSession, "review-risk"))
    store.write(ex, "model", "examples")
    ex = store.read_latest("model", "examples")
    train = ex.where(F.col("purchase_day") < F.lit(REVIEW_SPLIT))
    score = ex.where(F.col("purchase_day") >= F.lit(REVIEW_SPLIT))
    numeric = ["delay", "late_days", "delivery_days", "not_delivered", "n_items", "price_sum", "freight_sum"]
    scored = _fit_score(train, score, numeric, ["category", "state"], "low")
    return scored.select("review_id", "order_id", F.col("_p").cast("double").alias("low_score_probability"))


def _nearest(centers: list[list[float]], cols: list[str]) -> F.Column:
    """Index of the nearest centre by Euclidean distance, ties to the lower index."""
    dists = [
        sum(((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, ctr)), F.lit(0.0))
        for ctr in centers
    ]
    best, best_d = F.lit(0), dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best.cast("int")


def rfm_kmeans(rfm: DataFrame, k: int = 5, max_rounds: int = 100) -> DataFrame:
    """Five clusters on standardized recency, frequency and monetary value (Lloyd's iterations).

    Centres start at the customers in positions floor((2i+1) n / 2k) of
    customer-key order; each round assigns by nearest centre (ties to the lower
    cluster) and moves centres to their members' mean, keeping empty ones,
    until no assignment changes. Each round is one distributed aggregate.
    """
    base = rfm.where(F.col("monetary").isNotNull()).select(
        "customer_key", F.col("recency_days").cast("double").alias("r"), F.col("frequency").cast("double").alias("f"),
        F.col("monetary").cast("double").alias("m"),
    )
    stats = base.agg(*[F.avg(c).alias(f"{c}_mu") for c in "rfm"], *[F.stddev_pop(c).alias(f"{c}_sd") for c in "rfm"]).collect()[0]
    z = base.select(
        "customer_key",
        *[
            (F.when(F.lit(stats[f"{c}_sd"] or 0.0) > 0, (F.col(c) - F.lit(stats[f"{c}_mu"])) / F.lit(stats[f"{c}_sd"] or 1.0))
             .otherwise(F.lit(0.0))).alias(name)
            for c, name in zip("rfm", ("z_recency", "z_frequency", "z_monetary"))
        ],
    )
    cols = ["z_recency", "z_frequency", "z_monetary"]
    ranked, n = global_positions(z, [F.col("customer_key").asc()], "_pos")
    z = ranked.drop("_pos").persist()
    if not n:
        return z.select("customer_key", F.lit(0).alias("cluster"), *cols)
    picks = [(2 * i + 1) * n // (2 * k) + 1 for i in range(k)]
    rows = {r["_pos"]: r for r in ranked.where(F.col("_pos").isin(picks)).collect()}
    centers = [[float(rows[p][c]) for c in cols] for p in picks]
    before = None
    for _ in range(max_rounds):
        moved = F.lit(True) if before is None else _nearest(centers, cols) != _nearest(before, cols)
        members = z.select(*cols, _nearest(centers, cols).alias("cluster"), moved.alias("moved")).groupBy("cluster")
        means = {r["cluster"]: r for r in members.agg(*[F.avg(c).alias(c) for c in cols], F.max("moved").alias("moved")).collect()}
        if not any(r["moved"] for r in means.values()):
            break
        before, centers = centers, [[float(means[i][c]) for c in cols] if i in means else centers[i] for i in range(k)]
    return z.select("customer_key", _nearest(centers, cols).alias("cluster"), *cols)
