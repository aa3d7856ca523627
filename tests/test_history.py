from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.plans import history as H


def test_customer_history_versions_chain_without_gaps(spark, tiny):
    h = H.customer_history_replay(spark, tiny)
    w = Window.partitionBy("customer_unique_id").orderBy("version")
    chained = h.withColumn("next_start", F.lead("effective_start_date").over(w))
    broken = chained.where(
        F.col("next_start").isNotNull() & ~F.col("effective_end_date").eqNullSafe(F.col("next_start"))
    ).count()
    assert broken == 0
    per_person = h.groupBy("customer_unique_id").agg(
        F.sum(F.col("is_current").cast("int")).alias("current"),
        F.max("version").alias("versions"), F.count(F.lit(1)).alias("rows"))
    assert per_person.where("current != 1 OR versions != rows").count() == 0


def test_surrogate_keys_never_renumber(spark, tiny):
    keys = H.surrogate_key_stability(spark, tiny)
    assert keys.groupBy("dimension", "business_id").count().where("count > 1").count() == 0
    assert keys.groupBy("dimension", "surrogate_key").count().where("count > 1").count() == 0
    w = Window.partitionBy("dimension").orderBy("first_month", "business_id")
    ordered = keys.withColumn("prev", F.lag("surrogate_key").over(w))
    assert ordered.where(F.col("prev").isNotNull() & (F.col("surrogate_key") <= F.col("prev"))).count() == 0
    firsts = keys.groupBy("dimension").agg(F.min("surrogate_key").alias("m")).collect()
    assert all(r["m"] == 1 for r in firsts)
