"""Estimates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F
from vaultwright.plans import jobs


def test_distinct_estimates(spark, data_root):
    root = f"{data_root}/sf0.01"
    stg, hub = jobs.staging(spark, root), jobs.vault_tables(spark, root)["hub_character"]
    est = jobs.approx_distinct_characters(spark, root).first()
    s = stg.where("id is not null").select("id").distinct()
    h = hub.select(F.col("character_business_key").cast("bigint").alias("id")).distinct()
    exact = (s.count(), h.count(), s.unionByName(h).distinct().count())
    for e, x in zip(est, exact):
        assert abs(e - x) <= max(0.02 * x, 1 if x < 50 else 0)


def test_per_location_estimates(spark, data_root):
    root = f"{data_root}/sf0.01"
    stg = jobs.staging(spark, root)
    exact = {r.location_name: r.n for r in stg.groupBy("location_name").agg(F.count_distinct("id").alias("n")).collect()}
    est = {r.location_name: r.est_characters for r in jobs.approx_distinct_characters_per_location(spark, root).collect()}
    assert set(est) == set(exact)
    for k, x in exact.items():
        assert abs(est[k] - x) <= (1 if x < 20 else 0.05 * x)
