"""One saved pipeline cleans and scores, and refuses rows that it can't clean."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up firm-years with gaps in one feature.
    return spark.range(400).select(
        F.col("id").alias("gvkey"), (F.lit(2000) + F.col("id") % 3).cast("int").alias("fyear"), F.lit("train").alias("split"),
        (F.col("id") % 20 == 0).cast("int").alias("misstate"), (F.col("id") % 20).cast("double").alias("a"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 11).cast("double").alias("b"))


def test_cleaning_many_features_compiles_to_short_methods(spark, tmp_path):
    # The JVM doesn't optimise methods of more than 8,000 bytes. Values and statistics are made up.
    feats = [f"f{k}" for k in range(38)]
    stats = cleaning.CleaningStats(feats, dict.fromkeys(feats, 1.0), dict.fromkeys(feats, 9.0), dict.fromkeys(feats, 5.0),
                                   {f: {2000: 4.0, 2001: 6.0} for f in feats})
    rows = spark.range(100).selectExpr("int(2000 + id % 3) AS fyear", *[f"IF(id % 7 = {k % 7}, NULL, double(id % 11)) AS {f}" for k, f in enumerate(feats)])
    rows.write.parquet(path := str(tmp_path / "rows"))
    cleaned = cleaning.CleaningModel(stats).transform(spark.read.parquet(path))
    cleaned.createOrReplaceTempView("cleaned_features")
    plan = spark.sql("EXPLAIN CODEGEN SELECT * FROM cleaned_features").first()[0]
    assert max([int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)], default=0) <= 8000
    assert {r.f0 for r in cleaned.collect()} == {float(x) for x in range(1, 10)}
