"""Quantiles leave the values where they are."""

from ledgerlens.functions import ranking


def test_values_are_not_shuffled_to_find_their_bins(spark, capsys):
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")  # as if both sides were large
    try:
        found = ranking.neighbours(spark.range(100).selectExpr("'a' AS feature", "double(id) AS value"), ["feature"], "value", {"median": 0.5})
        found.explain()
        row = found.first()
    finally:
        spark.conf.set(size, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert (row.low, row.high, row.part) == (49.0, 50.0, 0.5)
