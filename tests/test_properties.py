"""Laws: order and partitioning do not matter, merges are idempotent, exact paths agree."""

from __future__ import annotations

import itertools
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import ranking
from ledgerlens.operators import cleaning, metrics
from ledgerlens.operators import panel as panel_ops
from ledgerlens.plans import jobs
from ledgerlens.plans import queries as q
from ledgerlens.sources.tables import read_firm_years, table_path
from tests.conftest import assert_same_rows, rows_of


def _delivery(spark, base):
    return read_firm_years(spark, table_path(base, "firm_years"))


def test_merge_in_batches_any_order_and_repeated(spark, sf0001):
    raw = _delivery(spark, sf0001)
    whole = panel_ops.merge_restatements(raw)
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=5)
    for order in [(0, 1, 2), (2, 0, 1)]:
        state = panel_ops.collapse_versions(parts[order[0]])
        for i in order[1:] + (order[1],):      # the last batch is merged twice
            state = panel_ops.merge_states(state, parts[i])
        got = panel_ops.finalize_state(state).select(whole.columns)
        assert_same_rows(got, rows_of(whole, whole.columns), whole.columns, key=["gvkey", "fyear"])


def test_current_table_takes_each_delivery_once(spark, sf0001):
    root = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-merge-"), "current")
    raw = _delivery(spark, sf0001)
    whole = panel_ops.merge_restatements(raw)
    panel_ops.merge_into_table(raw.filter("gvkey % 2 = 0 OR loaded_at < '2005-01-01'"), root)
    for _ in range(2):      # the second run merges the same delivery again
        got = q.merge_restatements(spark, sf0001, root)
        assert all(root in f for f in got.inputFiles())
        assert_same_rows(got, rows_of(whole, whole.columns), whole.columns, key=["gvkey", "fyear"])


def test_stored_cleaning_statistics_give_the_same_rows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ledgerlens-cleaning-")
    rows = q.cleaned_matrix(spark, sf0001, out)
    stored = cleaning.CleaningModel.load(f"{out}/cleaning.json", spark)
    feats = q.feature_sets(spark, sf0001)["B"]
    again = stored.transform(q.split_rows(spark, sf0001, feats)).select(rows.columns)
    assert_same_rows(again, rows_of(rows, rows.columns), rows.columns, key=["gvkey", "fyear"])


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    a = q.forensic_ratios(spark, sf0001)
    raw = _delivery(spark, sf0001).repartition(7, "fyear")
    from ledgerlens.operators import ratios
    b = ratios.enrich(panel_ops.current_panel(raw)).select(a.columns)
    assert_same_rows(b, rows_of(a, a.columns), a.columns, key=["gvkey", "fyear"])


def test_quantiles_and_running_sums_equal_sorted_lists(spark):
    """Invented values with ties, both signs, zero, tiny and huge ones and infinities."""
    pick = random.Random(3)
    draw = lambda: pick.choice([0.0, -0.5, 7.0, 1e-300, -1e250, float("inf"), pick.gauss(0, 50), pick.gauss(0, 50), math.exp(pick.gauss(0, 9))])
    groups = {k: [draw() for _ in range(size)] for k, size in enumerate((1, 2, 3, 40, 900))}
    rows = spark.createDataFrame([(k, x, i) for k, own in groups.items() for i, x in enumerate(own)] + [(0, None, 9), (7, None, 0)],
                                 "g int, x double, i int").repartition(5)
    probs = {"low": 0.01, "mid": 0.5, "high": 0.99, "most": 1.0}
    found = {r.g: r for r in ranking.exact_quantiles(rows, ["g"], "x", probs).collect()}
    assert found.keys() == groups.keys()
    for k, own in groups.items():
        own.sort()
        for name, q in probs.items():
            at = q * (len(own) - 1)
            low, high = own[math.floor(at)], own[math.ceil(at)]
            want = low if low == high or at == math.floor(at) else low + (high - low) * (at - math.floor(at))
            assert found[k].n == len(own) and found[k][name] == pytest.approx(want, nan_ok=True)
    ranked = ranking.ordinal_rank(rows, ["g"], "x", tiebreak=["i"], descending=True).collect()
    for k in groups:
        order = sorted((r for r in ranked if r.g == k), key=lambda r: (-r.x, r.i))
        assert [r["rank"] for r in order] == list(range(1, len(groups[k]) + 1))
    sums = ranking.running_sums(rows.filter("x IS NOT NULL").withColumn("two", F.lit(2)), [], "x", ["two", "i"], tiebreak=["g", "i"]).collect()
    total = 0
    for r in sorted(sums, key=lambda r: (r.x, r.g, r.i)):
        total += r.i
        assert r.cum_i == total
    assert max(r.cum_two for r in sums) == 2 * len(sums)


def test_auc_equals_pair_count(spark):
    rnd = random.Random(3)
    rows = [("m", float(rnd.randint(0, 9)), rnd.randint(0, 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "model string, score double, misstate int")
    auc = metrics.roc_auc(metrics.threshold_table(df)).collect()[0].roc_auc
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert auc == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    ap = metrics.average_precision(metrics.threshold_table(df)).collect()[0].avg_precision
    P = len(pos)
    brute = 0.0
    for s in sorted(set(x for _, x, _ in rows), reverse=True):
        tp = sum(1 for _, x, y in rows if y == 1 and x >= s)
        fp = sum(1 for _, x, y in rows if y == 0 and x >= s)
        ps = sum(1 for _, x, y in rows if y == 1 and x == s)
        brute += ps / P * tp / (tp + fp)
    assert ap == pytest.approx(brute, abs=1e-12)


def test_reset_is_idempotent_and_removes_leakage(spark, sf001):
    rows = q.temporal_split(spark, sf001)
    again = rows.drop("raw_misstate", "was_reset")
    from ledgerlens.operators import split
    twice = split.reset_serial_labels(again)
    assert twice.filter(F.col("was_reset")).count() == 0
    per_firm = rows.groupBy("gvkey").agg(
        F.max(F.when(F.col("split") == "train", F.col("misstate"))).alias("tr"),
        F.max(F.when(F.col("split") == "test", F.col("misstate"))).alias("te"))
    assert per_firm.filter((F.col("tr") == 1) & (F.col("te") == 1)).count() == 0


def test_test_rows_never_change_fitted_statistics(spark, sf0001):
    feats = q.feature_sets(spark, sf0001)["B"]
    rows = q.split_rows(spark, sf0001, feats)
    from ledgerlens.operators import cleaning
    a = cleaning.PanelCleaner(feats).fit(rows).stats
    changed = rows.withColumn("at", F.when(F.col("split") == "test", F.lit(1e12)).otherwise(F.col("at")))
    b = cleaning.PanelCleaner(feats).fit(changed).stats
    assert a.to_json() == b.to_json()


@pytest.mark.parametrize("feature_set", ["A", "B"])
def test_shared_cleaning_fit_equals_a_fit_of_one_set(spark, sf0001, feature_set):
    from ledgerlens.operators import cleaning
    feats = q.feature_sets(spark, sf0001)[feature_set]
    alone = cleaning.PanelCleaner(feats).fit(q.split_rows(spark, sf0001, feats)).stats
    assert q.cleaning_model(spark, sf0001, feature_set).stats.to_json() == alone.to_json()


def test_attributions_add_up_to_margins(spark, sf0001):
    att, model = q._attributed(spark, sf0001, "boosted_b")
    worst = att.agg(F.max(F.abs(F.lit(model.base_value) + F.aggregate("shap", F.lit(0.0), lambda a, x: a + x)
                                - F.col("margin"))).alias("w")).collect()[0].w
    assert worst < 1e-9
    scored = q.score_test_rows(spark, sf0001).filter(F.col("model") == "boosted_b")
    m = scored.join(att.select("gvkey", "fyear", F.col("margin").alias("m2")), ["gvkey", "fyear"])
    assert m.filter(F.abs(F.col("margin") - F.col("m2")) > 1e-12).count() == 0
    assert scored.filter((F.col("score") <= 0) | (F.col("score") >= 1)).count() == 0


def _batched_delivery(spark, base, parts=3):
    """Copies the delivery into several files so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    raw = spark.read.parquet(table_path(base, "firm_years"))
    for i, part in enumerate(raw.randomSplit([1.0] * parts, seed=11)):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    files = []
    for i in range(parts):
        d = os.path.join(folder, f"part{i}")
        files += [os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")]
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for i, f in enumerate(sorted(files)):
        os.link(f, os.path.join(flat, f"firm_years-{i:03d}.parquet"))
    return flat


def test_incremental_enrichment_equals_batch_result(spark, sf0001):
    flat = _batched_delivery(spark, sf0001)
    got = jobs.incremental_enrichment(spark, sf0001, path_glob=f"{flat}/firm_years-*.parquet", files_per_batch=1)
    batch = q.enriched(spark, sf0001, ["gvkey", "fyear", "misstate", *q.COMPUTED_RATIOS])
    merged = panel_ops.merge_restatements(_delivery(spark, sf0001)).select("gvkey", "fyear", "loaded_at")
    exp = batch.join(merged, ["gvkey", "fyear"]).select(got.columns)
    assert_same_rows(got, rows_of(exp, exp.columns), got.columns, key=["gvkey", "fyear"])


def test_stream_scores_equal_batch_scores(spark, sf0001):
    flat = _batched_delivery(spark, sf0001)
    got = jobs.stream_score_deliveries(spark, sf0001, path_glob=f"{flat}/firm_years-*.parquet", files_per_batch=1)
    exp = (q.score_test_rows(spark, sf0001).filter(F.col("model") == "boosted_b")
           .select("gvkey", "fyear", "misstate", "margin", "score"))
    assert_same_rows(got, rows_of(exp, exp.columns), got.columns, key=["gvkey", "fyear"])


def test_stream_restart_resumes_without_loss(spark, sf0001):
    from ledgerlens.streaming import incremental
    from ledgerlens.sources.tables import fresh_path
    flat = _batched_delivery(spark, sf0001)
    root = fresh_path(spark, "restart")
    handler = incremental.IncrementalEnrichment(root)
    stream = incremental.delivery_stream(spark, f"{flat}/firm_years-*.parquet", 1)
    first = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/_progress")
             .trigger(processingTime="1 second").start())
    import time
    deadline = time.time() + 60
    while first.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    incremental.run_stream(incremental.delivery_stream(spark, f"{flat}/firm_years-*.parquet", 1), handler,
                           f"{root}/_progress")
    got = incremental.enriched_result(spark, root)
    full = jobs.incremental_enrichment(spark, sf0001, path_glob=f"{flat}/firm_years-*.parquet", files_per_batch=1)
    assert_same_rows(got, rows_of(full, full.columns), got.columns, key=["gvkey", "fyear"])


def test_backlog_of_many_files_is_one_batch(spark, sf0001):
    from ledgerlens.sources.tables import fresh_path
    from ledgerlens.streaming import incremental
    flat, batches = _batched_delivery(spark, sf0001), []
    stream = incremental.delivery_stream(spark, f"{flat}/firm_years-*.parquet")
    incremental.run_stream(stream, lambda rows, number: batches.append(rows.count()), fresh_path(spark, "backlog"))
    assert batches == [_delivery(spark, sf0001).count()]


def test_small_batch_rewrites_only_its_bucket(spark, sf0001):
    from ledgerlens.sources.tables import fresh_path, path_exists
    from ledgerlens.streaming import incremental
    delivery = read_firm_years(spark, f"{sf0001}/firm_years.parquet")
    handler = incremental.IncrementalEnrichment(fresh_path(spark, "small-batch"), buckets=8)
    handler(delivery, 0)
    first = handler.enriched.folders(spark)
    rows = {tuple(r) for r in incremental.enriched_result(spark, handler.enriched.root).select("gvkey", "fyear", "loaded_at").collect()}
    firm = delivery.filter(F.col("gvkey") == delivery.agg(F.min("gvkey")).first()[0])
    for batch in (1, 2):
        handler(firm, batch)
    now = handler.enriched.folders(spark)
    changed = [b for b in first if first[b] != now[b]]
    assert len(first) > 1 and first.keys() == now.keys() and len(changed) == 1
    assert not path_exists(spark, first[changed[0]])
    again = incremental.enriched_result(spark, handler.enriched.root).select("gvkey", "fyear", "loaded_at").collect()
    assert {tuple(r) for r in again} == rows and len(again) == len(rows)
