"""Document operators on small tables built here, against brute-force versions. All texts are made up."""

import collections
import itertools
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, lm_scoring, mixing, ngram_join, packing, token_rollup, toxicity
from ledgerlens.llm.hidden_markov import HiddenMarkov
from ledgerlens.sources.tables import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, size string, digest string, label int"


def tokenizer(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with extra columns named like those that operators use inside."""
    rows = [(i, text, "en", source(i), None, "x", "y", "z", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = ["alpha", "Beta", "gamma,", "délta", "epsilon.", "zeta", "eta!", "theta", "io-ta", "kappa", "ñu", "mu"]
    base = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(40)]
    near = [" ".join("other" if pick.random() < 0.03 else w for w in text.split()) for text in base[:25] for _ in range(4)]
    return [None, "", " \n\t ", "one", "one", "One  ", "ONE", "a b c", "a\nb\tc", *base, *base[:10], *near, "long " * 9000, "İ<|endoftext|> 'll x"]


@pytest.mark.parametrize("block", [4, 512])
def test_ngram_join_finds_every_link(spark, texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)  # longer lists are compared in pairs of blocks
    found = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in ngram_join.similar_texts(table(spark, texts), 3, 70).collect()}
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root, links = list(range(len(texts))), collections.Counter()
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert found == {i: (len(s), links[i], root[i]) for i, s in enumerate(sets)}
    assert ngram_join.similar_texts(table(spark, [])).count() == 0


def test_ngram_join_verifies_a_pair_only_where_it_first_meets():
    sets = [np.arange(100, dtype=np.uint64) + np.uint64(k) for k in range(3)]
    none = np.zeros(3, np.int64)
    live, may = ngram_join.candidates(sets, lambda k: sets[k][:0], none, 80)
    assert live.tolist() == [0, 1, 2] and may.sum() == 6
    before = [np.array(grams, np.uint64) for grams in ([7], [7, 8], [8])]  # met before: 0 with 1, and 1 with 2
    live, may = ngram_join.candidates(sets, lambda k: before[k], none, 80)
    assert live.tolist() == [0, 2] and may.sum() == 2
    live, may = ngram_join.candidates(sets, lambda k: sets[k][:0], np.array([1, 1, 2]), 80)
    assert may.tolist() == [[False, False, True], [False, False, True], [True, True, False]]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.unhex(F.sha2(F.length(text).cast("string").cast("binary"), 256))])
def test_exact_copies_compare_whole_texts(spark, texts, digest):
    """The second digest depends on the length only, so different texts clash."""
    import re

    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(table(spark, texts), digest).collect()}
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(i)
    assert found == {i: (ids[0], len(ids)) for ids in groups.values() for i in ids}
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "c"), (None, "c"), (3, "b "), (4, "b"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("x"))
    copies = exact_dedup.exact_duplicates(docs)
    assert copies.count() == len(rows) and copies.filter("keep_id = 1 AND group_size = 4").count() == 4
    kept = exact_dedup.distinct_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=str) == [(0, "c"), (1, "a"), (1, "b"), (3, "b "), (5, None)]
    assert exact_dedup.distinct_texts(docs.filter("doc_id > 1")).count() == 4


def test_dedup_state_outlives_a_delivery(spark):
    root = fresh_path(spark, "dedup-test")
    for part in (["a", "b", "a"], ["a", "c"]):
        seen = exact_dedup.fingerprints(table(spark, part).withColumn("doc_id", F.col("doc_id") + 10))
        seen.write.mode("append").parquet(f"{root}/feed")
        state = exact_dedup.DedupState(spark, root)
        state.advance(f"{root}/feed", seen.schema)
    assert sorted((r.keep_id, r.copies) for r in state.groups().collect()) == [(10, 3), (11, 1), (11, 1)]


def test_pieces_give_back_every_token(spark, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer())
    rows = packing.pack_documents(table(spark, texts).coalesce(1), tokenizer(), length=64).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = b"".join(bytes(r.ids) for r in own)
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert ids == b"".join(x.to_bytes(4, "little") for x in want)
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        assert {r.doc_tokens for r in own} == {len(want)}
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [0, *itertools.accumulate(p[1] for p in parts)][:-1] and sum(parts[-1]) <= 64
    assert packing.pack_documents(table(spark, []), tokenizer()).count() == 0


def test_cuts_are_the_cheapest():
    import numpy as np

    pick = random.Random(1)
    for _ in range(50):
        ends = np.cumsum([pick.randint(1, 9) for _ in range(9)])
        penalty = np.array([pick.choice((0.0, 3.0, 7.0)) for _ in ends])

        def cost(cuts):
            at = [0, *ends[list(cuts)]]
            gaps = np.diff(at)
            return sum(12 - gaps) + penalty[list(cuts)].sum() if max(gaps) <= 12 else float("inf")

        every = [(*c, 8) for n in range(9) for c in itertools.combinations(range(8), n)]
        assert cost(packing.choose_cuts(ends, penalty, 12)) == min(map(cost, every))


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(2)
    docs = table(spark, [None if i == 7 else "w " * pick.randint(0, 60) for i in range(900)], lambda i: None if i % 9 == 0 else f"s{i % 4}")
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    size = collections.Counter()
    for r in rows:
        size[r.source] += r.size
    names = sorted(size, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(size.values())
    while full := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * size[s]}:
        target |= {s: 2 * size[s] for s in full}
        left, free = left - sum(target[s] for s in full), free - full
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    for s in names:
        own = [r for r in rows if r.source == s]
        assert {r.source_size for r in own} == {size[s]} and abs(own[0].target - target[s]) < 1e-6 * size[s]
        assert abs(sum(r.size * r.copies for r in own) - target[s]) <= 60 and max(r.copies for r in own) <= 2
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert {(r.copies, r["size"]) for r in mixed.collect()} == {("x", "y")}
    assert mixing.mix_sources(table(spark, [])).count() == 0


def test_word_scores_match_counts_and_model_is_better(spark, texts):
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    rows = lm_scoring.score_texts(table(spark, texts), part == 2).collect()
    words = {i: [*(text or "").encode().lower().split(), b""] for i, text in enumerate(texts)}
    seen = collections.Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    import math

    for r in rows:
        base = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_known == sum(w in seen for w in words[r.doc_id])
        assert r.train_tokens == seen.total() and r.score < 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert lm_scoring.score_texts(table(spark, []), part == 2).count() == 0


def test_every_round_of_the_text_model_reads_whole_texts(spark):
    rng = np.random.default_rng(2)
    texts = [(rng.integers(0, 4, n) + 4 * (np.arange(n) // 40 % 2)).astype(np.uint16) for n in (3000, 5, 200, 1, 700)]
    share = np.full(8, 1 / 8)
    model, reached = HiddenMarkov.start(lm_scoring.STATES, share), [-np.inf]
    assert model.counts(texts[1:3])[-1] == pytest.approx(model.log_likelihoods(np.concatenate(texts[1:3]), np.array([5, 200])).sum(), rel=1e-5)
    while len(reached) < 3 or reached[-1] - reached[-2] > lm_scoring.SETTLED * abs(reached[-1]):
        counts = model.counts(texts)
        model, reached = model.updated(counts, share), [*reached, counts[-1]]
    rows = spark.createDataFrame([(k, bytearray(t.tobytes())) for k, t in enumerate(texts)], "row long, groups binary")
    found = lm_scoring.fit(rows, share)
    assert np.allclose(found.emit, model.emit, atol=1e-3) and np.allclose(found.step, model.step, atol=1e-3)


def test_offending_sentences_are_found_from_document_labels(spark):
    pick = random.Random(3)
    calm = lambda: " ".join(pick.choices("sun rain tree house river walk bread".split(), k=6)) + "."
    texts = [" ".join(calm() for _ in range(pick.randint(1, 8))) for _ in range(400)]
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [f"{text} You grumblefool {calm()} {calm()}" if bad else text for text, bad in zip(texts, toxic)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic) if i % 5], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    for r in rows:
        bad = r.doc_id < 400 and toxic[r.doc_id]
        assert (r.score >= 0.3) == bad and all("grumblefool" in s for s in r.offending) and len(r.offending) == bad
    assert toxicity.acceptable(docs, toxicity.train(docs, labels)).count() == 302


def test_rollup_counts_each_batch_once(spark):
    rollup = token_rollup.TokenRollup(spark, fresh_path(spark, "rollup-test"))
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    old, new = (token_rollup.count_tokens(table(spark, t), ranks) for t in (["a b", None, "c"], ["a b c d", None, "c"]))
    assert rollup.totals().count() == 0
    assert rollup.commit(token_rollup.inserts(old), 1) and not rollup.commit(token_rollup.inserts(old), 1)
    assert rollup.commit(token_rollup.revisions(old.filter("doc_id = 0"), new.filter("doc_id = 0")), 2)
    assert rollup.commit(token_rollup.deletes(old.filter("doc_id = 2")), 3)
    assert sorted((r.source, r.documents, r.tokens) for r in rollup.totals().collect()) == [("s0", 1, 4), ("s1", 1, 0)]


def test_words_parted_by_ascii_space_only():
    from ledgerlens.llm.words import WordHasher

    column = pa.array([None, "A a\x0b b", "", "a"]).slice(1)
    (_, _, hashes, before, *_), = WordHasher().segments(column)
    assert before.tolist() == [0, 3, 3, 4] and hashes[0] == hashes[1] == hashes[3] != hashes[2]


def test_toxicity_scores_take_memory_for_a_part_of_a_batch():
    rows = pa.record_batch({"text": [f"made up text {i} " * 200 for i in range(3000)]})
    model = toxicity.ToxicityModel(np.zeros(toxicity.BUCKETS, np.float32), -3.0)
    tracemalloc.start()
    try:
        scored = sum(end - row for row, end, *_ in toxicity._scored(model, rows.column("text"), toxicity.SentenceWords()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scored == 3000 and peak < 40e6  # the whole batch has 10 MB of text
