"""The named corpus queries on a small data folder, against plain Python versions. All texts and vectors are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import queries
from ledgerlens.sources.tables import fresh_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, label string, rank int, v string"


@pytest.fixture(scope="module")
def documents():
    """Texts in three invented languages, with missing, empty, repeated and very long ones."""
    pick = random.Random(8)
    endings = {"en": ["ing", "tion", "the"], "de": ["ung", "schü", "ein"], "fr": ["eau", "ère", "les"]}
    rows = []
    for i in range(400):
        lang = pick.choice(sorted(endings))
        words = ["".join(pick.choices(endings[lang], k=pick.randint(1, 3))) for _ in range(pick.randint(1, 60))]
        rows.append((i, " ".join(words).capitalize() + ".", lang if pick.random() < 0.9 else None))
    texts = [None, "", " \n", "12 34, 5½!", "Übung-ÜBUNG a_b", "theing " * 30_000, "ing" * 200, *[rows[3][1]] * 3]
    rows += [(1000 + i, text, None) for i, text in enumerate(texts)]
    return [(*row, f"s{row[0] % 4}" if row[0] % 9 else None, None, "x", 7, "y") for row in rows]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows = [(int(i), [float(x) for x in np.float32(rng.normal(i % 3, 0.3, 10))], int(i % 3) if i % 7 else None) for i in rng.permutation(600)]
    bad = [None, [], [0.5] * 9 + [None], [0.5] * 9 + [float("nan")], [float("inf")] * 10, [1.0, 2.0]]
    return rows + [(900 + i, v, 1) for i, v in enumerate(bad)] + [(950, rows[0][1], 2), (951, [-0.0001] * 10, None)]


@pytest.fixture(scope="module")
def folder(spark, documents, vectors):
    root = fresh_path(spark, "query-test")
    spark.createDataFrame(documents, DOCUMENTS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, "The eau, the tion"), (1, None), (2, "thetion 12")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{root}/embeddings.parquet")
    return root


@pytest.fixture(scope="module")
def empty_folder(spark, folder):
    root = fresh_path(spark, "empty-query-test")
    for name in ("documents", "benchmark", "embeddings"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


def test_vector_codes_equal_plain_rounds(spark, folder, vectors):
    kept = sorted((i, [math.floor(1024 * x) for x in v] + [0, 0], label) for i, v, label in vectors
                  if v and len(v) == 10 and all(x is not None and math.isfinite(x) for x in v))
    parts = np.array([v for _, v, _ in kept]).reshape(len(kept), 4, 3)
    books = parts[:256].copy()

    def assign():
        far = np.square(parts[:, None] - books[None]).sum(axis=3)
        return far.argmin(axis=1), far.min(axis=1).sum(axis=1)

    for _ in range(4):
        found, _ = assign()
        for p in range(4):
            for entry in set(found[:, p]):
                books[entry, p] = parts[found[:, p] == entry, p].sum(axis=0) // (found[:, p] == entry).sum()
    found, error = assign()
    by_label = Counter()
    for (_, _, label), e in zip(kept, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(str(x) for x in books.transpose(1, 0, 2).ravel()).encode()).hexdigest()
    rows = queries.vector_code_table(spark, folder)
    assert rows.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, rows.collect())) == [
        (i, "".join(f"{x:02x}" for x in code), int(e), by_label[label], digest) for (i, _, label), code, e in zip(kept, found, error)]


def test_nearest_vectors_equal_all_products(spark, folder, vectors):
    kept = {i: [math.floor(64 * x) for x in v] for i, v, _ in vectors if v and len(v) == 10 and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(kept[a], kept[b]))
    want = {(q, rank, i, score(q, i)) for q in kept if q % 20 == 0
            for rank, i in enumerate(sorted((i for i in kept if i != q), key=lambda i: (-score(q, i), i))[:20], 1)}
    rows = queries.nearest_vectors(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_counts(spark, folder, documents, longest):
    from ledgerlens.llm import importance

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(g.encode()) % 10000 for g in grams]

    docs, target = {d[0]: runs(d[1]) for d in documents}, Counter()
    for text in ("The eau, the tion", None, "thetion 12"):
        target.update(runs(text)[1])
    seen = Counter(b for _, own in docs.values() for b in own)
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (seen.total() + 10000) / ((seen[b] + 1) * (target.total() + 10000))))
    scored = {}
    for i, (_, own) in docs.items():
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scored[i] = weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    may = sorted((i for i, (n, _) in docs.items() if n >= 20), key=lambda i: (-scored[i][1], i))
    rank = {i: k for k, i in enumerate(may[:len(may) // 10], 1)}
    if longest == 1:
        rows = queries.resampled_documents(spark, folder)
    else:
        rows = importance.resample(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")), longest=longest)
    assert rows.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in rows.collect()} == {(i, len(own), *scored[i], rank.get(i)) for i, (_, own) in docs.items()}


def test_languages_are_told_on_held_out_texts(spark, folder, documents):
    rows = {r.doc_id: r for r in queries.languages(spark, folder).collect()}
    assert len(rows) == len(documents)
    for i, text, lang, *_ in documents:
        assert rows[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= rows[i].score <= 1
        if not re.search(r"[^\W\d_]", (text or "").replace("½", "")):
            assert (rows[i].lang_pred, rows[i].score) == ("und", 0)
        elif lang:
            assert rows[i].lang_pred == lang
    assert rows[1005].lang_pred == rows[1006].lang_pred == "en" and rows[1004].lang_pred == "de"


def test_word_chance_sums_over_every_way_to_cut_it():
    from ledgerlens.llm.language_id import LanguageModel

    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"aba", b"ba", "é".encode()]
    counts = np.random.default_rng(1).integers(1, 50, (len(pieces), 2)).astype(float)
    model, chance = LanguageModel.build(["x", "y"], np.ones(2), pieces, counts, 0.1), (counts + 0.1) / (counts + 0.1).sum(axis=0)

    def cuts(word):
        return np.ones(2) if not word else sum(chance[k] * cuts(word[len(p):]) for k, p in enumerate(pieces) if word.startswith(p))

    words = ["a", "ababa", "éa", "abababababab"]
    assert np.allclose(model.word_scores(words)[:, :2], [np.log(cuts(b" " + w.encode())) for w in words])
    assert np.isfinite(model.word_scores(["é" * 64])).all()


def test_exact_copies_and_near_copies_equal_plain_groups(spark, folder, documents):
    groups, sets = {}, {}
    for i, text, *_ in documents:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    want = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in queries.exact_copies(spark, folder).collect()} == want
    linked = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    rows = queries.near_copies(spark, folder)
    assert rows.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    found = {r.doc_id: r for r in rows.collect()}
    for i in sets:
        partners = [j for j in sets if j != i and linked(i, j)]
        assert found[i].n_shingles == len(sets[i]) and found[i].n_links == len(partners)
        assert {found[j].component_id for j in partners} <= {found[i].component_id} and found[i].component_id <= i


def test_mix_and_pieces_keep_to_their_sizes(spark, folder, documents):
    rows = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    for i, text, *_ in documents:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert rows[i]["size"] == size and rows[i].taken in (0, size, 2 * size)
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    pieces = queries.packed_pieces(spark, folder).collect()
    for i, text, *_ in documents[-12:]:
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert sum(p.length for p in own) == len(ids) and all(p.offset + p.length <= 4096 for p in own)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) and p.doc_tokens == len(ids) for p in own)


def test_corpus_stages_keep_clean_documents(spark, folder, empty_folder, documents):
    """Every stage on missing, empty, repeated and very long texts; the insult is made up."""
    import corpus_pipeline

    shape = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, text if i % 5 or not text else f"{text} Grumblefool. {text}", *rest[:3]) for i, text, *rest in documents]
    docs = spark.createDataFrame(rows + rows[-1:], shape)
    root = fresh_path(spark, "stage-test")
    labels = [(r[0], int("Grumblefool" in (r[1] or ""))) for r in rows if r[0] % 3]
    spark.createDataFrame(labels + [(0, None)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    toxic = {r[0] for r in rows if "Grumblefool" in (r[1] or "")}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, root)
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if name == "toxicity":
            assert ids == {r[0] for r in rows} - toxic and kept.count() == len(rows) + 1 - len(toxic)
        elif name != "packing":
            assert ids and kept.columns == docs.columns
        if name == "exact dedup":
            assert kept.count() == len({re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows})
        assert stage(spark, docs.limit(0), root).count() == 0


def test_new_tables_without_rows_give_no_rows(spark, empty_folder):
    for query in (queries.vector_code_table, queries.resampled_documents, queries.languages):
        assert query(spark, empty_folder).count() == 0
