"""Web pages, chats and vectors on small tables built here. All texts are made up."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import chat, html_text, topk
from ledgerlens.llm.html_blocks import SamplePages, read_blocks


def test_blocks_of_broken_markup():
    html = ("<p>One &amp; two<script>var x='</p>';</script>\n three<p class=a>four <b>five<br>six</b><div>seven</div>"
            "<!-- no --><a href='/x'>eight</a> nine<p>ten<im")
    assert [b[0] for b in read_blocks(html)] == ["One & two three", "four five six", "seven", "eight nine", "ten"]
    assert read_blocks("") == [] and read_blocks("a < b")[0][0] == "a < b"


def test_text_after_empty_drawings_and_custom_tags_stays():
    html = ("<p>one <svg class='a>b' href=\"/x/\"/>two <svg/>three<svg viewBox='0 0 1 1'><path d=''/><text>no</text></svg> four</p>"
            "<title-bar>five</title-bar><template-card><p>six</p></template-card><title>no</title><script/>no</script>seven")
    assert [b[0] for b in read_blocks(html)] == ["one two three four", "five", "six", "seven"]


def test_long_pages_are_read_alone():
    sizes = [3] * 300 + [400] * 200 + [90_000]
    groups = list(html_text.read_together(list(range(501)), sizes))
    assert [k for g in groups for k in g] == list(range(501)) and groups[-1] == [500]
    assert all(len(g) * max(sizes[k] for k in g) <= html_text.MOST_BLOCKS for g in groups[:-1]) and max(map(len, groups)) == 256


def test_labeller_on_unseen_layouts(spark):
    texts = ["A sentence about the river and its banks. Another one follows, longer than the first.", "Bread is made of flour, water and salt."]
    pages = spark.createDataFrame([(i, f"u{i}", f"<article><p>{t}</p></article>", 1) for i, t in enumerate(texts)]
                                  + [(8, None, None, 1), (9, "u", "", 1)], "page_id long, url string, html string, text int")
    labeller = html_text.train(pages, layouts=600)
    vectors, right, blocks = html_text.BlockVectors(), 0, 0
    for html, main in (SamplePages(texts, seed=77).page() for _ in range(100)):
        if main:
            right += (np.array(main) == (labeller.scores([vectors(read_blocks(html))])[0] > 0)).sum()
            blocks += len(main)
    assert right > 0.93 * blocks
    found = {r.page_id: r.text for r in html_text.main_texts(pages, labeller).collect()}
    assert found[8] == found[9] == "" and found[0] in (texts[0], "")
    assert html_text.main_texts(pages.limit(0), labeller).count() == 0


def test_only_maximal_conversations_stay(spark):
    chats = {1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "b", 6: "ba", 7: "c", 8: "abde", 9: "aab"}
    rows = [(i, k, "user" if k % 2 else None, None if c == "e" else c, "x") for i, t in chats.items() for k, c in enumerate(t)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    found = {r.conv_id: (r.turns, r.text) for r in chat.format_chats(turns).collect()}
    longest = {i for i, t in chats.items() if not any(o != i and u.startswith(t) and (u != t or o < i) for o, u in chats.items())}
    assert set(found) == longest == {2, 6, 7, 8, 9}
    assert found[6] == (2, "<|unknown|>\nb\n<|user|>\na\n")
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_top_k_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(topk, "READ_AHEAD", 6)
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(500, 6))] + [[0.5] * 6] * 80 + [None, [float("nan")] * 6, [None] + [1.0] * 5]
    rows = topk.whole_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<double>"), F.col("v"), 64)
    found = [(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.search(rows, rows.filter("vec_id % 20 = 0"), 5).collect()]
    whole = np.floor(64 * np.array(vectors[:580])).astype(int)
    want = []
    for q in range(0, 580, 20):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(580) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(found) == want
    assert topk.search(rows.limit(0), rows.limit(0)).count() == 0
