"""Corpus operators against brute force, round trips and held-out rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from featloom.llm import (byte_tokens, exact_dedup, language_id, license_scan, neighbours, packing, page_text, simhash,
                          token_files, url_filter, word_tokens)

ODD_TEXTS = [None, "", " ", "one", "Two words.", "Two words.", "É é ΑΣ İ漢字 12³ it's", "a" * 5000, "word " * 3000,
             "x\x1cy", "x\u0085y", "<|endoftext|> is text", "\n" * 1200 + "end"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts in a table with further columns whose names the operators use themselves."""
    rows = [(i, t, "en", "x", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, keep_id string, length int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def whole_ids(text):
    tokenizer = Tokenizer.from_file(word_tokens.tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_hold_the_ids_of_the_tokenizers_library(docs):
    got = defaultdict(list)
    path = word_tokens.tokenizer_file("word_bpe_49k.json")
    for row in word_tokens.token_pieces(docs, path, end_id=1, longest=100).orderBy("doc_id", "piece").collect():
        assert row.start == len(got[row.doc_id]) and row.length == len(row.ids) // 4
        got[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert got == {i: [*whole_ids(t), 1] for i, t in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("seed", range(30))
def test_layout_fills_sequences_without_gaps(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 60))
    counts = Counter(rng.integers(1, capacity + 1, 80).tolist())
    plan, filled = packing.layout(counts, capacity), defaultdict(list)
    for length, number in counts.items():
        runs = np.flatnonzero(plan["length"] == length)
        for rank in range(number):
            run = runs[np.searchsorted(plan["first"][runs], rank, "right") - 1]
            inside = rank - plan["first"][run]
            filled[plan["sequence"][run] + inside // plan["each"][run]].append(
                (plan["offset"][run] + inside % plan["each"][run] * length, length))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(n * k for n, k in counts.items())
    assert -(-total // capacity) <= len(filled) <= 1.25 * total / capacity + 2


def test_pack_places_every_row_and_nulls_what_cannot_fit(spark):
    rows = [(i, n) for i, n in enumerate([5, 5, 3, 2, 7, 1, None, 0, 11, 10])]
    got = {r.id: r for r in packing.pack(spark.createDataFrame(rows, "id int, length int").repartition(3), 10).collect()}
    assert {i for i, r in got.items() if r.sequence_id is None} == {6, 7, 8}
    assert len({r.sequence_id for r in got.values()} - {None}) == 4  # 33 of 40 places; the minimum
    assert packing.pack(spark.createDataFrame([], "length int"), 10).count() == 0


@pytest.mark.parametrize("limit", [1 << 30, 500, 20])
def test_trie_keeps_the_smallest_owner_also_when_it_writes_subtrees_out(limit):
    random.seed(limit)
    trie, first, copies = exact_dedup.OwnerTrie(min, limit), {}, Counter()
    for i in range(3000):
        text = "".join(random.choices("ab", k=random.randint(0, 9))).encode() * random.randint(1, 3)
        trie.insert(text, i, 1, text)
        first.setdefault(text, i)
        copies[text] += 1
    assert sorted(trie.owners()) == sorted((first[t], copies[t], t) for t in first)


def test_equal_texts_form_one_group(docs, no_docs):
    groups = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, keep="largest").collect()}
    same = defaultdict(list)
    for i, text in enumerate(ODD_TEXTS):
        same[text or ""].append(i)
    for text, ids in same.items():
        for i in ids:
            r = groups[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {min(v) for v in same.values()}
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_repeated_rows_and_ids_leave_one_row_a_text(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (0, "b"), (None, "c"), (None, "c"), (None, "a"), (2, None), (2, ""), (3, "d")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(((r.text or "", r.doc_id) for r in kept), key=str) == [("", 2), ("a", 1), ("b", 0), ("c", None), ("d", 3)]


def test_token_files_round_trip(spark, docs, no_docs, tmp_path):
    path, at = f"file://{tmp_path}/tokens", 0
    vocabulary = word_tokens.tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, path, vocabulary, end_id=2)
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), ODD_TEXTS, strict=True):
        ids = [*whole_ids(text), 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(spark, path, doc_id=4).collect()] == [4]
    token_files.write_token_files(no_docs, f"{path}-none", vocabulary, end_id=2)
    assert token_files.read_token_files(spark, f"{path}-none").count() == 0


def test_url_rules_and_classifier(spark, no_docs):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/2", "http://b.com/de", "http://x.net/es/3#t", "http://y.org",
            "http://freecasinobets.org/win", "http://dailynews.org/archive", None, "no scheme", "http://notcom/en/"]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    counts = url_filter.word_counts(no_docs)
    got = [tuple(r)[1:] for r in url_filter.judge_urls(frame, rules, counts, url_filter.train()).orderBy("page_id").collect()]
    assert got[:4] == [("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/2", "example.com/en/", "block"),
                       ("b.com", "/de", "com/", "allow"), ("x.net", "/es/3", "net/es/", "block")]
    assert [g[3] for g in got[4:]] == ["allow", "block", "allow", "allow", "allow", "allow"]
    assert got[7][:3] == got[8][:3] == ("", "", None)
    assert url_filter.train().split("cheappillsonline", {}) == ["cheap", "pills", "online"]


def test_words_of_texts_are_counted_without_a_pattern_for_each(spark, monkeypatch, capsys):
    monkeypatch.setattr(url_filter, "saved", lambda df, name: df)
    texts = ["The cat, the CAT's caf\u00e9", "a1bc_de--fg\n\u0130stanbul \u212aelvin na\u00efve \ufb01n \u03b1\u03b2 \u4e2dab \U0001f600ok", "x" * 30 + " " + "y" * 31, "", " 12 ", None, "the"]
    counts = url_filter.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.word: r.n for r in counts.collect()} == {
        "the": 3, "cat": 2, "bc": 1, "de": 1, "fg": 1, "stanbul": 1, "kelvin": 1, "ok": 1, "x" * 30: 1}
    counts.explain()
    assert "RLIKE" not in capsys.readouterr().out


def test_names_are_split_at_the_words_of_texts(spark, no_docs):
    text = "The winter window of freedom, an olive tree and a green river. Win free live bets! " * 20
    names = ["greenolivetree", "winter", "window", "freedom", "olive", "winfreebets"]
    frame, model = spark.createDataFrame([(n,) for n in names + names[:2]], "name string"), url_filter.train()
    found = {}
    for counted, texts in ((True, spark.createDataFrame([(text,), (None,)], "text string")), (False, no_docs)):
        counts = url_filter.word_counts(texts)
        found[counted] = {r.name: r.words for r in url_filter.split_names(frame, counts, model).collect()}
        pages = spark.createDataFrame([(i, f"http://{n}.org/", 0) for i, n in enumerate(names[1:])] + [(0, "http://winter.org/", 0)], "page_id long, url string, host int")
        verdicts = [r.verdict for r in url_filter.judge_urls(pages, [], counts, model).orderBy("page_id").collect()]
        assert verdicts == ["allow"] * 5 + ["block"]
        assert url_filter.judge_urls(pages.limit(0), [], counts, model).count() == 0
    assert found[True]["greenolivetree"] == ["green", "olive", "tree"] and len(found[True]) == 6
    for name in ("winter", "window", "freedom", "olive"):
        assert found[True][name] == found[False][name] == [name]


def test_the_split_of_a_name_is_the_likeliest_of_all():
    rng, model = random.Random(4), url_filter.train(["ab", "abc a"], ["b ca"])
    shares = {"".join(rng.choices("abc", k=k)): rng.random() / 50 for k in (1, 2, 2, 3, 3, 3, 4, 4) for _ in range(3)}

    def likelihood(words):
        each = [max(shares.get(w, 0), 1e-5 * (w in model.odds)) or 1e-5 / 10 ** len(w) for w in words]
        return sum(map(np.log, each))

    for _ in range(50):
        name = "".join(rng.choices("abc", k=9))
        cuts = [[c for c in range(1, 9) if bits >> c & 1] for bits in range(0, 512, 2)]
        best = max(likelihood([name[a:b] for a, b in zip([0, *c], [*c, 9])]) for c in cuts)
        assert likelihood(model.split(name, shares)) == pytest.approx(best)


def test_license_places_match_a_plain_search(spark):
    texts = [None, "", "All rights reserved. ALL RIGHTS, reserved!", "CC BY-NC 4.0 cc by", "all rights are reserved",
             "Licensed under the Apache License, Version 2.0.", "cc" + " by cc" * 500, "all rights reserved by \u212aim \u0130"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, phrase string")
    got = license_scan.scan_licenses(frame).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        starts = [i for p in license_scan.PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
        assert 0 <= row.score <= 1
    assert (got[2].base_labels, got[4].base_labels, got[5].labels) == ("reserved", "", "apache")


def test_license_scan_judges_rows_with_shared_ids_on_their_own(spark):
    rows = [(1, "cc by"), (1, "one two three"), (2, "cc by cc by"), (2, "cc by cc by"), (None, None), (None, None)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base) for r in got) == [(0, 0, 0), (0, 0, 0), (1, 2, 1), (1, 3, 0), (2, 4, 2), (2, 4, 2)]


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[7] = vectors[9] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(float(vectors[r.query_id].astype(float) @ vectors[r.vec_id].astype(float)), abs=1e-12)
    hits = 0
    for q in range(0, 1500, 20):
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 1500, 20)) and hits / 750 >= 0.9
    assert neighbours.nearest(frame.limit(0), F.lit(True), k=3).count() == 0


def test_ranking_neighbours_does_not_copy_the_vectors():
    vectors = np.random.default_rng(4).normal(size=(3000, 256))
    ids, forest = np.arange(3000), neighbours.Forest(vectors)
    tracemalloc.start()
    try:
        found = list(neighbours._best(ids, forest, ids[:40], vectors[:40], k=5))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(i) for i, _ in found] == [5] * 40
    assert peak < vectors.nbytes / 2


def test_single_precision_vectors_are_moved_as_they_are(spark, capsys):
    rows = [(1, [0.1, 2.0]), (2, [3.0, 0.7])]
    single, double = (spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>") for kind in ("float", "double"))
    neighbours.nearest(single, F.lit(True), k=1).explain(True)
    assert "as array<double>" not in capsys.readouterr().out
    x, y = np.float32([[0.1, 2.0], [3.0, 0.7]]).astype(float)
    assert [r.score for r in neighbours.nearest(single, F.col("vec_id") == 1, k=1).collect()] == [(x * y).sum()]
    assert [r.score for r in neighbours.nearest(double, F.col("vec_id") == 1, k=1).collect()] == [0.1 * 3.0 + 2.0 * 0.7]


def test_neighbours_of_repeated_ids_and_odd_vectors(spark):
    usable = [(1, [1.0, 2.0]), (2, [3.0, 0.5]), (2, [0.5, 3.0]), (3, [1.0, 2.0]), (4, [1.0, 1.0, 1.0]), (5, [2.0, 0.0, 1.0])]
    odd = [(6, []), (7, [None, 1.0]), (8, [float("inf"), 1.0]), (9, [0.0, 0.0]), (10, None)]
    frame = spark.createDataFrame(usable + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, F.lit(True), k=10).collect()
    expected = sorted((a, b, sum(x * y for x, y in zip(v, w))) for a, v in usable for b, w in usable if a != b and len(v) == len(w))
    assert sorted((r.query_id, r.vec_id, r.score) for r in got) == expected


def test_byte_tokens_round_trip(docs, no_docs):
    ranks = word_tokens.tokenizer_file("byte_bpe_50k.tiktoken")
    encoder = byte_tokens.byte_encoder(ranks)
    for row in byte_tokens.decode(byte_tokens.encode(docs, ranks), ranks).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert bytes(row.decoded) == text.encode()
        assert np.frombuffer(row.ids, "<u4").tolist() == encoder.encoding.encode_ordinary(text)
    long = "it's a wörd, 12 \n\n ok. " * 20_000
    assert encoder.encode(long).tolist() == encoder.encoding.encode_ordinary(long)
    assert encoder.decode(encoder.encode(" " * 1_500_000 + "x")) == b" " * 1_500_000 + b"x"
    assert byte_tokens.encode(no_docs, ranks).count() == 0
    for space in ("\xa0", "\x0b", "\u2003\n ", "\x85"):
        text = f"a{space * 1500}b {space * 1500}"
        assert encoder.encode(text).tolist() == encoder.encoding.encode_ordinary(text)
        assert encoder.decode(encoder.encode("x" + space * 1_000_000 + "y")) == ("x" + space * 1_000_000 + "y").encode()


def test_near_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    points = {rng.getrandbits(64) for _ in range(40)}
    for p in list(points):
        for _ in range(6):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            points.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    links = {tuple(sorted(r)) for r in simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3).collect()}

    def groups(pairs):
        root = {p: p for p in signed}
        for _ in signed:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert links <= set(near) and groups(links) == groups(near)


def test_near_duplicates_of_odd_texts(docs, no_docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i].fingerprint for i in (0, 1, 2)] == [0, 0, 0] and [got[i].component_id for i in (0, 1, 2, 5)] == [0, 0, 0, 4]
    assert simhash.drop_near_copies(docs).columns == docs.columns
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_near_group_stays_where_ids_are_shared(spark):
    rows = [(None, "a b c d"), (None, "A b c d"), (7, "a B c d"), (7, "quite another text"), (8, "Quite another text"), (9, "third one here too")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.lower() for r in kept) == ["a b c d", "quite another text", "third one here too"]


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title></head><body class="has-menu"><nav><a href="/">Home</a></nav><div class="ad">Buy!</div>'
            '<div class="post-{0}"><h1>Head &amp; line</h1><p><b>First<br>part<p>Second\n  part {0}.<script>"</p>"</script></div>'
            '<div class="comments"><p>Nice.</p></div><footer>&copy;</footer></body></html>')
    rows = [(i, "http://a.org/x", page.format(i)) for i in range(3)] + [(3, None, None), (4, "http://a.org/y", "plain &lt;text"), (5, "u", "<!-- open")]
    got = [r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert got == [*(f"Head & line First part Second part {i}." for i in range(3)), "", "plain <text", ""]


def test_text_beside_the_largest_container_is_kept(spark):
    page = "<body><article><h1>Title</h1><p>Lead.</p><div class='body'>{}</div></article></body>"
    other = "<body><div class='text'>All of the story.</div><article><div class='body'>A box.</div></article></body>"
    rows = [(i, "http://a.org/x", page.format("Long text. " * 50)) for i in range(3)] + [(3, "http://a.org/y", other)]
    got = [r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert got == ["Title Lead. " + " ".join(["Long text."] * 50)] * 3 + ["All of the story. A box."]


@pytest.mark.parametrize("page, text", [
    ("<div class='layout has-sidebar'><div class='sidebar'>Links</div><article>Story.</article></div>", "Story."),
    ("<div class='content no-sidebar menu'>Menu</div><div class='content no-sidebar'>Story.</div><div class='text'>More of it.</div>", "Story. More of it."),
    ("<div id='social-layout'><main>Story.</main></div>", "Story."),
    ("<div class='widget'>A story without an article.</div><p>End.</p>", "A story without an article. End."),
    ("<article>Story.</article><div class='comments'><article class='comment'>A much longer comment.</article></div>", "Story."),
    ("One <span class='share'>Share</span> story in <b>a line</b>.", "One story in a line."),
    ("<div id='site-header'>Site name</div><article>Story.</article>", "Story."),
    ("<div id='siteHeader'>Site name</div><article><div class='article-header'>Title.</div>Story.</article>", "Title. Story."),
    ("<article>Story.</article><div role='complementary'>More</div><div role='contentinfo'>Imprint</div>", "Story."),
    ("<article>Story.<ol class='commentlist'><li>Nice.</ol></article>", "Story."),
    ("<article><div class='share-price'>12.50</div><p class='notice-period'>Two weeks.</p><div class='share-bar'>Share</div></article>", "12.50 Two weeks."),
])
def test_layouts_named_like_other_parts_are_kept(page, text):
    assert " ".join(t for _, t in page_text.blocks(page)) == text


def test_boxes_that_repeat_beside_the_agreed_container_are_left_out(spark, monkeypatch):
    """The box's text repeats, though its names say nothing; the note is on one page only."""
    page = "<body><div class='top'>Site name | Log in</div><article><h1>Title {0}</h1><div class='text'>Story {0}.</div></article>{1}</body>"
    rows = [(i, "http://a.org/x", page.format(i, "<div class='end'>A note.</div>" * (i == 3))) for i in range(6)]
    rows += [(6, "http://a.org/copy", rows[0][2])] * 9 + [(7, "http://b.org/", page.format(7, ""))]
    rows += [(8, "http://a.org/y", "<body><div class='top'>Site name | Log in</div></body>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_pages(table).collect()}
    story = {i: f"Title {i} Story {i}." + " A note." * (i == 3) for i in range(6)}
    assert got == {**story, 6: story[0], 7: "Site name | Log in Title 7 Story 7.", 8: "Site name | Log in"}
    monkeypatch.setattr(page_text, "agreed_paths", lambda votes: votes.sparkSession.createDataFrame([], "host string, first string, last string, repeated array<string>"))
    assert all("Log in" in r.text for r in page_text.extract_pages(table).collect())


def test_no_pages_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string, host int, repeated int")
    assert page_text.extract_pages(empty).count() == 0
    rows = [(1, None, "<p>One.", 5, 5), (1, None, "<p>One.", 5, 5), (None, "", "<p>Two.", 5, 5)]
    got = page_text.extract_pages(spark.createDataFrame(rows, empty.schema)).collect()
    assert sorted(r.text for r in got) == ["One.", "One.", "Two."]


def test_a_short_page_keeps_the_part_its_host_agrees_on(spark):
    rows = [(i, "http://a.org/x", f"<div class='widget'>{'Story. ' * n}</div><aside>Links</aside>{end}") for i, (n, end) in
            enumerate([(9, ""), (9, ""), (1, "<p>A longer end.</p>")])]
    got = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert got[2].text == "Story. A longer end."


def test_languages_of_held_out_texts(spark, no_docs):
    rng = random.Random(1)
    words = {"en": "the and of that with this from house".split(), "de": "der und nicht mit das ein haus für".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=8)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [("The houses, of that!", "en"), ("Häuser und nicht das", "de"), (None, "und"), ("12 !?", "und"), ("½ ² ①", "und"), ("", "und")]
    frame = spark.createDataFrame(tests, "text string, lang string")
    for row in frame.select("lang", language_id.language(F.col("text"), model).alias("guess")).collect():
        assert row.guess.lang == row.lang and 0 <= row.guess.score <= 1
    unlearned = language_id.train(no_docs)
    assert {r[0].lang for r in frame.select(language_id.language(F.col("text"), unlearned)).collect()} == {"und"}


def test_documents_without_any_labels_stay_in_the_pipeline(spark):
    rows = [(1, "Some text."), (2, "été"), (3, None), (4, "12 !?"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.wanted_language(spark, docs, "").collect()) == [1, 2]


def test_rare_languages_are_learned_beside_large_ones(spark):
    rng = random.Random(2)
    words = {"en": "the and of that with this from house".split(), "fi": "ja on ei se että hän oli talo".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["en"] * 3000 + ["fi"] * 4)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=20)
    tests = spark.createDataFrame([("hän on talo", "fi"), ("this house and that", "en")], "text string, lang string")
    assert all(r.lang == r.guess.lang for r in tests.select("lang", language_id.language(F.col("text"), model).alias("guess")).collect())


def test_the_languages_of_a_tiny_table_are_learned(spark):
    """Nothing occurs five times here."""
    rows = [(1, "The house", "en"), (2, "Ein Haus", "de"), (3, None, "fr"), (4, "mot", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    tests = spark.createDataFrame([("the", "en"), ("ein", "de")], "text string, lang string")
    assert all(r.lang == r.guess.lang for r in tests.select("lang", language_id.language(F.col("text"), model).alias("guess")).collect())


def test_a_notice_among_its_variants_keeps_its_label(spark):
    text = "Licensed under CC BY-NC, CC BY-SA, CC BY-ND, CC BY 4.0"
    got = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got.labels, got.score) == ("cc-by,cc-by-nc", 1)
