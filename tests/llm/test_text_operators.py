"""Corpus operators against brute force on small rows that the tests make up."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
from busaudit.llm import (
    chats,
    decontaminate,
    language,
    maintext,
    near_copies,
    packing,
    personal,
    quality,
    repeats,
    storage,
)
from pyspark.sql import functions as F

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdeé"), 3)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = sentence(1, 200)
    return [
        None,
        "",
        "  \n\t ",
        "One",
        "one two three",
        long,
        long,
        long.upper().replace("É", "é"),
        long.replace("a", "b", 1),
        sentence(2, 60) + " " + " ".join(long.split()[50:130]),
        sentence(3, 5000),
        "!! ?? ##" * 30,
        "same words here " * 40,
        "line one\nline one\nother\n \n \n",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ["en", "de", None][k % 3], ["web", None, "book"][k % 3], len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_benchmark_words_match_a_search_of_every_window(spark, docs, texts):
    long = texts[5].split()
    items = [(1, " ".join(long[60:75])), (2, "ONE"), (3, None), (4, "--"), (5, " ".join(long[70:90])), (None, "three")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {
        r.doc_id: (r.hits.n_words, r.n_hit, set(r.hits["items"]))
        for r in decontaminate.benchmark_hits(spark, docs, table, block_items=2)
        .withColumn("n_hit", decontaminate.hit_words("hits"))
        .collect()
    }
    for doc_id, text in enumerate(texts):
        words, hit, owners = LETTER_WORD.findall(lower(text)), set(), set()
        for item, passage in items:
            wanted = LETTER_WORD.findall(lower(passage))
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    owners |= {str(item)} - {"None"}
        assert found[doc_id] == (len(words), len(hit), owners)


def test_groups_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = SPACE_WORD.findall(lower(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.similar_groups(docs).collect()}
    assert found == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_documents_without_an_id_are_kept_and_have_no_group(spark):
    text = sentence(4, 30)
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (7, text)], "doc_id long, text string")
    found = [tuple(r) for r in near_copies.similar_groups(docs).collect()]
    assert sorted(found, key=str) == [(3, 26, 3), (7, 26, 3), (None, 26, None), (None, 26, None)]
    kept = near_copies.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id for r in kept), key=str) == [3, None, None]


def test_count_tree_keeps_every_pair_with_enough_overlap():
    random = np.random.default_rng(5)
    points = random.poisson(3, (200, near_copies.GROUPS)).astype(np.int64)
    points[100:] = points[:100] + (random.random((100, near_copies.GROUPS)) < 0.05)
    query, point = near_copies.CountTree(points).candidates(points)
    sizes, overlap = points.sum(1), np.minimum(points[:, None], points[None]).sum(2)
    wanted = np.argwhere(180 * overlap >= 80 * (sizes[:, None] + sizes[None]))
    assert set(map(tuple, wanted.tolist())) == set(zip(query.tolist(), point.tolist()))


def test_repeated_bytes_match_a_count_of_every_string(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for doc_id, d in enumerate(data):
        covered = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                covered[k : k + 200] = True
        kept = np.frombuffer(d, np.uint8)[~covered].tobytes()
        row = found[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(d), int(covered.sum()))
        assert row.n_spans == int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeat_search_keeps_only_its_last_table(docs):
    folder = Path(storage.checkpoint_folder(docs).removeprefix("file:"))
    before = set(folder.glob("table-*"))
    repeats.remove_repeats(docs).collect()
    assert len(set(folder.glob("table-*")) - before) == 1


def test_packed_pieces_give_back_every_token(docs, texts):
    rows = packing.pack_documents(docs).collect()
    tokenizer = packing.load_tokenizer()
    for doc_id, text in enumerate(texts):
        ids, at = packing.token_ids(tokenizer, text), 0
        for piece in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    sequences = collections.defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert len(sequences) == math.ceil(sum(r.length for r in rows) / packing.SEQUENCE_TOKENS)


def test_windows_follow_the_wanted_shares():
    packer = packing.Packer(np.array([3.0, 1.0]))
    for queue, tokens in ((0, 60_000), (1, 60_000)):
        packer.add(queue, queue, 0, np.ones(tokens, "<u4"), tokens)
    taken = np.zeros(2)
    for _ in range(50):
        for queue, *_, ids, _, _ in packer.window():
            taken[queue] += len(ids)
    assert abs(taken[0] / taken.sum() - 0.75) < 0.01


def test_windows_mix_sources_whose_ids_lie_apart(spark):
    rows = [(k, "one two three four " * 250, "ab"[k >= 700]) for k in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = packing.pack_documents(docs).groupBy("sequence_id").agg(
            F.sum("length").alias("n"), F.sum(F.when(F.col("doc_id") < 700, F.col("length")).otherwise(0)).alias("a")
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    mixed = [0.3 < r.a / r.n < 0.7 for r in found]
    assert sum(mixed) > 0.9 * len(mixed)


def test_every_source_has_its_own_share(spark):
    docs = spark.range(300).select(F.lit("text").alias("text"), F.col("id").cast("string").alias("source"))
    names, shares = packing.source_queues(docs, "text", "source")
    assert set(names) == {str(k) for k in range(300)}
    assert shares.tolist() == [5] * 300 + [0]


def test_language_is_learned_from_labelled_rows(spark):
    # Two made-up languages that use different letters.
    random = np.random.default_rng(0)
    letters = {"aa": list("abcde "), "zz": list("vwxyz ")}
    rows = [(k, "".join(random.choice(letters[lang], 300)), lang) for k in range(60) for lang in letters]
    network = language.fit_language_network(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [("abc dea bca", "aa"), ("xyz " * 500, "zz"), (None, "und"), ("", "und"), ("12 !", "und")]
    found = spark.createDataFrame(tests, "text string, expected string")
    for row in found.select("expected", language.language_of(network, F.col("text")).alias("r")).collect():
        assert row.r.lang == row.expected
        assert 0 <= row.r.score <= 1


def test_quality_counts_match_plain_counting(docs, texts):
    references = quality.count_references(docs)
    found = {r.doc_id: r.q for r in docs.select("doc_id", quality.quality_of(references, F.col("text")).alias("q")).collect()}
    for doc_id, text in enumerate(texts):
        text = text or ""
        words = SPACE_WORD.findall(text)
        windows = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if SPACE_WORD.search(line)]
        q = found[doc_id]
        assert (q.n_words, q.word_chars) == (len(words), sum(map(len, words)))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (q.n_dup_lines, q.n_repeat_words) == (len(lines) - len(set(lines)), len(again))


def test_every_language_has_a_reference(spark):
    # Made-up languages of two words each, which no other language has.
    rows = [(f"l{k}", f"w{k}a w{k}b " * (30 + k)) for k in range(300)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = docs.select(quality.quality_of(quality.count_references(docs), F.col("text")).alias("q")).select("q.*")
    assert found.where("word_distance < 0.001").count() == 300


def test_jensen_shannon_distance_of_known_distributions():
    one, other = np.array([1.0, 0.0]), np.array([0.0, 1.0])
    assert quality.jensen_shannon(one, one) == 0
    assert quality.jensen_shannon(one, other) == 1


# Addresses, numbers and cards below are made up for the tests.
PERSONAL = {
    "a@b.c_d@e.f": "email:0:5,email:5:11",
    "é 4111 1111 1111 1111 or 4111 1111 1111 1112": "card:2:21",
    "card 4111-1111-1111-1111.": "card:5:24",
    "1.2.3.4.5 and 256.1.1.1": "ip:0:7",
    "+1 (555) 123-4567, +12345678": "phone:0:17",
    "x" * 50_000: "",
}


def test_personal_spans_of_known_texts(spark):
    texts = [*PERSONAL, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal.with_personal_spans(docs, personal.train_classifier(docs), into="found")
    rows = {r.doc_id: r for r in found.select("doc_id", "found.*").collect()}
    for doc_id, text in enumerate(texts):
        listed = ",".join(f"{personal.KINDS[s.kind]}:{s.start}:{s.end}" for s in rows[doc_id].strict)
        assert listed == PERSONAL.get(text, "")
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(docs, personal.train_classifier(docs)).collect()}
    assert masked[0] == "<EMAIL><EMAIL>" and masked[2] == "card <CARD>." and masked[len(PERSONAL)] is None


def test_longest_snapshot_of_each_chat_is_rendered(spark):
    # Chat turns are made up for the test.
    rows = [
        (1, 0, "user", "hi"),
        (2, 0, "user", "hi"), (2, 1, "assistant", "hello"),
        (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 1, "assistant", "hello"),
        (4, 0, "user", "hi"), (4, 1, "assistant", None),
        (5, 0, None, "alone"),
    ]
    found = chats.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: (r.n_turns, r.n_copies) for r in found.collect()} == {2: (2, 2), 4: (2, 1), 5: (1, 1)}
    assert found.where("conv_id = 5").first().text == "<|unknown|>\nalone\n<|end|>\n"


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title></head><body class="sidebar-right"><header>Site</header>
    <div class="cookie-notice"><p>We use cookies, as all do.</p></div><nav><a href="/">Home</a></nav>
    <article><h1>Head &amp; shoulders</h1><p>First <b>bold</b><br>line.<p>Second   one</p>
    <script>var t = "</p>";</script><div class="comments"><p>Nice text, I liked it very much.</p></div></article>
    <aside>More</aside><footer>&copy; all</footer></body></html>"""
    assert maintext.main_text(page) == "Head & shoulders\n\nFirst bold line.\n\nSecond one"
    assert maintext.main_text(None) == maintext.main_text("") == maintext.main_text("<!-- open") == ""


ARTICLE = "<h1>A title</h1><p>" + "The first sentence, which is long, says what follows. " * 5 + "</p><p>Another one ends it.</p>"


@pytest.mark.parametrize(
    "opening, kept",
    [
        ('<div class="entry-content has-sidebar">', True),
        ('<div class="post share-enabled">', True),
        ('<div class="review-article">', True),
        ("<div class='legal-review'>", True),
        ('<form id="page" action="/">', True),
        ('<div class="post-comments">', False),
        ('<div class="sidebar-content">', False),
        ('<div class="cookie-notice">', False),
        ('<div class="ad">', False),
        ('<div class="legal">', False),
        ('<p>Intro.</p><form action="/">', False),
    ],
)
def test_names_of_containers_decide_only_where_they_are_clear(opening, kept):
    page = f'<html><body>{opening}{ARTICLE}<div class="sidebar"><p>More to read, if you like.</p></div></div></form></body></html>'
    found = maintext.main_text(page)
    assert ("A title" in found, "first sentence" in found, "Another one" in found) == (kept,) * 3
    assert "More to read" not in found


def test_sentences_count_wherever_they_stand_in_a_block():
    words, sentences = "word " * 600, "One, two. Three, four. " * 5
    for text in (words + sentences, sentences + words):
        assert maintext.main_text(f"<div><p>{text}</p></div>") == text.strip()


def test_stray_closing_tags_are_skipped_quickly():
    started = time.monotonic()
    assert maintext.main_text("<article>" + "<div>" * 20_000 + "Text." + "</section>" * 20_000) == "Text."
    assert time.monotonic() - started < 5


def test_self_closed_drawings_and_formulas_keep_the_text_around_them():
    page = """<article><p>Before <svg class="i"/>the icon, <svg><text>drawn</text></svg>and <math><mi>x</mi><mo>=</mo>
    <mn>2</mn><annotation>x=2</annotation></math> after it.</p><svg width="1" /><p>Last one.</p></article>"""
    assert maintext.main_text(page) == "Before the icon, and x= 2 after it.\n\nLast one."


def test_long_attributes_are_no_text():
    page = f"<article><p data-state='{'<b>x</b> ' * 3000}'>Only this.</p></article>"
    assert maintext.main_text(page) == "Only this."


def test_minimum_cut_matches_trying_all_labels():
    random = np.random.default_rng(3)
    for _ in range(30):
        size = 6
        source, sink = random.integers(0, 9, (2, size)).astype(float).tolist()
        edges = [(a, b, float(random.integers(0, 4))) for a in range(size) for b in range(a + 1, size)]

        def cost(kept):
            apart = sum(c for a, b, c in edges if kept[a] != kept[b])
            return apart + sum(sink[k] if kept[k] else source[k] for k in range(size))

        best = min(cost([bool(n >> k & 1) for k in range(size)]) for n in range(1 << size))
        assert cost(maintext.minimum_cut(source, sink, edges)) == pytest.approx(best)
