"""Whitening, fingerprints and spelling variants against brute force on made-up rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import tokenizers
from busaudit.llm import fingerprints, packing, spelling, whitening
from pyspark.sql import functions as F

NAN, INFINITE = float("nan"), float("inf")


def whole(vector) -> list[int]:
    return [int(np.floor(256 * float(np.float32(c)))) for c in vector]


def test_whitening_matches_dense_algebra(spark):
    random = np.random.default_rng(0)
    # Vectors 5 and 0 are equal; a third of all rows repeat one vector.
    vectors = {k: (random.normal(size=6) * [3, 1, 2, 0.5, 0.1, 1]).tolist() for k in range(40)}
    vectors[5] = vectors[0]
    rows = [(k, v, "x") for k, v in vectors.items()] + [(100 + k, vectors[1], None) for k in range(20)]
    odd = [None, [], [1.0], [NAN] * 6, [INFINITE] * 6, [None] * 6, [1e30] * 6]
    rows += [(200 + k, v, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(5)
    model = whitening.fit_whitening(table)
    found = {r.vec_id: r for r in whitening.whitened(table, model).collect()}
    assert set(found) == {k for k in range(40)} | {100 + k for k in range(20)}

    fit = np.unique([whole(v) for v in vectors.values()], axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    assert model.n == len(fit) == 39
    assert np.allclose(model.values, values[::-1][:4])
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert model.identity_error < 1e-9
    for k, v in vectors.items():
        expected = (np.array(whole(v)) - fit.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(found[k].whitened), np.abs(expected))
        apart = len(fit) * np.array(whole(v)) - fit.sum(axis=0)
        assert found[k].deviation == int((apart**2).sum())


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = whitening.fit_whitening(same)
    assert [r.whitened for r in whitening.whitened(same, model).collect()] == [[None, None]] * 2
    assert model.identity_error is None and model.explained == [None, None]
    for rows in ([], [(1, None)]):
        table = spark.createDataFrame(rows, schema)
        assert whitening.whitened(table, whitening.fit_whitening(table)).collect() == []


def test_huge_entries_stay_exact(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(1, [2.0**50, 0.0]), (2, [0.0, 1.0]), (3, [-(2.0**50), 2.0])]
    table = spark.createDataFrame(rows, schema)
    model = whitening.fit_whitening(table)
    assert model.sums.tolist() == [0, 768]
    assert model.values[0] == pytest.approx(2 * 2.0**116 / 3)
    # A deviation beyond the largest long is null.
    assert {r.vec_id: r.deviation for r in whitening.whitened(table, model).collect()} == {1: None, 2: 0, 3: None}


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 1, 0], [7, 7 - 1e-9, 7 - 2e-9, 1, 1, 1], [2, 0, 0, 0, 0, 0]])
def test_close_and_equal_eigenvalues(values):
    turned = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    matrix = turned @ np.diag(np.array(values, float)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert np.allclose(found, values[:4], atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)
    for shift in (0.5, 2.5, 4.0, 9.0):
        assert whitening.count_above(matrix, shift) == sum(v > shift for v in values)


def words(random, count: int) -> str:
    return " ".join("w" + str(n) for n in random.integers(0, 10**6, count))


def shingles(text: str) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(found[k : k + 5]) for k in range(max(len(found) - 4, 1))} if found else set()


def test_likeness_estimates_common_shingles(spark):
    random = np.random.default_rng(2)
    pairs = [(None, ""), ("", "a"), ("one", "ONE"), ("one two", "one\n two "), ("a b c d e f", "a b c d e g")]
    for size in (8, 30, 200, 3000, 20000):
        text = words(random, size)
        kept = " ".join(text.split()[: size * 2 // 3])
        pairs += [(text, text), (text, f"{kept} {words(random, size // 3)}"), (text, words(random, size))]
    table = spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "id int, a string, b string")
    prints = table.select("id", *[fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"])
    rows = prints.select("id", "a", "b", fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), fingerprints.as_text(F.col("a")).alias("text"))
    for row in rows.collect():
        one, other = (shingles(t or "") for t in pairs[row.id])
        expected = len(one & other) / len(one | other) if one | other else 1.0
        assert row.near == pytest.approx(expected, abs=0.15), pairs[row.id][0][:50]
        assert (row.a == row.b) == (one == other)
        assert len(row.text) == (256 if one else 0)


def differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    random = np.random.default_rng(3)
    counts = {"".join(random.choice(list("abé"), size)): int(n) for size in (5, 6, 7, 8) for n in random.integers(3, 60, 60)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    found = {r.word: r for r in spelling.spelling_variants(table).collect()}
    assert set(found) == set(counts)
    form = {}
    for word, n in counts.items():
        near = [w for w in counts if differ_by_one(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        assert found[word].n_near == len(near)
        assert found[word].form == form[word]
        assert found[word].form_n == counts.get(form[word])
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root
    assert spelling.spelling_variants(table.limit(0)).collect() == []


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    texts = [None, "", "Straße STRASSE x", "Über-Über über", "words " * 5, "a" * 30 + " Words", "12 words5words"]
    table = spark.createDataFrame([(t, t) for t in texts], "text string, word string")
    expected = {"words": 8}
    assert {r.word: r.n for r in spelling.word_counts(table).collect()} == expected
    monkeypatch.setattr(spelling, "PIECE_CHARS", 3)
    assert sum((spelling._words_of(t or "") for t in texts), spelling.Counter())["words"] == 8
    # A letter outside A-Z keeps its case.
    assert spelling._words_of("Über")["Über".replace("B", "b")] == 1


@pytest.mark.parametrize("ending", ["", "word", "\nword", "  \n"])
def test_very_long_white_space_has_the_ids_of_its_vocabulary(ending):
    folder = os.environ["TOKENIZER_DIR"]
    expected = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for size in (99_999, 100_001, 1_200_000):
        text = "A first line." + " " * size + ending
        ids = packing.token_ids(packing.load_tokenizer(), text)
        assert ids[:-1].tolist() == expected.encode(text, add_special_tokens=False).ids
