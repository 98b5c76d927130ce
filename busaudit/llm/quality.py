"""Judge texts by how far their make-up is from that of their language.

Plain counts (words, symbols, repeated lines and word windows) catch texts that
are too short or repeat themselves. For the others, two histograms are compared
with references by the Jensen-Shannon distance: the classes of characters, and
the common words of a language. The references are counted over all documents
of each language; a text is held against the language that suits it best, so
its own language need not be known. Histograms of very short texts say little
and are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busaudit.llm import wordhash

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
COMMON_WORDS = 100
#: Shortest texts whose histograms are compared.
MIN_HISTOGRAM_CHARS = 250
MIN_HISTOGRAM_WORDS = 50
#: Largest distances (0 to 1) from the best-suited reference.
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.5

_codes = np.arange(256)
_SYMBOLS = np.isin(_codes, np.frombuffer(b"#*$%&|<>", np.uint8))
#: Classes of characters by their first byte; other bytes of a character are class 0.
CHARACTER_CLASSES = np.select(
    [
        (_codes >= 0x80) & (_codes < 0xC0),
        (_codes >= 0x61) & (_codes <= 0x7A),
        (_codes >= 0x41) & (_codes <= 0x5A),
        (_codes >= 0x30) & (_codes <= 0x39),
        ~wordhash.NOT_SPACE,
        np.isin(_codes, np.frombuffer(b".,;:!?'\"()-", np.uint8)),
        _codes < 0x80,
        _codes < 0xE0,
    ],
    range(8),
    8,
)
_CLASSES = 9

_COUNTS = [
    ("n_words", pa.int64()),
    ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("char_distance", pa.float64()),
    ("word_distance", pa.float64()),
]
_RESULT = "struct<" + ",".join(f"{n}:{'bigint' if t == pa.int64() else 'double'}" for n, t in _COUNTS) + ">"


@dataclass
class References:
    """Per language: shares of character classes and of its common words."""

    characters: np.ndarray
    words: list[np.ndarray]
    shares: list[np.ndarray]


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of byte-wise values over each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def class_counts(texts: wordhash.Texts) -> np.ndarray:
    """How many characters of each class each text has."""
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    keys = owner * _CLASSES + CHARACTER_CLASSES[texts.data]
    return np.bincount(keys, minlength=len(texts) * _CLASSES).reshape(len(texts), _CLASSES)[:, 1:]


def _tagged(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return wordhash.mix(hashes + (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F))


def duplicate_lines(texts: wordhash.Texts, words: wordhash.Words) -> np.ndarray:
    """Per text: lines that hold a word and equal an earlier line."""
    lines = wordhash.split_words(texts, np.arange(256) != 0x0A, lower=False)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    at = np.flatnonzero(worded)
    owner = wordhash.text_of(at, lines.offsets)
    _, first = np.unique(_tagged(lines.hashes[at], owner), return_index=True)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first], minlength=len(texts))


def repeated_words(words: wordhash.Words, length: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text: words inside word windows that the text holds more than once."""
    hashes, first = wordhash.runs(words, length)
    tagged = _tagged(hashes, wordhash.text_of(first, words.offsets))
    order = np.argsort(tagged)
    ranked = tagged[order]
    same = ranked[1:] == ranked[:-1]
    again = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else first
    edges = np.zeros(len(words.hashes) + length + 1, np.int64)
    edges[again] += 1
    edges[again + length] -= 1
    covered = np.cumsum(edges)[: len(words.hashes)] > 0
    return _per_text(covered, words.offsets)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between distributions in the last axis."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(-1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _character_distances(shares: np.ndarray, references: References) -> np.ndarray:
    """Per text: distance of its character classes from the nearest reference."""
    best = np.ones(len(shares))
    for known in references.characters:
        best = np.minimum(best, jensen_shannon(shares, known[None, :]))
    return best


def _word_distances(words: wordhash.Words, references: References) -> np.ndarray:
    """Per text: distance of its common-word histogram from the nearest reference."""
    counts = np.diff(words.offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    best = np.ones(len(counts))
    for known, shares in zip(references.words, references.shares):
        at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        bins = np.where(known[at] == words.hashes, at, len(known))
        found = np.bincount(owner * (len(known) + 1) + bins, minlength=len(counts) * (len(known) + 1))
        histogram = found.reshape(len(counts), -1) / np.maximum(counts, 1)[:, None]
        best = np.minimum(best, jensen_shannon(histogram, shares[None, :]))
    return best


def count_references(docs: DataFrame, *, text: str = "text", lang: str = "lang") -> References:
    """Count the histograms of every language over all its documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[str, wordhash.Tally] = {}
        classes: dict[str, np.ndarray] = {}
        totals: dict[str, int] = {}
        for batch in batches:
            languages = batch.column(1).to_pylist()
            at = 0
            for chunk in wordhash.chunks(batch.column(0)):
                names, index = np.unique(np.array(languages[at : at + len(chunk)], str), return_inverse=True)
                at += len(chunk)
                words = wordhash.split_words(chunk, wordhash.NOT_SPACE)
                owner = np.repeat(index, np.diff(words.offsets))
                characters = class_counts(chunk)
                for k, name in enumerate(names.tolist()):
                    classes[name] = classes.get(name, 0) + characters[index == k].sum(0)
                    totals[name] = totals.get(name, 0) + int((owner == k).sum())
                    if tallies.setdefault(name, wordhash.Tally()).add(words.hashes[owner == k]):
                        yield _counted(name, 1, *tallies[name].take())
        for name, tally in tallies.items():
            yield _counted(name, 1, *tally.take())
            yield _counted(name, 2, np.zeros(1, np.uint64), np.array([totals[name]]))
            yield _counted(name, 0, np.arange(_CLASSES - 1, dtype=np.uint64), classes[name])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    counted = rows.mapInArrow(count, "lang string, kind int, item long, n long")
    counted = counted.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    # Tasks keep only their own best ranks before the rows of a language meet.
    by_size = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    kept = counted.withColumn("rank", F.row_number().over(by_size)).where(F.col("rank") <= COMMON_WORDS)
    found = kept.toPandas()
    characters, words, shares = [], [], []
    for _, mine in found.groupby("lang"):
        total = mine[mine["kind"] == 2]["n"].sum()
        classes = mine[mine["kind"] == 0].sort_values("item")["n"].to_numpy(float)
        common = mine[mine["kind"] == 1]
        if not classes.sum() or common.empty:
            continue
        characters.append(classes / classes.sum())
        keys = common["item"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        words.append(keys[order])
        share = common["n"].to_numpy(float)[order] / total
        shares.append(np.append(share, 1 - share.sum()))
    return References(np.array(characters).reshape(-1, _CLASSES - 1), words, shares)


def _counted(lang: str, kind: int, items: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    size = len(items)
    return pa.record_batch(
        [pa.array([lang] * size), pa.array(np.full(size, kind, np.int32)), pa.array(items.view(np.int64)), pa.array(counts)],
        ["lang", "kind", "item", "n"],
    )


def quality_of(references: References, text: Column) -> Column:
    """A struct of counts and distances for every text (null: empty).

    ``char_distance`` and ``word_distance`` are null for texts too short for
    the histogram, and where no language has a reference.
    """

    @F.arrow_udf(_RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in wordhash.chunks(texts):
            words = wordhash.split_words(chunk, wordhash.NOT_SPACE, lower=False)
            lowered = wordhash.split_words(chunk, wordhash.NOT_SPACE)
            n_words = np.diff(words.offsets)
            leading = (chunk.data & 0xC0) != 0x80
            classes = class_counts(chunk)
            n_chars = classes.sum(1)
            char_distance, word_distance = np.full(len(chunk), np.nan), np.full(len(chunk), np.nan)
            if len(references.words):
                shares = classes / np.maximum(n_chars, 1)[:, None]
                char_distance = _character_distances(shares, references)
                word_distance = _word_distances(lowered, references)
            parts.append(
                [
                    n_words,
                    _per_text(leading & wordhash.NOT_SPACE[chunk.data], chunk.offsets),
                    _per_text(_SYMBOLS[chunk.data], chunk.offsets),
                    duplicate_lines(chunk, words),
                    repeated_words(words),
                    np.where(n_chars >= MIN_HISTOGRAM_CHARS, char_distance, np.nan),
                    np.where(n_words >= MIN_HISTOGRAM_WORDS, word_distance, np.nan),
                ]
            )
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[] for _ in _COUNTS]
        arrays = [pa.array(c, kind, from_pandas=True) for c, (_, kind) in zip(columns, _COUNTS)]
        return pa.StructArray.from_arrays(arrays, names=[n for n, _ in _COUNTS])

    return judge(text)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances and the verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = docs.select("doc_id", quality_of(count_references(docs), F.col("text")).alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = (F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE
    )
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & usual).alias("kept"),
        "char_distance",
        "word_distance",
    )
