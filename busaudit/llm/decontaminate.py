"""Find passages of benchmark items in documents by a prefix-filtered set join.

Every item is cut into windows of consecutive words. A window is a set of word
shingles, and a document holds the window only if it holds all of them, so it
is enough to look for one: the window's rarest shingle in the corpus (the
necessary prefix for full containment). A shingle found in a document gives
the place where the window would have to start; places that would reach over
either end of the document are dropped, and the rest are compared word by word.

The documents are never shuffled. The items are dealt into blocks of a fixed
number of windows; each block is broadcast on its own and the documents pass
through all blocks, so any number of items can be used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busaudit.llm import wordhash
from busaudit.llm.wordhash import LETTER_OR_DIGIT

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Items whose windows are broadcast together.
BLOCK_ITEMS = 20_000

_HITS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("starts", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("items", pa.list_(pa.string())),
    ]
)
_HITS_TYPE = "struct<n_words:bigint,starts:array<bigint>,ends:array<bigint>,items:array<string>>"


class ItemWindows:
    """The distinct windows of one block of items, with their shingles."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int, shingle: int):
        self.items = item_ids
        groups: dict[int, dict[bytes, tuple[np.ndarray, set[int]]]] = {}
        column = pa.array(texts, pa.string())
        item = 0
        for chunk in wordhash.chunks(column):
            words = wordhash.split_words(chunk, LETTER_OR_DIGIT)
            for first, last in zip(words.offsets[:-1], words.offsets[1:]):
                size = min(window, last - first)
                for at in range(first, last - size + 1) if size else ():
                    found = words.hashes[at : at + size]
                    groups.setdefault(int(size), {}).setdefault(found.tobytes(), (found, set()))[1].add(item)
                item += 1
        #: Per window length: the words of its windows and the items of each.
        self.windows = {size: np.stack([w for w, _ in found.values()]) for size, found in groups.items()}
        self.owners = {size: [sorted(o) for _, o in found.values()] for size, found in groups.items()}
        self.shingle = shingle
        self.keys: dict[int, tuple[np.ndarray, ...]] = {}

    def width(self, size: int) -> int:
        return min(self.shingle, size)

    def shingles(self, size: int) -> np.ndarray:
        """Hash of each shingle of each window of ``size`` words."""
        table, width = self.windows[size], self.width(size)
        flat = wordhash.Words(None, None, table.ravel(), np.arange(len(table) + 1) * size)
        return wordhash.runs(flat, width)[0].reshape(len(table), size - width + 1)

    def choose_prefixes(self, counts: dict[int, int]) -> None:
        """Index each window under its shingle with the lowest count."""
        for size in self.windows:
            shingles = self.shingles(size)
            rarity = np.array([counts.get(int(s), 0) for s in shingles.astype(np.int64).ravel()])
            # Ties go to the smaller hash, so that all windows order shingles alike.
            order = np.lexsort((shingles.ravel(), rarity))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            offset = rank.reshape(shingles.shape).argmin(1)
            key = shingles[np.arange(len(offset)), offset]
            by_key = np.argsort(key, kind="stable")
            self.keys[size] = (key[by_key], by_key, offset[by_key])

    def find(self, words: wordhash.Words) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
        """Start and end of every window found in the texts, and its items."""
        starts, ends, owners = [], [], []
        runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size, (keys, window, offset) in self.keys.items():
            width = self.width(size)
            if width not in runs:
                runs[width] = wordhash.runs(words, width)
            hashes, first = runs[width]
            seen = np.flatnonzero(_may_contain(keys, hashes))
            left, right = (np.searchsorted(keys, hashes[seen], side) for side in ("left", "right"))
            repeat = right - left
            at = np.repeat(first[seen], repeat)
            entry = np.arange(len(at)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + np.repeat(left, repeat)
            begin, candidate = at - offset[entry], window[entry]
            text = wordhash.text_of(at, words.offsets)
            fits = (begin >= words.offsets[text]) & (begin + size <= words.offsets[text + 1])
            begin, candidate = begin[fits], candidate[fits]
            for k in range(size):
                same = words.hashes[begin + k] == self.windows[size][candidate, k]
                begin, candidate = begin[same], candidate[same]
            starts.append(begin)
            ends.append(begin + size)
            owners += [self.owners[size][c] for c in candidate]
        if not starts:
            none = np.zeros(0, np.int64)
            return none, none, []
        return np.concatenate(starts), np.concatenate(ends), owners


def _may_contain(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A cheap first test of which hashes can be among the keys."""
    bits = np.zeros(1 << 20, bool)
    bits[(keys & np.uint64(0xFFFFF)).astype(np.int64)] = True
    return bits[(hashes & np.uint64(0xFFFFF)).astype(np.int64)]


def _count_shingles(docs: DataFrame, text: str, windows) -> dict[int, int]:
    """How often each shingle of the block's windows occurs in the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: ItemWindows = windows.value
        wanted: dict[int, list[np.ndarray]] = {}
        for size in block.windows:
            wanted.setdefault(block.width(size), []).append(block.shingles(size).ravel())
        keys = {width: np.unique(np.concatenate(found)) for width, found in wanted.items()}
        totals = {width: np.zeros(len(found), np.int64) for width, found in keys.items()}
        for batch in batches:
            for chunk in wordhash.chunks(batch.column(0)):
                words = wordhash.split_words(chunk, LETTER_OR_DIGIT)
                for width, found in keys.items():
                    hashes = wordhash.runs(words, width)[0]
                    hashes = hashes[_may_contain(found, hashes)]
                    at = np.minimum(np.searchsorted(found, hashes), len(found) - 1)
                    at = at[found[at] == hashes]
                    totals[width] += np.bincount(at, minlength=len(found))
        for width, found in keys.items():
            yield pa.record_batch([pa.array(found.astype(np.int64)), pa.array(totals[width])], ["shingle", "n"])

    counted = docs.select(F.col(text)).mapInArrow(count, "shingle long, n long")
    return {r.shingle: r.n for r in counted.groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 0").collect()}


def _scan(windows):
    """A column function that adds one block's windows to the hits so far."""

    @F.arrow_udf(_HITS_TYPE)
    def scan(text: pa.Array, before: pa.Array) -> pa.Array:
        block: ItemWindows = windows.value
        rows, at = [], 0
        before = before.to_pylist() if before.null_count < len(before) else [None] * len(before)
        for chunk in wordhash.chunks(text):
            words = wordhash.split_words(chunk, LETTER_OR_DIGIT)
            starts, ends, owners = block.find(words)
            texts = wordhash.text_of(starts, words.offsets)
            found: dict[int, list[int]] = {}
            for k, t in enumerate(texts.tolist()):
                found.setdefault(t, []).append(k)
            sizes = np.diff(words.offsets).tolist()
            for t in range(len(chunk)):
                old = before[at] or {"starts": [], "ends": [], "items": []}
                at += 1
                hits = found.get(t, [])
                if hits:
                    base = words.offsets[t]
                    spans = list(zip(old["starts"], old["ends"]))
                    spans += zip((starts[hits] - base).tolist(), (ends[hits] - base).tolist())
                    merged = _merge(spans)
                    owned = (block.items[i] for k in hits for i in owners[k])
                    items = set(old["items"]).union(i for i in owned if i is not None)
                    old = {"starts": [s for s, _ in merged], "ends": [e for _, e in merged], "items": sorted(items)}
                rows.append({"n_words": sizes[t], **{k: old[k] for k in ("starts", "ends", "items")}})
        return pa.array(rows, _HITS)

    return scan


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _blocks(items: DataFrame, item_id: str, text: str, block_items: int) -> Iterator[pd.DataFrame]:
    """The items in blocks of about ``block_items`` rows."""
    rows = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text")).dropna(subset=["text"])
    parts = -(-rows.count() // block_items)
    for part in range(parts):
        yield rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toPandas()


def benchmark_hits(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    shingle: int = SHINGLE_WORDS,
    block_items: int = BLOCK_ITEMS,
    into: str = "hits",
) -> DataFrame:
    """Add to every document the benchmark passages that it holds.

    ``into`` becomes a struct of ``n_words``, the word spans covered by any
    window (``starts``, ``ends``; sorted, apart from each other) and the
    ``items`` whose windows occur. Words are runs of letters, digits and
    characters outside ASCII, compared without regard to the case of A-Z. An
    item shorter than the window is one window; one without words or text is
    never found. The words of an item without an id are hit, but it is not
    listed. Null and empty documents have no words.
    Repeated documents and items are treated each on its own.
    """
    out = docs.withColumn(into, F.lit(None).cast(_HITS_TYPE))
    blocks = 0
    for block in _blocks(items, item_id, item_text, block_items):
        found = ItemWindows(block["item_id"].tolist(), block["text"].tolist(), window, shingle)
        shared = spark.sparkContext.broadcast(found)
        found.choose_prefixes(_count_shingles(docs, text, shared))
        out = out.withColumn(into, _scan(spark.sparkContext.broadcast(found))(F.col(text), F.col(into)))
        blocks += 1
    if not blocks:
        nothing = spark.sparkContext.broadcast(ItemWindows([], [], window, shingle))
        out = out.withColumn(into, _scan(nothing)(F.col(text), F.col(into)))
    return out


def hit_words(hits: str) -> Column:
    """Number of words inside the spans of a ``benchmark_hits`` column."""
    lengths = F.zip_with(F.col(f"{hits}.starts"), F.col(f"{hits}.ends"), lambda s, e: e - s)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    hits = benchmark_hits(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        hit_words("hits").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
        (F.size("hits.starts") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    hits = "_hits"
    while hits in docs.columns:
        hits = f"_{hits}"
    found = benchmark_hits(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"), into=hits)
    return found.where(F.size(f"{hits}.starts") == 0).select([F.col(f"`{c}`") for c in docs.columns])
