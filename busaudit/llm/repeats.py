"""Remove passages that occur more than once anywhere in a corpus.

Two equal strings of 200 bytes contain the same smallest 64-byte gram (by hash),
at the same place. These anchors, about one in 69 bytes, are the meeting points:
strings can only be equal where their anchors are. The bytes around an anchor
that such strings can reach are its surroundings. Equal surroundings are
repeated as a whole and are only counted. Where an anchor has different
surroundings, one of each is fetched from the texts, and the strings in them are
compared at every distance from the anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busaudit.llm import wordhash
from busaudit.llm.storage import remove_written, written

REPEAT_BYTES = 200
GRAM_BYTES = 64
#: How far the strings that an anchor stands for reach before it.
REACH = REPEAT_BYTES - GRAM_BYTES
#: Different surroundings of one anchor that one task compares; the strings of
#: anchors with more of them are counted one by one over all tasks.
TOGETHER = 4_096


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The chosen value of each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = choose(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def find_anchors(texts: wordhash.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in it, hash, and hash of the surroundings of each anchor."""
    data, size = texts.data, len(texts.data)
    none = np.zeros(0, np.int64)
    if size < REPEAT_BYTES:
        return none, none, none, none
    sums = wordhash.running_hash(data)
    grams = wordhash.span_hash(sums, np.arange(size - GRAM_BYTES + 1), GRAM_BYTES)
    small = (grams >> np.uint64(33)).astype(np.int32)
    lowest = _sliding(small, REACH + 1, np.minimum)
    # Strings that would reach into the next text stand for no anchor.
    starts = np.repeat(texts.offsets[1:] - REPEAT_BYTES, np.diff(texts.offsets))[: len(lowest)]
    lowest = np.where(np.arange(len(lowest)) <= starts, lowest, -1)
    edge = np.full(REACH, -1, np.int32)
    asked = _sliding(np.concatenate([edge, lowest, edge]), REACH + 1, np.maximum)
    # A gram is an anchor if it is the lowest of any string that holds it; the
    # highest of these lows is its own value exactly then.
    at = np.flatnonzero(small == asked)
    text = np.searchsorted(texts.offsets, at, "right") - 1
    first = np.maximum(at - REACH, texts.offsets[text])
    last = np.minimum(at + REPEAT_BYTES, texts.offsets[text + 1])
    around = wordhash.mix(wordhash.span_hash(sums, first, last - first) + (at - first).astype(np.uint64))
    return text, at - texts.offsets[text], grams[at].view(np.int64), around.view(np.int64)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for chunk in wordhash.chunks(batch.column(1)):
            ids = batch.column(0).slice(at, len(chunk))
            at += len(chunk)
            text, place, gram, around = find_anchors(chunk)
            size = np.diff(chunk.offsets)[text]
            yield pa.record_batch(
                [
                    ids.take(pa.array(text)),
                    pa.array(np.maximum(place - REACH, 0).astype(np.int32)),
                    pa.array(place.astype(np.int32)),
                    pa.array(np.minimum(place + REPEAT_BYTES, size).astype(np.int32)),
                    pa.array(gram),
                    pa.array(around),
                ],
                ["id", "first", "place", "last", "gram", "around"],
            )


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the wanted anchors of each text."""
    names = ["id", "first", "place", "gram", "many", "bytes"]
    for batch in batches:
        for identity, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            data = text.encode()
            rows = [
                (identity, w["first"], w["place"], w["gram"], w["many"], data[w["first"] : w["last"]]) for w in wanted
            ]
            columns = zip(*rows)
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def string_keys(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every string around the anchors; equal strings, equal keys.

    The keys of a row follow each other in the order of the strings' starts.
    """
    column = rows.column("bytes")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    counts = np.maximum(np.diff(offsets) - REPEAT_BYTES + 1, 0)
    row = np.repeat(np.arange(len(column)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = wordhash.span_hash(wordhash.running_hash(data), offsets[row] + step, REPEAT_BYTES)
    before = (rows.column("place").to_numpy() - rows.column("first").to_numpy())[row] - step
    gram = rows.column("gram").to_numpy().view(np.uint64)[row]
    return row, wordhash.mix(hashes ^ wordhash.mix(gram + before.astype(np.uint64)))


def _repeated_strings(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Spans of the texts covered by strings that several rows hold."""
    row, keys = string_keys(rows)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    start = np.arange(len(row)) - np.searchsorted(row, row)
    hit = np.flatnonzero(again)
    # Neighbouring starts in one row make one span.
    opens = np.ones(len(hit), bool)
    opens[1:] = (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)
    first, last = hit[opens], hit[np.append(np.flatnonzero(opens)[1:] - 1, len(hit) - 1)] if len(hit) else hit
    base = rows.column("first").to_numpy()[row[first]]
    ids = rows.column("id").take(pa.array(row[first]))
    return _spans(ids, base + start[first], base + start[last] + REPEAT_BYTES)


def _spans(ids: pa.Array, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([ids, pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["id", "first", "last"])


def _compare_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the surroundings of whole anchors, some thousand rows at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        grams = batch.column("gram").to_numpy()
        start = 0
        while start < len(grams):
            # A block ends where the anchor changes.
            end = min(start + TOGETHER, len(grams))
            end += int(np.argmax(np.append(grams[end:] != grams[end - 1], True))) if end < len(grams) else 0
            piece = batch.slice(start, end - start)
            if held and held[-1].column("gram")[-1].as_py() == piece.column("gram")[0].as_py():
                held.append(piece)
            else:
                if held:
                    yield _repeated_strings(_joined(held))
                held = [piece]
            start = end
    if held:
        yield _repeated_strings(_joined(held))


def _joined(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.concat_batches(pieces) if len(pieces) > 1 else pieces[0]


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            rows = batch.slice(start, TOGETHER)
            row, keys = string_keys(rows)
            first = rows.column("first").to_numpy()[row] + np.arange(len(row)) - np.searchsorted(row, row)
            ids = rows.column("id").take(pa.array(row))
            yield pa.record_batch([ids, pa.array(first.astype(np.int32)), pa.array(keys.view(np.int64))], ["id", "first", "key"])


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Distinct spans (id, first, last) that repeated strings cover; they may overlap."""
    anchors = written(rows.mapInArrow(_anchor_rows, "id long, first int, place int, last int, gram long, around long"))
    occurrence = F.struct("id", "first", "place", "last")
    kinds = anchors.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(occurrence).alias("at"))
    kinds = written(kinds.join(kinds.groupBy("gram").agg(F.sum("n").alias("all"), F.count("*").alias("kinds")).where("all > 1"), "gram"))
    # Each table goes once the next is written, so that the disks never hold all of them.
    whole = written(
        anchors.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"])
        .where(F.col("last") - F.col("first") >= REPEAT_BYTES)
        .select("id", "first", "last")
    )
    remove_written(anchors)
    wanted = kinds.where("kinds > 1").select("gram", "at.*", (F.col("kinds") > TOGETHER).alias("many"))
    by_text = wanted.groupBy("id").agg(F.collect_list(F.struct("first", "place", "last", "gram", "many")).alias("wanted"))
    texts = rows.dropDuplicates(["id"]).join(by_text, "id").select("id", "text", "wanted")
    cut = written(texts.mapInArrow(_cut_surroundings, "id long, first int, place int, gram long, many boolean, bytes binary"))
    remove_written(kinds)
    few = cut.where("not many").repartition("gram").sortWithinPartitions("gram")
    edges = few.mapInArrow(_compare_together, "id long, first int, last int")
    single = cut.where("many").mapInArrow(_single_strings, "id long, first int, key long")
    again = single.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    common = single.join(again, "key").select("id", "first", (F.col("first") + REPEAT_BYTES).alias("last"))
    spans = written(whole.union(edges).union(common).distinct())
    remove_written(whole, cut)
    return spans


def _without(text: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """What is left of each text: sizes, number of removed runs, and checksum."""
    out = []
    for value, first, last in zip(text, firsts, lasts):
        data = (value.as_py() or "").encode()
        kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
        for start, end in sorted(zip(first.as_py() or (), last.as_py() or ())):
            if start > at or not runs:
                kept.update(data[at:start])
                runs += 1
                at = start
            removed += max(end - at, 0)
            at = max(at, end)
        kept.update(data[at:])
        out.append({"n_bytes": len(data), "n_removed": removed, "n_spans": runs, "kept_sha256": kept.hexdigest()})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its bytes, those removed, the removed runs, and a checksum.

    Every byte inside a string of 200 bytes that also starts elsewhere, in the
    same text or another, is removed. Null texts are empty. Equal rows count as
    two documents, so all of a long enough text goes from both.
    Every text needs an id of its own: different texts that share one lose the
    spans of all, and a text without one loses nothing and may hide repeats.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeated_spans(rows).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    cleaned = F.arrow_udf(_without, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    found = rows.join(spans, "id", "left")
    return found.select(F.col("id").alias("doc_id"), cleaned("text", "spans.first", "spans.last").alias("r")).select("doc_id", "r.*")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
