"""Group texts that share most of their word shingles, without missing a pair.

Equal shingle sets count once. Two sets that are similar enough must share one
of the first shingles in a common order that puts frequent shingles last, so
sets meet where those agree. Meeting places of very many sets would hold far too
many pairs. Therefore each set is first compared with one set only, the one it
meets most often, and linked sets are grouped. What remains are pairs of sets
that meet but lie in different groups. There, every set is a point: the numbers
of its shingles in a fixed number of hash groups. An R-tree over the points
bounds the overlap of a set with all sets below a node by the summed smaller
coordinates, and only pairs that pass are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busaudit.llm import wordhash
from busaudit.llm.components import connected_components
from busaudit.llm.storage import written

SHINGLE_WORDS = 5
#: Smallest similarity of linked sets, in percent of their union.
SIMILAR_PERCENT = 80
#: Hash groups whose counts are a set's coordinates.
GROUPS = 64
NODE_ENTRIES = 16
#: One in so many documents shows which shingles are frequent. This sets only
#: the order of shingles: any order finds the same links.
ORDER_SAMPLE = 16
ORDERED_SHINGLES = 500_000
#: Most ids that are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Sets of one meeting place that a task compares with as many others.
BLOCK_SETS = 4_096
#: Tasks over which the sets of one group are spread to learn its smallest id.
LOOKUP_PARTS = 32


def _sets(texts: wordhash.Texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    words = wordhash.split_words(texts, wordhash.NOT_SPACE)
    hashes, first = wordhash.runs(words, SHINGLE_WORDS)
    bounds = np.searchsorted(first, words.offsets)
    for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        if start < end:
            yield np.unique(hashes[start:end])
        else:
            short = wordhash.Words(None, None, words.hashes[words.offsets[k] : words.offsets[k + 1]], None)
            size = len(short.hashes)
            short.offsets = np.array([0, size])
            yield wordhash.runs(short, size)[0] if size else short.hashes


def _frequent_shingles(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that stand out in a sample of documents, with their counts."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = wordhash.Tally()
        for batch in batches:
            for chunk in wordhash.chunks(batch.column(0)):
                if tally.add(np.concatenate(list(_sets(chunk)))):
                    yield _columns(*tally.take())
        yield _columns(*tally.take())

    def _columns(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    sample = rows.where(F.pmod(F.xxhash64("id", F.lit("order")), F.lit(ORDER_SAMPLE)) == 0)
    counted = sample.select("text").mapInArrow(shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counted.where("n > 2").orderBy(F.desc("n"), "shingle").limit(ORDERED_SHINGLES).toPandas()
    keys = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["n"].to_numpy(np.int64)[order]


def _identity(shingles: np.ndarray) -> int:
    """A hash that equal sets share; 0 for the empty set."""
    if not len(shingles):
        return 0
    total = np.array([wordhash.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])
    return int((wordhash.mix(total) ^ np.bitwise_xor.reduce(shingles)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity and coordinates of each text's set."""
    for batch in batches:
        at = 0
        for chunk in wordhash.chunks(batch.column(1)):
            rows = []
            for shingles in _sets(chunk):
                points = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS)
                rows.append((len(shingles), _identity(shingles), points.astype("<u4").tobytes()))
            sizes, identities, points = zip(*rows)
            yield pa.record_batch(
                [
                    batch.column(0).slice(at, len(chunk)),
                    pa.array(sizes, pa.int64()),
                    pa.array(identities, pa.int64()),
                    pa.array(points, pa.binary()),
                ],
                ["id", "size", "set", "point"],
            )
            at += len(chunk)


def _first_shingles(order):
    """The shingles of each set of which similar sets must share one."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = order.value
        may = np.zeros(1 << 20, bool)
        may[(known & np.uint64(0xFFFFF)).astype(np.int64)] = True
        for batch in batches:
            for chunk in wordhash.chunks(batch.column(0)):
                sets, keys = [], []
                for shingles in _sets(chunk):
                    size = len(shingles)
                    length = size - (size * SIMILAR_PERCENT + 99) // 100 + 1 if size else 0
                    chosen = shingles[:length]
                    frequent = np.flatnonzero(may[(shingles & np.uint64(0xFFFFF)).astype(np.int64)])
                    if len(frequent):
                        place = np.minimum(np.searchsorted(known, shingles[frequent]), len(known) - 1)
                        rank = np.zeros(size, np.int64)
                        rank[frequent] = np.where(known[place] == shingles[frequent], counts[place], 0)
                        chosen = shingles[np.argsort(rank, kind="stable")[:length]]
                    sets.append(np.full(length, _identity(shingles)))
                    keys.append(chosen)
                yield pa.record_batch(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(sets).astype(np.int64))],
                    ["key", "set"],
                )

    return first


def _name_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with the name of their set."""
    for batch in batches:
        at = 0
        for chunk in wordhash.chunks(batch.column(0)):
            names = pa.array([_identity(s) for s in _sets(chunk)], pa.int64())
            yield pa.record_batch([names, batch.column(0).slice(at, len(chunk))], ["set", "text"])
            at += len(chunk)


def _sets_of(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in wordhash.chunks(texts):
        yield from _sets(chunk)


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the sets of two texts share enough shingles, compared exactly."""
    answers: list[bool] = []
    # Pairs with the same right text follow each other; its set is made once.
    runs = pc.run_end_encode(right)
    sets = _sets_of(left)
    for b, end in zip(_sets_of(runs.values), runs.run_ends.to_pylist()):
        while len(answers) < end:
            a = next(sets)
            common = len(np.intersect1d(a, b, assume_unique=True))
            answers.append(100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common))
    return pa.array(answers, pa.bool_())


def _may_be_similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the summed smaller coordinates of two points are enough."""
    if not len(left):
        return pa.array([], pa.bool_())
    a, b = (np.frombuffer(b"".join(x.to_pylist()), "<u4").reshape(-1, GROUPS).astype(np.int64) for x in (left, right))
    enough = SIMILAR_PERCENT * (a.sum(1) + b.sum(1))
    return pa.array((100 + SIMILAR_PERCENT) * np.minimum(a, b).sum(1) >= enough)


def _linked(pairs: DataFrame, rows: DataFrame, leaders: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    One text for each set that a pair names is brought to the pairs. Texts take a
    fraction of the room of their hashed shingles, which are made where they meet.
    """
    pairs = written(pairs)
    named = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    wanted = written(leaders.join(named, "set", "left_semi").select("id"))
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = rows.join(wanted, "id", "left_semi").select("text")
    sets = written(texts.mapInArrow(_name_texts, "set long, text string").dropDuplicates(["set"]))
    similar = F.arrow_udf(_similar, "boolean")
    with_a = pairs.join(sets.toDF("a", "text_a"), "a")
    return written(with_a.join(sets.toDF("b", "text_b"), "b").where(similar("text_a", "text_b")).select("a", "b"))


class CountTree:
    """An R-tree over count vectors, packed bottom-up from sorted points."""

    def __init__(self, points: np.ndarray, entries: int = NODE_ENTRIES):
        self.entries = entries
        sizes = points.sum(1)
        # Neighbours in size, then in their fullest group, share a node.
        self.order = np.lexsort((points.argmax(1), sizes // 8))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > entries:
            highest, smallest = self.levels[-1]
            starts = np.arange(0, len(highest), entries)
            self.levels.append((np.maximum.reduceat(highest, starts), np.minimum.reduceat(smallest, starts)))

    def candidates(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) whose largest possible overlap is enough."""
        sizes = points.sum(1)
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(points)), top), np.tile(np.arange(top), len(points))
        for depth in range(len(self.levels) - 1, -1, -1):
            highest, smallest = self.levels[depth]
            fits = [np.zeros(0, bool)]
            for k in range(0, len(query), 1 << 14):
                q, n = query[k : k + (1 << 14)], node[k : k + (1 << 14)]
                most = np.minimum(points[q], highest[n]).sum(1)
                fits.append((100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (sizes[q] + smallest[n]))
            keep = np.concatenate(fits)
            query, node = query[keep], node[keep]
            if depth:
                below = len(self.levels[depth - 1][0])
                query = np.repeat(query, self.entries)
                node = (node[:, None] * self.entries + np.arange(self.entries)).ravel()
                query, node = query[node < below], node[node < below]
        return query, self.order[node]


def _pairs_of_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of each run of rows that share a place."""
    held: list[pa.RecordBatch] = []

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        ids, groups, sides = (rows.column(c).to_numpy() for c in ("set", "component", "side"))
        points = np.frombuffer(b"".join(rows.column("point").to_pylist()), "<u4").reshape(-1, GROUPS).astype(np.int32)
        # Two blocks of one place are compared with each other only.
        left, right = np.flatnonzero(sides <= 0), np.flatnonzero(sides >= 0)
        query, found = CountTree(points[right]).candidates(points[left])
        a, b = left[query], right[found]
        apart = (groups[a] != groups[b]) & ((ids[a] < ids[b]) | (sides[a] != 0))
        a, b = ids[a[apart]], ids[b[apart]]
        return pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    for batch in batches:
        places = np.stack([batch.column(c).to_numpy() for c in ("key", "left", "right")])
        cuts = np.flatnonzero((places[:, 1:] != places[:, :-1]).any(0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            piece = batch.slice(start, end - start)
            if held and (k or not _same_place(held[-1], piece)):
                yield pairs(pa.Table.from_batches(held))
                held = []
            held.append(piece)
    if held:
        yield pairs(pa.Table.from_batches(held))


def _same_place(one: pa.RecordBatch, two: pa.RecordBatch) -> bool:
    return all(one.column(c)[0].as_py() == two.column(c)[0].as_py() for c in ("key", "left", "right"))


def _pairs_between_groups(meetings: DataFrame, points: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of sets that meet, lie in different groups and pass the R-tree."""
    labelled = meetings.join(groups.toDF("set", "component"), "set", "left").select(
        "key", "set", F.coalesce("component", "set").alias("component")
    )
    mixed = (
        labelled.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
        .where("low != high")
        .select("key", F.ceil(F.col("members") / BLOCK_SETS).cast("int").alias("blocks"))
    )
    rows = labelled.join(mixed, "key").join(points, "set")
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    spread = rows.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = spread.select(
        "key",
        F.least("own", "with").alias("left"),
        F.greatest("own", "with").alias("right"),
        F.signum(F.col("own") - F.col("with")).cast("int").alias("side"),
        "set",
        "component",
        "point",
    )
    place = ["key", "left", "right"]
    return placed.repartition(*place).sortWithinPartitions(*place).mapInArrow(_pairs_of_places, "a long, b long").distinct()


def similar_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the size of its shingle set and its group's smallest id.

    Texts are linked when at least 80 percent of the union of their sets of
    five-word shingles is common; groups are what links connect. A text of
    fewer words is one shingle; null and empty texts have none and stay alone.
    Rows that share an id are taken as one document and keep a row each. Rows
    without an id have the size of their set, but no group, and link no others.
    """
    every = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = every.where("id is not null")
    order = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(rows))
    described = written(every.mapInArrow(_describe, "id long, size long, set long, point binary"))
    sets = described.where("size > 0 and id is not null").groupBy("set")
    sets = sets.agg(F.min("id").alias("id"), F.first("point").alias("point"))
    leaders, points = sets.select("set", "id"), sets.select("set", "point")
    keys = written(rows.select("text").mapInArrow(_first_shingles(order), "key long, set long"))
    # Both readings of the keys share one shuffle.
    keys = keys.repartition("key")
    shared = keys.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high"), F.count("*").alias("n"))
    meetings = written(keys.join(shared.where("low < high").select("key", "n"), "key").distinct())
    # The set that meets most others is the likeliest original of their copies.
    central = meetings.groupBy("set").agg(F.sum("n").alias("weight"))
    hubs = meetings.join(central, "set").groupBy("key").agg(F.max_by("set", F.struct("weight", "set")).alias("hub"))
    meetings = meetings.join(hubs, "key").select("key", "set", "hub")
    often = meetings.where("set != hub").groupBy("set", "hub").agg(F.count("*").alias("n"))
    nearest = often.groupBy("set").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub"))
    near = nearest.join(points, "set").join(points.toDF("hub", "hub_point"), "hub")
    near = near.where(F.arrow_udf(_may_be_similar, "boolean")("point", "hub_point"))
    links = _linked(near.select(F.col("set").alias("a"), F.col("hub").alias("b")), rows, leaders)
    between = _pairs_between_groups(meetings.select("key", "set"), points, connected_components(links))
    groups = connected_components(links.union(_linked(between, rows, leaders)))
    members = groups.toDF("set", "component")
    # A component is named by one of its sets, which has no row of its own.
    members = members.union(members.select("component", "component").distinct())
    linked = members.join(leaders, "set")
    # A group of very many sets is looked up in several tasks.
    part = F.pmod(F.xxhash64("set"), F.lit(LOOKUP_PARTS)).cast("int")
    smallest = linked.groupBy("component").agg(F.min("id").alias("first"))
    smallest = smallest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_PARTS - 1))))
    named = linked.withColumn("part", part).join(smallest, ["component", "part"]).select("set", "first")
    first = leaders.join(named, "set", "left").select("set", F.coalesce("first", "id").alias("first"))
    group = F.when(F.col("id").isNotNull(), F.coalesce("first", "id"))
    return described.join(first, "set", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), group.alias("component_id")
    )


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-copy group.

    Documents without an id have no group and are all kept.
    """
    first = similar_groups(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["_kept"], "left_semi")
    return kept.union(docs.where(F.col("doc_id").isNull()))
