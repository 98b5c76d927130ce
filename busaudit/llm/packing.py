"""Pack tokenised documents into training sequences with a steady source mix.

Documents of each source wait in a queue. Deficit round-robin fills one window
after the other: every window adds each source's share of it to that source's
deficit, and a source is served once its deficit is worth a piece. What a
window could not give a source stays in its deficit for the next windows.

Each task packs its own documents and fills all its windows but the last. That
rest and the deficits go on to a second, small step, in which one task fills
windows from the rests of many tasks, starting from their summed deficits.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
#: Id that closes every document.
END_ID = 0
#: Tokens that a source's deficit must reach before it is served.
PIECE_TOKENS = 128
#: Tokens waiting in a task's queues before it fills windows.
WAITING_TOKENS = 1 << 19
#: Tasks whose rests are packed together.
TASKS_PER_REST = 64

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
WHOLE_FILE = "byte_bpe_50k.json"
#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

_PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
_REST = _PIECE.append(pa.field("queue", pa.int64())).append(pa.field("ids", pa.binary()))
_REST = _REST.append(pa.field("deficit", pa.float64()))
_PIECE_DDL = ", ".join(f"{name} long" for name in _PIECE.names)


def load_tokenizer(folder: str | None = None) -> tiktoken.Encoding:
    """The byte-level vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@functools.cache
def _slow_tokenizer(folder: str | None) -> tokenizers.Tokenizer:
    """The same vocabulary in a slower form that takes any text."""
    return tokenizers.Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], WHOLE_FILE))


def token_ids(tokenizer: tiktoken.Encoding, text: str | None, folder: str | None = None) -> np.ndarray:
    """Ids of a text (null: none) and the closing id, as 32-bit numbers."""
    special = {END_OF_TEXT} if text and END_OF_TEXT in text else set()
    try:
        ids = tokenizer.encode_to_numpy(text or "", allowed_special=special, disallowed_special=())
    except ValueError:
        # The pattern gives up on very long white space.
        ids = _slow_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_ID).astype("<u4")


class Packer:
    """Deficit round-robin over queues of token runs."""

    def __init__(self, shares: np.ndarray, deficits: np.ndarray | None = None, size: int = SEQUENCE_TOKENS):
        self.size = size
        self.shares = shares / shares.sum() * size
        self.deficits = np.zeros(len(shares)) if deficits is None else deficits
        self.queues: dict[int, deque] = {}
        self.waiting = 0

    def add(self, queue: int, doc_id: int, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        self.queues.setdefault(queue, deque()).append((doc_id, start, ids, doc_tokens))
        self.waiting += len(ids)

    def window(self) -> list[tuple[int, int, int, np.ndarray, int, int]]:
        """Fill one window: (queue, doc_id, start, ids, doc_tokens, offset) pieces."""
        self.deficits += self.shares
        pieces, filled = [], 0
        target = min(self.size, self.waiting)
        while filled < target:
            # The source that waits for most is served; once no deficit is worth
            # a piece, the same order fills what is left of the window.
            queue = self._neediest()
            wanted = max(PIECE_TOKENS, int(self.deficits[queue]))
            wanted = min(wanted, target - filled)
            taken = 0
            while taken < wanted and self.queues[queue]:
                doc_id, start, ids, doc_tokens = self.queues[queue].popleft()
                part = ids[: wanted - taken]
                if len(part) < len(ids):
                    self.queues[queue].appendleft((doc_id, start + len(part), ids[len(part) :], doc_tokens))
                pieces.append((queue, doc_id, start, part, doc_tokens, filled + taken))
                taken += len(part)
            if not self.queues[queue]:
                del self.queues[queue]
            self.deficits[queue] -= taken
            filled += taken
            self.waiting -= taken
        return pieces

    def _neediest(self) -> int:
        waiting = np.fromiter(self.queues, np.int64, len(self.queues))
        deficits = self.deficits[waiting]
        return int(waiting[deficits == deficits.max()].min())


def _rows(pieces: list[tuple], sequence_id: int) -> list[tuple]:
    return [
        (doc_id, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens, sequence_id, offset)
        for _, doc_id, start, ids, doc_tokens, offset in pieces
    ]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _pack_documents(names: list[str | None], shares: np.ndarray, folder: str | None, size: int):
    numbers = {name: k for k, name in enumerate(names)}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(folder)
        packer = Packer(shares, size=size)
        sequence_id = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, source, text in zip(*(column.to_pylist() for column in _narrow(batch))):
                ids = token_ids(tokenizer, text, folder)
                packer.add(numbers.get(source, len(numbers)), doc_id, 0, ids, len(ids))
                while packer.waiting > WAITING_TOKENS:
                    rows += [(*r, None, None, None) for r in _rows(packer.window(), sequence_id)]
                    sequence_id += 1
                if len(rows) > 20_000:
                    yield _batch(rows, _REST)
                    rows = []
        while packer.waiting >= size:
            rows += [(*r, None, None, None) for r in _rows(packer.window(), sequence_id)]
            sequence_id += 1
        before = packer.deficits.copy()
        rest = packer.window() if packer.waiting else []
        rows += [
            (*row, piece[0], piece[3].tobytes(), before[piece[0]])
            for row, piece in zip(_rows(rest, sequence_id), rest)
        ]
        yield _batch(rows, _REST)

    return pack


def _narrow(batch: pa.RecordBatch) -> list[pa.Array]:
    return [batch.column(name) for name in ("doc_id", "source", "text")]


def _pack_rests(shares: np.ndarray, size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rests: dict[int, list[dict]] = {}
        for batch in batches:
            whole = batch.filter(pc.is_null(batch.column("ids")))
            yield whole.select(_PIECE.names)
            for row in batch.filter(pc.is_valid(batch.column("ids"))).to_pylist():
                rests.setdefault((row["sequence_id"] >> 32) // TASKS_PER_REST, []).append(row)
        for group in rests.values():
            group.sort(key=lambda r: (r["sequence_id"], r["offset"]))
            deficits = np.zeros(len(shares))
            for queue, _, deficit in {(r["queue"], r["sequence_id"], r["deficit"]) for r in group}:
                deficits[queue] += deficit
            packer = Packer(shares, deficits, size)
            for r in group:
                packer.add(r["queue"], r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"])
            # Every rest is shorter than a window, so their ids are enough.
            rows: list[tuple] = []
            for sequence_id in sorted({r["sequence_id"] for r in group}):
                if packer.waiting:
                    rows += _rows(packer.window(), sequence_id)
            yield _batch(rows, _PIECE)

    return pack


def source_queues(docs: DataFrame, text: str, source: str) -> tuple[list[str | None], np.ndarray]:
    """All sources, largest first, and each one's share of the text.

    The last share, of none, is for sources that are not listed.
    """
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("bytes")
    )
    found = sizes.orderBy(F.desc("bytes"), "source").collect()
    return [r["source"] for r in found], np.array([*(r["bytes"] for r in found), 0], float)


def pack_documents(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    mixture: dict[str, float] | None = None,
    tokenizer_dir: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Cut documents into pieces and lay them into sequences.

    Returns one row per piece: where it starts in its document, its length and
    checksum, and its sequence and offset there. All tokens of all documents
    are packed. ``mixture`` gives the wanted share of each source; without it
    every sequence follows the sources' shares of the whole text, so that all
    queues run dry together. A null text is a document of the closing id alone,
    a null source is a source of its own, and repeated rows are packed again.
    """
    names, shares = source_queues(docs, text, source)
    if mixture is not None:
        names = list(mixture)
        shares = np.array([*mixture.values(), 0.0], float)
    if not shares.sum():
        shares = np.ones(len(shares))
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.col(text).alias("text"),
    )
    # Every task gets a share of every source. In the order of a hash, so does
    # every stretch of its input, however ids and sources go together; and a
    # repeated task packs its documents just as before.
    mixed = F.xxhash64("doc_id", "text")
    dealt = rows.repartition(mixed).sortWithinPartitions(mixed, "doc_id", "source", "text")
    packed = dealt.mapInArrow(
        _pack_documents(names, shares, tokenizer_dir, sequence_tokens),
        f"{_PIECE_DDL}, queue long, ids binary, deficit double",
    )
    task = F.shiftright("sequence_id", 32)
    together = F.when(F.col("ids").isNotNull(), F.floor(task / TASKS_PER_REST)).otherwise(F.xxhash64("sequence_id"))
    return packed.repartition(together).mapInArrow(_pack_rests(shares, sequence_tokens), _PIECE_DDL)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_kept(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that earlier steps kept, packed into sequences."""
    return pack_documents(docs)
