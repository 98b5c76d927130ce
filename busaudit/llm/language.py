"""Identify the language of texts with a small convolutional network on bytes.

A text is cut into windows of a fixed number of bytes. In each window, filters
of several widths slide over embedded bytes, the strongest answer of each
filter is kept (max pooling), and a softmax over the languages follows. The
answers of all windows of a text are added up, so whole texts are read. The
network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busaudit.llm import wordhash

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 12
EMBEDDING = 8
#: Labelled windows per language that training reads at most.
TRAINING_WINDOWS = 1_500
#: The prediction for a text without any letter.
UNDETERMINED = "und"

_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@dataclass
class ByteNetwork:
    """Weights of the network; filters of all widths share one matrix."""

    languages: list[str]
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # (widest filter * EMBEDDING) x filters, zero beyond a filter's width
    filter_bias: np.ndarray
    output: np.ndarray  # filters x languages
    output_bias: np.ndarray

    def activations(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unfolded embedded bytes and filter answers at every position."""
        widest = max(WIDTHS)
        embedded = self.embedding[windows].reshape(len(windows), -1)
        positions = windows.shape[1] - widest + 1
        unfolded = np.lib.stride_tricks.as_strided(
            embedded,
            (len(windows), positions, widest * EMBEDDING),
            (embedded.strides[0], EMBEDDING * embedded.itemsize, embedded.itemsize),
        ).reshape(-1, widest * EMBEDDING)
        return unfolded, (unfolded @ self.filters).reshape(len(windows), positions, -1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.activations(windows)[1].max(1) + self.filter_bias, 0)
        return _log_softmax(pooled @ self.output + self.output_bias)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _filter_mask() -> np.ndarray:
    widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    place = np.repeat(np.arange(max(WIDTHS)), EMBEDDING)
    return (place[:, None] < widths[None, :]).astype(np.float32)


def train_network(
    windows: np.ndarray, labels: np.ndarray, languages: list[str], *, epochs: int = 12, batch: int = 64, seed: int = 7
) -> ByteNetwork:
    """Fit the network by Adam on the cross-entropy of single windows."""
    random = np.random.default_rng(seed)
    mask = _filter_mask()
    net = ByteNetwork(
        languages,
        random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        random.normal(0, 0.2, mask.shape).astype(np.float32) * mask,
        np.zeros(mask.shape[1], np.float32),
        random.normal(0, 0.2, (mask.shape[1], len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [net.embedding, net.filters, net.filter_bias, net.output, net.output_bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs if len(languages) > 1 else 0):
        order = random.permutation(len(windows))
        for first in range(0, len(order), batch):
            x, y = windows[order[first : first + batch]], labels[order[first : first + batch]]
            step += 1
            for k, gradient in enumerate(_gradients(net, x, y, mask)):
                means[k] += 0.1 * (gradient - means[k])
                squares[k] += 0.001 * (gradient**2 - squares[k])
                rate = 0.005 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[k] -= (rate * means[k] / (np.sqrt(squares[k]) + 1e-8)).astype(np.float32)
    return net


def _gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
    rows = np.arange(len(x))
    unfolded, answers = net.activations(x)
    best = answers.argmax(1)
    pooled = np.maximum(np.take_along_axis(answers, best[:, None], 1)[:, 0] + net.filter_bias, 0)
    error = np.exp(_log_softmax(pooled @ net.output + net.output_bias))
    error[rows, y] -= 1
    error /= len(x)
    back = (error @ net.output.T) * (pooled > 0)
    # Only the position that won the pooling passes its error on.
    inputs = unfolded.reshape(len(x), -1, mask.shape[0])[rows[:, None], best]
    to_filters = np.einsum("bf,bfi->if", back, inputs) * mask
    to_inputs = (back[:, :, None] * net.filters.T[None]).reshape(len(x), -1, max(WIDTHS), EMBEDDING)
    bytes_there = x[rows[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
    to_embedding = np.zeros_like(net.embedding)
    np.add.at(to_embedding, bytes_there.ravel(), to_inputs.reshape(-1, EMBEDDING))
    return [to_embedding, to_filters, back.sum(0), pooled.T @ error, error.sum(0)]


def cut_windows(texts: wordhash.Texts, size: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of ``size`` bytes, and each window's text.

    A text's last window ends with the text, overlapping the one before it; a
    text shorter than a window is filled up with spaces.
    """
    lengths = np.diff(texts.offsets)
    counts = -(-lengths // size)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(place * size, np.maximum(lengths[owner] - size, 0))
    inside = np.arange(size)[None, :] + start[:, None]
    index = np.minimum(inside + texts.offsets[:-1][owner][:, None], max(len(texts.data) - 1, 0))
    windows = texts.data[index] if len(texts.data) else np.zeros((0, size), np.uint8)
    short = lengths[owner] < size
    windows[short] = np.where(inside[short] < lengths[owner][short, None], windows[short], 0x20)
    return windows, owner


def fit_language_network(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    windows_per_language: int = TRAINING_WINDOWS,
) -> ByteNetwork:
    """Train on at most ``windows_per_language`` windows of each language.

    The sample holds one window of each of the texts whose hashed key falls
    under a share that is set by the language's number of labelled texts.
    Rows with a null text or language are left out.
    """
    labelled = docs.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(F.col(lang)).count().collect()}
    if not counts:
        return train_network(np.zeros((0, WINDOW_BYTES), np.uint8), np.zeros(0, np.int64), [UNDETERMINED])
    scale = 1_000_000
    shares = F.create_map(
        *[F.lit(x) for k, n in counts.items() for x in (k, int(min(1.0, windows_per_language / n) * scale))]
    )
    # The window's place is drawn from the text's hash, so it may lie anywhere.
    last = F.greatest(F.length(text) - WINDOW_BYTES, F.lit(0))
    place = F.pmod(F.xxhash64(text), last + 1) + 1
    chosen = labelled.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(scale)) < shares[F.col(lang)])
    rows = chosen.select(
        F.col(lang).alias("lang"), F.substring(F.col(text), place, F.lit(WINDOW_BYTES)).alias("text")
    ).toPandas()
    rows = rows.sort_values(["lang", "text"], ignore_index=True)
    languages = sorted(counts)
    windows, owners = [], []
    seen = 0
    for chunk in wordhash.chunks(pa.array(rows["text"], pa.string())):
        cut, owner = cut_windows(chunk)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        windows.append(cut[first])
        owners.append(owner[first] + seen)
        seen += len(chunk)
    labels = np.array([languages.index(x) for x in rows["lang"]])
    return train_network(np.concatenate(windows), labels[np.concatenate(owners)], languages)


def language_of(network: ByteNetwork, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for every text.

    Null texts and texts without a letter give ``und`` with score 0. The score
    is the mean of the winning language's probability over the text's windows.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        seen = 0
        for chunk in wordhash.chunks(texts):
            windows, owner = cut_windows(chunk)
            logs = np.zeros((len(chunk), len(network.languages)))
            likely = np.zeros_like(logs)
            for first in range(0, len(windows), 64):
                found = network.log_probabilities(windows[first : first + 64])
                np.add.at(logs, owner[first : first + 64], found)
                np.add.at(likely, owner[first : first + 64], np.exp(found))
            counts = np.maximum(np.bincount(owner, minlength=len(chunk)), 1)
            winner = logs.argmax(1)
            best[seen : seen + len(chunk)] = winner
            score[seen : seen + len(chunk)] = likely[np.arange(len(chunk)), winner] / counts
            seen += len(chunk)
        names = np.where(lettered, np.array(network.languages, object)[best], UNDETERMINED)
        score = np.clip(np.where(lettered, score, 0.0), 0.0, 1.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], fields=list(_RESULT))

    return predict(text)


def is_held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that models don't learn from."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; one of three folds is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = is_held_out("doc_id", 3, 1)
    found = language_of(fit_language_network(docs.where(~held_out)), F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose text has a language, with their own columns."""
    network = fit_language_network(docs.where(~is_held_out("doc_id", 3, 1)))
    return docs.where(language_of(network, F.col("text"))["lang"] != UNDETERMINED)
