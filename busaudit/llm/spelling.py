"""Group spelling variants: words of a corpus that differ by one letter.

Words are paired through asymmetric chunks. The shorter word of a pair (of equally
long ones the smaller) contributes two disjoint chunks, its two halves; the other
word contributes grams of the same length. One inserted, deleted or replaced letter
leaves at least one chunk whole and moves it by at most one place, so joining
chunks with grams at most one place away finds every pair, and comparing the
words confirms it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busaudit.llm.storage import written

#: Letters of Western European words, once A-Z are in lower case.
RUN = re.compile("[a-zÀ-ÿ]+")
NO_LETTER = re.compile("[^a-zÀ-ÿ]")
#: Shortest word and least number of occurrences that are compared.
MIN_LENGTH, MIN_COUNT = 5, 3
#: A word's form must be this many times as frequent.
FORM_FACTOR = 2
#: Characters of a text and distinct words of a task that are counted at a time.
PIECE_CHARS, HELD_WORDS = 1 << 20, 1 << 19


# --- counting words ------------------------------------------------------------------


def _words_of(text: str) -> Counter:
    """Count a text's words, piece by piece; pieces end between words."""
    text = text.encode().lower().decode()
    counts: Counter = Counter()
    start = 0
    while start < len(text):
        gap = NO_LETTER.search(text, start + PIECE_CHARS)
        end = gap.start() if gap else len(text)
        counts.update(RUN.findall(text, start, end))
        start = end
    return counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def taken() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held)), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    held: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            for word, n in _words_of(text.as_py() or "").items():
                if len(word) >= MIN_LENGTH:
                    held[word] += n
            if len(held) > HELD_WORDS:
                yield taken()
                held = Counter()
    if held:
        yield taken()


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word of at least five letters occurs in all texts, if three times or more.

    Only A-Z are put in lower case. Null texts have no words. Each task adds up its
    own words before they are shuffled, so a very common word is no hot key. Only
    the column ``text`` is read.
    """
    parts = documents.select("text").mapInArrow(_counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


# --- near words ----------------------------------------------------------------------


def _chunks(words: DataFrame) -> DataFrame:
    """Both halves of each word with their places; the middle letter of an odd length is in none."""
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    places = F.array(F.lit(0), (size - half).cast("int"))
    return words.select(
        F.col("word").alias("one"),
        F.col("n").alias("one_n"),
        size.alias("size"),
        F.explode(places).alias("place"),
    ).withColumn("piece", F.substring("one", F.col("place") + 1, F.floor(F.col("size") / 2).cast("int")))


def _grams(words: DataFrame) -> DataFrame:
    """Grams of each word that a chunk of an equally long or one letter shorter word can match.

    For both places of such a word's chunks these are the grams at most one place away.
    """
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    placed = sized.withColumn("place", F.explode(F.array(F.lit(0), (F.col("size") - half).cast("int"))))
    shifted = placed.withColumn("at", F.explode(F.array(*[F.col("place") + shift for shift in (-1, 0, 1)])))
    inside = (F.col("at") >= 0) & (F.col("at") + half <= F.char_length("word"))
    return shifted.where(inside).select(
        F.col("word").alias("other"),
        F.col("n").alias("other_n"),
        "size",
        "place",
        F.substring("word", F.col("at") + 1, half).alias("piece"),
    )


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` has a distinct ``word`` and its ``n``. Each pair comes once, as
    ``one``, ``one_n``, ``other`` and ``other_n``.
    """
    met = _chunks(words).join(_grams(words), ["size", "place", "piece"])
    in_order = (F.char_length("one") < F.char_length("other")) | (F.col("one") < F.col("other"))
    close = F.levenshtein("one", "other", 1) == 1
    return met.where(in_order & close).select("one", "one_n", "other", "other_n").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one.

    ``forms`` has ``word`` and its ``form``. Every step at least doubles the count,
    and every pass doubles the steps that are taken, so few passes are needed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = F.col("further").isNotNull().alias("moved")
        ahead = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), moved)
        ahead = written(ahead)
        roots = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Find each word's more frequent near word and the root that it leads to.

    ``words`` has a distinct ``word`` and its ``n``. ``form`` is the near word of
    largest ``n`` (of equal ones the first in code-point order) if it is at least
    twice as frequent, else null. ``root`` follows forms to the last; it is the word
    itself without one. An empty table gives an empty result.
    """
    pairs = near_pairs(words)
    near = pairs.toDF("word", "n", "near", "near_n").unionByName(pairs.toDF("near", "near_n", "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    summary = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    found = written(
        summary.select(
            "word",
            "n_near",
            F.when(frequent, F.col("best.form")).alias("form"),
            F.when(frequent, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = _last_forms(found.where("form IS NOT NULL"))
    return (
        words.join(found, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "form_n",
        )
    )
