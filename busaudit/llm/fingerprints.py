"""Short fingerprints of documents, from which their likeness can be read.

One-permutation MinHash: every run of five words is hashed once, the top bits of
the hash choose one of 256 bins and each bin keeps its smallest hash. An empty bin
takes the hash of another bin; which one depends on the bin alone, through a
probe sequence that reaches all others. Only the lowest four bits of each bin are
stored. Different hashes agree in those one time in sixteen, which ``likeness``
takes out again. Only SQL functions are used.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Bits of a hash that choose its bin, and bits that are stored for a bin.
BIN_BITS, STORED_BITS = 8, 4
BINS = 1 << BIN_BITS
BINS_PER_WORD = 64 // STORED_BITS
#: Steps of a probe sequence that are tried before the filled bins are asked for theirs.
FIRST_PROBES = 12


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column) -> Column:
    """Sorted hashes of all runs of five words, in lower case; a shorter text is one run."""
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
        full = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
        whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= SHINGLE_WORDS, full).otherwise(whole)

    return F.sort_array(_let(F.transform(words, lambda word: F.xxhash64(word)), runs))


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS).cast("int") + BINS // 2


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each filled bin, in order of bins."""

    def opens_bin(ordered: Column) -> Callable[[Column, Column], Column]:
        def test(value: Column, i: Column) -> Column:
            differing = value.bitwiseXOR(F.get(ordered, i - 1))
            return F.coalesce(F.shiftright(differing, 64 - BIN_BITS) != 0, F.lit(True))

        return test

    return _let(hashes, lambda ordered: F.filter(ordered, opens_bin(ordered)))


def _spread(smallest: Column) -> Column:
    """One entry for each bin, null for an empty one, from those of the filled bins."""

    def empty(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("bigint"), count)

    def with_gap(value: Column, i: Column) -> Column:
        gap = F.coalesce(_bin(F.get(smallest, i + 1)), F.lit(BINS)) - _bin(value) - 1
        return F.when(gap == 0, F.array(value)).otherwise(F.concat(F.array(value), empty(gap)))

    return F.concat(empty(_bin(F.get(smallest, F.lit(0)))), F.flatten(F.transform(smallest, with_gap)))


def _table(rule: Callable[[int, int], int]) -> Column:
    """For each bin, a number that ``rule`` makes from its probe sequence's first bin and stride.

    Both are random, but the same for all texts. Strides are odd, so a sequence
    reaches every bin.
    """
    random = [zlib.crc32(b"%d" % i) for i in range(BINS)]
    values = [rule(r, r >> BIN_BITS | 1) % BINS for r in random]
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def _stored_values(smallest: Column) -> Column:
    """Fill each empty bin from the first filled one on its probe sequence; keep four bits of each.

    The bits are those of a hash of value and bin, so copies of one value in many
    bins don't all agree by one chance.
    """
    probes = [_table(lambda first, stride, step=step: first + stride * step) for step in range(FIRST_PROBES)]
    # A bin is reached at step ``bin * inverse - offset``.
    inverse = _table(lambda first, stride: pow(stride, -1, BINS))
    offset = _table(lambda first, stride: first * pow(stride, -1, BINS))

    def nearest(i: Column) -> Column:
        """The filled bin that is reached first, where the first few steps reach none."""
        reached = F.transform(
            smallest,
            lambda value: F.struct((_bin(value) * F.get(inverse, i) - F.get(offset, i)).bitwiseAND(BINS - 1), value.alias("value")),
        )
        return F.array_min(reached)["value"]

    def filled(bins: Column) -> Column:
        def stored(value: Column, i: Column) -> Column:
            tried = [F.get(bins, F.get(table, i)) for table in probes]
            return F.xxhash64(F.coalesce(value, *tried, nearest(i)), i).bitwiseAND((1 << STORED_BITS) - 1)

        return F.transform(bins, stored)

    return _let(_spread(smallest), filled)


def fingerprint(text: Column) -> Column:
    """A text's fingerprint: 256 bins of four bits in 16 longs; no longs without words.

    A null text counts as empty. Equal texts have equal fingerprints.
    """

    def packed(bins: Column) -> Column:
        def appended(word: Column, value: Column) -> Column:
            return F.shiftleft(word, STORED_BITS).bitwiseOR(value)

        def word(k: Column) -> Column:
            return F.aggregate(F.slice(bins, k * BINS_PER_WORD + 1, BINS_PER_WORD), F.lit(0).cast("bigint"), appended)

        return F.transform(F.sequence(F.lit(0), F.lit(BINS // BINS_PER_WORD - 1)), word)

    def of(smallest: Column) -> Column:
        return F.when(F.size(smallest) > 0, _let(_stored_values(smallest), packed)).otherwise(F.array().cast("array<bigint>"))

    return _let(_smallest(shingle_hashes(F.coalesce(text, F.lit("")))), of)


def as_text(words: Column) -> Column:
    """A fingerprint in hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(words, lambda word: F.lpad(F.hex(word), 16, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of the texts of two fingerprints.

    1 if neither text has words, 0 if only one has.
    """

    def equal_bins(differing: Column) -> Column:
        # Each stored value ends up as its lowest bit: set if any of its bits differs.
        spread = differing.bitwiseOR(F.shiftrightunsigned(differing, 2))
        spread = spread.bitwiseOR(F.shiftrightunsigned(spread, 1)).bitwiseAND(0x1111111111111111)
        return BINS_PER_WORD - F.bit_count(spread)

    words = F.zip_with(one, other, lambda a, b: equal_bins(a.bitwiseXOR(b)))
    share = F.aggregate(words, F.lit(0), lambda total, n: total + n) / BINS
    chance = 1 / (1 << STORED_BITS)
    both = F.greatest(F.lit(0.0), (share - chance) / (1 - chance))
    return F.when(F.size(one) != F.size(other), 0.0).when(F.size(one) == 0, 1.0).otherwise(both)
