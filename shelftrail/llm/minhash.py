"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

Uses one-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017), keeping only a few bits per bin (b-bit MinHash; Li and Koenig, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelftrail.functions.columns import ColumnOrName, as_column
from shelftrail.llm.columns import bind, words

# Number of hash probes per empty bin before falling back to ranking all non-empty bins by hash.
PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of `bins * bits` bits over shingles of `shingle_words` words.

    Shorter texts produce a single shingle, so null, empty and blank texts share one fingerprint,
    dissimilar to all others. Fingerprints are only comparable if built with the same settings.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.shingle_words < 1:
            raise ValueError(
                "bits must be a power of two up to 32, and a shingle needs a word"
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two, and enough to fill 64 bits")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of the full text, packed into an array of longs."""
        hashes = sort_array(bind(words(text), self._shingle_hashes))
        return bind(bind(bind(hashes, self._minima), self._densified), self._packed)

    def similarity(self, a: ColumnOrName, b: ColumnOrName) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate is corrected for random bin collisions, which have probability `1 / 2**bits`.
        """
        low_bit_mask = lit(-1 if self.bits == 1 else (2**64 - 1) // (2**self.bits - 1))

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            shifted = [
                shiftrightunsigned(left.bitwiseXOR(right), n) for n in range(self.bits)
            ]
            return bit_count(_bitwise_or_all(shifted).bitwiseAND(low_bit_mask))

        counts = zip_with(as_column(a), as_column(b), count_mismatched_bins)
        mismatches = aggregate(counts, lit(0), lambda total, count: total + count)
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return bind(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, tokens: Column) -> Column:
        last_start = greatest(size(tokens) - self.shingle_words + 1, lit(1))
        return transform(
            sequence(lit(1), last_start),
            lambda start: xxhash64(F.slice(tokens, start, self.shingle_words)),
        )

    def _bin(self, hash_value: Column) -> Column:
        return shiftrightunsigned(hash_value, 65 - self.bins.bit_length()).cast("int")

    def _sorted_bin(self, hash_value: Column) -> Column:
        """Return the bin index from the leading bits, renumbered to match signed hash order."""
        return self._bin(hash_value).bitwiseXOR(self.bins // 2)

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each non-empty bin. `hashes` must be sorted."""

        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            return ~self._bin(hash_value).eqNullSafe(self._bin(get(hashes, index - 1)))

        return F.filter(hashes, is_first_in_bin)

    def _densified(self, minima: Column) -> Column:
        """Return a hash for every bin, filling each empty bin using its own probe sequence."""

        def pad_empty_bins(hash_value: Column, index: Column) -> Column:
            prev_bin = coalesce(self._sorted_bin(get(minima, index - 1)), lit(-1))
            padding = array_repeat(
                lit(None).cast("long"), self._sorted_bin(hash_value) - prev_bin - 1
            )
            return concat(padding, array(hash_value))

        def fill_bin(sparse: Column, bin_id: Column) -> Column:
            def rank_candidate(hash_value: Column) -> Column:
                rank = xxhash64(bin_id, lit(PROBES), self._bin(hash_value))
                return struct(rank.alias("rank"), hash_value.alias("hashed"))

            probes = [
                get(sparse, self._bin(xxhash64(bin_id, lit(n)))) for n in range(PROBES)
            ]
            fallback = array_min(transform(minima, rank_candidate)).hashed
            return coalesce(get(sparse, bin_id), *probes, fallback)

        bin_ids = sequence(lit(0), lit(self.bins - 1))
        return bind(
            flatten(transform(minima, pad_empty_bins)),
            # Rehash with the bin id to avoid correlated collisions among bins filled from one value.
            lambda sparse: transform(
                bin_ids, lambda bin_id: xxhash64(fill_bin(sparse, bin_id), bin_id)
            ),
        )

    def _packed(self, dense: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(packed: Column, hash_value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                hash_value.bitwiseAND(2**self.bits - 1)
            )

        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_long)),
            lambda start: aggregate(
                F.slice(dense, start, bins_per_long), expr("0L"), append_bits
            ),
        )


def with_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a `fingerprint` column without shuffling. Identical texts get identical fingerprints."""
    return docs.withColumn("fingerprint", minhash.fingerprint("text"))


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    digits = transform(
        as_column(fingerprint), lambda packed: lpad(F.hex(packed), 16, "0")
    )
    return lower(array_join(digits, ""))


def _bitwise_or_all(masks: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), masks)
