"""Cluster near-duplicates with SimHash (Charikar, 2002), a 64-bit locality-sensitive hash."""

from functools import reduce
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelftrail.execution import materialize, materialize_as_parquet
from shelftrail.llm.columns import null_to_empty
from shelftrail.llm.workers import ship_package
from shelftrail.operators.linking import connected_components
from shelftrail.operators.selection import deduplicate
from shelftrail.operators.skew import find_hot_keys, lookup_join

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets with more fingerprints than this are split again before the self-join.
BUCKET_SIZE = 256
SHINGLE_BATCH_SIZE = 65_536


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of the text's shingle hashes as a signed 64-bit integer.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    `shingle_words` forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    votes = np.zeros(64, np.int64)
    for batch in batched(hashes, SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs (`a`, `b`) of distinct `fingerprint` values within `max_distance` bits.

    Fingerprints are split into `max_distance + 1` bit blocks, so any pair within that Hamming
    distance matches on at least one block and shares its bucket. The same holds for the remaining
    bits within a bucket, so oversized buckets are split repeatedly until none remain. No pair is
    missed, and each fingerprint is compared with at most `bucket_size` others per bucket. A pair
    is returned once for each bucket it shares.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    n_blocks, remaining_bits = max_distance + 1, 64
    oversized = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS rest"
    )
    finalized = []
    while True:
        entries = _split_buckets(oversized, n_blocks, remaining_bits // n_blocks)
        remaining_bits -= remaining_bits // n_blocks
        is_oversized = (col("count") > bucket_size) & lit(remaining_bits >= n_blocks)
        finalized.append(entries.filter(~is_oversized))
        oversized = entries.filter(is_oversized)
        if oversized.count() == 0:
            break
    entries = reduce(DataFrame.union, finalized)
    a, b = (entries.selectExpr("bucket", f"fingerprint AS {side}") for side in "ab")
    return (
        a.join(b, "bucket")
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .drop("bucket")
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each input row.

    Connected components link fingerprints within Hamming distance `max_distance`. `component_id`
    is the component's smallest `doc_id`, and is null only if all its ids are null. Null, empty and
    blank texts have fingerprint 0, which is linked like any other. Identical fingerprints,
    including those of duplicate rows, are aggregated first, so each is searched only once.
    """
    fingerprinted, clusters = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    hot_keys = find_hot_keys(fingerprinted, ["fingerprint"], even_if_small=True)
    return lookup_join(
        fingerprinted, clusters, ["fingerprint"], "inner", hot_keys
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `simhash_groups` component, unchanged.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    _, clusters = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    # A scalar key and an inner join let the window and the join share one shuffle of the texts.
    canonical_keys = clusters.filter("is_first").select(col("first").cast("string"))
    keyed = docs.select(
        _dedup_sort_key().cast("string").alias("first"), struct("*").alias("row")
    )
    deduplicated = deduplicate(keyed, ["first"], [xxhash64(col("row").cast("string"))])
    return deduplicated.join(canonical_keys, "first").select("row.*")


def _dedup_sort_key() -> Column:
    """Build the key that identifies and ranks rows: `doc_id` (nulls last), then text hash."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("hash")
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows and, per fingerprint, its component's `first` row and size."""
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = simhash_udf(null_to_empty("text").cast("binary")).alias("fingerprint")
    rows = materialize_as_parquet(
        docs.select("doc_id", _dedup_sort_key().alias("row"), fingerprint)
    )
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("row").alias("row"), count("*").alias("rows")
        )
    )
    members = connected_components(find_near_duplicate_pairs(distinct, max_distance))
    linked = materialize(
        distinct.join(members.toDF("fingerprint", "component"), "fingerprint")
    )
    components = linked.groupBy("component").agg(
        F.min("row").alias("first"), F.sum("rows").alias("component_size")
    )
    labels = lookup_join(
        linked.select("fingerprint", "component"), components, ["component"]
    )
    canonical_key = coalesce("first", "row")
    return rows, distinct.join(labels, "fingerprint", "left").select(
        "fingerprint",
        canonical_key.alias("first"),
        (canonical_key == col("row")).alias("is_first"),
        coalesce("component_size", "rows").alias("component_size"),
    )


def _split_buckets(entries: DataFrame, n_blocks: int, block_bits: int) -> DataFrame:
    """Assign each entry to one sub-bucket per bit block of `rest`, dropping singleton buckets."""
    rest = col("rest")

    def build_entry(block: int) -> Column:
        shifted = shiftrightunsigned(rest, block * block_bits)
        block_value = shiftleft(shifted, 64 - block_bits)
        high_bits = shiftleft(
            shiftrightunsigned(shifted, block_bits), block * block_bits
        )
        low_bits = rest.bitwiseAND(2 ** (block * block_bits) - 1)
        bucket = xxhash64("bucket", lit(block), block_value)
        return struct(
            bucket.alias("bucket"), high_bits.bitwiseOR(low_bits).alias("rest")
        )

    exploded = entries.select(
        "fingerprint", inline(array(*map(build_entry, range(n_blocks))))
    )
    candidate_buckets = exploded.groupBy("bucket").count().filter("count > 1")
    return materialize(lookup_join(exploded, candidate_buckets, ["bucket"], "inner"))
