"""Remove passages duplicated from earlier documents, prefiltering with a count-min sketch.

Most windows in a corpus are unique. A count-min sketch (Cormode and Muthukrishnan, 2005) filters
them out at a cost of four bytes each. It can overestimate a count but never underestimate it, so
every duplicate window reaches the exact grouping. The sketch grows with the corpus and is never
collected in one place: it is hash-partitioned into *shards*, each merged and queried by one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftrail.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    TokenizedTexts,
    hash_pair,
    pack,
    run_starts,
    sliding_reduce,
    unpack,
    unpack_address,
)

WINDOW_WORDS = 50

# Approximate amount of input text per sketch shard.
SHARD_BYTES = 16 * 2**20

# Three rows with four counters per window give a false positive rate of about 1%.
SKETCH_DEPTH = 3
COUNTERS_PER_WINDOW = 4.0


class CountMinSketch:
    """Count-min sketch over 32-bit hash codes. Counters saturate at 2, meaning "repeated"."""

    def __init__(self, width: int, depth: int = SKETCH_DEPTH):
        self._counters = np.zeros((depth, max(1, width)), np.uint8)

    def merge(self, codes: np.ndarray) -> None:
        """Merge in sparse sketches, represented as an array of the hash codes they counted."""
        for row, counters in enumerate(self._counters):
            cells, counts = np.unique(self._cells(codes, row), return_counts=True)
            counters[cells] = np.minimum(counters[cells] + counts, 2)

    def estimate(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the count of each hash code as the minimum of its counters."""
        rows = enumerate(self._counters)
        return np.minimum.reduce(
            [counters[self._cells(codes, row)] for row, counters in rows]
        )

    def _cells(self, codes: np.ndarray, row: int) -> np.ndarray:
        hashed = (
            hash_pair(hash_pair(codes.astype(np.uint64), np.uint64(row)), codes) >> 32
        )
        return (hashed * self._counters.shape[1] >> 32).astype(np.uint32)


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    counters_per_window: float = COUNTERS_PER_WINDOW,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs under a smaller `doc_id`.

    Returns every row with its remaining `text`, plus `n_words`, `n_removed` and `removed_spans`.
    Windows are taken from the original input and compared by 128-bit hash, ignoring whitespace.
    Retained text keeps its formatting, and null text stays null. Duplicates within a text or
    between rows with the same id are kept. Null ids sort last.

    The other parameters only affect performance. Each block deduplicates locally and emits each
    window once, so even the most frequent window has at most one entry per block.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    corpus = BlockedCorpus(docs, block_bytes)
    n_shards = corpus.parts_of(shard_bytes)

    def build_windows(block: Block) -> _BlockWindows:
        return _BlockWindows(block, window_words, n_shards)

    sketches = corpus.visit(
        lambda block: build_windows(block).sketch(), "block INT, shard INT, code BINARY"
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        lambda shard_sketches: _estimate_repeats(shard_sketches, counters_per_window),
        "block INT, shard INT, is_repeated BINARY",
    )
    candidates = corpus.revisit(
        estimates,
        lambda block, block_estimates: build_windows(block).candidates(block_estimates),
        "block INT, shard INT, high BINARY, low BINARY, first_id BINARY, slot BINARY",
    )
    duplicates = candidates.groupBy("shard").applyInArrow(
        _find_duplicate_slots, "block INT, slot BINARY"
    )
    return corpus.remove_windows(
        duplicates,
        lambda block, slots: build_windows(block).repeats(slots),
        window_words,
    )


class _BlockWindows:
    """Index of a block's windows. Identical windows share a *slot*; slots are ordered by shard."""

    def __init__(self, block: Block, length: int, n_shards: int):
        self._ids = block.ids
        self._starts, self._rows, self._high, self._low = _sorted_windows(
            block.words, length
        )
        slot_starts = run_starts(self._high, self._low).astype(np.int32)
        self._sizes = np.diff(slot_starts, append=np.int32(len(self._starts)))
        self._first_rows = self._rows[slot_starts]
        self._high = self._high[slot_starts]
        self._low = self._low[slot_starts]
        self._addresses = {
            "block": np.full(len(slot_starts), block.number, np.int32),
            "shard": ((self._high >> 32) * n_shards >> 32).astype(np.int32),
        }

    def sketch(self) -> pa.Table:
        """Return the block's sparse sketch, partitioned by shard."""
        return pack(self._addresses, code=self._low.astype(np.uint32))

    def candidates(self, estimates: pa.Table) -> pa.Table:
        """Return the full hash and smallest id of each slot flagged as a possible duplicate."""
        slots = np.flatnonzero(unpack(estimates.sort_by("shard"), "is_repeated", bool))
        return pack(
            {key: values[slots] for key, values in self._addresses.items()},
            high=self._high[slots],
            low=self._low[slots],
            first_id=self._ids[self._first_rows[slots]],
            slot=slots.astype(np.int32),
        )

    def repeats(self, duplicate_slots: pa.Table) -> np.ndarray:
        """Return the starts of windows that occur under a smaller id, in this block or another."""
        is_global_dup = np.zeros(len(self._sizes), bool)
        is_global_dup[unpack(duplicate_slots, "slot", np.int32)] = True
        is_local_dup = (
            self._ids[self._rows] > self._ids[np.repeat(self._first_rows, self._sizes)]
        )
        return np.sort(
            self._starts[is_local_dup | np.repeat(is_global_dup, self._sizes)]
        ).astype(np.int64)


def _sorted_windows(words: TokenizedTexts, length: int) -> list[np.ndarray]:
    """Return each window's start, row, and high and low hash halves, sorted by the high half.

    These arrays dominate task memory, so they use narrow dtypes and are reordered one at a time.
    """
    columns = [indices.astype(np.int32) for indices in words.windows(length)]
    columns += [
        sliding_reduce(half, length, hash_pair)[columns[0]] for half in words.hashes()
    ]
    order = np.argsort(columns[2], kind="stable")
    for i, column in enumerate(columns):
        columns[i] = column[order]
    return columns


def _estimate_repeats(sketches: pa.Table, counters_per_window: float) -> pa.Table:
    """Merge one shard's per-block sketches and flag each block's possible duplicate windows."""
    codes = unpack(sketches, "code", np.uint32)
    merged = CountMinSketch(int(len(codes) * counters_per_window))
    merged.merge(codes)
    source_keys = {
        key: unpack_address(sketches, key, "code", np.uint32)
        for key in ("block", "shard")
    }
    return pack(source_keys, is_repeated=merged.estimate(codes) > 1)


def _find_duplicate_slots(candidates: pa.Table) -> pa.Table:
    """Group a shard's candidates by full hash and return slots duplicated under a smaller id."""
    high, low = (unpack(candidates, half, np.uint64) for half in ("high", "low"))
    order = np.lexsort((low, high))
    ids = unpack(candidates, "first_id", np.int64)[order]
    group_starts = run_starts(high[order], low[order])
    min_ids = np.repeat(
        np.minimum.reduceat(ids, group_starts), np.diff(group_starts, append=len(ids))
    )
    duplicates = np.sort(order[ids > min_ids])
    block_ids = unpack_address(candidates, "block", "slot", np.int32)
    return pack(
        {"block": block_ids[duplicates]},
        slot=unpack(candidates, "slot", np.int32)[duplicates],
    )
