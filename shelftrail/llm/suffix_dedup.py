"""Remove passages duplicated from earlier documents, using a sparse word-level suffix array.

Each suffix is keyed by its *prefix*, its first few words (the `head` column). In each window of
the minimum passage length, only the suffix with the smallest prefix hash is sampled, among those
whose prefix fits in the window. This is the window's minimizer (Roberts et al., 2004). Identical
windows select the same minimizer, so although only one suffix in twenty is sampled, all copies of
a passage contain sampled suffixes at the same offsets.

Suffixes are first sorted by prefix, which eliminates those with a unique prefix. The rest are
shuffled to their prefix's bucket with their surrounding words, then fully sorted and compared with
adjacent suffixes. Each match is extended in both directions, and the windows it spans are merged
into passages on removal.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelftrail.llm.blocks import (
    BLOCK_BYTES,
    MAX_ID,
    Block,
    BlockedCorpus,
    TokenizedTexts,
    hash_pair,
    pack,
    concat_ranges,
    run_starts,
    sliding_reduce,
    unpack,
)
from shelftrail.llm.workers import lengths_to_offsets

MIN_WORDS = 50
PREFIX_WORDS = 10

# Prefixes that occur more often than this have too many suffixes for a single bucket.
HOT_PREFIX_THRESHOLD = 10_000


@dataclass(frozen=True)
class _SearchConfig:
    min_words: int
    head_words: int
    buckets: int

    @property
    def choices(self) -> int:
        """The number of candidate prefixes in a window."""
        return self.min_words - self.head_words + 1


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    head_words: int = PREFIX_WORDS,
    crowded_head: int = HOT_PREFIX_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur under a smaller `doc_id`.

    Returns every row with its remaining `text`, plus `n_words`, `n_removed` and `removed_spans`.
    Comparison ignores whitespace. Retained text keeps its formatting, and null text stays null.
    Duplicates within a text or between rows with the same id are kept. Null ids sort last.

    The other parameters only affect performance. Matches are verified word by word, except for
    hot prefixes, which occur more than `crowded_head` times. To avoid skew, their windows are
    distributed individually across all buckets and compared by 128-bit hash.
    """
    if min(min_words, head_words) < 1:
        raise ValueError("passages and heads need a word")
    corpus = BlockedCorpus(docs, block_bytes)
    config = _SearchConfig(
        min_words, min(head_words, min_words), corpus.parts_of(block_bytes)
    )

    prefix_counts = corpus.visit(
        lambda block: _Suffixes(block, config).heads(),
        "block INT, head LONG, count LONG",
    )
    shared_prefixes = (
        prefix_counts.withColumn(
            "count", F.sum("count").over(Window.partitionBy("head"))
        )
        .filter("count > 1")
        .select("block", "head", (col("count") > crowded_head).alias("is_crowded"))
    )
    excerpts = corpus.revisit(
        shared_prefixes,
        lambda block, side_input: _Excerpts(block, config, side_input).table(),
        "bucket INT, block INT, slot INT, first_id LONG, lead INT, windows INT, text BINARY",
    )
    duplicates = excerpts.groupBy("bucket").applyInArrow(
        lambda bucket: _find_duplicate_slots(bucket, config), "block INT, slot BINARY"
    )
    return corpus.remove_windows(
        shared_prefixes.unionByName(duplicates, allowMissingColumns=True),
        lambda block, side_input: _Excerpts(block, config, side_input).repeats(
            side_input
        ),
        min_words,
    )


class _Suffixes:
    """The position and prefix hash of the minimizer suffix of each window in a block."""

    def __init__(self, block: Block, config: _SearchConfig):
        self._number = block.number
        self.hashes = block.words.hashes()
        self.starts, self.rows = block.words.windows(config.min_words)
        prefix_hashes = sliding_reduce(self.hashes[0], config.head_words, hash_pair)
        # Pack the position into the low 32 bits so the minimum also gives the leftmost argmin.
        packed = prefix_hashes << 32 | np.arange(len(prefix_hashes), dtype=np.uint64)
        minimizers = sliding_reduce(packed, config.choices, np.minimum)[self.starts]
        self.places = minimizers.astype(np.uint32).astype(np.int64)
        self.head = prefix_hashes[self.places].view(np.int64)

    def heads(self) -> pa.Table:
        """Count the block's sampled suffixes by prefix hash."""
        prefixes, counts = np.unique(
            self.head[run_starts(self.places)], return_counts=True
        )
        block_ids = np.full(len(prefixes), self._number, np.int32)
        return pa.table({"block": block_ids, "head": prefixes, "count": counts})


class _Excerpts:
    """A block's suffixes with a shared prefix, each with the text of the windows that selected it.

    Identical excerpts are emitted once. Each of their windows has a *slot*, an index used to map
    match results back to it.
    """

    def __init__(self, block: Block, config: _SearchConfig, side_input: pa.Table):
        suffixes = _Suffixes(block, config)
        words = block.words
        shared_prefixes = side_input.select(["head", "is_crowded"]).drop_null()
        candidates = np.flatnonzero(_is_in(suffixes.head, shared_prefixes["head"]))
        starts, prefixes = suffixes.starts[candidates], suffixes.head[candidates]
        is_hot = _is_in(
            prefixes, shared_prefixes["head"].filter(shared_prefixes["is_crowded"])
        )
        positions = np.where(is_hot, starts, suffixes.places[candidates])
        self._starts = starts
        self._ids = block.ids[suffixes.rows[candidates]]

        first_windows = run_starts(positions, is_hot)
        sizes = np.diff(first_windows, append=len(starts))
        starts, bucket_keys, is_hot = (
            starts[first_windows],
            prefixes[first_windows],
            is_hot[first_windows],
        )
        spans = zip(
            words.starts[starts], words.ends[starts + sizes + config.min_words - 2]
        )
        data = words.data.tobytes()
        texts = [
            b"" if use_hash else data[a:b] for use_hash, (a, b) in zip(is_hot, spans)
        ]
        if is_hot.any():
            high, low = (
                sliding_reduce(h, config.min_words, hash_pair)[starts]
                for h in suffixes.hashes
            )
            bucket_keys = np.where(is_hot, high.view(np.int64), bucket_keys)
            for i in np.flatnonzero(is_hot):
                texts[i] = b"%x-%x" % (high[i], low[i])

        encoded = pa.array(texts, pa.binary()).dictionary_encode()
        excerpt_ids = encoded.indices.to_numpy()
        _, unique_idx = np.unique(excerpt_ids, return_index=True)
        slots = lengths_to_offsets(sizes[unique_idx])[:-1]
        first_ids = self._ids[first_windows[unique_idx]]
        self._slots = concat_ranges(slots[excerpt_ids], sizes)
        self._first_ids = np.repeat(first_ids[excerpt_ids], sizes)
        self._columns = {
            "bucket": ((bucket_keys[unique_idx] >> 32) % config.buckets).astype(
                np.int32
            ),
            "block": np.full(len(unique_idx), block.number, np.int32),
            "slot": slots.astype(np.int32),
            "first_id": first_ids,
            "lead": (positions[first_windows] - starts)[unique_idx].astype(np.int32),
            "windows": sizes[unique_idx].astype(np.int32),
            "text": encoded.dictionary,
        }

    def table(self) -> pa.Table:
        """Return the distinct excerpts; `lead` is the number of words before the suffix."""
        return pa.table(self._columns)

    def repeats(self, side_input: pa.Table) -> np.ndarray:
        """Return the starts of windows that occur under a smaller id, in this block or another."""
        is_duplicate = np.isin(
            self._slots, unpack(side_input, "slot", np.int32), kind="table"
        )
        return self._starts[is_duplicate | (self._ids > self._first_ids)]


class _SortedRows:
    """Lexicographic ranks and longest common prefix (LCP) array for rows of word ids."""

    def __init__(self, rows: np.ndarray):
        order = np.lexsort(rows.T[::-1])
        sorted_rows = rows[order]
        prefix_matches = np.logical_and.accumulate(
            sorted_rows[1:] == sorted_rows[:-1], axis=1
        )
        self._common = np.append(0, prefix_matches.sum(axis=1))
        self._rank = np.argsort(order)

    def classes(self, n_words: int) -> np.ndarray:
        """Return a group id for each row, shared by rows whose first `n_words` words match."""
        return np.cumsum(self._common < n_words)[self._rank]


def _is_in(values: np.ndarray, value_set: pa.ChunkedArray) -> np.ndarray:
    runs = run_starts(values)
    return np.repeat(
        np.isin(values[runs], value_set.to_numpy()), np.diff(runs, append=len(values))
    )


def _find_duplicate_slots(excerpts: pa.Table, config: _SearchConfig) -> pa.Table:
    """Sort one bucket's suffixes and return slots whose window also occurs under a smaller id."""
    words = TokenizedTexts(excerpts["text"])
    word_ids = np.append(words.encoded().indices.to_numpy(), np.int32(-1))
    block_ids, slots, ids, lead, n_windows = (
        excerpts[name].to_numpy()
        for name in ("block", "slot", "first_id", "lead", "windows")
    )

    def sort_context(offsets: np.ndarray) -> _SortedRows:
        start = words.bounds[:-1, None]
        stop = words.bounds[1:, None]
        indices = start + lead[:, None] + offsets
        return _SortedRows(
            word_ids[np.where((start <= indices) & (indices < stop), indices, -1)]
        )

    right = sort_context(np.arange(config.min_words))
    left = sort_context(-1 - np.arange(config.choices))
    is_duplicate = np.zeros((len(ids), config.choices), bool)
    for n_left in range(config.choices):
        # Two suffixes share a window if `n_left` words match on the left and the rest on the right.
        match_keys = right.classes(config.min_words - n_left) << 32 | left.classes(
            n_left
        )
        eligible = np.flatnonzero((lead - n_windows < n_left) & (n_left <= lead))
        _, group_ids = np.unique(match_keys[eligible], return_inverse=True)
        min_ids = np.full(len(eligible), MAX_ID)
        np.minimum.at(min_ids, group_ids, ids[eligible])
        is_duplicate[eligible, lead[eligible] - n_left] = (
            ids[eligible] > min_ids[group_ids]
        )
    excerpt_idx, window_idx = np.nonzero(is_duplicate)
    return pack(
        {"block": block_ids[excerpt_idx]},
        slot=(slots[excerpt_idx] + window_idx).astype(np.int32),
    )
