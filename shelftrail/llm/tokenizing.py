"""Run a tokenizer of the `tokenizers` library over batches of texts inside a task."""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelftrail.llm.workers import unflatten_bytes, flatten_bytes

# A worker remembers the ids of so many pieces, of so many characters each at most.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_CHARS = 32

PIECE_BATCH_SIZE = 200

# How byte-level vocabularies spell a space.
_SPACE_TOKEN = "Ġ"
_SPACED_WORD = re.compile(r" \S+")


class BatchEncoder:
    """Gives the ids that the tokenizer gives for whole texts, with no special tokens added.

    A byte-level tokenizer never joins a word with the white space or punctuation after it. Its
    texts are cut there, and each distinct piece is encoded once, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _splits_after_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._has_space = np.zeros(max(self._tokenizer.get_vocab().values()) + 1, bool)
        self._has_space[
            [n for token, n in vocabulary.items() if token[:1] == _SPACE_TOKEN]
        ] = True
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets that bound each text's."""
        data, text_offsets = flatten_bytes(texts)
        is_cut = (
            _word_end_offsets(data) if self._can_cut else np.zeros(len(data) + 1, bool)
        )
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        pieces = unflatten_bytes(data, cuts).cast(pa.large_string()).dictionary_encode()
        distinct = self._ids_of(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = flatten_bytes(
            pa.array(distinct, pa.large_binary()).take(pieces.indices)
        )
        return ids.view(np.uint32), offsets[np.searchsorted(cuts, text_offsets)] // 4

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self._remembered.get, pieces))
        words, others = [], []
        for piece in (piece for piece, ids in zip(pieces, found) if ids is None):
            (
                words if self._can_cut and _SPACED_WORD.fullmatch(piece) else others
            ).append(piece)
        new = {}
        for batch in batched(words, PIECE_BATCH_SIZE):
            new.update(zip(batch, self._encode_words(batch), strict=True))
        for batch in batched(others, PIECE_BATCH_SIZE):
            new.update(zip(batch, (ids.tobytes() for ids in self._encode(batch))))
        short = (
            (piece, ids)
            for piece, ids in new.items()
            if len(piece) <= MAX_CACHED_PIECE_CHARS
        )
        self._remembered.update(
            islice(short, MAX_CACHED_PIECES - len(self._remembered))
        )
        return [new[piece] if ids is None else ids for piece, ids in zip(pieces, found)]

    def _encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Encode words as one text, which costs half as much, and part the ids at the spaces."""
        (ids,) = self._encode(["".join(words)])
        packed = ids.tobytes()
        starts = 4 * np.flatnonzero(self._has_space[ids])
        return [packed[a:b] for a, b in pairwise([*starts.tolist(), len(packed)])]


@lru_cache(maxsize=1)
def batch_encoder(definition: str) -> BatchEncoder:
    """The worker's encoder for the content of a tokenizer's JSON file."""
    return BatchEncoder(definition)


def _splits_after_words(settings: dict) -> bool:
    splitter = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not settings.get("normalizer")
        and model.get("type") == "BPE"
        and _SPACE_TOKEN in model["vocab"]
        and not model.get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in settings.get("added_tokens", [])
        )
    )


def _word_end_offsets(data: np.ndarray) -> np.ndarray:
    """The offsets where a space or line feed ends a word, or a dot or comma follows a letter."""
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_stop = (data == ord(".")) | (data == ord(","))
    is_visible = (data > 32) & (data < 127)
    # No two-byte character from U+00C0 on is white space.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_stop[1:]
    return is_cut
