"""Load pretrained tokenizers and cache per-word results so that each distinct word is processed once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from halfstar.llm import arrays

TEXT_BYTES_AT_ONCE = 1 << 20
TEXT_ROWS_AT_ONCE = 1 << 16

_CACHE_BYTES = 20 << 20
_WORDS_AT_ONCE = 1024
_MARKER = " ~"
_MARKS = ".,;:!?#$%&*"
# The UTF-8 lead bytes of control characters and of all Unicode whitespace.
_MAY_BEGIN_SPACE = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = "It's  one of the 1234 tests,\n\nof the cuts. \n In the café"


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, file_name)


def read_tokenizer_json(path: str) -> str:
    """Read a ``tokenizers`` JSON file to send to the executors, and validate that its tokens do not span words."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = load(definition)
    words, _ = _TokenBoundaries(tokenizer).split(pa.array([_PROBE_TEXT]))
    text_ids, *ids_per_word = _encode(
        tokenizer, [_PROBE_TEXT, *words.cast(pa.string()).to_pylist()]
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_context_dependent = any(
        t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content)
        for t in added_tokens
    )
    if is_context_dependent or text_ids != [
        token_id for word_ids in ids_per_word for token_id in word_ids
    ]:
        raise ValueError(
            f"The tokens of {path} depend on neighbouring words, which is not supported."
        )
    return definition


def load(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes words to token ids in the packed format that ``WordCache`` expects.

    The library's per-text overhead exceeds the cost of encoding a word. Words with leading whitespace are
    therefore concatenated and encoded as one text, with a marker after each so that the ids can be split again.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._cuts = _TokenBoundaries(tokenizer)
        (self._marker_ids,) = _encode(tokenizer, [_MARKER])

    def __call__(self, words: pa.Array) -> pa.Array:
        is_joinable = self._cuts.begin_with_blank(words)
        groups = [
            self._joined(words.filter(is_joinable)),
            self._singly(words.filter(~is_joinable)),
        ]
        return pa.concat_arrays(groups).take(
            np.argsort(np.argsort(~is_joinable, kind="stable"))
        )

    def _joined(self, words: pa.Array) -> pa.Array:
        ids = np.array(
            _encode(self._tokenizer, [_MARKER.join([*to_string_list(words), ""])])[0],
            np.uint32,
        )
        is_marker = np.isin(ids, self._marker_ids)
        if len(self._marker_ids) != 1 or is_marker.sum() != len(words):
            return self._singly(words)
        ends = np.flatnonzero(is_marker) - np.arange(len(words))
        return arrays.to_binary_array(ids[~is_marker], 4 * np.append(0, ends))

    def _singly(self, words: pa.Array) -> pa.Array:
        return pack_uint32_lists(_encode(self._tokenizer, to_string_list(words)))


class WordCache:
    """A memory-bounded cache that maps each word to a list of integers, such as its token ids.

    Texts are split into words by ``_TokenBoundaries``, so a text's values are the concatenation of its words' values.
    ``compute`` is called on cache misses and must return values in the ``pack_uint32_lists`` format. Texts are never
    split between two bytes that are adjacent in any of ``other_tokens``, so a second vocabulary's tokens stay intact.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        compute: Callable[[pa.Array], pa.Array],
        other_tokens: Iterable[bytes] = (),
    ):
        self._cuts = _TokenBoundaries(tokenizer, other_tokens)
        self._compute = compute
        self._words = _GrowableBinaryArray()
        self._values = _GrowableBinaryArray()
        # Sorted word hashes, and the matching index of each word in ``_words`` and ``_values``.
        self._hashes = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int32)

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of all words as a flat uint32 array, and each text's offsets into it."""
        if self._words.n_bytes + self._values.n_bytes > _CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be seen first.
            self._keep_first(self._words.size * 3 // 4)
        words, word_offsets = self._cuts.split(texts)
        encoded = words.dictionary_encode()
        slots = self._slots_of(encoded.dictionary)[encoded.indices.to_numpy()]
        data, offsets = arrays.to_byte_buffer(self._values.take(slots))
        return data.view(np.uint32), offsets[word_offsets] // 4

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache slots of distinct words, inserting any misses. Hash matches are verified byte for byte."""
        data, offsets = arrays.to_byte_buffer(words)
        hashes = arrays.hash_sequences(data, np.diff(offsets))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        slots = np.zeros(len(words), np.int32)
        is_miss = np.ones(len(words), bool)
        if self._words.size:
            slots[order] = self._slots.take(positions, mode="clip")
            is_miss = pc.not_equal(self._words.take(slots), words).to_numpy(
                zero_copy_only=False
            )
        misses = order[is_miss[order]]
        positions = positions[is_miss[order]]
        slots[misses] = self._words.size + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._slots = np.insert(self._slots, positions, slots[misses])
        batch = pa.record_batch({"text": words.take(misses).cast(pa.string())})
        for chunk in arrays.chunks([batch], "text", 1 << 16, _WORDS_AT_ONCE):
            self._words.extend(chunk["text"])
            self._values.extend(self._compute(chunk["text"]))
        return slots

    def _keep_first(self, size: int) -> None:
        self._words.size = self._values.size = size
        self._hashes, self._slots = (
            self._hashes[self._slots < size],
            self._slots[self._slots < size],
        )


def to_string_list(words: pa.Array) -> list[str]:
    """Convert an Arrow string array to a Python list."""
    return words.to_numpy(zero_copy_only=False).tolist()


def pack_uint32_lists(lists: Iterable[Sequence[int]]) -> pa.Array:
    """Pack each list of integers into one binary value of uint32 elements."""
    return pa.array([array("I", values).tobytes() for values in lists], pa.binary())


class _GrowableBinaryArray:
    """A binary array that supports appending in place."""

    def __init__(self):
        self.size = 0
        self._data = np.zeros(0, np.uint8)
        self._offsets = np.zeros(1, np.int32)

    @property
    def n_bytes(self) -> int:
        return int(self._offsets[self.size])

    def extend(self, values: pa.Array) -> None:
        data, offsets = arrays.to_byte_buffer(values)
        self._data = _write_to_buffer(self._data, self.n_bytes, data)
        self._offsets = _write_to_buffer(
            self._offsets, self.size, self.n_bytes + offsets
        )
        self.size += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        return arrays.to_binary_array(self._data, self._offsets[: self.size + 1]).take(
            indices
        )


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    end = start + len(values)
    if end > len(buffer):
        buffer = np.concatenate(
            [buffer[:start], np.zeros(len(values) + end // 4, buffer.dtype)]
        )
    buffer[start:end] = values
    return buffer


class _TokenBoundaries:
    """Finds byte positions that no token spans.

    A boundary falls before a space or newline that is followed by other text, and between a letter and a
    punctuation mark if the pre-tokenizer splits them.
    """

    def __init__(self, tokenizer: Tokenizer, other_tokens: Iterable[bytes] = ()):
        self._is_spanned = np.zeros((256, 256), bool)
        for pair in {pair for token in other_tokens for pair in pairwise(token)}:
            self._is_spanned[pair] = True
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenize = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda text: [text]
        )
        marks = [
            mark
            for mark in _MARKS
            if len(pre_tokenize(f"a{mark}")) == 2
            and mark not in "".join(special_tokens)
        ]
        self._is_mark = _build_byte_mask("".join(marks).encode())
        self._is_letter = _build_byte_mask(ascii_letters.encode())
        self._is_blank = _build_byte_mask(b" \n")
        # Whitespace before a special token ends a separately tokenized segment, so it must not be split.
        self._begins_word = ~_build_byte_mask(
            bytes([*_MAY_BEGIN_SPACE, *(token.encode()[0] for token in special_tokens)])
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words, and return it with each text's offsets into it."""
        data, offsets = arrays.to_byte_buffer(texts)
        candidates = np.flatnonzero(data < ord("A"))
        current, before, after = (
            data.take(candidates + shift, mode="clip") for shift in (0, -1, 1)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            self._is_blank[current] & self._begins_word[after]
            | self._is_mark[current] & self._is_letter[before]
        )
        is_boundary[candidates[self._is_spanned[before, current]]] = False
        # Never split before a text's last byte, because the lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_binary_array(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def begin_with_blank(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that start at a boundary regardless of the preceding text."""
        data, offsets = arrays.to_byte_buffer(words)
        second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        return self._is_blank[data[offsets[:-1]]] & self._begins_word[second_byte]


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode each text without BOS or EOS tokens, single-threaded by default to stay on the task's own core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
