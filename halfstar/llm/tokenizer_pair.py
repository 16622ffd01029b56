"""Encode texts with a byte-level BPE and a SentencePiece BPE tokenizer in a single pass."""

from __future__ import annotations

import json
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from halfstar.llm import arrays, vocabulary

# This bit marks tokenizer B's ids among the ids cached for a word.
_TOKENIZER_B_FLAG = np.uint32(1 << 31)
_SENTENCEPIECE_SPACE = "▁"
_PROBE_TEXT = " It's  one of the 1234 tests;\r\n\nof the cuts. \n In the café 🙂 "


class TokenBatch(NamedTuple):
    """A tokenized batch: token ids, each token's end byte offset in the batch, and each text's token offsets."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def read_tokenizer_pair(a_file: str, b_file: str) -> tuple[str, bytes]:
    """Read a ``tokenizers`` file and a SentencePiece model, and validate that they can be used as a pair."""
    definition = vocabulary.read_tokenizer_json(a_file)
    model = Path(b_file).read_bytes()
    if (json.loads(definition)["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{a_file} is not a byte-level tokenizer.")
    _, b_tokens = TokenizerPair(definition, model).encode(pa.array([_PROBE_TEXT]))
    if b_tokens.ids.tolist() != SentencePieceProcessor(model_proto=model).encode(
        _PROBE_TEXT
    ):
        raise ValueError(
            f"{a_file} and {b_file} must both keep every byte, and the latter must add a leading space."
        )
    return definition, model


class TokenizerPair:
    """Encodes texts with tokenizer A, whose input is prefixed with a space, and B, which adds that space itself.

    Special tokens are treated as plain text. Each distinct word is encoded once, and no token spans two words.
    """

    def __init__(self, definition: str, model: bytes):
        tokenizer_a = vocabulary.load(definition)
        tokenizer_a.encode_special_tokens = True
        self._encode_first = vocabulary.WordEncoder(tokenizer_a)
        self._second = SentencePieceProcessor(model_proto=model)
        a_bytes = _decode_byte_level_vocab(
            [
                tokenizer_a.id_to_token(i) or ""
                for i in range(tokenizer_a.get_vocab_size())
            ]
        )
        b_bytes = [
            _piece_to_bytes(self._second, i)
            for i in range(self._second.get_piece_size())
        ]
        self._separator, self._separator_id = _find_separator_byte(
            self._second, b_bytes
        )
        self._bytes = [pa.array(vocab, pa.binary()) for vocab in (a_bytes, b_bytes)]
        self._cache = vocabulary.WordCache(tokenizer_a, self._encode_words, b_bytes)
        self.n_ids = max(len(a_bytes), len(b_bytes))

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Encode with both tokenizers. A text gets no tokens if it is empty or either encoding does not round-trip."""
        data, offsets = arrays.to_byte_buffer(texts)
        is_nonempty = np.diff(offsets) > 0
        prefixed_offsets = offsets + arrays.lengths_to_offsets(is_nonempty)
        prefixed = arrays.to_binary_array(
            np.insert(data, offsets[:-1][is_nonempty], ord(" ")), prefixed_offsets
        )
        ids, offsets = self._cache.numbers(prefixed)
        is_b_token = ids >= _TOKENIZER_B_FLAG
        b_offsets = arrays.lengths_to_offsets(arrays.segment_sum(is_b_token, offsets))
        a, a_lossless = _compute_token_ends(
            ids[~is_b_token], offsets - b_offsets, self._bytes[0], prefixed
        )
        b, b_lossless = _compute_token_ends(
            ids[is_b_token] - _TOKENIZER_B_FLAG, b_offsets, self._bytes[1], prefixed
        )
        return _filter_tokens_by_text(
            a, a_lossless & b_lossless
        ), _filter_tokens_by_text(b, a_lossless & b_lossless)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(
            self._encode_first(words), self._encode_second(words), b""
        )

    def _encode_second(self, words: pa.Array) -> pa.Array:
        """Encode all words with tokenizer B in one call, surrounding each with a separator byte that never merges."""
        strings = vocabulary.to_string_list(words)
        ids = np.array(
            self._second.encode(self._separator.join(["", *strings, ""])), np.uint32
        )
        n_separators = [string.count(self._separator) + 1 for string in strings]
        bounds = np.flatnonzero(ids == self._separator_id)[
            arrays.lengths_to_offsets(n_separators)
        ]
        return arrays.to_binary_array(
            np.delete(ids, bounds) | _TOKENIZER_B_FLAG,
            4 * (bounds - np.arange(len(bounds))),
        )


def _compute_token_ends(
    ids: np.ndarray, offsets: np.ndarray, vocab: pa.Array, texts: pa.Array
) -> tuple[TokenBatch, np.ndarray]:
    """Return the tokens with their end offsets, and a mask of the texts whose tokens decode to the original bytes."""
    data, starts = arrays.to_byte_buffer(vocab.take(ids))
    is_lossless = pc.equal(
        arrays.to_binary_array(data, starts[offsets]), texts
    ).to_numpy(zero_copy_only=False)
    return TokenBatch(ids.view(np.int32), starts[1:], offsets), is_lossless


def _filter_tokens_by_text(tokens: TokenBatch, text_mask: np.ndarray) -> TokenBatch:
    if text_mask.all():
        return tokens
    lengths = np.diff(tokens.offsets)
    token_mask = np.repeat(text_mask, lengths)
    ends = np.cumsum(np.diff(tokens.ends, prepend=0)[token_mask])
    return TokenBatch(
        tokens.ids[token_mask], ends, arrays.lengths_to_offsets(lengths * text_mask)
    )


def _decode_byte_level_vocab(vocab: list[str]) -> list[bytes]:
    """Decode a byte-level vocabulary, which writes visible bytes as themselves and the rest as U+0100 onwards."""
    code_points = count(256)
    char_to_byte = {
        chr(byte if byte > 32 and chr(byte).isprintable() else next(code_points)): byte
        for byte in range(256)
    }
    return [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocab
    ]


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    return (
        bytes.fromhex(piece[3:-1])
        if model.is_byte(piece_id)
        else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
    )


def _find_separator_byte(
    model: SentencePieceProcessor, vocab: list[bytes]
) -> tuple[str, int]:
    """Return a control character that appears in no regular piece, and its byte-fallback id."""
    used_bytes = set(
        b"".join(
            piece for piece_id, piece in enumerate(vocab) if not model.is_byte(piece_id)
        )
    )
    for piece_id, piece in enumerate(vocab):
        if (
            model.is_byte(piece_id)
            and piece[0] < ord(" ")
            and piece[0] not in used_bytes
        ):
            return piece.decode(), piece_id
    raise ValueError("The SentencePiece model must fall back to bytes.")
