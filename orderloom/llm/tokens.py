"""Encode full texts to token ids using a tokenizer file from the `tokenizers` library."""

import json
import re
from collections.abc import Callable, Iterator
from importlib import import_module
from importlib.util import find_spec

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderloom.llm.batches import to_binary_array, to_byte_buffer, iter_slices

# Limit the words per call, because the tokenizer uses hundreds of bytes of working memory per token.
WORDS_PER_CALL = 1000

# Bytes of text per batch and per part of a batch. Each distinct word is encoded once per batch.
BATCH_BYTES, PART_BYTES = 16 * 2**20, 2**20

# Rank-based BPE merging can be quadratic in word length, so longer inputs fall back to the tokenizer.
MAX_RANKED_BYTES = 2**15

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in byte-level vocabularies.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# UTF-8 lead bytes of the Han characters U+5000 to U+8FFF, and Chinese clause-ending punctuation.
_HAN_LEADS = range(0xE5, 0xE9)
_HAN_STOPS = [mark.encode() for mark in "。、\N{FULLWIDTH COMMA}"]


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word boundaries that a byte-level token can never cross.

    A boundary lies before a space or line feed that follows a character known not to be whitespace, and before a
    Chinese comma or full stop that follows a Han character.
    """
    is_start = np.append((data == ord(" ")) | (data == ord("\n")), False)
    follows_non_space = np.zeros_like(is_start)
    follows_non_space[1:] = (data > 0x20) & (data < 0x7F)
    follows_non_space[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    han_ends = (
        np.flatnonzero(data[:-5] - np.uint8(_HAN_LEADS.start) < len(_HAN_LEADS)) + 3
    )
    follows_non_space[han_ends] = True
    is_start[han_ends] |= np.isin(
        data[han_ends[:, None] + np.arange(3)].view("S3")[:, 0], _HAN_STOPS
    )
    return is_start & follows_non_space


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into words without copying. Return the words and the text boundaries as word offsets."""
    data, offsets = to_byte_buffer(texts)
    is_start = _find_word_starts(data)
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _supports_word_splitting(config: dict) -> bool:
    """Return whether the tokenizer encodes unmodified bytes, with each word independent of the others."""
    splitter = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    may_span_words = re.compile("[^!-~]").search
    has_spanning_tokens = any(
        token["lstrip"] or token["rstrip"] or may_span_words(token["content"])
        for token in config["added_tokens"]
    )
    return is_plain_byte_level and not has_spanning_tokens and not config["normalizer"]


def _build_tiktoken_encoder(
    tokenizer: Tokenizer, model: dict
) -> Callable[[str], np.ndarray] | None:
    """Build a faster `tiktoken` encoder for the same merges. Return None if it is not installed or ids could differ.

    `tiktoken` always merges the adjacent pair that yields the lowest id. This matches the tokenizer if ids increase
    in merge order and every merged token encodes to itself.
    """
    if not find_spec("tiktoken"):
        return None
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(n): byte for n, byte in enumerate(unprintable, 256)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model.get("merges", [])]
    vocab = model["vocab"]
    if (
        not merged_tokens
        or model.get("dropout")
        or any(token not in vocab for token in (*char_to_byte, *merged_tokens))
    ):
        return None
    ids = [vocab[token] for token in merged_tokens]
    if ids != sorted(set(ids)) or any(
        len(tokens) != 1 for tokens in map(tokenizer.model.tokenize, merged_tokens)
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged_tokens)
    }
    encoding_cls = import_module("tiktoken").Encoding
    return encoding_cls(
        "merges", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_to_numpy


class Encoder:
    """Produces exactly the same ids as the tokenizer defined by `tokenizer_json`, without adding special tokens.

    Most words in a corpus repeat. If the tokenizer encodes words independently, each distinct word in a batch is
    encoded only once, which is several times faster and allows long texts to be encoded in chunks.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.added = [token["content"] for token in config["added_tokens"]]
        self.by_word = _supports_word_splitting(config)
        self.by_rank = (
            _build_tiktoken_encoder(self.tokenizer, config["model"])
            if self.by_word
            else None
        )
        lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self.token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
        )
        self.id_type = np.dtype("<u2" if len(self.token_bytes) <= 2**16 else "<u4")

    def encode(self, parts: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and the text offsets for each part of a batch. Null is treated as empty.

        The parts share one dictionary of distinct words. All other working arrays are only as large as one part.
        """
        if not self.by_word:
            yield from (
                self._encode_each(to_binary_array(*to_byte_buffer(texts)))
                for texts in parts
            )
            return
        words_by_part, offsets_by_part = zip(*map(_split_words, parts))
        words = pa.chunked_array(words_by_part).dictionary_encode()
        distinct = words.chunk(0).dictionary if len(words) else pa.array([b" "])
        word_ids = pa.concat_arrays(
            [
                self._encode_words(distinct[rows])
                for rows in iter_slices(distinct, PART_BYTES)
            ]
        )
        indexes = pa.chunked_array(
            [chunk.indices for chunk in words.chunks], pa.int32()
        )
        for word_offsets in offsets_by_part:
            part_indexes = indexes[: word_offsets[-1]]
            indexes = indexes[word_offsets[-1] :]
            ids, id_offsets = to_byte_buffer(
                word_ids.take(part_indexes.combine_chunks())
            )
            yield ids.view(self.id_type), id_offsets[
                word_offsets
            ] // self.id_type.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are encoded in concatenated runs, then split by token byte lengths."""
        data, offsets = to_byte_buffer(words)
        is_run_start = ~_find_word_starts(data)[offsets]
        is_run_start[::WORDS_PER_CALL] = True
        ids, _ = self._encode_each(to_binary_array(data, offsets[is_run_start]))
        return to_binary_array(
            ids,
            np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets, side="right"),
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._encode_one(text).astype(self.id_type) for text in texts.to_pylist()
        ]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])

    def _encode_one(self, data: bytes) -> np.ndarray:
        text = data.decode(errors="replace")
        if (
            self.by_rank
            and len(data) <= MAX_RANKED_BYTES
            and not any(token in text for token in self.added)
        ):
            return self.by_rank(text)
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
