"""Vectorized word tokenization and n-gram hashing for one shard of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from sessionlift.llm.arrays import to_list_array, merge_spans, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SPANS_TYPE = "array<struct<start: int, end: int>>"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the 64-bit hashes of the sequences after appending one symbol to each."""
    return (hashes + symbols) * _ODD_MULTIPLIER


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every window of ``n`` consecutive symbols."""
    hashes = np.zeros(max(len(symbols) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes = extend_hashes(hashes, symbols[offset : offset + len(hashes)])
    return hashes


class TokenizedTexts:
    """UTF-8 texts split into words on ``separators`` bytes, with optional ASCII lowercasing.

    The words of all texts form one flat sequence: text ``i`` has ``counts[i]`` words, starting at ``bounds[i]``.
    ``ids`` holds each word's index in ``vocabulary``, the distinct words of this shard.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> None:
        self.texts: list[bytes] = texts.to_pylist()
        translation = bytes.maketrans(separators, b" " * len(separators))
        normalized = b" ".join([b"", *self.texts, b""]).translate(
            translation.lower() if lower else translation
        )
        is_word_byte = np.frombuffer(normalized, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._first_bytes = word_boundaries[0::2]
        self._end_bytes = word_boundaries[1::2]
        self._text_bytes = lengths_to_offsets(
            np.fromiter(map(len, self.texts), np.int64) + 1
        )
        self.bounds = np.searchsorted(self._first_bytes, self._text_bytes)
        self.counts = np.diff(self.bounds)

        offsets = lengths_to_offsets(self._end_bytes - self._first_bytes)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(normalized.translate(None, b" ")),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        self.ids: np.ndarray = encoded.indices.to_numpy()
        self.vocabulary: pa.Array = encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word that is consistent across shards."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )[self.ids]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def union(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each text's merged word spans as :data:`SPANS_TYPE`, and the number of words they cover."""
        starts, ends = merge_spans(starts, ends, self.bounds)
        text_ids = self.text_of(starts)
        num_texts = len(self.texts)
        spans = pa.StructArray.from_arrays(
            [starts - self.bounds[text_ids], ends - self.bounds[text_ids]],
            ["start", "end"],
        )
        covered_counts = np.bincount(text_ids, ends - starts, num_texts).astype(
            np.int64
        )
        return (
            to_list_array(spans, np.bincount(text_ids, minlength=num_texts)),
            covered_counts,
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given word spans removed, preserving the separators around each span."""
        starts, ends = merge_spans(starts, ends, self.bounds)
        text_ids = self.text_of(starts)
        text_offsets = self._text_bytes[text_ids]
        cuts_by_text: dict[int, list[int]] = {}
        for text_id, start, end in zip(
            text_ids,
            self._first_bytes[starts] - text_offsets,
            self._end_bytes[ends - 1] - text_offsets,
        ):
            cuts_by_text.setdefault(text_id, [0]).extend((start, end))
        texts = list(self.texts)
        for text_id, cuts in cuts_by_text.items():
            text = texts[text_id]
            texts[text_id] = b"".join(
                text[start:end]
                for start, end in zip(cuts[0::2], [*cuts[1::2], len(text)])
            )
        return pa.array(texts, pa.binary())
