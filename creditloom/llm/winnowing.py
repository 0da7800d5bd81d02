"""Word-level winnowing (Schleimer, Wilkerson and Aiken, 2003), extending fingerprint matches to shared spans.

A window's fingerprint is the minimum hash of its k-grams. Identical windows have the same
fingerprint, so a shared window is never missed. Adjacent windows usually share a fingerprint, so
there are far fewer fingerprints than words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np

from creditloom.llm.texts import tokenize_words, hash_words

# Any large odd number works as the rolling hash base; this is 2**64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def _sliding_window_slices(values: np.ndarray, width: int) -> list[np.ndarray]:
    n_windows = max(len(values) - width + 1, 0)
    return [values[offset : offset + n_windows] for offset in range(width)]


def _kgram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    return reduce(
        lambda acc, word_hashes: (acc + word_hashes) * _HASH_BASE,
        _sliding_window_slices(hashes, length),
        np.uint64(0),
    )


def window_fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum k-gram hash in each window of ``length`` words, with k about two thirds of ``length``."""
    k = length - length // 3
    return reduce(
        np.minimum, _sliding_window_slices(_kgram_hashes(hashes, k), length - k + 1)
    )


def fingerprint_passages(text: bytes, window_size: int) -> list[tuple[int, int, bytes]]:
    """Return (fingerprint, window length, passage) for each run of a test item's windows sharing a fingerprint."""
    words = tokenize_words(text)
    if not words:
        return []
    length = min(window_size, len(words))
    fingerprints = window_fingerprints(hash_words(words), length).view(np.int64)
    starts = [0, *(np.flatnonzero(fingerprints[1:] != fingerprints[:-1]) + 1).tolist()]
    runs = zip(starts, [*starts[1:], len(fingerprints)], strict=True)
    return [
        (int(fingerprints[start]), length, b" ".join(words[start : end + length - 1]))
        for start, end in runs
    ]


class _WindowIndex:
    """An index of all test item windows of a given length, stored in flat arrays."""

    def __init__(self, items: list[tuple[str | None, bytes]], length: int) -> None:
        self.length = length
        self.item_ids = [item_id for item_id, _ in items]
        self.text = b"".join(text + b" " for _, text in items)
        self.word_offsets = np.append(
            0, np.flatnonzero(np.frombuffer(self.text, np.uint8) == 32) + 1
        )
        item_hashes = [hash_words(text.split()) for _, text in items]
        hashes = np.concatenate(item_hashes)
        item_indices = np.repeat(np.arange(len(items)), list(map(len, item_hashes)))
        starts = np.flatnonzero(
            item_indices[: len(item_indices) - length + 1] == item_indices[length - 1 :]
        )
        self.fingerprints = np.unique(window_fingerprints(hashes, length)[starts])
        window_hashes = _kgram_hashes(hashes, length)
        self.starts = starts[np.argsort(window_hashes[starts])]
        self.hashes, self.owners = window_hashes[self.starts], item_indices[self.starts]

    def occurrences(
        self, words: list[bytes], hashes: np.ndarray
    ) -> Iterator[tuple[list[int], set[str | None]]]:
        """Yield each matching window's start offsets in the document and the ids of the items that contain it."""
        fingerprints = window_fingerprints(hashes, self.length)
        candidate_starts = np.flatnonzero(
            self.fingerprints.take(
                self.fingerprints.searchsorted(fingerprints), mode="clip"
            )
            == fingerprints
        )
        if not len(candidate_starts):
            return
        # Verify each k-gram match against the full window: first by hash, then by exact comparison.
        window_hashes = _kgram_hashes(hashes, self.length)[candidate_starts]
        lows = self.hashes.searchsorted(window_hashes)
        highs = self.hashes.searchsorted(window_hashes, "right")
        starts_by_window = defaultdict(list)
        for start, low, high in np.stack([candidate_starts, lows, highs], axis=1)[
            lows < highs
        ].tolist():
            starts_by_window[
                b" ".join(words[start : start + self.length]), low, high
            ].append(start)
        for (window, low, high), starts in starts_by_window.items():
            if matched_ids := {
                self.item_ids[self.owners[i]]
                for i in range(low, high)
                if self._window(i) == window
            }:
                yield starts, matched_ids

    def _window(self, index: int) -> bytes:
        start = self.starts[index]
        return self.text[
            self.word_offsets[start] : self.word_offsets[start + self.length] - 1
        ]


class ItemIndex:
    """An index of test item windows. An item shorter than ``window_size`` words is a single window."""

    def __init__(
        self, items: Iterable[tuple[str | None, bytes]], window_size: int
    ) -> None:
        items_by_length = defaultdict(list)
        for item_id, text in items:
            if words := tokenize_words(text):
                items_by_length[min(window_size, len(words))].append(
                    (item_id, b" ".join(words))
                )
        self._tables = [
            _WindowIndex(group, length) for length, group in items_by_length.items()
        ]

    def overlap(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Return a document's word count, the merged spans of its matching windows, and the matched item ids."""
        words = tokenize_words(text)
        hashes, item_ids = hash_words(words), set()
        covered = np.zeros(len(words) + 2, bool)
        for table in self._tables:
            for starts, matched_ids in table.occurrences(words, hashes):
                covered[np.add.outer(starts, np.arange(1, table.length + 1))] = True
                item_ids |= matched_ids
        boundaries = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
        return (
            len(words),
            list(zip(boundaries[::2], boundaries[1::2], strict=True)),
            sorted(item_ids - {None}),
        )
