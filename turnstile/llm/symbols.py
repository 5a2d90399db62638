"""Vectorized n-gram and word extraction from a batch of texts stored as one case-folded character array."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

from turnstile.llm.batches import sizes_to_offsets

START, GAP = 1, ord(" ")
START_PADDING = 3
SYMBOL_BITS = 16
MAX_ORDER = 64 // SYMBOL_BITS

# The constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
STIR_ONE = 0xBF58476D1CE4E5B9
STIR_TWO = 0x94D049BB133111EB


def build_case_fold_table(categories: tuple[str, ...] = ("L", "M", "Cs")) -> np.ndarray:
    """Build a lookup table that lowercases UTF-16 code units in the given Unicode categories and maps the rest to `GAP`."""
    characters = map(chr, range(1 << SYMBOL_BITS))
    folded = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char).startswith(categories)
            else GAP
        )
        for char in characters
    )
    return np.fromiter(folded, "<u2")


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys. Distinct keys never collide."""
    keys = (keys ^ (keys >> 30)) * np.uint64(STIR_ONE)
    keys = (keys ^ (keys >> 27)) * np.uint64(STIR_TWO)
    return keys ^ (keys >> 31)


def hash_spans(units: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit hash of each span's content.

    Subtracting prefix sums gives the span's polynomial hash times a position-dependent power, which is then cancelled.
    """
    powers = np.multiply.accumulate(np.broadcast_to(np.uint64(GOLDEN), len(units) + 1))
    prefix_sums = np.zeros(len(powers), np.uint64)
    np.cumsum(powers[:-1] * units, out=prefix_sums[1:])
    aligned = (prefix_sums[stops] - prefix_sums[starts]) * powers[len(units) - starts]
    return mix_hash64(aligned * np.uint64(pow(GOLDEN, -len(units), 1 << 64)))


class SymbolBatch:
    """A batch of texts, each encoded as two start markers, a space, and its words with one space after each."""

    def __init__(self, texts: Sequence[str], fold_table: np.ndarray) -> None:
        encoded = [
            f"{' ' * START_PADDING}{text} ".encode("utf-16-le") for text in texts
        ]
        units = fold_table.take(np.frombuffer(b"".join(encoded), "<u2"))
        starts = sizes_to_offsets([len(text) // 2 for text in encoded])[:-1]
        units[starts] = units[starts + 1] = START
        keep_mask = units != GAP
        keep_mask[1:] |= units[:-1] != GAP
        self.units = units[keep_mask]
        self.bounds = np.append(
            np.flatnonzero(self.units == START)[::2], len(self.units)
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def quads(self) -> np.ndarray:
        """Return each sliding window of four symbols as one integer, with the last symbol in the highest bits."""
        return np.ndarray(
            len(self.units) - START_PADDING,
            "<u8",
            self.units,
            strides=self.units.strides,
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each symbol after the start padding, packed as in `quads`, and the count per text."""
        ends_in_text = (self.units[START_PADDING:] != START) & (
            self.units[START_PADDING - 1 : -1] != START
        )
        return (
            self.quads()[ends_in_text] >> SYMBOL_BITS * (MAX_ORDER - order),
            np.diff(self.bounds) - START_PADDING,
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash and start position of each word."""
        in_word = self.units > GAP
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return (
            hash_spans(self.units, boundaries[::2], boundaries[1::2]),
            boundaries[::2],
        )
