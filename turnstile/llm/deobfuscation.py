"""Normalise leetspeak, spaced-out letters and repeated characters with a noisy-channel model.

Each suspicious span of text is modelled as a lattice: every character, or run of one character, has several
candidate replacements, each with a channel cost. Viterbi search selects the path that minimises the sum of
channel costs and surprisal under a character language model. All other text is left unchanged.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Mapping
from itertools import groupby

import numpy as np

from turnstile.llm.char_model import CharModel
from turnstile.llm.symbols import GAP, SYMBOL_BITS, build_case_fold_table

# Maps each digit or symbol to the letters it may represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
MASK, MASKED_LETTERS = "*", "aeiou"
SEPARATORS = " .-_*/"
SEPARATOR_PATTERN = re.compile(f"[{re.escape(SEPARATORS)}]+")

# Channel costs in nats.
SUBSTITUTION_COST = 1.0
LITERAL_SYMBOL_COST = 6.0
DROP_SEPARATOR_COST = 0.3
KEEP_SEPARATOR_COST = 3.0
DROP_REPEAT_COST = 1.0
DROP_DOUBLE_COST = 4.0

MAX_CACHE_ENTRIES = 200_000

LETTER, SIGN, SPACER, EXCLAMATION = 1, 2, 4, 8


class Deobfuscator:
    """Deobfuscates texts using a character model. Broadcast it so that each worker retains its surprisal cache.

    If `model` is omitted, e.g. because it does not fit in memory, the caller must pass
    `precomputed_surprisals` for the n-grams returned by `ngrams`.
    """

    def __init__(self, order: int, model: CharModel | None = None) -> None:
        self._order = order
        self._model = model
        self._letters = build_case_fold_table()
        self._kinds = np.where(self._letters > GAP, LETTER, 0).astype(np.uint8)
        for chars, flag in (
            ([*LEET_SUBSTITUTIONS, MASK], SIGN),
            (SEPARATORS, SPACER),
            ("!", EXCLAMATION),
        ):
            self._kinds[[ord(char) for char in chars]] |= flag
        self._surprises: dict[str, float] = {}

    def restore(
        self,
        texts: list[str],
        precomputed_surprisals: Mapping[str, float] | None = None,
    ) -> list[str]:
        """Return the texts with each suspicious span replaced by its best decoding, in lowercase."""
        joined = "\0".join(text.replace("\0", " ") for text in texts)
        parts, cursor = [], 0
        for start, stop in self._suspicious(joined):
            parts += [
                joined[cursor:start],
                self.decode(joined[start:stop], precomputed_surprisals),
            ]
            cursor = stop
        return "".join([*parts, joined[cursor:]]).split("\0")[: len(texts)]

    def ngrams(self, text: str) -> list[str]:
        """Return the n-grams whose surprisals `restore` needs. The search visits the same n-grams regardless of cost."""
        requested = defaultdict(float)
        self.restore([text], requested)
        return sorted(requested)

    def packed(self, ngrams: list[str]) -> np.ndarray:
        """Pack n-grams into the 64-bit integers that a character model expects."""
        symbols = self._letters.take(
            np.frombuffer("".join(ngrams).encode("utf-32-le"), "<u4"), mode="clip"
        )
        shifts = SYMBOL_BITS * np.arange(self._order, dtype=np.uint64)
        return (symbols.reshape(-1, self._order).astype(np.uint64) << shifts).sum(
            axis=1
        )

    def decode(
        self, span: str, precomputed_surprisals: Mapping[str, float] | None = None
    ) -> str:
        """Return the lowest-cost decoding of a span. The Viterbi state is the language model's context."""
        if len(self._surprises) > MAX_CACHE_ENTRIES:
            self._surprises = {}
        surprisals, lookup = (
            (self._surprises, self._look_up)
            if precomputed_surprisals is None
            else (precomputed_surprisals, precomputed_surprisals.__getitem__)
        )
        paths = {" " * (self._order - 1): (0.0, ())}
        for candidates in [*build_lattice(span), [(" ", 0.0)]]:
            next_paths = {}
            for context, (path_cost, backpointer) in paths.items():
                for candidate, cost in candidates:
                    state, cost = context, cost + path_cost
                    for symbol in candidate:
                        if symbol != " " or state[-1:] != " ":
                            ngram = state + symbol
                            state = ngram[1:]
                            cost = cost + (surprisals.get(ngram) or lookup(ngram))
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (backpointer, candidate)
            paths = next_paths
        _, (backpointer, _) = min(paths.values(), key=lambda path: path[0])
        best_path = []
        while backpointer:
            backpointer, candidate = backpointer
            best_path.append(candidate)
        return "".join(reversed(best_path))

    def _look_up(self, ngram: str) -> float:
        """Return an n-gram's surprisal, prefetching its context's common continuations since per-call overhead dominates."""
        ngrams = [
            ngram[:-1] + next_char
            for next_char in f" {string.ascii_lowercase}{ngram[-1]}"
        ]
        self._surprises.update(
            zip(
                ngrams,
                (-np.log(self._model.probabilities(self.packed(ngrams)))).tolist(),
            )
        )
        return self._surprises[ngram]

    def _suspicious(self, text: str) -> list[list[int]]:
        """Return the spans of words with a leet symbol next to a letter, a tripled letter or multiple doubled letters.

        Also matches three or more isolated characters with only separators between them.
        """
        padding = "\n\n\n"
        code_points = np.frombuffer(
            f"{padding}{text}{padding}".encode("utf-32-le"), "<u4"
        )
        flags = self._kinds.take(code_points, mode="clip")
        in_word = (flags & (LETTER | SIGN)) > 0

        symbol_idx = np.flatnonzero((flags & SIGN) > 0)
        follows_letter = (flags[symbol_idx - 1] == LETTER) & (
            (flags[symbol_idx] & EXCLAMATION) == 0
        )
        leet_idx = symbol_idx[(flags[symbol_idx + 1] == LETTER) | follows_letter]
        doubled_idx = np.flatnonzero(
            (code_points[1:] == code_points[:-1]) & (flags[1:] == LETTER)
        )

        isolated_idx = np.flatnonzero(in_word[1:-1] & ~(in_word[:-2] | in_word[2:])) + 1
        breaks_chain = (flags & SPACER) == 0
        breaks_chain[isolated_idx] = False
        is_chained = ~np.logical_or.reduceat(breaks_chain, isolated_idx)[:-1]
        left = isolated_idx[:-2]
        middle = isolated_idx[1:-1]
        right = isolated_idx[2:]
        is_spaced = (
            is_chained[1:]
            & is_chained[:-1]
            & (((flags[left] | flags[middle] | flags[right]) & LETTER) > 0)
        )
        for start, stop in zip(left[is_spaced].tolist(), right[is_spaced].tolist()):
            in_word[start:stop] = True

        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        # A tripled letter counts as two doubled letters.
        multi_doubled_idx = doubled_idx[1:][
            np.diff(np.searchsorted(word_bounds, doubled_idx, side="right")) == 0
        ]
        flagged_idx = np.concatenate([leet_idx, multi_doubled_idx, middle[is_spaced]])
        flagged_words = np.unique(
            np.searchsorted(word_bounds, flagged_idx, side="right") // 2
        )
        return (word_bounds.reshape(-1, 2)[flagged_words] - len(padding)).tolist()


def build_lattice(span: str) -> list[list[tuple[str, float]]]:
    """Return the candidate replacements and their channel costs for each run of identical characters.

    A space candidate marks a word boundary, which has zero cost where the gap is wider than the span's narrowest gap.
    """
    lattice, span, stop = [], span.lower(), 0
    gap_widths = {gap.end(): len(gap[0]) for gap in SEPARATOR_PATTERN.finditer(span)}
    min_gap_width = min(gap_widths.values(), default=0)
    for char, run in groupby(span):
        run_length = len(list(run))
        stop += run_length
        letters = MASKED_LETTERS if char == MASK else LEET_SUBSTITUTIONS.get(char, "")
        if letters or char in SEPARATORS:
            candidates = [(letter, SUBSTITUTION_COST) for letter in letters]
        else:
            candidates = [(char, 0.0)]
        if run_length > 1:
            single_cost, double_cost = (
                (DROP_DOUBLE_COST, 0.0)
                if run_length == 2
                else (DROP_REPEAT_COST, DROP_REPEAT_COST)
            )
            candidates = [
                (letter * n, cost + penalty)
                for letter, cost in candidates
                for n, penalty in ((1, single_cost), (2, double_cost))
            ]
        if char in SEPARATORS:
            candidates += [
                ("", DROP_SEPARATOR_COST),
                (
                    " ",
                    (
                        0.0
                        if gap_widths.get(stop, 0) > min_gap_width
                        else KEEP_SEPARATOR_COST
                    ),
                ),
            ]
        elif letters:
            candidates.append(
                (" ", 0.0 if char == "!" or run_length > 2 else LITERAL_SYMBOL_COST)
            )
        lattice.append(candidates)
    return lattice
