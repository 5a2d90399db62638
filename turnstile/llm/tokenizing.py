"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import string
from array import array
from codecs import charmap_decode
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from turnstile.llm.batches import pack_binary, unpack_binary
from turnstile.llm.symbols import hash_spans

ENCODING_CHUNK_BYTES = 1 << 21
MAX_REMEMBERED_BYTES = 40_000_000
WORDS_PER_CALL = 2048

# The two pre-tokenizers that are known to split at least wherever `_words` does.
BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
WORD_LEVEL_PRETOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        WORD_SPLIT_PRETOKENIZER,
        BYTE_LEVEL_PRETOKENIZER | {"use_regex": False},
    ],
}
# Normalizers whose output for a word does not depend on its context.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Neither pre-tokenizer splits a word made of these letters, and the normalizers at most lowercase it.
PLAIN_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+"
# Byte-level vocabularies map bytes that are whitespace or unprintable in Latin-1 to code points starting at 256.
UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = "".join(
    chr(256 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

# Bit flags for byte classes. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
SPACE, LETTER, NO_SPACE, STOP = 1, 2, 4, 8
BYTE_CLASSES = bytes(
    SPACE * (chr(byte) in string.whitespace)
    + LETTER * (chr(byte) in string.ascii_letters)
    + NO_SPACE
    * (0x20 < byte < 0x7F or (byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3)))
    + STOP * (chr(byte) in string.punctuation)
    for byte in range(256)
)


class TextEncoder:
    """Encodes texts to the same ids as `tokenizers`, without adding special tokens, and appends `end_id` to each.

    Words repeat across a corpus, so when the tokenizer is known to encode words independently, each
    distinct word is tokenized once and stored in a size-limited cache. Broadcast the encoder so that
    executors do not need the tokenizer file and workers reuse the cache across tasks.
    A parsed tokenizer takes tens of megabytes, so the file is parsed lazily on first use.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self._definition = Path(tokenizer_file).read_bytes()
        self._end_id = end_id
        self._tokenizer: Tokenizer | None = None
        self._dtype: np.dtype | None = None

    @property
    def dtype(self) -> np.dtype:
        """The token id dtype: uint16 if every id fits, otherwise uint32."""
        if self._dtype is None:
            self._read_settings()
        return self._dtype

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if self._tokenizer is None:
            self._read_settings()
            self._forget()
            self._tokenizer = Tokenizer.from_buffer(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        data, text_offsets = unpack_binary(texts)
        content = data.tobytes()
        if not self._by_word or any(token in content for token in self._added_tokens):
            return unpack_binary(
                pa.array(
                    [ids + self._end for ids in self._ask(texts.to_pylist())],
                    pa.binary(),
                ),
                self.dtype,
            )
        words, text_ends = _words(content, text_offsets)
        dict_encoded = words.dictionary_encode()
        ids, offsets = unpack_binary(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices),
            self.dtype,
        )
        return ids, offsets[np.append(0, text_ends)]

    def _read_settings(self) -> None:
        settings = json.loads(self._definition)
        self._dtype = np.dtype(
            np.uint16
            if max(self._end_id, _get_max_token_id(settings)) < 1 << 16
            else np.uint32
        )
        self._end = array(self._dtype.char, [self._end_id]).tobytes()
        self._by_word = _supports_per_word_encoding(settings)
        self._drops_spaces = settings["pre_tokenizer"] == WORD_LEVEL_PRETOKENIZER
        self._lowers_case = {"type": "Lowercase"} in _get_normalizers(settings)
        self._added_tokens = [
            token["content"].encode() for token in settings["added_tokens"]
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding cache misses. Bytes are compared to rule out hash collisions."""
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        hashes = _hashes(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        # Row 0 is the empty word, used as the end-of-text sentinel.
        rows = self._rows[np.minimum(slots, len(self._rows) - 1)] * (
            pc.binary_length(words).to_numpy() > 0
        )
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), words))
        rows[misses] = len(self._words) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._rows = np.insert(self._rows, slots[misses], rows[misses])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(misses).cast(pa.string()))]
        )
        rows[order] = rows.copy()
        return self._ids.take(rows)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing plain ones directly to the tokenizer model, which is 5x as fast as the full pipeline."""
        is_plain = pc.match_substring_regex(words, f"^{PLAIN_WORD_PATTERN}$").to_numpy(
            zero_copy_only=False
        )
        plain_text = "\n".join(words.filter(is_plain).to_numpy(zero_copy_only=False))
        plain_text = plain_text.replace(" ", "") if self._drops_spaces else plain_text
        byte_level_text, _ = charmap_decode(
            (plain_text.lower() if self._lowers_case else plain_text).encode(),
            "strict",
            BYTE_TO_UNICODE,
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in (
            byte_level_text.split(BYTE_TO_UNICODE[ord("\n")]) if byte_level_text else ()
        ):
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        fallback_ids = pa.array(
            self._ask(words.filter(~is_plain).to_pylist()), pa.binary()
        )
        all_ids = pa.concat_arrays(
            [pack_binary(np.array(ids, self.dtype), np.array(offsets)), fallback_ids]
        )
        return all_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([b""]), pa.array([self._end])
        self._hashes, self._rows = _hashes(self._words), np.zeros(1, np.int32)

    def _ask(self, texts: list[str]) -> list[bytes]:
        return [
            array(self.dtype.char, encoding.ids).tobytes()
            for batch in batched(texts, WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(words)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _get_max_token_id(settings: dict) -> int:
    """Return the highest token id for a dict or list vocabulary. Added tokens missing from it are numbered after it."""
    vocabulary, added_tokens = settings["model"]["vocab"], settings["added_tokens"]
    if isinstance(vocabulary, list):
        vocabulary = {token: token_id for token_id, (token, _) in enumerate(vocabulary)}
    return max(vocabulary.values(), default=-1) + sum(
        token["content"] not in vocabulary for token in added_tokens
    )


def _get_normalizers(settings: dict) -> list[dict]:
    normalizer = settings["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _supports_per_word_encoding(settings: dict) -> bool:
    normalizers = _get_normalizers(settings)
    pre_tokenizer = settings["pre_tokenizer"]
    if settings["model"].get("dropout") or any(
        token["normalized"] for token in settings["added_tokens"]
    ):
        return False
    return (
        not normalizers
        if pre_tokenizer == BYTE_LEVEL_PRETOKENIZER
        else pre_tokenizer == WORD_LEVEL_PRETOKENIZER
        and all(n in WORD_NORMALIZERS for n in normalizers)
    )


def _words(content: bytes, text_offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the last character of a whitespace run, and between a letter and punctuation.

    An empty word is appended to each text. Also returns the cumulative word count at the end of each text.
    """
    byte_classes = np.frombuffer(content.translate(BYTE_CLASSES), np.uint8)
    # The shift aligns the next byte's NO_SPACE flag with SPACE, and its STOP flag with LETTER.
    transitions = byte_classes[:-1] & (byte_classes[1:] >> 2)
    is_word_start = np.zeros(len(content) + 1, bool)
    is_word_start[:-2] = transitions == SPACE
    # Ignore the lookahead from a text's last byte, since the following byte belongs to the next text.
    is_word_start[text_offsets - 1] = False
    is_word_start[1:-1] |= transitions == LETTER
    is_word_start[text_offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    text_ends = np.searchsorted(word_starts, text_offsets[1:])
    words = pack_binary(
        np.frombuffer(content, np.uint8),
        np.insert(word_starts, text_ends, text_offsets[1:]),
    )
    return words, text_ends + np.arange(1, len(text_offsets))
