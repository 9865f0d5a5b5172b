"""Text tokenization with a word-level cache, so each common word is encoded only once."""

import json
import os
import struct
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lensmood.llm.batches import to_bytes_array, unflatten_strings, flatten_strings

ID_BYTES = 4
MAX_REMEMBERED_BYTES = 128 << 20
BYTES_PER_ENTRY = 120
WORDS_PER_CALL = 4096

BREAK_CHARS = " \n,.!?;:"
# UTF-8 byte values: the lead byte of accented Latin-1 letters, the second bytes of the multiplication and
# division signs in that range, and the second-to-last bytes of non-ASCII whitespace.
ACCENTED_LEAD_BYTE = 0xC3
ARITHMETIC_SIGN_BYTES = b"\x97\xb7"
MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def serialize_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts with the tokenizer in `tokenizer_json`, without adding special tokens, truncating or padding.

    Byte-level BPE never merges a word with the punctuation or whitespace after it, so texts can be split at
    those boundaries and the parts looked up in a cache. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_breaks(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token ids in the `serialize_ids` format. Texts must not be null."""
        data, offsets = flatten_strings(texts)
        boundaries = _find_word_boundaries(data, offsets) if self._by_word else offsets
        parts = unflatten_strings(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_strings(
            self._look_up(to_bytes_array(parts.dictionary).tolist()).take(parts.indices)
        )
        return to_bytes_array(
            unflatten_strings(ids, id_offsets[np.searchsorted(boundaries, offsets)])
        )

    def _look_up(self, parts: list[bytes]) -> pa.Array:
        # Evict the newest entries first (LIFO), since common words tend to be cached earliest.
        if self._known_bytes > MAX_REMEMBERED_BYTES:
            while self._known_bytes > 0.8 * MAX_REMEMBERED_BYTES:
                self._known_bytes -= (
                    sum(map(len, self._known.popitem())) + BYTES_PER_ENTRY
                )
        encoded = list(map(self._known.get, parts))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch = cache_misses[start : start + WORDS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                [parts[i].decode() for i in batch], add_special_tokens=False
            )
            for i, encoding in zip(batch, encodings):
                encoded[i] = self._known[parts[i]] = serialize_ids(encoding.ids)
                self._known_bytes += len(parts[i]) + len(encoded[i]) + BYTES_PER_ENTRY
        return pa.array(encoded, pa.large_binary())


def _splits_at_breaks(settings: dict) -> bool:
    def may_span_boundary(token: dict) -> bool:
        return (
            bool(set(token["content"]) & set(BREAK_CHARS))
            or token["lstrip"]
            or token["rstrip"]
        )

    pre_tokenizer = settings.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not settings.get("normalizer")
        and not any(map(may_span_boundary, settings.get("added_tokens", [])))
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus positions where the tokenizer always splits, regardless of wider context.

    These are before whitespace that follows a visible character, before punctuation that follows a letter
    or digit, and between a single newline and a letter or digit.
    """
    breaks = np.flatnonzero(_byte_mask(data[2:-1], BREAK_CHARS.encode())) + 2
    prev_byte = data[breaks - 1]
    prev2_byte = data[breaks - 2]
    alphanumeric = (ascii_letters + digits).encode()
    after_visible = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_byte_mask(prev2_byte, MULTIBYTE_SPACE_BYTES)
    )
    after_word = _byte_mask(prev_byte, alphanumeric) | (
        prev2_byte == ACCENTED_LEAD_BYTE
    ) & ~_byte_mask(prev_byte, ARITHMETIC_SIGN_BYTES)
    breaks = breaks[np.where(data[breaks] <= ord(" "), after_visible, after_word)]
    line_starts = breaks[data[breaks] == ord("\n")] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[breaks] = is_boundary[
        line_starts[
            _byte_mask(data[line_starts], alphanumeric + bytes([ACCENTED_LEAD_BYTE]))
        ]
    ] = True
    return np.flatnonzero(is_boundary)


def _byte_mask(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values)).take(data)
