"""Tokenize text in cached chunks to avoid re-encoding repeated words.

Tokenizers that pre-tokenize text into words produce the same ids for a text as for its chunks, provided
it is split at pre-tokenizer boundaries. Most chunks repeat, so their token ids are cached and reused.
"""

import json
import os
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from labtrail.llm.arrays import as_list, build_binary_array, flatten_bytes

#: Cache limits: maximum number of entries and maximum bytes per chunk. Uses about 100 MB per worker.
_CACHED_CHUNKS, _CACHED_BYTES = 600_000, 32

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_ENDS_LATIN_1_LETTER = np.array(
    [bytes([0xC3, byte]).decode(errors="replace").isalpha() for byte in range(256)]
)
# UTF-8 lead bytes of non-whitespace characters. C2 and E1 to E3 are excluded because they can start Unicode spaces.
_STARTS_WORD = _IS_LETTER | np.array(
    [byte >= 0xC3 and not 0xE1 <= byte <= 0xE3 for byte in range(256)]
)

#: Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# (normalizer, pre-tokenizer) configs of the two tokenizer families for which the split points are known to be safe.
BYTE_LEVEL_STEPS = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_STEPS = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)


def read_tokenizer(path: str | Path, base_dir: str | Path | None = None) -> dict:
    """Load a ``tokenizers`` JSON file. Relative paths resolve against ``base_dir`` (default: ``$TOKENIZER_DIR``)."""
    return json.loads(
        Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
    )


def supports_chunking(tokenizer: dict) -> bool:
    """Return whether a tokenizer is known to produce the same ids for chunks as for whole texts."""
    if (tokenizer["normalizer"], tokenizer["pre_tokenizer"]) not in (
        BYTE_LEVEL_STEPS,
        _WORD_LEVEL_STEPS,
    ):
        return False
    # Split points never fall inside or next to a token of the form <|word|>.
    is_safe = (
        is_literal(token) and re.fullmatch(r"<\|\w+\|>", token["content"])
        for token in tokenizer["added_tokens"]
    )
    return all(is_safe) and not tokenizer["model"].get("dropout")


def is_literal(added_token: dict) -> bool:
    """Return whether an added token matches only its exact content, regardless of the surrounding text."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets where text can be split, with an extra entry for the end.

    It is safe to split before a space that precedes a word, a comma or period that follows a letter,
    and a word that starts a line after a period.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & _STARTS_WORD[data[1:]]
    punct_offsets = np.flatnonzero((data[2:] == ord(",")) | (data[2:] == ord("."))) + 2
    is_accented = (data[punct_offsets - 2] == 0xC3) & _ENDS_LATIN_1_LETTER[
        data[punct_offsets - 1]
    ]
    is_split[punct_offsets[_IS_LETTER[data[punct_offsets - 1]] | is_accented]] = True
    line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
    is_split[
        line_starts[
            (data[line_starts - 2] == ord(".")) & _STARTS_WORD[data[line_starts]]
        ]
    ] = True
    return is_split


class ChunkEncoder:
    """Caching text encoder that uses ``encode_chunks`` to convert UTF-8 chunks to packed 32-bit token ids.

    If ``cut`` is false, each text is encoded as a single chunk.
    """

    def __init__(
        self, encode_chunks: Callable[[list[bytes]], Iterable[bytes]], cut: bool
    ):
        self._encode_chunks = encode_chunks
        self._cut = cut
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty text."""
        data, offsets = flatten_bytes(texts)
        is_split = (
            _find_split_points(data) if self._cut else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        chunks = build_binary_array(data, split_points).dictionary_encode()
        encoded = pa.array(self._look_up(as_list(chunks.dictionary)), pa.large_binary())
        packed_ids, chunk_offsets = flatten_bytes(encoded.take(chunks.indices))
        return (
            packed_ids.view(np.int32),
            chunk_offsets[np.searchsorted(split_points, offsets)] // 4,
        )

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_chunks([chunks[i] for i in cache_misses]),
            strict=True,
        ):
            encoded[i] = ids
            if len(chunks[i]) <= _CACHED_BYTES:
                self._known[chunks[i]] = ids
        # Evict the newest entries, since frequent words tend to be cached early.
        if len(self._known) > _CACHED_CHUNKS:
            for _ in range(len(self._known) - _CACHED_CHUNKS * 7 // 8):
                self._known.popitem()
        return encoded
