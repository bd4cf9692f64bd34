"""Load a pretrained byte-level BPE tokenizer for use in Spark tasks."""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from wardhouse.errors import InvalidInputError
from wardhouse.llm.batches import to_binary_array, flatten_strings
from wardhouse.sources.files import HadoopPath
from wardhouse.workers import distribute_package

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_PRE_TOKENS = 400_000
MAX_CACHED_PRE_TOKEN_BYTES = 64

# The vocabulary maps printable Latin-1 bytes to themselves, and the rest in order from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}
_BYTE_CODE_POINTS = [_BYTE_TO_UNICODE.get(byte, byte) for byte in range(256)]

# One sample character per pre-tokenizer character class: letter, number, other and whitespace.
_CHAR_CLASSES = "a1!\t"
_BLANK = _CHAR_CLASSES.index("\t")
_UNSEEN = len(_CHAR_CLASSES)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

_encoder_cache: dict[str, Encoder] = {}


class Tokenizer:
    """A ``tokenizers`` JSON file, read once and broadcast so that tasks can build an `Encoder`."""

    def __init__(self, spark: SparkSession, path: str):
        text = (
            HadoopPath(spark, path).read_text()
            if "://" in path
            else Path(path).read_text("utf-8")
        )
        _require_byte_level_bpe(json.loads(text), path)
        distribute_package(spark)
        self._digest = hashlib.sha256(text.encode()).hexdigest()
        self._definition = spark.sparkContext.broadcast(text)

    def encoder(self) -> Encoder:
        """Return the per-process encoder, which is reused across tasks along with its cache."""
        if self._digest not in _encoder_cache:
            _encoder_cache[self._digest] = Encoder(self._definition.value)
        return _encoder_cache[self._digest]


def _require_byte_level_bpe(definition: dict, path: str) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    has_unsupported_added_token = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in definition["added_tokens"]
    ) or any(
        re.search(r"[\s.,;:!?]", token["content"])
        for token in definition["added_tokens"]
    )
    if (
        (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition["normalizer"]
        or model["dropout"]
        or has_unsupported_added_token
    ):
        raise InvalidInputError(f"{path} is not a plain byte-level BPE tokenizer.")


class PreTokenCache(dict):
    """A cache from pre-tokens to packed `TOKEN_ID_DTYPE` ids, computed by the BPE model on a miss.

    When full, it evicts the newest 25% of entries, since frequent pre-tokens tend to appear early.
    """

    def __init__(self, model: tokenizers.models.Model, special_ids: dict[bytes, int]):
        super().__init__(
            (text, array("I", [token_id]).tobytes())
            for text, token_id in special_ids.items()
        )
        self._merge = model.tokenize
        self._special_count = len(special_ids)

    def forget(self, fraction: float) -> None:
        """Evict the newest entries. Special tokens are kept, as BPE merges cannot produce them."""
        for _ in range(int(fraction * (len(self) - self._special_count))):
            self.popitem()

    def __missing__(self, pre_token: bytes) -> bytes:
        tokens = self._merge(pre_token.decode("latin-1").translate(_BYTE_CODE_POINTS))
        ids = array("I", [token.id for token in tokens]).tobytes()
        if len(self) >= MAX_CACHED_PRE_TOKENS:
            self.forget(0.25)
        if len(pre_token) <= MAX_CACHED_PRE_TOKEN_BYTES:
            self[pre_token] = ids
        return ids

    def ids_of(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the packed token ids of each pre-token."""
        ids = map(self.__getitem__, pre_tokens.to_numpy(zero_copy_only=False))
        return pa.array(list(ids), pa.binary())


class Encoder:
    """Pre-tokenizes and encodes batches of texts, matching the ``tokenizers`` library's output."""

    def __init__(self, definition: str):
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._added = self._library.get_added_tokens_decoder()
        special_ids = {
            token.content.encode(): token_id for token_id, token in self._added.items()
        }
        special_tokens = sorted(special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self._kind_of = np.full(0x110000, _UNSEEN, np.uint8)
        self._learn_kinds(np.arange(0x100))
        self.cache = PreTokenCache(self._library.model, special_ids)

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of each token, indexed by token id."""
        vocabulary = self._library.get_vocab()
        pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            if token_id in self._added:
                pieces[token_id] = token.encode()
            else:
                pieces[token_id] = token.translate(_UNICODE_TO_BYTE).encode("latin-1")
        return pieces

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset plus the final end offset."""
        pre_tokens, text_offsets = self.split(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        ids, offsets = flatten_strings(
            self.cache.ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the pre-tokens of all texts, and each text's offset into it.

        A pre-token is a special token, an English contraction, or a run of one character class.
        The last whitespace character before a word is split from its run, and becomes the word's
        prefix if it is a space.
        """
        data, offsets = flatten_strings(texts)
        raw = data.tobytes()
        special_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in self._special.finditer(raw, start, end)
        ]
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = hard_boundaries[
            np.array(special_spans, int).ravel()
        ] = True
        char_classes = self._kinds(raw)
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != ord(" ")
        )
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~hard_boundaries[1:-1]
        )
        while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation_byte
        boundaries[last_whitespace] = True
        for start, end in map(re.Match.span, _CONTRACTION.finditer(raw)):
            if boundaries[start] and not (
                hard_boundaries[start + 1] or hard_boundaries[end - 1]
            ):
                boundaries[start + 1], boundaries[end] = False, True
        for start, end in special_spans:
            boundaries[start + 1 : end] = False
        starts = np.flatnonzero(boundaries)
        return to_binary_array(data, starts), np.searchsorted(starts, offsets)

    def _kinds(self, raw: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(raw, np.uint8)
        char_classes = np.frombuffer(
            raw.translate(self._kind_of[:0x100].tobytes()), np.uint8
        ).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn_kinds(code_points)
        char_classes[non_ascii] = np.repeat(
            self._kind_of[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _learn_kinds(self, code_points: np.ndarray) -> None:
        """Classify unseen code points with the library's pre-tokenizer, to match its Unicode version."""
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kind_of[code_points] == _UNSEEN]
        ).tolist():
            self._kind_of[code_point] = [
                len(pre_tokenize(sample + chr(code_point))) for sample in _CHAR_CLASSES
            ].index(1)
