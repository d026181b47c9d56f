"""Byte-level BPE encoding and decoding of documents using a ``tokenizer.json`` vocabulary.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit
integers, which is the layout that training jobs memory-map.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain, islice
from pathlib import Path
from typing import AnyStr

import numpy as np
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.batches import make_row_udf
from tipoff.llm.bpe_transducer import MergeTransducer
from tipoff.llm.frames import utf8_bytes, with_struct_fields

ID_BYTES = 4
CACHED_WORDS = 1 << 19
CACHED_WORD_CHARS = 40

_STEP = 4096
# Up to this text length, words are collected into a list, which is faster than streaming them.
_LISTED_CHARS = 1 << 18
# The built-in split pattern of the ByteLevel pre-tokenizer, applied when use_regex is set.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# This pattern drops whitespace, so whitespace-delimited runs can be encoded independently.
_SPACELESS_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_ODD_WHITE_SPACE = regex.compile(r"\s{2,}|[^\S ]")
_BEYOND_LATIN = re.compile(r"[^\x00-\N{LATIN SMALL LETTER H WITH CARON}]")


def encode_documents(
    docs: DataFrame, tokenizer_path: str, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens`` columns, without a shuffle.

    No truncation or padding is applied and no tokens are inserted, but special tokens that appear
    in the text map to their own ids. Null or empty text has no tokens, and invalid UTF-8 is read as
    U+FFFD. ``cached_words`` trades worker memory for speed and does not affect the ids.

    Each row is encoded independently and in full, so duplicate rows get the same ids and empty
    input gives empty output. Existing columns with the same names are overwritten.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        Encoder(_load_tokenizer_config(tokenizer_path), cached_words)
    )

    def encode(text_bytes: bytes) -> tuple[bytes, int]:
        packed = broadcast.value.encode_utf8(text_bytes)
        return packed, len(packed) // ID_BYTES

    encode_udf = make_row_udf(
        docs.sparkSession, encode, "token_ids binary, n_tokens long"
    )
    return with_struct_fields(docs, encode_udf(utf8_bytes()))


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    Null ids decode to an empty string, and unknown ids are skipped. If the tokenizer has no
    decoder, the raw tokens are joined with spaces. Each input row produces one output row,
    regardless of length, and an existing ``decoded`` column is overwritten.
    """
    broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Decoder(_load_tokenizer_config(tokenizer_path))
    )

    def decode(packed: bytes | None) -> tuple[str]:
        return (broadcast.value.decode_packed(packed or b""),)

    decode_udf = make_row_udf(encoded_df.sparkSession, decode, "decoded string")
    return with_struct_fields(encoded_df, decode_udf(F.col("token_ids")))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in one Python worker per task.

    If chained, the two UDFs would alternate in a task's workers and lose their caches each time.
    """
    config = _load_tokenizer_config(tokenizer_path)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (Encoder(config), Decoder(config))
    )

    def round_trip(text_bytes: bytes) -> tuple[bytes, int, str]:
        encoder, decoder = broadcast.value
        packed = encoder.encode_utf8(text_bytes)
        return packed, len(packed) // ID_BYTES, decoder.decode_packed(packed)

    schema = "token_ids binary, n_tokens long, decoded string"
    return with_struct_fields(
        docs, make_row_udf(docs.sparkSession, round_trip, schema)(utf8_bytes())
    )


class Encoder:
    """BPE encoder that pre-tokenizes text and passes each word's bytes to the merge transducer."""

    def __init__(self, config: dict, cached_words: int = CACHED_WORDS) -> None:
        self._cached_words = max(cached_words, 16)
        model = config["model"]
        added_tokens = config["added_tokens"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        options = [
            model.get(o)
            for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[o]
            for token in added_tokens
            for o in ("single_word", "lstrip", "rstrip")
        ]
        options += [
            token["normalized"] and config["normalizer"] for token in added_tokens
        ]
        if model["type"] != "BPE" or any(options):
            raise ValueError("Only plain byte-level BPE vocabularies are supported")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.transducer = MergeTransducer(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._inner_ids = [vocabulary[char] for char in _byte_alphabet()]
        self._final_ids = [vocabulary[char + word_suffix] for char in _byte_alphabet()]
        self._special_ids = {
            token["content"]: _pack_token_ids([token["id"]]) for token in added_tokens
        }
        longest_first = sorted(map(re.escape, self._special_ids), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._normalisers = [
            _build_normaliser(step) for step in _flatten_steps(config["normalizer"])
        ]
        self._word = regex.compile(
            _word_pattern(_flatten_steps(config["pre_tokenizer"]))
        )
        self._front_end = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }

    def encode_utf8(self, text_bytes: bytes) -> bytes:
        """Encode UTF-8 to packed ids, caching non-whitespace runs if the split pattern allows."""
        if self._word.pattern == _SPACELESS_SPLIT and len(text_bytes) <= _LISTED_CHARS:
            return b"".join(map(self._run_ids.__getitem__, text_bytes.split()))
        return b"".join(self.encode(text_bytes.decode(errors="replace")))

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield the packed ids of ``text``, a bounded number of words at a time."""
        for position, part in enumerate(self._special.split(text)):
            if position % 2:
                yield self._special_ids[part]
                continue
            encoded = map(self._word_ids.__getitem__, self._words(part))
            while packed := b"".join(islice(encoded, _STEP)):
                yield packed

    def _words(self, text: str) -> Iterable[str]:
        if (non_latin := _BEYOND_LATIN.findall(text)) and any(
            map(_has_changed_unicode_category, set(non_latin))
        ):
            return self._words_by_format_tables(text)
        for normalise in self._normalisers:
            text = normalise(text)
        if len(text) <= _LISTED_CHARS and not self._word.groups:
            return self._word.findall(text)
        return map(regex.Match.group, self._word.finditer(text))

    def _words_by_format_tables(self, text: str) -> Iterable[str]:
        """Pre-tokenize with ``tokenizers``, since Unicode versions differ on recent characters."""
        normaliser = self._library.normalizer
        splitter = self._library.pre_tokenizer
        words = splitter.pre_tokenize_str(
            normaliser.normalize_str(text) if normaliser else text
        )
        return (_token_to_bytes(word).decode() for word, _ in words)

    def _encode_run(self, run: bytes) -> bytes:
        text = run.decode(errors="replace")
        if self._special.search(text):
            return b"".join(self.encode(text))
        return b"".join(map(self._word_ids.__getitem__, self._words(text)))

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        symbols = chain(
            map(self._inner_ids.__getitem__, data[:-1]), [self._final_ids[data[-1]]]
        )
        return _pack_token_ids(list(self.transducer.transduce(symbols)))

    @cached_property
    def _run_ids(self) -> _WordCache:
        return _WordCache(self._encode_run, self._cached_words // 4)

    @cached_property
    def _word_ids(self) -> _WordCache:
        return _WordCache(self._encode_word, self._cached_words)

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(json.dumps(self._front_end))


class Decoder:
    """Streaming decoder from token ids to text that buffers only an incomplete UTF-8 character."""

    def __init__(self, config: dict) -> None:
        decoder_types = [step["type"] for step in _flatten_steps(config["decoder"])]
        if decoder_types not in ([], ["ByteLevel"]):
            raise ValueError(f"Unsupported decoder: {decoder_types}")
        tokens = config["model"]["vocab"] | {
            t["content"]: t["id"] for t in config["added_tokens"]
        }
        to_bytes = _token_to_bytes if decoder_types else str.encode
        # The last entry is an empty sentinel for unknown ids.
        self._bytes = np.full(max(tokens.values()) + 2, b"", object)
        for token, token_id in tokens.items():
            self._bytes[token_id] = to_bytes(token)
        self._separator = b"" if decoder_types else b" "

    def decode_packed(self, packed: bytes) -> str:
        """Decode packed token ids into a single string."""
        ids = np.frombuffer(packed, "<u4")
        return "".join(
            self.decode(ids[i : i + _STEP] for i in range(0, len(ids), _STEP))
        )

    def decode(self, batches: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each batch of ids. Malformed bytes become U+FFFD."""
        pending, separator = b"", b""
        for ids in batches:
            tokens = self._bytes.take(ids, mode="clip").tolist()
            if data := self._separator.join(filter(None, tokens)):
                data = pending + separator + data
                text, consumed = codecs.utf_8_decode(data, "replace", False)
                pending = data[consumed:]
                separator = self._separator
                yield text
        yield pending.decode(errors="replace")


class _WordCache(dict):
    """Token id cache for short words. Eviction is LIFO, since frequent words appear early."""

    def __init__(self, encode: Callable[[AnyStr], bytes], capacity: int) -> None:
        super().__init__()
        self._encode, self._capacity = encode, capacity

    def __missing__(self, word: AnyStr) -> bytes:
        packed = self._encode(word)
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 4):
                self.popitem()
        if len(word) <= CACHED_WORD_CHARS:
            self[word] = packed
        return packed


def _load_tokenizer_config(tokenizer_path: str) -> dict:
    return json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible bytes keep their code point; the rest use U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return {
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(substitutes)
        ): byte
        for byte in range(256)
    }


def _token_to_bytes(token: str) -> bytes:
    alphabet = _byte_alphabet()
    return (
        bytes(map(alphabet.get, token))
        if alphabet.keys() >= set(token)
        else token.encode()
    )


@lru_cache(maxsize=1 << 16)
def _has_changed_unicode_category(character: str) -> bool:
    """Check if the category changed since Unicode 3.2. Pictographs are safe in any version."""
    category = unicodedata.category(character)
    unchanged = category == unicodedata.ucd_3_2_0.category(character) != "Cn"
    return not unchanged and category != "So"


def _flatten_steps(stage: dict | None) -> list[dict]:
    if stage is None or stage["type"] != "Sequence":
        return [stage] if stage else []
    members = next(value for value in stage.values() if isinstance(value, list))
    return [step for member in members for step in _flatten_steps(member)]


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return _normalise_nfc
        case {"type": "Lowercase"}:
            return _lower_each_character
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return _collapse_whitespace
    raise ValueError(f"Unsupported normalizer: {step}")


def _normalise_nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


def _lower_each_character(text: str) -> str:
    """Lowercase text as ``tokenizers`` does, without the final-sigma rule of ``str.lower``."""
    return text.replace("Σ", "σ").lower()


def _collapse_whitespace(text: str) -> str:
    return _ODD_WHITE_SPACE.sub(" ", text)


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_SPLIT
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
