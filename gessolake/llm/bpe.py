"""Encode and decode text columns with a byte-level BPE vocabulary.

Vocabularies use the ``tokenizers`` JSON format, and results match that library's. Merging and
decoding are implemented in ``transducer``. All operations are column expressions: there is no
shuffle, duplicate rows get equal results, empty tables stay empty and other columns are unchanged.
"""

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gessolake.llm.arrays import iter_text_slices, stacked
from gessolake.llm.corpus import to_valid_utf8
from gessolake.llm.transducer import Transducer, byte_symbols, decode_stream

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# The two supported pre-tokenization patterns: the first keeps whitespace, the second drops it.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Text is normalised and pre-tokenized in chunks ending at the first word boundary past this length.
STRETCH = 8192
WORD_BOUNDARY_PATTERN = r"(?<=\S) "

# Per-task token cache limits: number of words, and word length in characters.
CACHED_WORDS, CACHED_LENGTH = 600_000, 48


class Vocabulary:
    """A BPE vocabulary, loaded on the driver and serialised with the tasks.

    ``path`` defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory. Raises
    ``ValueError`` if the file requires unsupported tokenizer steps.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        spec = json.loads(file.read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        decoder_type = (spec["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or any(map(model.get, options))
            or any(token[flag] for token in added_tokens for flag in flags)
            or decoder_type not in (None, "ByteLevel")
        ):
            raise ValueError(f"{file} is not a plain byte-level BPE vocabulary")
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self.ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.specials = {token["content"]: token["id"] for token in added_tokens}
        self.has_decoder = decoder_type is not None
        self.encoder = Encoder(
            PreTokenizer(spec),
            Transducer(self.ids, merges, self.word_end),
            self.specials,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Null or empty text gives an empty array.

        Special tokens in the text are recognised but never added. No truncation or padding is done.
        """
        encoder = self.encoder

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(stacked, encoder.encode_slices(batches))

        return bpe_encode(to_valid_utf8(text))

    def decode(self, ids: Column | str, *, readable: bool = False) -> Column:
        """Decode token ids to text, including special tokens. Null and unknown ids are skipped.

        If the vocabulary has no decoder, the raw token strings are joined with spaces.
        ``readable`` forces byte-level decoding and replaces end-of-word suffixes with spaces.
        """
        decode_ids = self._decoder(readable)

        @arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                (decode_ids(row.as_py() or []) for row in id_lists), pa.string()
            )

        return bpe_decode(ids)

    def round_trip(self, text: Column | str, *, readable: bool = False) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
        encoder = self.encoder
        decode_ids = self._decoder(readable)

        @arrow_udf("ids array<int>, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in encoder.encode_slices(batches):
                decoded = pa.array(
                    [decode_ids(ids.data) for ids in encoded], pa.string()
                )
                yield pa.StructArray.from_arrays(
                    [stacked(encoded), decoded], ["ids", "decoded"]
                )

        return bpe_round_trip(to_valid_utf8(text))

    def _decoder(self, readable: bool) -> Callable[[Iterable[int]], str]:
        byte_level = readable or self.has_decoder
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self.specials.items()
        }
        for token, token_id in self.ids.items():
            if token_id in id_to_bytes or not byte_level:
                id_to_bytes[token_id] = token.encode()
            else:
                stem = token.removesuffix(self.word_end)
                id_to_bytes[token_id] = bytes(map(symbol_to_byte.get, stem)) + b" " * (
                    stem != token
                )
        separator = b"" if byte_level else b" "
        return lambda ids: "".join(decode_stream(ids, id_to_bytes, separator))


class PreTokenizer:
    """Normalises text and splits it into words. BPE merges never cross word boundaries."""

    def __init__(self, spec: dict):
        self.steps = [
            _build_normaliser(step)
            for step in _flatten_steps(spec["normalizer"], "normalizers")
        ]
        pattern = _word_pattern(_flatten_steps(spec["pre_tokenizer"], "pretokenizers"))
        self.word = re.compile(_expand_unicode_categories(pattern))
        self.gap = re.compile(WORD_BOUNDARY_PATTERN)
        self.disputed = re.compile(
            f"[^{_character_class_ranges(_is_portable_character)}]"
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.library = tokenizers.Tokenizer.from_str(json.dumps(spec | empty_model))

    def stretches(self, text: str) -> Iterator[list[str]]:
        """Yield the words of a text, one chunk at a time."""
        start = 0
        while start < len(text):
            boundary = self.gap.search(text, start + STRETCH)
            end = boundary.start() if boundary else len(text)
            yield self._words(text[start:end])
            start = end

    def _words(self, text: str) -> list[str]:
        # Python and ``tokenizers`` use different Unicode versions. Fall back to the library for
        # newer characters, such as emoji, so that the splits match what its vocabularies expect.
        if self.disputed.search(text):
            text = self.library.normalizer.normalize_str(text) if self.steps else text
            return [
                text[a:b]
                for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)
            ]
        for step in self.steps:
            text = step(text)
        return self.word.findall(text)


class Encoder:
    """Encodes texts as token ids by passing pre-tokenized words to the transducer."""

    def __init__(
        self,
        pre_tokenizer: PreTokenizer,
        transducer: Transducer,
        specials: dict[str, int],
    ):
        self.cutter = pre_tokenizer
        self.transducer = transducer
        self.specials = specials
        longest_first = sorted(specials, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_slices(self, batches: Iterable[pa.Array]) -> Iterator[list[np.ndarray]]:
        """Yield the token ids of each text, one batch slice at a time."""
        cache = _WordCache(self.transducer)
        for texts in iter_text_slices(batches):
            yield [self._encode(text, cache) for text in texts.to_pylist()]

    def _encode(self, text: str, cache: dict[str, bytes]) -> np.ndarray:
        ids = array("i")
        for i, segment in enumerate(self.special.split(text)):
            if i % 2:
                ids.append(self.specials[segment])
            else:
                for words in self.cutter.stretches(segment):
                    ids.frombytes(b"".join(map(cache.__getitem__, words)))
        return np.frombuffer(ids, np.int32)


class _WordCache(dict):
    """Cache of packed token ids by word, populated on a miss and cleared when full."""

    def __init__(self, transducer: Transducer):
        self.encode = transducer.encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encode(word.encode())).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids


def _flatten_steps(step: dict | None, steps_key: str) -> list[dict]:
    if step and step["type"] == "Sequence":
        return list(
            chain.from_iterable(
                _flatten_steps(child, steps_key) for child in step[steps_key]
            )
        )
    return [step] if step else []


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return lambda text: unicodedata.normalize(form, text)
        case {"type": "Lowercase"}:
            # Lowercase each character independently, bypassing Python's word-final sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # The brackets prevent leading and trailing whitespace from being stripped.
            return lambda text: " ".join(f"[{text}]".split())[1:-1]
    raise ValueError(f"the normaliser {step} is not supported")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": regex},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            regex == SPACELESS_WORD_PATTERN
        ):
            return regex
    raise ValueError(f"the pre-tokenizer {steps} is not supported")


def _expand_unicode_categories(pattern: str) -> str:
    """Replace ``\\p{L}`` and ``\\p{N}``, which ``re`` does not support, with explicit ranges."""
    pattern = re.sub(r"(?<=\?)\\p\{.\}", r"[\g<0>]", pattern)
    for category in "LN":
        ranges = _character_class_ranges(
            lambda character: unicodedata.category(character)[0] == category
        )
        pattern = pattern.replace(rf"\p{{{category}}}", ranges)
    return pattern


def _is_portable_character(character: str) -> bool:
    """Check for a Unicode 3.2 character, excluding controls only Python treats as whitespace."""
    return (
        unicodedata.ucd_3_2_0.category(character) != "Cn"
        and character not in "\x1c\x1d\x1e\x1f"
    )


def _character_class_ranges(predicate: Callable[[str], bool]) -> str:
    """Return regex ranges for the Basic Multilingual Plane characters matching ``predicate``."""
    runs = [
        list(run)
        for matches, run in groupby(map(chr, range(0x10000)), predicate)
        if matches
    ]
    return "".join(rf"\u{ord(run[0]):04x}-\u{ord(run[-1]):04x}" for run in runs)
