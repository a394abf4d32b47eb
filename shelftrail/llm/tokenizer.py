"""Two-step tokenizers: split texts into pre-tokens, then encode each pre-token as subword tokens (pieces).

Encoding is the expensive step, but its result depends only on the pre-token. Separating the steps
lets a job encode each distinct pre-token once instead of at every occurrence.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from shelftrail.llm.characters import (
    CharacterTable,
    bounded_slices,
    code_points,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")

# Byte-level vocabularies map bytes that are not printable in Latin-1 to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = np.array(
    [0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)],
    "<u2",
)

# This byte never occurs in UTF-8, so it can delimit pre-tokens that are encoded in one call.
_SEPARATOR = 0xFF
_PRE_TOKENS_PER_CALL = 4096
_GROUP_BYTES = 16 * 1024 * 1024
_ID_LISTS = pa.large_list(pa.uint32())

TokenizerLoader = Callable[[], "TwoStepTokenizer"]


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> TokenizerLoader:
    """Broadcast a ``tokenizers`` .json or ``sentencepiece`` .model file and return a loader to call in tasks.

    Defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory. Tokenizers whose output
    depends on more than the individual pre-token are rejected, since their ids would be incorrect.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer or set TOKENIZER_DIR")
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{file} is not a tokenizer of at most {MAX_TOKENIZER_BYTES} bytes"
        )
    definition = file.read_bytes()
    candidates = {
        ".json": (ByteLevelBpe, JsonTokenizer),
        ".model": (SentencePieceTokenizer,),
    }.get(file.suffix, ())
    tokenizer_cls = next(
        (candidate for candidate in candidates if candidate.suits(definition)), None
    )
    if tokenizer_cls is None:
        raise ValueError(
            f"{file} is not a .json or .model tokenizer that merges each pre-token on its own"
        )
    broadcast_definition = spark.sparkContext.broadcast(definition)
    return lambda: tokenizer_cls(broadcast_definition.value)


class TwoStepTokenizer(ABC):
    """Produces the same ids as the underlying library, including for special tokens in the text. None are added."""

    @staticmethod
    @abstractmethod
    def suits(definition: bytes) -> bool:
        """Return whether this class exactly reproduces the tokenizer serialized in ``definition``."""

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the offsets at which each text starts."""

    @abstractmethod
    def pieces(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each pre-token."""

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, encoding each distinct pre-token once per group of texts."""
        for group_slice in bounded_slices(texts, _GROUP_BYTES):
            yield from self._encode_group(texts[group_slice])
            pa.default_memory_pool().release_unused()

    def _encode_group(self, texts: pa.Array) -> Iterator[np.ndarray]:
        pre_tokenized = [
            self.pre_tokens(texts[row_slice]) for row_slice in bounded_slices(texts)
        ]
        unified_chunks = (
            pa.chunked_array([pre_tokens for pre_tokens, _ in pre_tokenized])
            .unify_dictionaries()
            .chunks
        )
        dictionary_ids = self.pieces(unified_chunks[0].dictionary)
        for pre_tokens, (_, offsets) in zip(unified_chunks, pre_tokenized):
            token_ids = dictionary_ids.take(pre_tokens.indices)
            yield from np.split(
                token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[offsets[1:-1]]
            )


def _special_token_pattern(tokenizer: Tokenizer) -> re.Pattern:
    """Compile a regex whose only capture group matches the tokenizer's added tokens, longest first."""
    special_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    return re.compile(
        f"({'|'.join(map(re.escape, special_tokens))})"
        if special_tokens
        else r"\A((?!))"
    )


def _flatten_pre_tokens(
    pre_tokens_by_text: list[list[str]],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    list_array = pa.array(pre_tokens_by_text, pa.large_list(pa.large_string()))
    return list_array.values.dictionary_encode(), list_array.offsets.to_numpy()


class JsonTokenizer(TwoStepTokenizer):
    """Wraps any ``tokenizers`` file with a pre-tokenizer, such as WordPiece. The library normalizes and splits text."""

    # Each pre-token is prefixed with a type tag, since normalized text may be identical to a special token.
    _ORDINARY, _SPECIAL = "o", "s"

    def __init__(self, definition: bytes) -> None:
        self._library = Tokenizer.from_buffer(definition)
        self._special = _special_token_pattern(self._library)

    @staticmethod
    def suits(definition: bytes) -> bool:
        config = json.loads(definition)
        context_options = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if config.get("normalizer") else []),
        ]
        return (
            config.get("pre_tokenizer") is not None
            and '"prepend_scheme": "first"' not in json.dumps(config["pre_tokenizer"])
            and not config["model"].get("dropout")
            and not any(
                token[option]
                for token in config.get("added_tokens", ())
                for option in context_options
            )
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        return _flatten_pre_tokens(
            [list(self._cut(text)) for text in texts.to_pylist()]
        )

    def pieces(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        return pa.array(
            [self._ids(tagged[0], tagged[1:]) for tagged in pre_tokens.to_pylist()],
            _ID_LISTS,
        )

    def _cut(self, text: str) -> Iterator[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                yield self._SPECIAL + segment
            elif segment:
                words = pre_tokenizer.pre_tokenize_str(
                    segment if normalizer is None else normalizer.normalize_str(segment)
                )
                yield from (self._ORDINARY + word for word, _ in words)

    def _ids(self, tag: str, pre_token: str) -> list[int]:
        if tag == self._SPECIAL:
            return [self._library.token_to_id(pre_token)]
        return [token.id for token in self._library.model.tokenize(pre_token)]


class SentencePieceTokenizer(TwoStepTokenizer):
    """Wraps a ``sentencepiece`` model in which no piece spans a word and the whitespace that follows it."""

    # SentencePiece represents a space with this character.
    _BLANK = "\u2581"
    _WORD = re.compile(f"{_BLANK}+[^{_BLANK}]*|[^{_BLANK}]+")

    def __init__(self, definition: bytes) -> None:
        # Import lazily so that executors only need the package for SentencePiece models.
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_proto=definition)

    @staticmethod
    def suits(definition: bytes) -> bool:
        processor = SentencePieceTokenizer(definition)._library
        space_marker = SentencePieceTokenizer._BLANK
        return not any(
            space_marker in processor.id_to_piece(piece_id).lstrip(space_marker)
            for piece_id in range(len(processor))
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        return _flatten_pre_tokens(
            [
                self._WORD.findall(self._library.normalize(text))
                for text in texts.to_pylist()
            ]
        )

    def pieces(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Encode each pre-token, using a dummy prefix because SentencePiece adds or strips leading spaces."""
        dummy_prefix, encode = "a", self._library.encode
        prefix_length = len(encode(dummy_prefix))
        words = pre_tokens.to_pylist()
        ids = [
            (
                encode(dummy_prefix + word)[prefix_length:]
                if word.startswith(self._BLANK)
                else encode(word)
            )
            for word in words
        ]
        return pa.array(ids, _ID_LISTS)


class ByteLevelBpe(TwoStepTokenizer):
    """Plain byte-level BPE, whose pre-tokenization is simple enough to vectorize across texts."""

    def __init__(self, definition: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._merger = Tokenizer.from_buffer(definition)
        self._library_cut = self._merger.pre_tokenizer.pre_tokenize_str
        self._merger.pre_tokenizer = CharDelimiterSplit(
            chr(_BYTE_CHARACTERS[_SEPARATOR])
        )
        self._merger.no_truncation()
        self._merger.no_padding()
        vocabulary = self._merger.get_vocab()
        self._piece_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._kinds = CharacterTable(self._kind_of)
        self._special = _special_token_pattern(self._merger)

    @staticmethod
    def suits(definition: bytes) -> bool:
        config = json.loads(definition)
        pre_tokenizer_config = config.get("pre_tokenizer") or {}
        return (
            JsonTokenizer.suits(definition)
            and config.get("normalizer") is None
            and pre_tokenizer_config.get("type") == "ByteLevel"
            and pre_tokenizer_config.get("use_regex", True)
            and not pre_tokenizer_config.get("add_prefix_space")
            and not any(
                map(
                    config["model"].get,
                    ("continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and all(
                re.fullmatch("[!-~]+", token["content"])
                for token in config.get("added_tokens", ())
            )
            and all(
                chr(code_point) in config["model"]["vocab"]
                for code_point in _BYTE_CHARACTERS
            )
        )

    def pieces(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each pre-token by encoding in batches and splitting the result by byte length."""
        binary_pre_tokens = pre_tokens.cast(pa.large_binary())
        separator = pa.scalar(bytes([_SEPARATOR]), pa.large_binary())
        batches = pa.LargeListArray.from_arrays(
            [
                *range(0, len(binary_pre_tokens), _PRE_TOKENS_PER_CALL),
                len(binary_pre_tokens),
            ],
            binary_pre_tokens,
        )
        id_buffer = array("I")
        for joined in pc.binary_join(batches, separator).to_pylist():
            byte_level_text = (
                _BYTE_CHARACTERS[np.frombuffer(joined, np.uint8)]
                .tobytes()
                .decode("utf-16-le")
            )
            id_buffer.extend(
                self._merger.encode_batch_fast(
                    [byte_level_text], add_special_tokens=False
                )[0].ids
            )
        ids = np.asarray(id_buffer, "<u4")
        offsets = np.searchsorted(
            lengths_to_offsets(self._piece_bytes[ids]),
            lengths_to_offsets(pc.binary_length(binary_pre_tokens).to_numpy()),
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        strings = texts.to_pylist()
        joined = "".join(strings)
        text_offsets = lengths_to_offsets(np.fromiter(map(len, strings), np.int64))
        special_spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(text_offsets.tolist(), strings)
            for match in self._special.finditer(text)
        ]
        is_hard_boundary = np.zeros(len(joined) + 1, bool)
        is_hard_boundary[text_offsets] = True
        is_hard_boundary[np.array(special_spans, np.int64)] = True
        is_boundary = self._cuts(joined, is_hard_boundary)
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        boundaries = np.flatnonzero(is_boundary)
        utf8_bytes = joined.encode()
        character_starts = np.flatnonzero(
            np.frombuffer(utf8_bytes + b" ", np.uint8) & 0xC0 != 0x80
        )
        byte_offsets = pa.py_buffer(character_starts[boundaries])
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, byte_offsets, pa.py_buffer(utf8_bytes)
        )
        return pre_tokens.dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    def _cuts(self, text: str, is_hard_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where pre-tokens start. No pre-token crosses a hard boundary.

        A pre-token is a run of characters of the same class. The last whitespace character before a
        word is split off, and attached to the word if it is a space. English contractions are split off too.
        """
        char_codes = code_points(text)
        char_classes = self._kinds(char_codes)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        ends_whitespace = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_boundary[:-2] |= ends_whitespace
        is_boundary[1:-1] &= ~(ends_whitespace & (char_codes[:-1] == ord(" ")))
        for contraction in _CONTRACTION.finditer(text):
            start, end = contraction.span()
            if is_boundary[start] and not is_hard_boundary[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        return is_boundary

    def _kind_of(self, character: str) -> int:
        """Classify a character using the library, whose Unicode version may differ from Python's."""
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "0"), (_OTHER, "!")):
            if len(self._library_cut(example + character)) == 1:
                return char_class
        return _SPACE
