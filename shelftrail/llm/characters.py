"""Helpers for character-level processing of Arrow strings as NumPy arrays of code points."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1024 * 1024

_NUM_CODE_POINTS = 0x110000


def bounded_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of non-null strings into slices of about ``max_bytes`` to bound a task's memory use."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = (
            int(
                np.searchsorted(
                    end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes
                )
            )
            + 1
        )
        yield slice(start, min(stop, len(texts)))
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class CharacterTable:
    """A lazy lookup table that maps a function over code point arrays, calling it once per distinct character."""

    def __init__(
        self, char_fn: Callable[[str], int], dtype: type[np.signedinteger] = np.int8
    ) -> None:
        self._value_of = char_fn
        self._values = np.full(_NUM_CODE_POINTS, -1, dtype)

    def __call__(self, char_codes: np.ndarray) -> np.ndarray:
        values = self._values.take(char_codes)
        if values.min(initial=0) >= 0:
            return values
        uncached_codes = np.unique(char_codes[values < 0])
        self._values[uncached_codes] = [
            self._value_of(chr(code)) for code in uncached_codes
        ]
        return self._values.take(char_codes)
