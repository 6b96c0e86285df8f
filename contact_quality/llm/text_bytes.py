"""Vectorised reading of text columns inside Arrow batches.

The operators that look at every word of every text work on the UTF-8 bytes
of a whole run of rows at once with numpy, instead of looping over words.
Runs are cut to about ``RUN_BYTES`` so that temporary arrays stay small; a
longer single text makes a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 256 << 10
#: Rows whose texts are copied together.
RUN_ROWS = 1000

_U = np.uint64
_MIX_1, _MIX_2 = _U(0xBF58476D1CE4E5B9), _U(0x94D049BB133111EB)
_STEP = _U(0x9E3779B97F4A7C15)
_SPACES = [0x20, *range(0x09, 0x0E)]


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    values = (values ^ (values >> _U(30))) * _MIX_1
    values = (values ^ (values >> _U(27))) * _MIX_2
    return values ^ (values >> _U(31))


def byte_weights(lower: bool) -> np.ndarray:
    """A random weight per byte; white space weighs nothing."""
    weights = mix((np.arange(256, dtype=np.uint64) + _U(1)) * _STEP)
    if lower:
        weights[65:91] = weights[97:123]
    weights[_SPACES] = 0
    return weights


IS_SPACE = np.zeros(256, bool)
IS_SPACE[_SPACES] = True
_LOWERED = byte_weights(lower=True)
# Independent factors: with powers of one factor, long words of a regular pattern meet.
_PLACES = mix((np.arange(1 << 16, dtype=np.uint64) + _U(1)) * _MIX_1) | _U(1)


def text_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row offsets, bytes) of runs of rows; a null text is empty."""
    for first in range(0, len(column), RUN_ROWS):
        for row, offsets, data in _runs(column.slice(first, RUN_ROWS)):
            yield first + row, offsets, data


def _runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    texts = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def word_starts(space: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a word begins: at a row's start or after a space."""
    begins = ~space
    begins[1:] &= space[:-1]
    rows = offsets[:-1][offsets[:-1] < len(space)]
    begins[rows] |= ~space[rows]
    return np.flatnonzero(begins)


def word_hashes(
    data: np.ndarray, starts: np.ndarray, weights: np.ndarray = _LOWERED
) -> np.ndarray:
    """A 64-bit hash per word that begins at ``starts`` and ends at a space."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = starts[0]
    values = weights[data[first:]]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    factors = _PLACES[place & 0xFFFF]
    far = np.flatnonzero(place > 0xFFFF)  # in very long words the higher part counts too
    if len(far):
        factors[far] = mix(factors[far] + (place[far] >> 16).astype(np.uint64) * _STEP) | _U(1)
    values *= factors
    return mix(np.add.reduceat(values, starts - first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` neighbouring words; empty if there are fewer."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for at in range(size):
        total = total * _MIX_2 + words[at : at + count]
    return mix(total + _U(size))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row its sorted distinct shingles of ``size`` lower-cased words.

    A text of fewer words is one shingle; one without words has none.
    """
    for _, offsets, data in text_runs(column):
        starts = word_starts(IS_SPACE[data], offsets)
        words = word_hashes(data, starts)
        shingles = window_hashes(words, size)
        bounds = np.searchsorted(starts, offsets)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if high - low >= size:
                found = np.sort(shingles[low : high - size + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif high > low:
                yield window_hashes(words[low:high], int(high - low))
            else:
                yield shingles[:0]
