"""Token ids of texts, with each word encoded once for many texts.

Byte-level vocabularies never join two words: where a single space stands
between two other characters, a text can be cut before the space without
changing any id.  The chunks of many texts are hashed together, each distinct
one goes through the tokenizer once, and the ids are gathered from there.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from contact_quality.llm.text_bytes import mix, text_runs, word_hashes

#: Bytes of text whose words are looked up together.
AT_ONCE = 1 << 20
#: Slots for frequent chunks, and the most ids that one holds.
SLOTS, SLOT_IDS = 1 << 17, 6

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BLANK = np.zeros(256, bool)
_BLANK[[*range(9, 14), *range(28, 33)]] = True
_WIDE = np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(x): x for x in shown} | {chr(256 + at): x for at, x in enumerate(hidden)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer's JSON file, whose ids are in order of merging."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    signs = byte_signs()
    ranks = {
        bytes(signs[sign] for sign in token): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        "byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special
    )


class TextEncoder:
    """Encodes texts to the ids that the tokenizer's file gives them in one piece.

    ``plain``: strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        self._encoding = load_encoding(path)
        self._special = set() if plain else self._encoding.special_tokens_set
        sizes = [0] * self._encoding.n_vocab
        for token in range(len(sizes)):
            sizes[token] = len(self._encoding.decode_single_token_bytes(token))
        self._sizes = np.array(sizes)
        self._slot_hash = np.zeros(SLOTS, np.uint64)
        self._slot_count = np.zeros(SLOTS, np.int64)
        self._slot_ids = np.zeros((SLOTS, SLOT_IDS), np.uint32)

    def _ids(self, text: bytes) -> np.ndarray:
        return self._encoding.encode_to_numpy(
            text.decode(), allowed_special=self._special, disallowed_special=()
        )

    def encode_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        waiting, size = [], 0
        for _, offsets, data in text_runs(texts):
            waiting.append((offsets, data))
            size += len(data)
            if size > AT_ONCE:
                yield from self._encode_runs(waiting)
                waiting, size = [], 0
        yield from self._encode_runs(waiting)

    def _encode_runs(self, runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        cuts = [chunk_starts(data, offsets) for offsets, data in runs]
        bounds = np.cumsum([0, *map(len, cuts)])
        if not bounds[-1]:
            yield from (np.zeros(0, np.uint32) for offsets, _ in runs for _ in offsets[1:])
            return
        hashes = np.concatenate(
            [word_hashes(x[1], starts, _EXACT) for starts, x in zip(cuts, runs, strict=True)]
        )
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        begin, count = slot * SLOT_IDS, self._slot_count[slot]
        new = np.flatnonzero(self._slot_hash[slot] != hashes)
        ids = self._slot_ids.ravel()
        if len(new):
            names, first, place, often = np.unique(
                hashes[new], return_index=True, return_inverse=True, return_counts=True
            )
            first = new[first]
            found, start, length = self._encode_chunks(self._chunks(runs, cuts, bounds, first))
            begin[new] = len(ids) + start[place]
            count[new] = length[place]
            ids = np.concatenate([ids, found])
            self._remember(names, often, found, start, length)
        for at, (starts, (offsets, _)) in enumerate(zip(cuts, runs, strict=True)):
            own = slice(bounds[at], bounds[at + 1])
            ends = np.concatenate([[0], np.cumsum(count[own])])
            source = np.arange(ends[-1]) + np.repeat(begin[own] - ends[:-1], count[own])
            run_ids = ids[source]
            texts = ends[np.searchsorted(starts, offsets)].tolist()
            for low, high in zip(texts[:-1], texts[1:], strict=True):
                yield run_ids[low:high]

    def _chunks(self, runs, cuts, bounds, wanted) -> list[bytes]:
        """The bytes of the chunks numbered ``wanted`` over all runs."""
        chunks = np.empty(len(wanted), object)
        owner = np.searchsorted(bounds, wanted, "right") - 1
        for at, (starts, (_, data)) in enumerate(zip(cuts, runs, strict=True)):
            mine = np.flatnonzero(owner == at)
            own = wanted[mine] - bounds[at]
            body, ends = data.tobytes(), np.append(starts[1:], len(data))
            pairs = zip(starts[own].tolist(), ends[own].tolist(), strict=True)
            chunks[mine] = [body[a:b] for a, b in pairs]
        return chunks.tolist()

    def _remember(self, names, often, ids, start, length) -> None:
        """Keep short chunks that came twice, or whose slot is free, for later texts."""
        slot = (names & np.uint64(SLOTS - 1)).astype(np.int64)
        keep = (length <= SLOT_IDS) & ((often > 1) | (self._slot_count[slot] == 0))
        keep = np.flatnonzero(keep)[np.argsort(often[keep], kind="stable")]
        # Of several chunks for one slot only the last, most frequent one is written.
        _, last = np.unique(slot[keep][::-1], return_index=True)
        keep = keep[::-1][last]
        source = np.minimum(start[keep, None] + np.arange(SLOT_IDS), len(ids) - 1)
        self._slot_ids[slot[keep]] = ids[source]
        self._slot_count[slot[keep]] = length[keep]
        self._slot_hash[slot[keep]] = names[keep]

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and where those of each chunk begin and how many they are.

        Chunks that begin with a space are encoded in one go: no token spans
        two of them.  The others begin a text and are encoded by themselves.
        """
        spaced = np.array([chunk[0] == 32 for chunk in chunks])
        joined = self._ids(b"".join(x for x, ok in zip(chunks, spaced, strict=True) if ok))
        alone = [self._ids(x) for x, ok in zip(chunks, spaced, strict=True) if not ok]
        ends = np.cumsum([len(x) for x, ok in zip(chunks, spaced, strict=True) if ok])
        last = np.searchsorted(np.cumsum(self._sizes[joined]), ends) + 1
        count = np.empty(len(chunks), np.int64)
        count[spaced] = np.diff(last, prepend=0)
        count[~spaced] = [len(x) for x in alone]
        begin = np.empty(len(chunks), np.int64)
        begin[spaced] = last - count[spaced]
        begin[~spaced] = len(joined) + np.cumsum(count[~spaced]) - count[~spaced]
        return np.concatenate([joined, *alone]).astype(np.uint32), begin, count


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and single spaces between two characters that are none."""
    space = np.flatnonzero(data == 32)
    space = space[(space > 2) & (space < len(data) - 1)]
    before, after = data[space - 1], data[space + 1]
    # White space beyond ASCII begins with one of these bytes, or ends after one.
    wide = np.isin(after, _WIDE) | np.isin(data[space - 2], _WIDE) | np.isin(data[space - 3], _WIDE)
    single = space[~(_BLANK[before] | _BLANK[after] | wide)]
    begins = np.zeros(len(data), bool)
    begins[single] = True
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


@lru_cache(maxsize=2)
def text_encoder(path: str, plain: bool = False) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it outlives a task."""
    return TextEncoder(path, plain)
