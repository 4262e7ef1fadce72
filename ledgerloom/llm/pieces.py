"""Splitting texts into the pieces that byte-level tokenizers code one by one.

The split is the usual one of byte-level BPE vocabularies: English contractions, then letters,
digits or other signs with one optional leading blank, then white space. It is computed with array
operations over whole batches, and each distinct piece is coded once and remembered.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable

import numpy as np

from ledgerloom.llm.batches import slices, spans

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

# The code points of Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

PIECES_AT_ONCE = 150_000  # new pieces that are coded together

MULTIPLIER = 0x9E3779B97F4A7C15 | 1


@functools.cache
def character_classes() -> np.ndarray:
    """For each code point, whether it is a letter, a number, white space or something else."""
    major = "".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode()
    major = np.frombuffer(major, np.uint8)
    classes = np.zeros(0x110000, np.uint8)
    classes[major == ord("L")] = LETTER
    classes[major == ord("N")] = NUMBER
    classes[WHITE_SPACE] = SPACE
    return classes


def piece_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces start in the code points of several texts that stand one after another."""
    n = len(chars)
    if not n:
        return np.zeros(0, np.int64)
    first = np.zeros(n + 3, bool)
    first[text_starts] = True
    first[n:] = True
    kind = character_classes()[chars]
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # Of white space before a word, the last character stands alone, and a blank joins the word.
    blank = kind == SPACE
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~first[1:n])
    start[last] = True
    start[last[chars[last] == 0x20] + 1] = False
    # An apostrophe that starts a piece takes s, t, m, d, re, ve or ll with it.
    quotes = np.flatnonzero(chars == ord("'"))
    quotes = quotes[start[quotes] & ~first[quotes + 1]]
    if len(quotes):
        one = chars[quotes + 1]
        two = np.where(first[quotes + 2], 0, chars[np.minimum(quotes + 2, n - 1)])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        taken = quotes[short | long]
        start[taken + 1] = False
        ends = taken + np.where(short[short | long], 2, 3)
        start[ends[ends < n]] = True
    return np.flatnonzero(start)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    out = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every span; equal spans get equal hashes."""
    forward, back = _powers(1 << max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * forward[:len(values)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * back[starts]
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


@functools.lru_cache(maxsize=2)
def _place_factors(size: int) -> np.ndarray:
    """An odd random factor for each place in a piece; a larger table starts with the same ones."""
    return np.random.PCG64(7).random_raw(size).astype(np.uint64) | np.uint64(1)


def piece_hashes(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every piece, where each piece ends at the next one's start.

    Every place has a random factor of its own. With powers of one number for factors, long pieces
    of two alternating letters could share a hash.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(chars)))
    factors = _place_factors(1 << max(12, int(lengths.max()).bit_length()))
    places = np.arange(len(chars)) - np.repeat(starts, lengths)
    sums = np.add.reduceat((chars.astype(np.uint64) + np.uint64(1)) * factors[places], starts)
    return (sums ^ (sums >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class PieceCoder:
    """Codes texts piece by piece, remembering the ids of pieces seen before.

    ``split`` finds where pieces start; the first piece of a text starts with it.

    ``encode`` takes a list of distinct pieces and returns how many ids each has, and all ids; the
    ids may be any numbers that follow from a piece alone, such as scores. The
    memory is a table of fixed size, in which a newer piece displaces an older one; it starts anew
    after ``max_pieces``, so a worker's memory is bounded whatever the vocabulary of the corpus.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 slots_log2: int = 20, max_pieces: int = 2_000_000, dtype: type = np.uint16,
                 split: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_starts):
        self.dtype, self.split = dtype, split
        self.encode, self.shift, self.max_pieces = encode, np.uint64(64 - slots_log2), max_pieces
        self._forget()

    def _forget(self) -> None:
        slots = 1 << (64 - int(self.shift))
        self.keys, self.entry = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        self.offsets, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.dtype)

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and the ids of all texts one after another."""
        if len(self.counts) > self.max_pieces:
            self._forget()
        parts, new_hashes, new_pieces = [], [np.zeros(0, np.uint64)], []
        for low, high in slices(np.fromiter(map(len, texts), np.int64, len(texts))):
            joined = "".join(texts[low:high])
            chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            ends = np.cumsum([len(t) for t in texts[low:high]])
            text_starts = np.concatenate([[0], ends[:-1]])
            starts = self.split(chars, text_starts[text_starts < len(chars)])
            stops = np.append(starts[1:], len(chars))
            hashes = piece_hashes(chars, starts)
            per_text = np.diff(np.searchsorted(starts, np.append(text_starts, len(chars))))
            slot = hashes >> self.shift
            entry = self.entry[slot]
            unknown = np.flatnonzero(self.keys[slot] != hashes)
            distinct, at = np.unique(hashes[unknown], return_index=True)
            new_hashes.append(distinct)
            new_pieces += [joined[a:b] for a, b in zip(starts[unknown[at]].tolist(), stops[unknown[at]].tolist())]
            parts.append((entry, unknown, hashes[unknown], per_text))
        fresh, at = np.unique(np.concatenate(new_hashes), return_index=True)
        base = len(self.counts)
        if len(fresh):
            at = at.tolist()
            coded = [self.encode([new_pieces[i] for i in at[low: low + PIECES_AT_ONCE]])
                     for low in range(0, len(at), PIECES_AT_ONCE)]
            counts, ids = (np.concatenate(part) for part in zip(*coded))
            self.offsets = np.append(self.offsets, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.append(self.counts, counts.astype(np.int32))
            self.ids = np.append(self.ids, ids.astype(self.dtype))
            self.keys[fresh >> self.shift] = fresh
            self.entry[fresh >> self.shift] = np.arange(base, base + len(fresh))
        out_counts, out_ids = [], []
        for entry, unknown, hashes, per_text in parts:
            entry[unknown] = base + np.searchsorted(fresh, hashes)
            counts = self.counts[entry]
            total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            out_counts.append(np.diff(total[np.concatenate([[0], np.cumsum(per_text)])]))
            out_ids.append(self.ids[spans(self.offsets[entry], counts)])
        return (np.concatenate(out_counts) if out_counts else np.zeros(0, np.int64),
                np.concatenate(out_ids) if out_ids else np.zeros(0, self.dtype))
