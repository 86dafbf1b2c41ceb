"""Sets of character shingles of many lines at once: MinHash bands, parity sketches and similarities."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Characters in a shingle.
SHINGLE = 5
#: A band is this many hashes in a row. At a similarity of 0.8 two lines share one of the bands with
#: a probability of 0.96, at 0.5 of 0.22.
BANDS = 8
BAND_ROWS = 5
#: Lines and characters that are hashed at once; a longer line is a batch of its own.
BATCH_LINES = 1 << 15
BATCH_CHARS = 1 << 16

_HASH_BITS = np.uint64(48)
_HASH = np.uint64((1 << 48) - 1)
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values *= _FACTORS[3]
    values ^= values >> np.uint64(29)
    return values


def batches(lines: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of lines that are hashed at once."""
    begin = chars = 0
    for end, line in enumerate(lines):
        if end > begin and (chars + len(line) > BATCH_CHARS or end - begin == BATCH_LINES):
            yield begin, end
            begin, chars = end, 0
        chars += len(line)
    if begin < len(lines):
        yield begin, len(lines)


def shingle_sets(lines: Sequence[str]) -> np.ndarray:
    """The distinct shingles of all lines, sorted: the line's number in the upper 16 bits, a hash in the others.

    No line may be shorter than a shingle.
    """
    chars = np.frombuffer("".join([*lines, "\0" * (SHINGLE - 1)]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    two = chars[:-1] * _FACTORS[0]
    two += chars[1:]
    four = two[:-2] * _FACTORS[1]
    four += two[2:]
    keys = four[:-1]
    keys *= _FACTORS[2]
    keys += chars[SHINGLE - 1:]
    keys ^= keys >> np.uint64(32)
    keys *= _FACTORS[3]
    keys >>= np.uint64(16)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(lengths)
    # What begins in one line and ends in the next is no shingle; the line's first one stands there again.
    keys[ends[:, None] - np.arange(1, SHINGLE)] = keys[ends - lengths][:, None]
    keys |= np.repeat(np.arange(len(lines), dtype=np.uint64) << _HASH_BITS, lengths)
    keys.sort()
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))]


def _ring(keys: np.ndarray, lines: int, parts: int) -> np.ndarray:
    """Where each of so many equal ranges of hashes begins in each line's set; one more row tells where the lines end."""
    points = np.arange(lines, dtype=np.uint64)[:, None] << _HASH_BITS | np.arange(parts, dtype=np.uint64) * np.uint64((1 << 48) // parts)
    return np.searchsorted(keys, points)


def bands(lines: Sequence[str]) -> np.ndarray:
    """BANDS numbers for each line; similar lines have one in common at the same place.

    The hashes of a line form a ring. A band stands for the first ones from a
    fixed point on, which are the least under an order of their own.
    """
    out = np.empty((len(lines), BANDS), np.int64)
    for begin, end in batches(lines):
        keys = shingle_sets(lines[begin:end])
        starts = _ring(keys, end - begin, BANDS)
        first = starts[:, :1]
        size = np.append(first[1:, 0], len(keys))[:, None] - first
        band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), starts.shape)
        for row in range(BAND_ROWS):
            band = _mixed(band * _FACTORS[0] + (keys[first + (starts - first + row) % size] & _HASH))
        out[begin:end] = band.view(np.int64)
    return out


def sketches(lines: Sequence[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of shingles of each line, and bits that tell whether an odd number of them fell on each."""
    sizes, parities = np.empty(len(lines), np.int64), np.empty((len(lines), words), np.int64)
    for begin, end in batches(lines):
        keys = shingle_sets(lines[begin:end])
        starts = _ring(keys, end - begin, words)
        sizes[begin:end] = np.diff(starts[:, 0], append=len(keys))
        # Differences of running parities, as a range may be empty.
        running = np.zeros(len(keys) + 1, np.uint64)
        np.bitwise_xor.accumulate(np.uint64(1) << (keys & np.uint64(63)), out=running[1:])
        at = running[np.append(starts.ravel(), len(keys))]
        parities[begin:end] = (at[1:] ^ at[:-1]).reshape(-1, words).view(np.int64)
    return sizes, parities


def similarities(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Jaccard similarity of the shingle sets of each line of ``a`` and the one of ``b`` at the same place."""
    out = np.empty(len(a))
    for begin, end in batches([x if len(x) > len(y) else y for x, y in zip(a, b)]):
        sets = [shingle_sets(lines[begin:end]) for lines in (a, b)]
        both = np.concatenate(sets)
        both.sort()
        common = np.bincount((both[1:][both[1:] == both[:-1]] >> _HASH_BITS).astype(np.int64), minlength=end - begin)
        out[begin:end] = common / (np.bincount((both >> _HASH_BITS).astype(np.int64), minlength=end - begin) - common)
    return out
