"""Array routines over the UTF-8 bytes of many texts at once, used inside Arrow map functions.

A batch of texts is one byte array plus offsets, so finding words and hashing spans costs a few
array passes instead of a Python step per character.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays over a slice take 8 bytes and more per byte of text. Small ones are quick to fill, and a Python worker
# gives their memory back, which it mostly keeps after large ones.
SLICE_BYTES = 512 << 10

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_class(members: bytes | None = None, excluded: bytes = b"") -> np.ndarray:
    """A 256-entry table that is true for the given bytes, or for all but the excluded ones."""
    table = np.zeros(256, bool)
    table[list(members if members is not None else set(range(256)) - set(excluded))] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# White space that separates words: space and the bytes 0x09 to 0x0D.
NOT_SPACE = byte_class(excluded=b" \t\n\x0b\x0c\r")


def text_slices(
    batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) of at most ``max_bytes`` of text; a longer text comes alone.

    A null text has no bytes.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, stop - start), raw[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def find_words(raw: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs of word bytes, and each text's first word (one more entry than
    texts). Words never cross texts."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = word_byte[raw]
    border = np.zeros(len(raw) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _power_tables(len(raw) + 1)[0][: len(raw)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end), equal for equal bytes in any batch."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64."""
    size = max(1 << 16, 1 << (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        exponents = (np.full(size, base, np.uint64) for base in (_MULTIPLIER, _INVERSE))
        tables = []
        for factors in exponents:
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers[size] = tuple(tables)
    return _powers[size]


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive word hashes; entry i covers words i to i + k - 1."""
    n = max(0, len(words) - k + 1)
    acc = np.full(n, k, np.uint64)
    for j in range(k):
        acc = acc * _MULTIPLIER + words[j : j + n]
    return mix(acc)


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the runs [start, start + length), run after run."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
