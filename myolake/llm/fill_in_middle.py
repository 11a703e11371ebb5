"""Turn documents into fill-in-the-middle training texts, and turn those back.

A text is cut twice and its middle moved to the end, so that a model learns to fill gaps. No text is
put together piece by piece: every byte of a batch has a displacement, which changes only at cuts and at
borders between texts. The changes are written into a difference array, their running sum gives each
byte its new place, and one scatter moves all bytes there. The way back reads the same places instead
of writing them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myolake.llm.byte_kernels import NOT_SPACE, find_words, text_slices

# Bytes that are moved at once; more would only take more memory.
WINDOW = 1 << 20


class Markers(NamedTuple):
    """The marks in front of a text's prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _checked(markers: Markers) -> list[bytes]:
    """The markers as bytes. Marks must not come about by chance where text and marker meet."""
    if any(a[:1] in b[1:] or (a is not b and b.startswith(a)) for a in markers for b in markers) or not all(markers):
        raise ValueError("each marker must begin with a character that no marker has elsewhere, and none with another marker")
    return [m.encode() for m in markers]


def displaced(source: np.ndarray, size: int, starts: np.ndarray, lengths: np.ndarray, targets: np.ndarray, back: bool = False) -> np.ndarray:
    """``size`` bytes with each run [start, start + length) of ``source`` moved to its target.

    ``starts`` ascend and runs do not overlap. With ``back``, runs are read at the targets of
    ``source`` and written at ``starts``, which undoes the move.
    """
    out = np.zeros(size, np.uint8)
    used = lengths > 0
    starts, lengths, targets = starts[used], lengths[used], targets[used]
    # Bytes between runs stay out: they are counted as inside or outside by a second difference array.
    for begin in range(0, int(starts[-1] + lengths[-1]) if len(starts) else 0, WINDOW):
        end = begin + WINDOW
        first, last = np.searchsorted(starts + lengths, begin, "right"), np.searchsorted(starts, end)
        at = np.maximum(starts[first:last], begin) - begin
        stop = np.minimum((starts + lengths)[first:last], end) - begin
        if not len(at):
            continue
        shift = np.zeros(stop[-1] + 1, np.int64)
        shift[at] = np.diff((targets - starts)[first:last], prepend=0)
        inside = np.zeros(stop[-1] + 1, np.int8)
        inside[at] += 1
        inside[stop] -= 1
        here = np.flatnonzero(np.cumsum(inside, dtype=np.int8)[:-1])
        there = here + begin + np.cumsum(shift)[here]
        if back:
            out[here + begin] = source[there]
        else:
            out[there] = source[here + begin]
    return out


def _put(out: np.ndarray, at: np.ndarray, mark: bytes) -> None:
    for i, byte in enumerate(mark):
        out[at + i] = byte


def _texts(raw: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts that end at ``ends`` in ``raw``."""
    offsets = np.append(0, ends).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])


def _cut_places(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of units, and the ends of all units with each text's first one.

    A unit is a word with the white space before it, or white space that ends a text.
    """
    _, ends, first = find_words(raw, offsets, NOT_SPACE)
    words = np.diff(first)
    last = np.where(words > 0, np.append(ends, 0)[first[1:] - 1], offsets[:-1])
    tail = last < offsets[1:]
    units = np.insert(ends, first[1:][tail], offsets[1:][tail])
    n = words + tail
    return n, units, np.cumsum(n) - n


def fill_in_middle(
    documents: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, markers: Markers = Markers()
) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars and output.

    ``rate`` percent of the texts are cut, at two of the n + 1 places between units. Of these,
    ``suffix_first`` percent take the form ``spm`` (suffix, prefix, middle), the others ``psm``. The
    choices depend on the seed and the doc_id alone, so reruns and repeated rows agree.
    The rest stay ``plain``, as do empty texts and those that hold a marker. A null text counts as
    empty, a null doc_id as empty text in the choices. Texts of any length are cut as a whole; other
    columns are not read.
    """
    prefix, suffix, middle = marks = _checked(markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = text == ""
    for marker in markers:
        marked |= F.contains(text, F.lit(marker))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                h1, h2, h3, h4 = (rows.column(f"h{i}").to_numpy() for i in range(1, 5))
                n, units, first = _cut_places(raw, offsets)
                start, stop = offsets[:-1], offsets[1:]
                plain = rows.column("marked").to_numpy(zero_copy_only=False) | (h3 % 100 >= rate)
                spm = ~plain & (h4 % 100 < suffix_first)
                taken = np.stack([h1 % (n + 1), h2 % (n + 1)])
                places = np.where(taken > 0, np.append(units, 0)[first + taken - 1], start)
                cut1, cut2 = np.where(plain, stop, places.min(0)), np.where(plain, stop, places.max(0))
                sizes = np.stack([cut1 - start, cut2 - cut1, stop - cut2])
                ends = np.cumsum(stop - start + np.where(plain, 0, sum(map(len, marks))))
                begin = np.append(0, ends[:-1])
                # Where the marks go, in the order in which each form has them.
                mark_p = np.where(spm, begin + len(suffix) + sizes[2], begin)
                mark_s = np.where(spm, begin, begin + len(prefix) + sizes[0])
                mark_m = ends - len(middle) - sizes[1]
                targets = np.stack([np.where(plain, begin, mark_p + len(prefix)), mark_m + len(middle), mark_s + len(suffix)])
                out = displaced(
                    raw, int(ends[-1]), np.stack([start, cut1, cut2]).T.ravel(), sizes.T.ravel(), targets.T.ravel()
                )
                for at, mark in zip((mark_p, mark_s, mark_m), marks, strict=True):
                    _put(out, at[~plain], mark)
                leads = (raw & 0xC0) != 0x80
                chars = [
                    pa.array([int(np.count_nonzero(leads[a:b])) for a, b in zip(x.tolist(), y.tolist(), strict=True)], pa.int64(), mask=plain)
                    for x, y in ((start, cut1), (cut1, cut2))
                ]
                form = pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(n), form, *chars, _texts(out, ends).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return documents.select(F.col("doc_id").cast("long"), text.alias("text"), marked.alias("marked"), *draws).mapInArrow(
        cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(made: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """``made`` with the column ``restored``: the original texts, rebuilt from output and form alone."""
    prefix, suffix, middle = _checked(markers)
    schema = made.withColumn("restored", F.lit("")).schema

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, "output"):
                form = rows.column("form").to_numpy(zero_copy_only=False)
                plain, spm = form == "plain", form == "spm"
                data = raw.tobytes()
                begin, end = offsets[:-1], offsets[1:]
                second = np.zeros(len(rows), np.int64)
                mark_m = end.copy()
                for i in np.flatnonzero(~plain).tolist():
                    second[i] = data.index(prefix if spm[i] else suffix, begin[i], end[i])
                    mark_m[i] = data.index(middle, second[i], end[i])
                from_prefix = np.where(plain, begin, np.where(spm, second, begin) + len(prefix))
                from_suffix = np.where(spm, begin, second) + len(suffix)
                sizes = np.stack([
                    np.where(plain, end, np.where(spm, mark_m, second)) - from_prefix,
                    np.where(plain, 0, end - mark_m - len(middle)),
                    np.where(plain, 0, np.where(spm, second, mark_m) - from_suffix),
                ])
                ends = np.cumsum(sizes.sum(0))
                starts = np.cumsum(sizes.T.ravel()) - sizes.T.ravel()
                places = np.stack([from_prefix, mark_m + len(middle), from_suffix]).T.ravel()
                out = displaced(raw, int(ends[-1]), starts, sizes.T.ravel(), places, back=True)
                yield pa.RecordBatch.from_arrays([*rows.columns, _texts(out, ends).cast(pa.string())], schema.names)

    return made.mapInArrow(restore, schema)
