"""Fill-in-the-middle training texts, as columns: move a text's middle to its end.

A whole batch of texts is moved at once. Every part of a text keeps its bytes
and only changes place, so a difference array holds, at each part's first
byte, by how much the displacement changes there; its running sum is every
byte's displacement, and one scatter writes all outputs. Restoring gathers the
bytes back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Order of the parts in each form: the prefix first, or the suffix.
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Bytes moved at once, if no single text is longer.
SLICE = 2_000_000


def draws(key: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on a row's key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def _slices(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``SLICE`` bytes: which, their bytes, and where each row starts, with the end."""
    raw = texts.cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(raw):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE, "right")) - 1)
        yield slice(first, last), data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def _places(starts: np.ndarray, moved: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes goes, if from each of the ``starts`` on they are ``moved`` so far.

    Of parts that start at the same byte only the last one has bytes.
    """
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(moved, prepend=0))
    places = np.cumsum(change[:-1], out=change[:-1])
    places += np.arange(size)
    return places


def _moves(form: np.ndarray, begin: np.ndarray, out: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of each text start in it and by how much they are moved.

    ``form`` is 0 for plain, 1 for psm and 2 for spm; ``sizes`` has a row each
    for prefix, middle and suffix; ``out`` is where the outputs begin.
    """
    prefix, middle, suffix = sizes
    starts = np.stack([begin, begin + prefix, begin + prefix + middle])
    psm = np.stack([out + 3, out + prefix + suffix + 9, out + prefix + 6])
    spm = np.stack([out + suffix + 6, out + prefix + suffix + 9, out + 3])
    targets = np.choose(form, [starts - begin + out, psm, spm])
    return starts.T.ravel(), (targets - starts).T.ravel()


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


_CUT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                  ("output", pa.string())])


def _rearranged(texts: pa.Array, drawn: np.ndarray, share: int, spm_share: int) -> Iterator[pa.Array]:
    marked = np.zeros(len(texts), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(texts, mark.decode()).to_numpy(zero_copy_only=False)
    for rows, data, ends in _slices(texts):
        begin, size, (h1, h2, h3, h4) = ends[:-1], np.diff(ends), drawn[rows].T
        breaks = np.flatnonzero(data == ord("\n"))
        before = np.searchsorted(breaks, ends)
        open_end = size > 0
        open_end[open_end] = data[ends[1:][open_end] - 1] != ord("\n")
        n = np.diff(before) + open_end
        stops = np.append(breaks + 1, 0)

        def cut(lines: np.ndarray) -> np.ndarray:
            """The byte after so many lines of each text."""
            return np.where(lines == 0, begin, np.where(lines == n, ends[1:], stops[np.minimum(before[:-1] + lines, len(stops)) - 1]))

        low, high = cut(np.minimum(h1 % (n + 1), h2 % (n + 1))), cut(np.maximum(h1 % (n + 1), h2 % (n + 1)))
        form = np.where((size == 0) | marked[rows] | (h3 % 100 >= share), 0, np.where(h4 % 100 < spm_share, 2, 1))
        out = np.concatenate(([0], np.cumsum(size + 9 * (form > 0))))
        sizes = np.stack([low - begin, high - low, ends[1:] - high])
        target = np.empty(out[-1], np.uint8)
        target[_places(*_moves(form, begin, out[:-1], sizes), len(data))] = data
        for way, marks in ((1, ((0, PREFIX), (3 + sizes[0], SUFFIX), (6 + sizes[0] + sizes[2], MIDDLE))),
                           (2, ((0, SUFFIX), (3 + sizes[2], PREFIX), (6 + sizes[0] + sizes[2], MIDDLE)))):
            for at, mark in marks:
                spots = (out[:-1] + at)[form == way]
                target[spots[:, None] + np.arange(3)] = np.frombuffer(mark, np.uint8)
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        counts = [pa.array(chars[b] - chars[a], mask=form == 0) for a, b in ((begin, low), (low, high))]
        names = pa.array([PLAIN, PSM, SPM]).take(pa.array(form))
        yield pa.StructArray.from_arrays([pa.array(n), names, *counts, _strings(target, out)], fields=list(_CUT))


def _restored(outputs: pa.Array, forms: pa.Array) -> Iterator[pa.Array]:
    kind = pc.fill_null(pc.index_in(forms, pa.array([PLAIN, PSM, SPM])), 0).to_numpy().astype(np.int64)
    p, s, m = (pc.find_substring(outputs, x.decode()).to_numpy().astype(np.int64) for x in (PREFIX, SUFFIX, MIDDLE))
    for rows, data, ends in _slices(outputs):
        form, size = kind[rows], np.diff(ends)
        first, second = np.where(form == 1, s[rows], p[rows]) - 3, m[rows] - np.where(form == 1, s[rows], p[rows]) - 3
        parts = np.stack([np.where(form == 1, first, second), size - m[rows] - 3, np.where(form == 1, second, first)])
        sizes = np.where(form == 0, np.stack([size, 0 * size, 0 * size]), parts)
        out = np.concatenate(([0], np.cumsum(sizes.sum(axis=0))))
        source = _places(*_moves(form, out[:-1], ends[:-1], sizes), int(out[-1]))
        yield _strings(data[source], out)


def rearrange(text: Column, key: Column, *, seed: int = 7, share: int = 100, spm_share: int = 50) -> Column:
    """A text cut at two line ends, with the part between them moved to its end.

    Returns a struct: ``n`` lines; ``form``; ``prefix_chars`` and
    ``middle_chars``, null for the plain form; and the ``output``:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    * ``plain``: the text as it is

    ``share`` per cent of the texts are moved, and of these ``spm_share`` per
    cent have the suffix first. What happens to a text depends on ``key`` and
    ``seed`` alone, so reruns agree. Empty texts and those that contain a mark
    stay plain. A null text counts as the empty one and a null key as the empty
    string; rows that repeat a key are cut alike.
    """
    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def moved(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        numbers = drawn.flatten().to_numpy().reshape(-1, 4)
        return _joined(list(_rearranged(pc.fill_null(texts, ""), numbers, share, spm_share)), _CUT)

    return moved(text, draws(key, seed))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` had, from its output and form; empty for null."""
    @F.arrow_udf("string")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return _joined(list(_restored(pc.fill_null(outputs, ""), forms)), pa.string())

    return back(output, form)
