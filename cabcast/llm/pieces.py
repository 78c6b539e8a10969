"""SentencePiece encoding and decoding of texts, as columns.

A merge-type model joins the best-scored pair of neighbours again and again.
The same pieces are found from left to right instead: take the longest piece
at a place, as an Aho-Corasick automaton gives it, if merging it anew together
with the piece before it leaves both as they are; else try shorter ones, and
step back where none fits. Places that led nowhere are marked and never tried
again. New words of many texts take these steps side by side, as arrays.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcast.llm.frames import in_parts

#: The character that stands for a space in a piece.
SPACE = "▁"
_STRETCH = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
#: Stretches of more characters are encoded each time, so that the memory of stretches stays small.
_LONGEST_KEPT = 64
#: The score of neighbours that form no piece.
_NEVER = float("-inf")
#: Texts handled before their results are passed on.
_AT_ONCE = 200
#: Pairs of neighbours remembered as fitting or not: two to the power of this, at 8 bytes each.
_PAIR_BITS = 20


def model_file(name: str, folder: str | None = None) -> bytes:
    """The content of a .model file, by default from ``$TOKENIZER_DIR``.

    Read where the job is planned and sent along with it, so executors need
    no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _each_byte)


class Memory(dict):
    """Remembers the last so many entries that were looked up or added, and at most twice as many."""

    def __init__(self, size: int):
        super().__init__()
        self._size, self._old = size, {}

    def __missing__(self, key):
        """An older entry becomes a new one; None if there is none."""
        value = self._old.get(key)
        if value is not None:
            self[key] = value
        return value

    def age(self) -> None:
        """Forget the oldest entries if there are too many. To be called between texts."""
        if len(self) > self._size:
            self._old = dict(self)
            self.clear()


class PieceModel:
    """A merge-type model with byte fallback, no normalisation and a space put before every text."""

    def __init__(self, model: bytes, remembered: int = 100_000):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        names = library.id_to_piece(list(ids))
        self._byte = {int(names[i][3:5], 16): i for i in ids if library.is_byte(i)}
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self._id = {names[i]: i for i in plain}
        self._score = {names[i]: library.get_score(i) for i in plain}
        if library.normalize(f" a  {SPACE} ﬁ\n") != f"{SPACE}{SPACE}a{SPACE * 3} ﬁ\n" or len(self._byte) < 256:
            raise ValueError("only models with byte fallback that keep texts as they are can be used")
        if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in self._id):
            raise ValueError("only models whose pieces end before a space or line break can be used")
        if not all(map(self._id.__contains__, set().union(*self._id))):
            raise ValueError("only models that have each character of their pieces as a piece can be used")
        #: Characters that are neighbours in some piece: between any others, a text can be cut.
        self._joined = {x for name in self._id for x in zip(name, name[1:])}
        self._shorter = {x: next((x[:k] for k in range(len(x) - 1, 0, -1) if x[:k] in self._id), None) for x in self._id}
        self._matches = ahocorasick.Automaton()
        for x in self._id:
            self._matches.add_word(x, x)
        self._matches.make_automaton()
        #: Names, lengths and next shorter pieces by id. The id after the last stands for no piece.
        self._none = len(names)
        self._names = [*names, ""]
        self._length, self._next = np.zeros(self._none + 1, np.int64), np.full(self._none + 1, self._none)
        for x, i in self._id.items():
            self._length[i], self._next[i] = len(x), self._id.get(self._shorter[x], self._none)
        self._pairs = np.full(1 << _PAIR_BITS, -1)
        #: All beginnings of pieces: the number of the one without its last character, with that character, in rising order.
        begins = sorted({x[:k] for x in self._id for k in range(1, len(x) + 1)}, key=lambda x: (len(x), x))
        number = {x: i for i, x in enumerate(["", *begins])}
        self._begins = np.array([number[x[:-1]] << 21 | ord(x[-1]) for x in begins])
        self._begun = np.array([self._id.get(x, self._none) for x in begins])
        self._usual = np.zeros(sys.maxunicode + 1, bool)
        self._usual[[ord(x) for x in self._id if len(x) == 1]] = True
        self._width = max(map(len, self._id))
        self.fits = lru_cache(1 << 17)(self._fits)
        self._known = Memory(remembered)
        self._spaced = {i for x, i in self._id.items() if x[0] == SPACE}
        #: The bytes that each id stands for in a text.
        self.spelled = [b"" if library.is_control(i) else " ⁇ ".encode() if library.is_unknown(i)
                        else bytes([int(names[i][3:5], 16)]) if library.is_byte(i) else names[i].replace(SPACE, " ").encode() for i in ids]

    def merged(self, text: str) -> list[str]:
        """A short text merged pair by pair: the best score first, then the leftmost."""
        parts, score = list(text), self._score.get
        scores = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > _NEVER:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], _NEVER)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], _NEVER)
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        """Whether merging two neighbours anew leaves them as they are."""
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces themselves."""
        longest, fits, shorter, width, size = self._matches.iter_long, self.fits, self._shorter, self._width, len(text)
        # Mostly the longest pieces in a row fit. Else the search goes on from the first that doesn't.
        ahead = [piece for _, piece in longest(text)]
        found = ahead[:len(list(takewhile(bool, map(fits, ["", *ahead], ahead))))]
        if len(found) == len(ahead):
            return found
        failed, at, before, piece = None, sum(map(len, found)), found[-1] if found else "", ahead[len(found)]
        while True:
            while piece:
                end = at + len(piece)
                if not (failed and failed[end >> 3] >> (end & 7) & 1) and fits(before, piece):
                    break
                piece = shorter[piece]
            if piece:
                found.append(piece)
                if end == size:
                    return found
                at, before, piece = end, piece, next(longest(text[end:end + width]))[1]
            else:
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                last = found.pop()
                at, before, piece = at - len(last), found[-1] if found else "", shorter[last]

    def _all_fit(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours, given by ids, fits."""
        pairs = before * len(self._names) + piece
        places = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)
        known = self._pairs[places]
        fit, new = (known & 1).astype(bool), np.flatnonzero(known >> 1 != pairs)
        if len(new):
            each, first, again = np.unique(pairs[new], return_index=True, return_inverse=True)
            found = np.array([self._fits(self._names[x], self._names[y]) for x, y in zip(*(x.tolist() for x in divmod(each, len(self._names))))])
            self._pairs[places[new[first]]] = each << 1 | found
            fit[new] = found[again]
        return fit

    def _longest(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The longest piece from each of some places in a text of code points."""
        longest, row, number = np.full(len(at), self._none), np.arange(len(at)), np.zeros(len(at), np.int64)
        while len(row):
            sought = number << 21 | text[at]
            number = np.searchsorted(self._begins[:-1], sought)
            found = self._begins[number] == sought
            row, at, number = row[found], at[found] + 1, number[found]
            piece = self._begun[number]
            longest[row] = np.where(piece == self._none, longest[row], piece)
            number += 1
        return longest

    def _side_by_side(self, stretches: list[str]) -> list[bytes | None]:
        """The ids of many short stretches; None for one with a character that is no piece."""
        text = np.frombuffer("\n".join([*stretches, ""]).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        stops = np.cumsum(sizes + 1) - 1
        starts = stops - sizes
        usual = np.cumsum(self._usual[text])
        whole = usual[stops] - usual[starts] + self._usual[text[starts]] == sizes

        # The piece that ends at each place, on the way taken so far.
        taken, failed = np.full(len(text), self._none), np.zeros(len(text), bool)
        at, stop = starts[whole], stops[whole]
        piece = self._longest(text, at)
        while len(at):
            end, back = at + self._length[piece], piece == self._none
            on = ~(back | failed[end])
            on[on] = self._all_fit(taken[at[on]], piece[on])
            taken[end[on]] = piece[on]
            left = at[back]
            failed[left], piece[back] = True, taken[left]
            taken[left] = self._none
            at = np.where(on, end, np.where(back, at - self._length[piece], at))
            piece = self._next[piece]
            piece[on] = self._longest(text, at[on])
            unfinished = at < stop
            at, piece, stop = at[unfinished], piece[unfinished], stop[unfinished]
        kept = taken != self._none
        ids, count = taken[kept].astype("<u4").tobytes(), 4 * np.cumsum(kept)
        return [ids[i:j] if known else None for i, j, known in zip(count[starts].tolist(), count[stops].tolist(), whole.tolist())]

    def _ids(self, text: str) -> bytes:
        """The ids of a text that holds no unknown character or is one."""
        ids = [self._id[x] for x in self.split(text)] if text[0] in self._id else [self._byte[b] for b in text.encode()]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _apart(self, stretch: str) -> bytes:
        """The ids of a long or unusual stretch, cut wherever no piece can go on."""
        cuts = [i for i, x in enumerate(zip(stretch, stretch[1:]), 1) if x not in self._joined]
        return b"".join([self._ids(stretch[a:b]) for a, b in zip([0, *cuts], [*cuts, len(stretch)])])

    def _learn(self, stretches: list[str]) -> Iterator[tuple[str, bytes]]:
        """New stretches with their ids."""
        short = [x for x in stretches if len(x) <= _LONGEST_KEPT]
        for x, ids in chain(zip(short, self._side_by_side(short) if short else []), ((x, None) for x in stretches if len(x) > _LONGEST_KEPT)):
            yield x, self._apart(x) if ids is None else ids

    @staticmethod
    def _stretches(text: str) -> list[str]:
        """A text, with a space before it, cut before its spaces and around its line breaks."""
        if text[0] == " " or "  " in text or SPACE in text or "\0" in text:
            return _STRETCH.findall(SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", "\0" + SPACE).replace("\n", "\0\n\0")).split("\0")

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of words that hold no white space, each with a space put before it. They are not remembered."""
        found = dict(self._learn([SPACE + x for x in words]))
        return [found[SPACE + x] for x in words]

    def encode(self, texts: list[str], together: int = _AT_ONCE) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers.

        No piece goes on past a space or line break, so each stretch between
        them is encoded by itself, and once only while it is remembered. New
        stretches of so many texts are searched ``together``.
        """
        known = self._known
        for i in range(0, len(texts), together):
            known.age()
            known[""] = b""
            split = [self._stretches(x) if x else [] for x in texts[i:i + together]]
            new = [x for x in set().union(*split) if known[x] is None]
            known.update(self._learn(new))
            yield from [b"".join([known[x] for x in stretches]) for stretches in split]
            for x in new:
                if len(x) > _LONGEST_KEPT:
                    del known[x]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: without the space put before it, and bytes that are no UTF-8 replaced one by one."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace_each_byte")
        first = next((i for i in ids if self.spelled[i]), None)
        return text[1:] if first in self._spaced else text


@lru_cache(2)
def piece_model(model: bytes) -> PieceModel:
    """The process's copy of a model, kept between tasks."""
    return PieceModel(model)


def encode(text: Column, model: bytes) -> Column:
    """The piece ids of a text, without begin or end ids; none for a null or empty text."""
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_parts(batches, _AT_ONCE):
            found = list(piece_model(model).encode([x or "" for x in texts.to_pylist()]))
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that piece ids stand for; empty for null. Ids must be the model's own."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in in_parts(batches, _AT_ONCE):
            every = rows.flatten().to_numpy().tolist()
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()]).tolist()
            yield pa.array([piece_model(model).decode(every[i:j]) for i, j in zip(ends, ends[1:])], pa.string())

    return text(ids)
