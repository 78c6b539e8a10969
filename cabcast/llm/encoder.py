"""Token ids of whole texts, encoding each distinct stretch between spaces once."""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Iterator

import numpy as np


def definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's .json file, by default from ``$TOKENIZER_DIR``.

    Read where the job is planned and sent along with it, so executors need
    no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_names() -> dict[int, str]:
    """Byte-level models write a byte that prints in Latin-1 as itself and any other as a character from U+0100 on."""
    hidden = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD)]
    return {b: chr(0x100 + i) for i, b in enumerate(hidden)}


#: Marks that are split from the letters before them. An apostrophe isn't one: it may start an ending such as 's.
_MARKS = string.punctuation.replace("'", "")
#: Latin letters, but for the dotted capital I, which is a letter and a mark in lower case.
_LETTERS = frozenset(c for c in map(chr, range(0x250)) if c.isalpha() and c != "\u0130")
_SPACES = "\t\n\r\x0b\x0c"


class Encoder:
    """Ids as a byte string of little-endian unsigned 32-bit numbers.

    A single space between two visible characters always ends a stretch that
    the tokenizer splits off by itself, so the ids of a text are those of its
    stretches in a row. Texts with other spacing around a space are encoded
    as a whole, unless the tokenizer drops white space: then any of it ends a
    stretch. The memory of stretches is emptied when it is full. The names of
    special tokens in a text are those tokens, or with ``plain`` ordinary text.
    """

    def __init__(self, tokenizer: str, remembered: int = 1_000_000, plain: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = plain
        self._remembered = remembered
        self._model, self._names = self._tokenizer.model, _byte_names()
        # How the model is given a plain word after a space, such as " Ab".
        seen = self._tokenizer.normalizer.normalize_str(" Ab") if self._tokenizer.normalizer else " Ab"
        shown = self._tokenizer.pre_tokenizer.pre_tokenize_str(seen)[-1][0]
        self._mark, self._lowers = shown[:-2], shown.endswith("ab")
        apart, joined = self.whole(["a", "a" + _SPACES + " a"])
        self._drops = joined == 2 * apart
        self._lead = "" if self._drops else " "
        self._known: dict[str, bytes | None] = {"": b""}

    @staticmethod
    def _safe(stretch: str) -> bool:
        body = stretch[1:] if stretch[0] == " " else stretch
        return bool(body) and not (body[0].isspace() or body[-1].isspace())

    def whole(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, encoded in one go and not remembered."""
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(x.ids, "<u4").tobytes() for x in found]

    def _word(self, x: str) -> bytes | None:
        """The ids of Latin letters, after a space if it counts, which are one word to the model; else None."""
        word = x.removeprefix(self._lead)
        if len(word) + len(self._lead) != len(x) or not word.isalpha():
            return None
        if not word.isascii() and not _LETTERS.issuperset(word):
            return None
        if self._lowers:
            word = word.lower()
            if ids := self._known.get(self._lead + word):
                return ids
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(self._names)
        ids = [t.id for t in self._model.tokenize(self._mark + shown)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, stretches: list[str]) -> None:
        """Remember new stretches: words, words before other marks, and the rest, which takes the full way."""
        known, rest = self._known, []
        for x in stretches:
            word = x.rstrip(_MARKS)
            ids = (known.get(word) or self._word(word)) if word[-1:] in _LETTERS else None
            if ids is None:
                rest.append(x)
                continue
            marks = x[len(word):]
            if marks not in known:
                known[marks] = self.whole([marks])[0]
            known[x] = ids + known[marks]
        for x, ids in zip(rest, self.whole(rest if self._drops else [x.removeprefix("\0") for x in rest])):
            known[x] = ids if self._drops or x[0] == "\0" or self._safe(x) else None

    def spelled(self) -> list[bytes]:
        """The bytes that each id of a byte-level model stands for."""
        byte = {name: b for b, name in self._names.items()}
        names = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        return [bytes(byte.get(c, ord(c)) for c in name) for name in names]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text. Few texts are split at a time, to hold few stretches in memory."""
        for i in range(0, len(texts), 100):
            yield from self._ids(texts[i:i + 100])

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        if len(self._known) > self._remembered:
            self._known = {"": b""}
        known, split = self._known, []
        if self._drops:
            for text in texts:
                for space in _SPACES:
                    text = text.replace(space, " ")
                split.append(text.split(" "))
            self._learn([x for x in set().union(*split) if x not in known])
            yield from (b"".join(map(known.__getitem__, parts)) for parts in split)
            return
        for text in texts:
            # White space at the end of a text is a stretch. Elsewhere it may join what follows.
            body = text.rstrip(" \t\n\r\x0b\x0c")
            parts = body.replace(" ", "\0 ").split("\0")
            split.append(parts if len(body) == len(text) else [*parts, "\0" + text[len(body):]])
        self._learn([x for x in set().union(*split) if x not in known])
        for text, parts in zip(texts, split):
            ids = [known[x] for x in parts]
            whole = None in ids or "\0" in text
            yield self.whole([text])[0] if whole else b"".join(ids)


_encoders: dict[int, Encoder] = {}


def encoder(tokenizer: str) -> Encoder:
    """The process's encoder for a definition, kept between tasks."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer)
    return _encoders[key]
