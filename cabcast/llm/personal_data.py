"""Finding personal data with rules and a skip-chain conditional random field.

Rules find what is certain: e-mail and network addresses, card and phone
numbers. The field then labels the other long numbers of a document, and the
places where an e-mail address found by rule is spelled out ("name at host dot
org"). Its nodes are all mentions in reading order; neighbours share a
potential, and so do mentions with the same or nearly the same digits or the
same address, however far apart. Loopy message passing thereby carries the
label of a mention that a rule knows to the places where it is written another
way.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Numbers start at the first digit of a run, so no run is tried from within.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z.-])\(?[0-9]++(?:[ ().-]{1,2}[0-9]++)*+(?![0-9A-Za-z])")
# An address with its signs as words, in brackets or apart: "name at host dot org", "name [at] host . org".
_DOT = r"(?:\s*+[\[({<]\s*+(?:dot|\.)\s*+[\])}>]\s*+|\s++(?:dot|\.)\s++|\.)"
_AT = r"(?:\s*+[\[({<]\s*+(?:at|@)\s*+[\])}>]\s*+|\s++at\s++|\s*+@\s*+)"
_SPELLED = re.compile(rf"(?<![a-z0-9._%+-])([a-z0-9._%+-]++(?:{_DOT}[a-z0-9._%+-]++){{0,3}}+){_AT}([a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++)", re.I)
_SPELLED_DOT = re.compile(_DOT, re.I)
_MARK = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)[^\w]*$")

_CUES, _LENGTHS, _WORDS = 5, 24, 64
_OWN = _CUES + _LENGTHS + _WORDS
_LABELS = NONE + 1


class Mention(NamedTuple):
    start: int
    end: int
    kind: int
    digits: str
    address: str = ""


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the characters allowed before an @, and a domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        head = text[free:at]
        start = free + len(head.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _place(m: Mention) -> tuple[int, int, int]:
    return m.start, m.kind, m.end


def certain(text: str) -> list[Mention]:
    """What the rules find, by start and kind."""
    found = [Mention(a, b, 0, "", text[a:b].lower()) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (p.lstrip("0") for p in m[0].split("."))):
            found.append(Mention(*m.span(), 1, _NOT_DIGIT.sub("", m[0])))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind != 2 or luhn(digits)):
                found.append(Mention(*m.span(), kind, digits))
    return sorted(found, key=_place)


def _spelled(text: str, known: list[Mention]) -> Iterator[Mention]:
    """Other spellings of the known addresses, apart from all that is known."""
    addresses, at, k = {m.address for m in known if m.address}, 0, 0
    taken = sorted((m.start, m.end) for m in known)
    while addresses and (m := _SPELLED.search(text, at)):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        address = "@".join(_SPELLED_DOT.sub(".", x) for x in m.groups()).lower()
        new = address in addresses and not (k < len(taken) and taken[k][0] < m.end())
        if new:
            yield Mention(*m.span(), NONE, "", address)
        at = m.end() if new else m.start(2)


def mentions(text: str, known: list[Mention]) -> list[Mention]:
    """The certain mentions, spelled-out addresses and all other numbers of 7 to 19 digits, in reading order."""
    nodes, k = [*known, *_spelled(text, known)], 0
    taken = sorted((m.start, m.end) for m in nodes)
    for m in _NUMBER.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        digits = _NOT_DIGIT.sub("", m[0])
        if 7 <= len(digits) <= 19 and not (k < len(taken) and taken[k][0] < m.end()):
            nodes.append(Mention(*m.span(), NONE, digits))
    return sorted(nodes)


def skips(nodes: list[Mention]) -> list[tuple[int, int]]:
    """Links each mention to the last one before it with the same address or the same nine final digits."""
    last, out = {}, []
    for i, m in enumerate(nodes):
        key = m.address or m.digits[-9:]
        if m.address or len(key) >= 7:
            if key in last:
                out.append((last[key], i))
            last[key] = i
    return out


def _features(text: str, m: Mention) -> list[int]:
    shown, before = text[m.start:m.end], _WORD_BEFORE.search(text[max(0, m.start - 24):m.start])
    cues = ("@" in shown, "." in shown, len(m.digits) >= 12 and luhn(m.digits), "+" in shown, " " in shown or "-" in shown)
    return [i for i, x in enumerate(cues) if x] + [_CUES + min(len(m.digits), _LENGTHS - 1)] + (
        [_CUES + _LENGTHS + crc32(before[1].lower().encode()) % _WORDS] if before else [])


class Field(NamedTuple):
    """Weights by label: of a mention's own features, of its neighbours' and of its likes' labels."""

    own: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _examples(text: str) -> Iterator[tuple[int, list[int]]]:
    """Label and features of each mention, given its neighbours' labels.

    What resembles a certain mention is no example: its label is what the
    field is to find. Every certain mention occurs a second time without
    its telling marks, so that the field learns to do without them.
    """
    nodes = mentions(text, certain(text))
    likes: list[list[int]] = [[] for _ in nodes]
    for i, j in skips(nodes):
        likes[i].append(nodes[j].kind)
        likes[j].append(nodes[i].kind)
    for i, m in enumerate(nodes):
        if m.kind == NONE and (m.address or any(x != NONE for x in likes[i])):
            continue
        near = [_OWN + nodes[j].kind for j in (i - 1, i + 1) if 0 <= j < len(nodes)] + [_OWN + _LABELS + x for x in likes[i]]
        own = _features(text, m)
        yield m.kind, own + near
        if m.kind != NONE:
            yield m.kind, [x for x in own if x >= _CUES] + near


def train(docs: DataFrame, *, text: str = "text", max_examples: int = 20_000, steps: int = 500) -> Field:
    """Fit the weights by pseudo-likelihood on a sample of at most ``max_examples`` examples.

    The sample is drawn from the mentions of all distinct texts with a digit,
    by a hash of text and place, so each has the same chance whatever it looks
    like and however often its text is repeated. Weights start from, and are held to, a field in which likes agree.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(content, place, *x) for t, content in zip(batch["text"], batch["content"])
                                for place, x in enumerate(_examples(t))], columns=["content", "place", "label", "on"])

    rows = (docs.select(docs[text].alias("text")).where(F.col("text").rlike("[0-9]"))
            .withColumn("content", F.xxhash64("text"))
            .mapInPandas(extract, "content long, place int, label int, on array<int>")
            .select(F.xxhash64("content", "place").alias("draw"), "label", "on").distinct()
            .orderBy("draw", "label", "on").limit(max_examples).toPandas())
    prior = np.zeros((_OWN + 2 * _LABELS, _LABELS))
    prior[_OWN + _LABELS:] = 4 * np.eye(_LABELS)
    weights = prior.copy()
    if len(rows):
        x, y = np.zeros((len(rows), len(prior)), np.float32), np.eye(_LABELS, dtype=np.float32)[rows["label"]]
        for i, on in enumerate(rows["on"]):
            np.add.at(x[i], on, 1)
        pace = 2 / float((x * x).sum(axis=1).max())
        for _ in range(steps):
            weights -= pace * (x.T @ (_softmax(x @ weights) - y) / len(rows) + 1e-3 * (weights - prior))
    chain, skip = weights[_OWN:_OWN + _LABELS], weights[_OWN + _LABELS:]
    return Field(weights[:_OWN], (chain + chain.T) / 2, (skip + skip.T) / 2)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def marginals(field: Field, text: str, nodes: list[Mention], rounds: int = 10) -> np.ndarray:
    """The probability of each label at each node after loopy message passing."""
    alone = np.array([field.own[_features(text, m)].sum(axis=0) for m in nodes])
    for i, m in enumerate(nodes):
        if m.kind != NONE:
            alone[i] = np.where(np.arange(_LABELS) == m.kind, 0, -1e3)
    linked = skips(nodes)
    pairs = np.array([(i, i + 1) for i in range(len(nodes) - 1)] + linked).reshape(-1, 2).astype(int)
    weight = np.exp(np.concatenate([np.repeat(w[None], n, 0) for w, n in ((field.chain, len(nodes) - 1), (field.skip, len(linked)))]))
    source, target = np.concatenate((pairs, pairs[:, ::-1])).T
    weight, back = np.concatenate((weight, weight)), np.roll(np.arange(len(source)), len(pairs))
    sent = np.zeros((len(source), _LABELS))
    for _ in range(rounds):
        belief = alone.copy()
        np.add.at(belief, target, sent)
        sent = np.log(np.einsum("ek,ekl->el", _softmax(belief[source] - sent[back]), weight))
        sent -= sent.max(axis=1, keepdims=True)
    np.add.at(alone, target, sent)
    return _softmax(alone)


def label(field: Field, text: str, sure: float = 0.9) -> tuple[list[Mention], list[Mention]]:
    """What the rules find in a text, and that with what the field adds with probability ``sure``."""
    if not _MARK.search(text):
        return [], []
    base = certain(text)
    nodes = mentions(text, base)
    if len(nodes) == len(base):
        return base, base
    likely = marginals(field, text, nodes)
    added = [m._replace(kind=int(p[:NONE].argmax())) for m, p in zip(nodes, likely) if m.kind == NONE and p[:NONE].max() >= sure]
    return base, sorted(base + added, key=_place)


def _written(found: list[Mention]) -> str:
    return ",".join(f"{KINDS[m.kind]}:{m.start}:{m.end}" for m in found)


def find_personal_data(docs: DataFrame, field: Field, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data of every document.

    Returns ``doc_id``; how often the rules find each kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``); ``base_sha256``, a digest of what they
    find; and ``spans``, everything found, as ``kind:start:end`` in code
    points, joined by commas. A null text counts as the empty one.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = [f"n_{k}" for k in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [label(field, x.as_py() or "") for x in batch.column("text")]
            counts = [pa.array([sum(m.kind == k for m in base) for base, _ in found], pa.int64()) for k in range(NONE)]
            digests = pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found], pa.string())
            spans = pa.array([_written(every) for _, every in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, digests, spans],
                                             ["doc_id", *names, "base_sha256", "spans"])

    return rows.mapInArrow(find, f"doc_id {kind}, {', '.join(f'{n} long' for n in names)}, base_sha256 string, spans string")
