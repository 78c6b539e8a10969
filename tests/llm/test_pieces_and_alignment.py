"""Piece encoding against the library, and token alignment against comparing all pairs of tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabcast.llm import alignment, pieces
from cabcast.llm.encoder import definition

PARTS = ["a", "the", "ing", "er", " ", "  ", " the", "\n", "\t", "é", "你", "😀", "\0", "0", "19", ",", ".", "'s", "\xa0", "ß", "_", "x"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.model_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(11)
    made = ["".join(pick.choices(PARTS, k=pick.randrange(1, 50))) for _ in range(1500)]
    return [None, "", " ", "  a ", " " * 37 + "b", "▁x ▁", "<s>a</s> <0x41> <|endoftext|> b", "x" * 30_000, "word " * 9_000, *made, made[0]]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, a int")


def test_pieces_are_the_librarys(spark, model, texts):
    library = SentencePieceProcessor(model_proto=model)
    rows = docs(spark, texts).select("doc_id", pieces.encode(F.col("text"), model).alias("found"))
    for r in rows.select("*", pieces.decode(F.col("found"), model).alias("back")).collect():
        want = library.encode(texts[r["doc_id"]] or "")
        assert r["found"] == want
        assert r["back"] == library.decode(want)


def test_letters_without_spaces_need_steps_back(model):
    """Random letters, on which the longest piece is often not the right one."""
    library, own, pick = SentencePieceProcessor(model_proto=model), pieces.PieceModel(model, remembered=50), random.Random(2)
    made = ["".join(pick.choices("aeinorsthlduc", k=pick.randrange(1, 120))) for _ in range(1500)]
    got = [own.encode([x]) for x in made]
    assert [[int.from_bytes(x[i:i + 4], "little") for i in range(0, len(x), 4)] for (x,) in got] == library.encode(made)


def test_new_words_of_many_texts_are_searched_together(model, monkeypatch):
    """Made-up words, short enough to be searched side by side; only a long one is searched by itself."""
    library, own, pick, alone = SentencePieceProcessor(model_proto=model), pieces.PieceModel(model), random.Random(5), []
    monkeypatch.setattr(own, "split", lambda text, split=own.split: (alone.append(text), split(text))[1])
    made = [" ".join("".join(pick.choices("aeinorsthlducé", k=pick.randrange(1, 30))) for _ in range(20)) for _ in range(300)]
    made.append("ab" * 100)
    assert [[int.from_bytes(x[i:i + 4], "little") for i in range(0, len(x), 4)] for x in own.encode(made)] == library.encode(made)
    assert "".join(alone) == "▁" + made[-1]


def test_bytes_that_are_no_text_are_replaced(model):
    library, own, pick = SentencePieceProcessor(model_proto=model), pieces.PieceModel(model), random.Random(4)
    for _ in range(3000):
        ids = [pick.choice([0, pick.randrange(3, 259), pick.randrange(259, 32_000)]) for _ in range(pick.randrange(9))]
        assert own.decode(ids) == library.decode(ids)


def spans(names: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, names[:i])) for i in range(len(names) + 1)]
    return list(zip(ends, ends[1:]))


def by_hand(text: str, a_ids: list[int], a_names: list[bytes], b_ids: list[int], b_names: list[bytes]):
    """Groups as text, and links with their number, by comparing every token with every other."""
    if not text or not b"".join(a_names) == b"".join(b_names) == (" " + text).encode():
        return 0, 0, "", Counter()
    a_spans, b_spans = spans(a_names), spans(b_names)
    links = Counter((a, b) for a, (i, j) in zip(a_ids, a_spans) for b, (k, m) in zip(b_ids, b_spans) if max(i, k) < min(j, m))
    shared = sorted({j for _, j in a_spans} & {j for _, j in b_spans})
    groups = [",".join(str(x) for x, (i, _) in zip(a_ids, a_spans) if low <= i < high) + "|"
              + ",".join(str(x) for x, (i, _) in zip(b_ids, b_spans) if low <= i < high) for low, high in zip([0, *shared], shared)]
    return len(a_ids), len(b_ids), ";".join(groups), links


def test_alignment_links_all_overlaps(spark, model, texts):
    texts = [t for t in texts if len(t or "") < 1000][:700]
    tokenizer, library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), SentencePieceProcessor(model_proto=model)
    tokenizer.encode_special_tokens = True
    both = alignment.Aligner(definition("byte_bpe_50k.json"), model)
    want = []
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        a_names = [both._spelled[0][i] for i in a.ids]
        b = library.encode(text or "")
        b_names = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(library.id_to_piece, b))]
        want.append(by_hand(text or "", a.ids, a_names, b, b_names))
    counts = Counter(link for *_, links in want for link in links)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)

    column = alignment.alignment(F.col("text"), definition("byte_bpe_50k.json"), model)
    rows = docs(spark, texts).select("doc_id", "ids", column.alias("found")).select("doc_id", "ids", "found.*")
    got = {r["doc_id"]: r for r in alignment.score_links(rows).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["groups"]) == (n_a, n_b, groups)
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert r["n_links"] == sum(links.values())
        assert r["count_sum"] == sum(n * counts[x] for x, n in links.items())
        assert r["n_best"] == sum(n for x, n in links.items() if counts[x] == most[x[0]])


def test_known_windows_need_no_tokenizer(model):
    own = alignment.Aligner(definition("byte_bpe_50k.json"), model)
    texts = ["the river runs", "a ▁ river", "a  river"]
    first = list(own(texts))
    own._a = own._b = None
    *again, turned = own([*texts, "runs the river"])
    assert again == first and first[1].n_a == 0 < first[2].n_a
    assert sorted(turned.groups.split(";")) == sorted(first[0].groups.split(";"))


def test_pairs_too_many_to_broadcast_give_the_same_scores(spark, model, monkeypatch):
    column = alignment.alignment(F.col("text"), definition("byte_bpe_50k.json"), model)
    rows = docs(spark, ["a river", "the rivers", None, "a river"]).select("doc_id", column.alias("found")).select("doc_id", "found.*")
    small = sorted(map(tuple, alignment.score_links(rows).collect()))
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(tuple, alignment.score_links(rows).collect())) == small


def test_empty_tables(spark, model):
    rows = docs(spark, ["a"]).where("false")
    column = alignment.alignment(F.col("text"), definition("byte_bpe_50k.json"), model)
    assert alignment.score_links(rows.select("doc_id", column.alias("found")).select("doc_id", "found.*")).collect() == []
    assert rows.select(pieces.decode(pieces.encode(F.col("text"), model), model)).collect() == []
