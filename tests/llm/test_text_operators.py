"""The text operators on small made-up rows, against brute force and round trips."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabcast.llm import (
    boilerplate,
    components,
    jaccard_join,
    language,
    line_quality,
    mixture,
    nearest,
    packing,
    personal_data,
    token_cache,
    toxicity,
)
from cabcast.llm.encoder import Encoder, definition

DOCS = "doc_id long, text string, lang string, source string, size string, doc string"
WORDS = ["river", "stone", "bridge", "Über", "café", "walks", "under", "seven", "lamps", "and", "the", "of"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return ". ".join(" ".join(pick.choices(WORDS, k=9)) + str(pick.randrange(10**6)) for _ in range(-(-n // 9))) + "."


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    base = prose(1, 90)
    return [None, "", "  \n\t ", "one", "a b c", "123 456", base, base, base.replace("river", "lake", 1), prose(2, 20_000),
            "x" * 50_000, "a a a a a a", "line.\nline.\nother\r\nline.", "\0 null \x1c sep", "tail  \n\n", "你好 世界。", "<|endoftext|> b"]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    """Odd texts, with a repeated row, a null source and columns named like the operators' own."""
    rows = [(i, t, None if i % 3 else "en", None if i == 4 else f"s{i % 4}", "x", "y") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[6]], DOCS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_librarys_ids(name, odd_texts):
    texts = [t or "" for t in odd_texts] + [
        "a ., b .. c. , d., e.", "İ! ’_ it's## İ_", " lead", "a  b", "don't 's", "é ́x", "q\n \n r", "a\xa0 b, c", "İI. ŉ", "  x ,", "A. B,\nC",
        "a \xa0 \xa0 b", "a \n \n b", "a \xa0"]
    library = Tokenizer.from_str(definition(name))
    want = [np.asarray(x.ids, "<u4").tobytes() for x in library.encode_batch(texts, add_special_tokens=False)]
    encode = Encoder(definition(name), remembered=5)
    assert list(encode(texts)) == want
    assert list(encode(texts)) == want


def test_quality_counts(docs, odd_texts):
    got = {r["doc_id"]: r for r in line_quality.assess(docs).select("doc.doc_id", "*").drop("doc").collect()}
    for i, text in enumerate(odd_texts):
        w = words(text)
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        covered = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)} if len(w) < 2000 else None
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(w), sum(map(len, w)))
        assert got[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[i]["n_dup_lines"] == len(lines) - len(set(lines))
        if covered is not None:
            assert got[i]["n_repeat_words"] == len(covered)
            assert got[i]["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w))
    assert got[6]["kept"] and not got[0]["kept"]


def test_quality_rejects_menus_and_keeps_prose(spark):
    good = "\n".join(prose(i, 30) for i in range(4))
    menu = "\n".join(" | ".join(WORDS) for _ in range(8))
    rows = spark.createDataFrame([(1, good), (2, good + "\nHome | News | Sport | About"), (3, menu)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_quality.assess(rows).select("doc.doc_id", "kept", "cleaned").collect()}
    assert [got[i]["kept"] for i in (1, 2, 3)] == [True, True, False]
    assert got[2]["cleaned"] == good


def test_token_counts_come_from_the_cache(docs, odd_texts, scratch):
    tokenizer = definition("byte_bpe_50k.json")
    want = {i: len(x.ids) for i, x in enumerate(Tokenizer.from_str(tokenizer).encode_batch(
        [t or "" for t in odd_texts], add_special_tokens=False))}

    def counted():
        return {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"])
                for r in token_cache.count_tokens(docs, tokenizer, scratch + "/cache").collect()}

    assert counted() == {i: (len((odd_texts[i] or "").encode()), n, n > 1024) for i, n in want.items()}
    stored = docs.sparkSession.read.parquet(scratch + "/cache")
    assert stored.count() == len({t or "" for t in odd_texts})
    counted()
    assert docs.sparkSession.read.parquet(scratch + "/cache").count() == stored.count()


def test_finds_that_start_together_are_ordered_by_kind():
    """Made-up numbers and addresses: a card number and an address of a machine as names before an @."""
    assert personal_data._written(personal_data.certain("4111111111111111@a.bc")) == "email:0:21,card:0:16"
    assert personal_data._written(personal_data.certain("10.0.0.1@host.org")) == "email:0:17,ip:0:8"


def test_mixture_meets_its_targets(docs, odd_texts):
    got = mixture.mix(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target",
                                   (F.col("whole") * F.col("size") + F.col("part")).alias("taken")).collect()
    assert len(got) == len(odd_texts) + 1
    sizes: dict[str | None, int] = {}
    for r in got:
        assert r["size"] == len(words(odd_texts[r["doc_id"]]))
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        over = {s for s in names if s not in full
                and left * weight[s] / sum(weight[x] for x in names if x not in full) >= 2 * sizes[s]}
        if not over:
            break
        full |= over
    open_ = sum(weight[s] for s in names if s not in full)
    for s in names:
        target = 2 * sizes[s] if s in full else left * weight[s] / open_
        own = [r for r in got if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in own) - target) <= 0.5


def test_mixed_texts_hold_the_words_taken(docs):
    mixed = mixture.mix(docs)
    taken = mixed.agg(F.sum(F.col("whole") * F.col("size") + F.col("part"))).first()[0]
    texts = mixture.repeated(mixed)
    assert texts.columns == docs.columns
    assert sum(len(words(r["text"])) for r in texts.select("text").collect()) == taken


def test_packing_places_every_id_once(docs, odd_texts):
    tokenizer = definition("word_bpe_49k.json")
    rows = packing.pack(docs, tokenizer, length=256, unit=4).collect()
    ids = [x.ids + [2] for x in Tokenizer.from_str(tokenizer).encode_batch([t or "" for t in odd_texts], add_special_tokens=False)]
    for r in rows:
        own = ids[r["doc_id"]]
        piece = np.array(own[r["start"]:r["start"] + r["length"]], "<u4").tobytes()
        assert (len(own), zlib.crc32(piece)) == (r["doc_tokens"], r["ids_crc32"])
    assert sum(r["length"] for r in rows) == sum(map(len, ids)) + len(ids[6])
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_cutting_plan_is_near_the_least_possible():
    pick = random.Random(3)
    counts: dict[int, int] = {}
    for _ in range(5000):
        size = pick.choice([pick.randint(1, 20), pick.randint(20, 128)])
        counts[size] = counts.get(size, 0) + 1
    plan = packing.cutting_plan(counts, 128)
    held: dict[int, int] = {}
    for uses, pattern in plan:
        assert sum(s * n for s, n in pattern.items()) <= 128
        for s, n in pattern.items():
            held[s] = held.get(s, 0) + uses * n
    assert held == counts
    assert sum(uses for uses, _ in plan) <= 1.03 * sum(s * n for s, n in counts.items()) / 128


def test_near_duplicates_against_all_pairs(spark, docs, odd_texts):
    pick, texts = random.Random(5), [*odd_texts]
    for seed in range(12):
        base = prose(100 + seed, 120).split(" ")
        for _ in range(6):
            copy = list(base)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(len(copy))] = pick.choice(WORDS).upper()
            texts.append(" ".join(copy))
    rows = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    sets = []
    for t in texts:
        w = [x.encode().lower() for x in words(t)]
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    smallest = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if x == high else x for x in smallest]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(rows).collect()}
    assert got == {i: (len(sets[i]), smallest[i]) for i in range(len(texts))}


def test_search_finds_the_same_links_by_probing_and_in_chunks(monkeypatch):
    pick = np.random.default_rng(4)
    core = pick.integers(0, 2**63, 100).astype(np.uint64)
    sets = [np.unique(np.concatenate((core[pick.random(100) < 0.97], pick.integers(0, 2**63, 3).astype(np.uint64)))) for _ in range(90)]
    similar = {(a, b) for a in range(90) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b]))
               >= 85 * len(np.union1d(sets[a], sets[b]))}

    def groups(pairs):
        root = list(range(90))
        for a, b in pairs:
            root = [root[a] if x == root[b] else x for x in root]
        return {frozenset(i for i in range(90) if root[i] == r) for r in root}

    for long in (4, 1000):
        monkeypatch.setattr(jaccard_join, "LONG", long)
        found = list(jaccard_join.linked(sets, np.zeros(90, int), 85))
        assert {tuple(sorted(p, reverse=True)) for p in found} <= similar and groups(found) == groups(similar)
    halves = np.arange(90) % 2
    across = list(jaccard_join.linked(sets, halves, 85))
    assert groups(across) == groups({(a, b) for a, b in similar if halves[a] != halves[b]})


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_nearest_vectors(spark):
    pick = np.random.default_rng(1)
    vectors = pick.standard_normal((1500, 16))
    vectors[3] = vectors[2]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] + [1.0] * 15), (5200, [1.0, 2.0]), (None, [1.0] * 16)]
    rows = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest.nearest(rows, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(np.argsort(-score)[:5].tolist()) & {i for i, _ in got[q]})
        assert all(s == pytest.approx(score[i], abs=1e-12) for i, s in got[q])
    assert set(got) == set(range(0, 1500, 50)) and hits >= 0.9 * 150


def test_boilerplate_lines_stay_once(spark):
    rows = [(i, f"Menu of the site\n{prose(i, 20)}\n", f"site{i}") for i in range(8)] + [
        (20, "Seen often\non one site", "a"), (21, "Seen often", "a"), (22, "Seen often", "a"), (23, None, None), (24, " \n", "b")]
    got = {r["doc_id"]: r for r in boilerplate.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=3).select("doc.*", "n_lines", "n_removed").collect()}
    assert [got[i]["n_removed"] for i in range(8)] == [0] + [1] * 7
    assert got[0]["text"] == rows[0][1] and got[1]["text"] == f"{prose(1, 20)}\n"
    assert [(got[r[0]]["text"], got[r[0]]["n_removed"]) for r in rows[8:]] == [(r[1], 0) for r in rows[8:]]


def test_long_lines_on_two_sites_stay_once(spark):
    passage, limit = (" ".join((WORDS * 5)[:n]) for n in (51, 50))
    rows = [(i, f"{prose(i, 20)}\n{passage}\n{limit}", "a" if i else "b") for i in range(6)]
    got = {r["doc_id"]: r for r in boilerplate.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).select("doc.*", "n_removed").collect()}
    assert [got[i]["n_removed"] for i in range(6)] == [0] + [1] * 5
    assert got[0]["text"] == rows[0][1] and got[3]["text"] == f"{prose(3, 20)}\n{limit}"


def test_languages(spark, docs):
    samples = {"en": "the cat and the dog went to the house with their friends",
               "de": "der Hund und die Katze gingen mit ihren Freunden nach Hause",
               "fr": "le chien et le chat sont partis à la maison avec leurs amis"}
    profiles = language.learn_profiles(spark.createDataFrame([(v, k) for k, v in samples.items()], "text string, lang string"))
    tests = [("their house and the friends", "en"), ("ihre Freunde und der Hund", "de"), (None, "und"), ("12 !?", "und"), ("", "und")]
    found = spark.createDataFrame(tests, "text string, want string").select("want", language.language(F.col("text"), profiles).alias("x"))
    assert all(r["x"]["lang_pred"] == r["want"] and 0 <= r["x"]["score"] <= 1 for r in found.collect())
    none = docs.select(language.language(F.col("text"), {}).alias("x")).select("x.lang_pred").distinct().collect()
    assert [r[0] for r in none] == ["und"]


def test_toxicity_on_held_out_texts(spark):
    """Insults are made-up marker words here."""
    pick, rows = random.Random(2), []
    for i in range(400):
        rude, shouts = i % 4 == 0, i % 3 == 0
        text = prose(i, 40) + (" blarg" if rude else "") + (" zonk zonk" if shouts else "")
        rows.append((i, text, int(shouts), int(rude)))
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, shouting int, rude int")
    names = ["shouting", "rude"]
    chain = toxicity.train(table.where("doc_id < 300"), table, names)
    tested = table.where("doc_id >= 300").select(*names, toxicity.toxicity(F.col("text"), chain, names).alias("p")).collect()
    assert sum((r["p"][n] >= 0.5) == bool(r[n]) for r in tested for n in names) >= 0.97 * 2 * len(tested)
    empty = toxicity.train(table.limit(0), table.limit(0), names)
    assert table.limit(3).select(toxicity.toxicity(F.lit(None).cast("string"), empty, names).alias("p")).where("p.rude < 0.01").count() == 3


def test_personal_data(spark):
    """All addresses and numbers are made up for the test."""
    texts = ["write to a.b@c.example.org or x@@y.z, ip 10.0.0.255 not 10.0.0.256, v1.2.3.4.5", None, "",
             "card 4111 1111 1111 1111 and 4111 1111 1111 1112, call +49 30 1234567 or +1", "9" * 5000 + "@a.b",
             "Call +44 20 7946 0958 today. " + "Words without numbers here. " * 20 + "The office: 44 20 7946 0958."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(rows, personal_data.train(rows)).collect()}
    for i, text in enumerate(texts):
        spans = []
        for k, p in enumerate(patterns):
            for m in re.finditer(p, text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                if (k == 0 or k == 1 and all(int(x) <= 255 for x in m[0].split(".")) or k == 3 and 9 <= len(digits) <= 15
                        or k == 2 and 12 <= len(digits) <= 19 and personal_data.luhn(digits)):
                    spans.append((m.start(), k, f"{personal_data.KINDS[k]}:{m.start()}:{m.end()}"))
        base = [x for *_, x in sorted(spans)]
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(got[i]["spans"].split(",")) | {""}
    start = texts[5].rindex("44 20")
    assert got[5]["spans"].endswith(f"phone:{start}:{start + 15}")


def test_spelled_out_addresses(spark):
    """All addresses are made up for the test."""
    spellings = ["jane.doe at example dot org", "Jane dot Doe [at] example [dot] org", "jane.doe (at) example.org", "jane.doe @ example . org"]
    text = "Write to jane.doe@example.org. " + "".join(f"Or look at {x}. Then wait. " for x in spellings) + "Not john at example dot org, 5 pm."
    rows = spark.createDataFrame([(1, text), (2, "Meet jane.doe at example dot org at 5.")], "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(rows, personal_data.train(rows)).collect()}
    found = [tuple(map(int, x.split(":")[1:])) for x in got[1].split(",")]
    assert [text[a:b] for a, b in found] == ["jane.doe@example.org", *spellings] and got[2] == ""
    long = "a@b.c " + "x dot " * 50_000 + "y at " * 50_000 + "z." * 50_000
    assert len(personal_data.mentions(long, personal_data.certain(long))) == 1


def test_personal_data_is_learned_from_a_fair_sample(spark):
    """All addresses and numbers are made up for the test."""
    ips, phones = [f"host 10.20.30.{i}" for i in range(100, 250)], [f"call +49 30 1234{i}" for i in range(100, 250)]
    rows = spark.createDataFrame([(t,) for t in ips + phones], "text string")
    field = personal_data.train(rows, max_examples=100)
    for text in (ips[0], phones[0]):
        mention, = personal_data.certain(text)
        assert field.own[personal_data._features(text, mention)].sum(axis=0).argmax() == mention.kind
    copies = personal_data.train(rows.union(spark.createDataFrame([(ips[0],)] * 500, "text string")), max_examples=100)
    assert all(np.array_equal(a, b) for a, b in zip(field, copies))


def test_empty_tables(docs, scratch):
    none, tokenizer = docs.limit(0), definition("word_bpe_49k.json")
    results = [language.learn_profiles(none), personal_data.find_personal_data(none, personal_data.train(none)).collect(),
               token_cache.count_tokens(none, tokenizer, scratch + "/none").collect(), mixture.mix(none).collect(),
               packing.pack(none, tokenizer).collect(), jaccard_join.near_duplicates(none).collect(),
               boilerplate.remove_boilerplate(none).collect(), line_quality.assess(none).collect(),
               nearest.nearest(none.select("doc_id", F.array(F.lit(1.0)).alias("e")), F.lit(True), vec_id="doc_id", embedding="e").collect()]
    assert not any(results)


def test_widespread_lines_are_those_of_a_plain_count(spark):
    """Short lines on few and many sites, long ones on one and two, with repeated rows and a column named like the operator's own."""
    pick, long = random.Random(6), " ".join(f"w{i}" for i in range(60))
    lines = [f"line {i}" for i in range(12)] + [long, long + " b"]
    rows = [(i, "\n".join(pick.choices(lines[:1 + i % 14], k=4)), f"s{pick.randrange(1 + i % 14)}", "x") for i in range(150)]
    rows += [rows[5], (900, long + " b", "s1", "x"), (901, None, "s2", "x"), (902, " \n", None, "x")]
    sites: dict[str, set] = {}
    first: dict[str, tuple] = {}
    for i, text, site, _ in rows:
        for pos, line in enumerate((text or "").split("\n")):
            if line.strip():
                sites.setdefault(line, set()).add(site)
                first[line] = min(first.get(line, (i, pos)), (i, pos))
    wide = {x for x, on in sites.items() if len(on) >= (2 if len(x.split()) > 50 else 10)}
    assert 0 < len(wide) < len(sites)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string")
    got = boilerplate.remove_boilerplate(docs, min_sites=10).select("doc.*").collect()
    assert len(got) == len(rows)
    texts = {i: text for i, text, *_ in rows}
    for r in got:
        text = texts[r["doc_id"]]
        left = None if text is None else "\n".join(x for pos, x in enumerate(text.split("\n")) if x not in wide or first[x] == (r["doc_id"], pos))
        assert r["text"] == left


def test_groups_are_the_same_if_places_are_not_broadcast(spark, docs, monkeypatch):
    small = Counter(map(tuple, jaccard_join.near_duplicates(docs).collect()))
    monkeypatch.setattr(jaccard_join, "BROADCAST_PLACES", 0)
    assert Counter(map(tuple, jaccard_join.near_duplicates(docs).collect())) == small


def test_groups_are_joined_without_broadcasting_ids(docs):
    plan = jaccard_join.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
