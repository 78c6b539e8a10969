"""Moving middles: outputs as a plain reading of the rules gives them, and exact restoring."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabcast.llm import fill_in_middle as fim


def expected(key: object, text: str | None, share: int, spm_share: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < spm_share:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("share, spm_share", [(100, 50), (60, 20)])
def test_outputs_and_restoring(spark, share, spm_share):
    pick = random.Random(5)
    parts = ["\n", "\n\n", "a", "é", "你好", "😀", "<", "P>", "<P", "S>", " ", "\r", "\0"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(400)]
    texts += [None, "", "\n", "<M>", "one", "x\n" * 5000, "long " * 20_000]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a\nb\nc")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, output string, n int").coalesce(1)
    found = docs.select("doc_id", "text", fim.rearrange(F.col("text"), F.col("doc_id"), share=share, spm_share=spm_share).alias("fim"))
    got = found.select("doc_id", "text", "fim.*", fim.restore(F.col("fim.output"), F.col("fim.form")).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[2:7] == expected(r["doc_id"], r["text"], share, spm_share)
        assert r["back"] == (r["text"] or "")
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_small_slices_give_the_same_outputs(monkeypatch):
    """The batch functions without Spark, so that the slice size takes effect."""
    texts = pa.array(["a\nb\nc", "", "é\n\n", "你\n好", "x" * 50])
    drawn = np.random.default_rng(1).integers(0, 2**32, (5, 4))
    whole = pa.concat_arrays(list(fim._rearranged(texts, drawn, 100, 50)))
    monkeypatch.setattr(fim, "SLICE", 3)
    cut = list(fim._rearranged(texts, drawn, 100, 50))
    assert len(cut) > 2 and pa.concat_arrays(cut).to_pylist() == whole.to_pylist()
    back = list(fim._restored(whole.field("output"), whole.field("form")))
    assert pa.concat_arrays(back).to_pylist() == texts.to_pylist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = docs.select(fim.rearrange(F.col("text"), F.col("doc_id")).alias("fim"))
    assert found.select(fim.restore(F.col("fim.output"), F.col("fim.form"))).collect() == []
