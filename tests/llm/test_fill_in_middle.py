"""Fill-in-the-middle texts against a version that cuts lists of units. All texts are made up for the tests."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from searchlens.llm import fill_in_middle as fim


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def cut_by_lists(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
    draws = [int(sha(f"1:{doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
    first, last = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:last], units[last:]))
    if not units or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fills_equal_cutting_lists_of_units(spark, monkeypatch):
    monkeypatch.setattr(fim, "FRAME_BYTES", 7)  # texts then span many frames, cut within words and characters
    random = np.random.default_rng(3)
    texts = [None, "", "word", "x" * 100, "has a <M> mark", "ends like a mark <S", "漢字🙂é" * 9, " \n\r\t\0 "]
    texts += ["".join(random.choice(list("abYZ <>PS.\né漢🙂"), random.integers(1, 60))) for _ in range(300)]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, texts[3], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    filled = fim.fill_in_middle(docs.withColumn("frames", fim.text_frames(F.col("text"))))
    got = filled.select("*", fim.frames_text(F.col("frames")).alias("output"), fim.frames_sha256(F.col("frames")).alias("sha"),
                        fim.restored_sha256(F.col("frames"), F.col("form")).alias("original")).drop("frames").collect()
    expected = [(i, *cut_by_lists(i, t), sha(cut_by_lists(i, t)[-1]), sha(t or "")) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_frames_hold_long_texts(spark):
    text = "long text, " * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string").select(fim.text_frames(F.col("text")).alias("frames"))
    stored = docs.first()["frames"]
    assert len(stored) == -(-len(text) // fim.FRAME_BYTES) and stored[-1]["units"] == 500_000
    assert docs.select(fim.frames_text(F.col("frames")).alias("text")).first()["text"] == text


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string").withColumn("frames", fim.text_frames(F.col("text")))
    assert fim.fill_in_middle(empty).collect() == []
    no_id = spark.createDataFrame([(None, "some words here")], "doc_id long, text string").withColumn("frames", fim.text_frames(F.col("text")))
    assert fim.fill_in_middle(no_id).first()["n"] == 5
