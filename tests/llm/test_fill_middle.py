"""Fill-in-the-middle examples: exact round trip, and cuts worked out with plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from feedwarden.llm import fill_middle

TEXTS = [None, "", "a", "é", "日本語🙂 text\n", "with <P> inside", "<", "S><S", "x" * 700, "é " * 40, "\x00 \r\n"]


def plain_example(doc_id, text):
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_python_and_restore_the_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], i) for i in range(400)] + [(None, "no id", 0), (3, "again", 0), (3, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form int")
    out = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restored(F.col("example"), F.col("form"))).collect()
    assert len(out) == len(rows)
    expected = sorted(((i, len(t or ""), *plain_example(i, t), t or "") for i, t, _ in rows), key=str)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.example, r.back) for r in out), key=str) == expected
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_long_texts_are_cut_in_stretches(monkeypatch):
    monkeypatch.setattr(fill_middle, "LIMIT", 7)
    text = "ab🙂é\n" * 11
    for first, second in ((0, 0), (3, 30), (7, 14), (55, 55)):
        parts = [p[0].as_py() for p in fill_middle.cut_long(text, first, second)]
        assert parts == [text[:first], text[first:second], text[second:]]


def test_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id int, text string")).collect() == []
