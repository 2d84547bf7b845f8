"""Repeated passage removal against a brute-force version on made-up texts."""

import hashlib
import random
import re
from collections import Counter

from ledgerlake.llm.repeated_words import remove_repeated_passages, repeated_passage_removal

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, window):
    words = [list(WORD.finditer(t or "")) for _, t in rows]
    spans, words = words, [[m[0] for m in found] for found in words]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (key, text), w, span in zip(rows, words, spans, strict=True):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        rest, at = "", 0
        for i in sorted(gone):
            if i - 1 not in gone:
                rest += text[at: span[i].start()]
            at = span[i].end()
        out.append((key, rest + (text or "")[at:], len(w), len(gone)))
    return sorted(out, key=str)


def made_up_rows():
    """Random words with shared passages, repeats within a text, odd white space and odd rows (made up for the test)."""
    rnd = random.Random(5)
    vocabulary = ["à", "b", "cc", "dé", "\x1c", "e f", "g", "h", "漢字", "j" * 40]
    text = lambda n: "".join(rnd.choice(vocabulary) + rnd.choice([" ", "\n", "  ", "\t"]) for _ in range(n))
    shared = [text(n) for n in (12, 30, 60)]
    rows = [(i, text(rnd.randint(0, 40)) + rnd.choice(shared) + text(rnd.randint(0, 30))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n "), (103, "x " * 50), (104, "y"), (105, rows[3][1]), (106, text(40000)), (None, rows[4][1])]
    return rows


def test_same_as_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, N_Words int, _key string").repartition(5)
    for window in (10, 5):
        got = remove_repeated_passages(docs, window=window)
        assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
        assert sorted(map(tuple, got.collect()), key=str) == brute(rows, window)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "a b c")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(docs, window=4).collect()) == [0, 7, 7]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_texts_without_an_id_or_under_a_reused_one(spark):
    """Made-up texts of different length that share a passage, so that windows across its edges occur once."""
    rnd = random.Random(8)
    text = lambda n: " ".join(rnd.choice("abcdefghijklmnop") + str(rnd.randint(0, 99)) for _ in range(n))
    shared = text(30)
    for key in (None, 4):
        rows = [(key, f"{text(300)} {shared} {text(200)}"), (key, f"{shared} {text(3)}"), (key, f"{text(2)} {shared}"), (9, text(50))]
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        assert sorted(map(tuple, remove_repeated_passages(docs, window=12).collect()), key=str) == brute(rows, 12)


def test_layout_of_the_text_stays(spark, scratch):
    """Made-up texts with paragraphs and indentation; the digest is of the words alone."""
    shared = " ".join(f"s{i}" for i in range(40))
    clean = "  def f():\n\n\treturn  1\r\n" + "\n".join(f"w{i}" for i in range(50)) + "\n"
    rows = [(1, clean), (2, f"One  two\n\n{shared}\n\nthree\n"), (3, shared), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()} == {1: clean, 2: "One  two\n\n\n\nthree\n", 3: "", 4: ""}
    docs.write.parquet(f"{scratch}/documents.parquet")
    words = {1: " ".join(clean.split()), 2: "One two three", 3: "", 4: ""}
    got = {r.doc_id: r.kept_sha256 for r in repeated_passage_removal(spark, scratch).collect()}
    assert got == {k: hashlib.sha256(w.encode()).hexdigest() for k, w in words.items()}
