"""Spelling variants against a brute-force version on made-up words."""

import random
from collections import Counter

from ledgerlake.llm import spelling
from ledgerlake.llm.spelling import count_words, one_edit_apart, spelling_variants


def edits(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    deleted = {a + b[1:] for a, b in cuts if b}
    replaced = {a + c + b[1:] for a, b in cuts if b for c in alphabet}
    return (deleted | replaced | {a + c + b for a, b in cuts for c in alphabet}) - {word}


def brute(counts, ratio=5):
    alphabet = {c for w in counts for c in w}
    near = {w: [x for x in edits(w, alphabet) if x in counts] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def made_up_words(seed, number):
    rnd = random.Random(seed)
    counts = {}
    for _ in range(number):
        word = "".join(rnd.choice("abé") for _ in range(rnd.randint(6, 8)))
        counts[word] = rnd.choice([5, 5, 6, 25, 30, 125, 700, 4000])
    return counts | {"x" * 300: 9, "x" * 299: 45, "x" * 301: 45, "listen": 5, "silent": 50, "÷÷÷÷÷÷": 7}


def test_same_as_brute_force(spark, monkeypatch):
    counts = made_up_words(1, 400)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = brute(counts)
    assert {tuple(r) for r in spelling_variants(words).collect()} == want
    assert any(root != form for _, form, root, *_ in want if form)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 5)  # large cells are cut into blocks
    assert {tuple(r) for r in spelling_variants(words).collect()} == want
    assert spelling_variants(words.limit(0)).count() == 0


def test_one_edit_apart():
    words = list(made_up_words(2, 60)) + ["", "a", "b", "ab", "ba", "aab"]
    alphabet = {c for w in words for c in w}
    for a in words:
        assert {b for b in words if one_edit_apart(a, b)} == {b for b in set(words) & edits(a, alphabet)}


def test_count_words(spark):
    texts = [None, "", "short", "Überall überall ÜBERALL", "letters-letters LETTERS letters'letters", "naïveté×x " * 5000, "letters"] * 2
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, Word string")
    want = Counter({"letters": 12, "naïveté×x": 10000})
    assert {r.word: r.n for r in count_words(docs).collect()} == want
    assert {r.word for r in count_words(docs, least_count=1).collect()} == {*want, "Überall", "überall"}
    assert count_words(docs.limit(0)).count() == 0
