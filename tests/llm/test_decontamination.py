"""Benchmark passages planted in made-up texts, with and without edits."""

import random

import pytest

from ledgerlake.llm.decontamination import edit_distance, find_benchmark_passages, piece_distances


def slow_distance(a, b):
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_distance_is_exact():
    rnd = random.Random(1)
    word = lambda n: bytes(rnd.choice(b"abc") for _ in range(n))
    for _ in range(200):
        a, b = word(rnd.randint(1, 20)), word(rnd.randint(0, 25))
        assert edit_distance(a, b)[0] == slow_distance(a, b)


def test_planted_passages_are_found_and_clean_texts_are_not(spark):
    rnd = random.Random(2)
    words = lambda n: [rnd.choice(["the", "on", "er"]) + "".join(rnd.choice("aeinrst") for _ in range(rnd.randint(1, 6))) for _ in range(n)]
    items = [(i, " ".join(words(30)).capitalize() + ".") for i in range(30)]
    rows, want = [], {}
    for i, (item, text) in enumerate(items):
        changed = text.split()
        for at in rnd.sample(range(30), i % 3):
            changed[at] = words(1)[0]
        rows.append((i, " ".join([*words(rnd.randint(0, 60)), "\n".join(changed), *words(20)]), "x"))
        want[i] = [item]
        rows.append((1000 + i, " ".join(words(200)), "x"))
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, items[0][1] + " " + items[1][1].upper(), "x"), (2003, " ".join(words(30000)) + items[2][1], "x"), (0, rows[0][1], "x")]
    want |= {2002: [0, 1], 2003: [2]}
    benchmark = spark.createDataFrame([*items, (50, None), (51, "short"), (None, items[3][1]), items[0]], "item_id long, text string")
    rows[-2:-2] = [(2004, " ".join(words(50)) + "\nSHORT  " + " ".join(words(9)), "x"), (2005, "shorter " + " ".join(words(50)) + " ashort", "x")]
    want[2004] = [51]  # an item too short to be recognised once edited counts as it is
    docs = spark.createDataFrame(rows, "doc_id long, text string, LEAKS string").repartition(4)
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in find_benchmark_passages(docs, benchmark).collect()}
    assert {k: v for k, v in got.items() if v} == want and len(got) == len(rows) - 1
    assert find_benchmark_passages(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_pieces_never_overstate_the_distance():
    rnd = random.Random(3)
    word = lambda n: bytes(rnd.choice(b"abcd") for _ in range(n))
    items, windows = [], []
    for _ in range(60):
        item = word(rnd.randint(1, 200))
        items.append(item)
        windows.append(word(rnd.randint(0, 90)) + item[3:150] + word(rnd.randint(1, 90)))
    for bound, item, window in zip(piece_distances(items, windows), items, windows, strict=True):
        exact = sum(slow_distance(item[at: at + 64], window) for at in range(0, len(item), 64))
        assert bound == exact <= edit_distance(item, window)[0]


def planted(kind, text, every):
    """The text with every so many letters replaced, left out, or followed by another one."""
    new = {"replaced": lambda c: "x" if c != "x" else "y", "missing": lambda c: "", "added": lambda c: c + "x"}[kind]
    return "".join(new(c) if at % every == every - 1 else c for at, c in enumerate(text))


@pytest.mark.parametrize("every", [5, 6, 8, 12])
def test_recall_of_evenly_spread_edits(spark, every):
    """Passages with up to one edit in five letters are found, whatever the kind of edit."""
    rnd = random.Random(every)
    words = lambda n: " ".join("".join(rnd.choice("eeeaaiotnsrhldcum") for _ in range(rnd.randint(2, 9))) for _ in range(n))
    items = [(i, words(rnd.randint(20, 60))) for i in range(100)]
    kinds = ("replaced", "missing", "added")
    rows = [(100 * k + i, f"{words(40)} {planted(kind, text, every)} {words(40)}") for k, kind in enumerate(kinds) for i, text in items]
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    hits = [r.doc_id for r in found.collect() if [x.item_id for x in r.leaks] == [r.doc_id % 100]]
    for k, kind in enumerate(kinds):
        assert sum(doc // 100 == k for doc in hits) >= 90, kind
