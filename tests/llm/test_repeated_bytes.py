"""Removal of strings known from earlier documents against a brute-force version on made-up texts."""

import random

import numpy as np

from ledgerlake.llm.repeated_bytes import long_prefix_bounds, remove_known_strings, suffix_order

LAST = 2**63 - 1


def brute(rows, length):
    first = {}
    texts = [((LAST if k is None else k), (t or "").encode()) for k, t in rows]
    for key, t in texts:
        for i in range(len(t) - length + 1):
            s = t[i:i + length]
            first[s] = min(first.get(s, LAST), key)
    out = []
    for (key, t), (k, _) in zip(texts, rows, strict=True):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if first[t[i:i + length]] < key:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(int)))
        out.append((k, bytes(x for x, g in zip(t, gone, strict=False) if not g), len(t), int(gone.sum()), edges.reshape(-1, 2).tolist()))
    return sorted(out, key=str)


def test_common_prefixes_are_found():
    rnd = random.Random(2)
    data = np.array([rnd.choice([1, 1, 1, 2, 3]) for _ in range(3000)] + [255], np.uint8)
    for length in (1, 3, 9):
        order = suffix_order(data, 64)
        raw = data.tobytes()
        marks = long_prefix_bounds(data, order, length)
        want = [True] + [raw[a:a + length] != raw[b:b + length] or a + length > len(raw) for a, b in zip(order[1:], order[:-1], strict=True)]
        inside = [i for i in range(len(raw)) if order[i] + length < len(raw)]
        assert [bool(marks[i]) for i in inside] == [want[i] for i in inside]


def test_order_of_a_large_group():
    data = np.random.default_rng(1).integers(97, 99, 2**21 + 5).astype(np.uint8)
    order, raw = suffix_order(data, 20), data.tobytes()
    sampled = order[:: 1000].tolist()
    assert all(raw[a:a + 20] <= raw[b:b + 20] for a, b in zip(sampled[:-1], sampled[1:], strict=True))
    assert np.array_equal(np.sort(order), np.arange(len(data)))


def test_same_as_brute_force(spark):
    # texts with shared passages, runs of one letter and odd rows, made up for the test
    rnd = random.Random(3)
    text = lambda n: "".join(rnd.choice("abcdéfgh漢 \n") for _ in range(n))
    shared = [text(n) for n in (40, 55, 90, 300)]
    rows = [(rnd.randint(0, 500), text(rnd.randint(0, 90)) + rnd.choice(shared) + text(rnd.randint(0, 90))) for _ in range(80)]
    rows += [(501, None), (502, ""), (503, "x" * 400), (504, "x" * 130), (505, rows[0][1]), (505, rows[0][1]), (None, rows[1][1]), (506, text(200000) + shared[3])]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, Kept string").repartition(5)
    for length in (50, 20):
        got = remove_known_strings(docs, length=length)
        assert got.columns == ["doc_id", "text", "kept", "n_bytes", "n_removed", "spans"]
        assert sorted(((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.spans) for r in got.collect()), key=str) == brute(rows, length)
    assert remove_known_strings(docs.limit(0)).count() == 0
