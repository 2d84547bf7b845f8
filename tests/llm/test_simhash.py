"""SimHash near-duplicates against a brute-force version on made-up texts."""

import random
import re

import xxhash

from ledgerlake.llm.components import smallest_reachable
from ledgerlake.llm.simhash import linked_fingerprints, near_duplicates

LAST = 2**63 - 1


def brute_print(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_same_as_brute_force(spark):
    rnd = random.Random(1)
    vocabulary = ["Über", "the", "A", "b,", "xy", "漢", "Zz"]
    texts = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(1, 300))) for _ in range(40)]
    texts += [t + " " + rnd.choice(vocabulary) for t in texts] + [None, "", " \n", "one", "one two", texts[0], texts[0], "w " * 40000]
    rows = list(enumerate(texts, 10)) + [(None, texts[1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, Component_Id string").repartition(3)
    prints = {LAST if k is None else k: brute_print(t) for k, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    root = brute_components(prints, links)
    got = {LAST if r.doc_id is None else r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {k: (f"{f:016x}", root[k]) for k, f in prints.items()}
    assert len({c for _, c in got.values()}) < len(got) - 20
    assert near_duplicates(docs.limit(0)).count() == 0


def test_every_link_is_found_once(spark):
    rnd = random.Random(2)
    base = [rnd.getrandbits(64) for _ in range(30)]
    prints = list({f ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))) for f in base for _ in range(12)})
    rows = [(i, f - 2**64 if f >= 2**63 else f) for i, f in enumerate(prints)]
    for bits in (0, 1, 2, 3, 5):
        want = {(a, b) for a, _ in rows for b, _ in rows if a < b and (prints[a] ^ prints[b]).bit_count() <= bits}
        assert {tuple(r) for r in linked_fingerprints(spark.createDataFrame(rows, "id long, f long"), bits).collect()} == want


def test_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 340)] + [(7, 7), (2, 1), (1, 2)]
    root = brute_components({n for e in edges for n in e}, edges)
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}
