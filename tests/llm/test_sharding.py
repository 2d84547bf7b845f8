"""Shards of equal size and mixture, on made-up rows."""

from collections import Counter

from ledgerlake.llm.sharding import interleaved_shards


def test_sizes_slots_and_mixture(spark):
    sources = ["a"] * 700 + ["b"] * 301 + [None] * 150 + ["c"] * 3
    rows = [(i if i % 90 else None, s, 1) for i, s in enumerate(sources)] + [(5, "a", 1)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, source string, SHARD int").repartition(6)
    got = interleaved_shards(docs, 7).collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((a, b) for a, b, _ in rows)
    shards = {k: [r for r in got if r.shard == k] for k in range(7)}
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    for source, n in Counter(r[1] for r in rows).items():
        share = [sum(r.source == source for r in m) for m in shards.values()]
        assert all(abs(x - n / 7) < 4 for x in share)  # a cut can fall between the turns of each of the four sources


def test_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, source string")
    assert sorted(r.slot for r in interleaved_shards(docs, 40).collect()) == [0, 0]
    assert interleaved_shards(docs.limit(0), 40).count() == 0
