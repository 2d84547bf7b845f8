"""The sketch of repeated anchors, on made-up hashes."""

import numpy as np
from pyspark import cloudpickle

from ledgerlake.llm.sketches import can_repeat, repeated_anchors

BITS = 20


def test_workers_read_the_sketch_from_files(spark):
    """Random hashes, every third one twice: none of those is lost, and what the driver sends does not grow with the sketch."""

    def numbers(column):
        yield np.array([int(text) for text in column.to_pylist()], np.uint64)

    hashes = np.random.default_rng(3).integers(0, 1 << 63, 3000).tolist()
    docs = spark.createDataFrame([(str(h),) for h in hashes + hashes[::3]], "text string").repartition(4)
    for rows in (1, 2):
        sets = repeated_anchors(docs, "text", numbers, BITS, rows)
        assert len(cloudpickle.dumps(sets.value)) < 1 << 14

        def passed(batches):
            for batch in batches:
                yield batch.filter(can_repeat(next(numbers(batch.column(0))), sets.value))

        found = {int(r.text) for r in docs.distinct().mapInArrow(passed, "text string").collect()}
        assert set(hashes[::3]) <= found
        assert len(found) < 1100
