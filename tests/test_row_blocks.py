import gc

from foldwise.models.row_blocks import MAX_TRACKED_OBJECTS, RunningBlocks


def plus(blocks, steps):
    return blocks.map(lambda block: block + sum(steps))


def test_blocks_are_cached_deserialized_and_returned_with_pending_steps(spark):
    rdd_versions = []

    def apply_steps(blocks, steps):
        rdd_versions.append(plus(blocks, steps))
        return rdd_versions[-1]

    with RunningBlocks(
        spark.sparkContext.parallelize([0, 100], 2), apply_steps, every=2
    ) as running_blocks:
        running_blocks.stored([1, 2])
        blocks, pending_steps = running_blocks.stored([1, 2, 4])
        assert (blocks.collect(), pending_steps) == ([3, 103], [4])
        assert [rdd.getStorageLevel().deserialized for rdd in rdd_versions] == [True]
        assert running_blocks.after([1, 2, 4]).collect() == [7, 107]


def test_worker_gc_tracked_object_count_stays_within_limit(spark):
    with RunningBlocks(
        spark.sparkContext.parallelize([0, 100], 2), plus, every=2
    ) as running_blocks:
        object_counts = (
            running_blocks.after([]).map(lambda _: len(gc.get_objects())).collect()
        )
    assert max(object_counts) <= MAX_TRACKED_OBJECTS
