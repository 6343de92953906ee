"""Incremental merging survives a stop; model outputs keep their contracts."""

import os

from lookalike.plans import ingest
from lookalike.plans.incremental import IncrementalEdges


def test_incremental_merge_survives_a_stop(spark, tiny, scratch):
    root = os.path.join(scratch, "state")
    IncrementalEdges(spark, tiny, root, 30).run("2022-11-30", "2022-12-05")
    # A step that stopped after writing part of its table leaves an uncommitted version.
    os.makedirs(os.path.join(root, "edges", "2022-12-06", "v-00000000000000000001-stopped"))
    resumed = IncrementalEdges(spark, tiny, root, 30).run("2022-11-30", "2022-12-12").collect()
    fresh = ingest.daily_edges_ingest(spark, tiny, "2022-12-12", 30).collect()
    assert sorted(map(tuple, resumed)) == sorted(map(tuple, fresh))


def test_refresh_counts_the_edges_once(spark, scratch):
    from lookalike.plans.similarity import score_edges
    from lookalike.streaming.jobs import refresh_scores

    counted = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    rows = [(f"a{i}", f"c{i % 3}", 1) for i in range(12)]
    edges = spark.createDataFrame(rows, "actor string, item string, interactions bigint")
    scores = refresh_scores(spark, edges.mapInArrow(count, edges.schema), scratch, None, score_edges)
    assert scores.count() == 3 * 4**2
    assert counted.value == len(rows)
