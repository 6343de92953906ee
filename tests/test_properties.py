"""Laws of the scores on generated edge tables, and the shape of the plans."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lookalike.operators.pairs import cooccurrence, cosine_scores
from lookalike.plans import similarity

actors = st.sampled_from([f"a{i}" for i in range(12)] + ["NA", "007", "x y"])
items = st.sampled_from([f"i{i}" for i in range(8)] + ["a1"])
edge_sets = st.lists(st.tuples(actors, items), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edge_sets)
def test_score_laws(spark, pairs):
    kept = spark.createDataFrame(sorted(set(pairs)) or [], "actor string, item string")
    scores = {(r["actor_1"], r["actor_2"]): r["similarity"] for r in cosine_scores(kept, block_size=2).collect()}
    sets = {}
    for a, i in set(pairs):
        sets.setdefault(a, set()).add(i)
    expected = {
        (a, b): len(sets[a] & sets[b]) / (math.sqrt(len(sets[a])) * math.sqrt(len(sets[b])))
        for a in sets
        for b in sets
        if sets[a] & sets[b]
    }
    assert scores.keys() == expected.keys()
    for (a, b), s in scores.items():
        assert s == expected[(a, b)]
        assert scores[(b, a)] == s
        assert 0 < s <= 1 + 1e-12
    for a in sets:
        assert abs(scores[(a, a)] - 1) <= 1e-12
    shared = cooccurrence(kept, block_size=3).agg(F.sum("shared")).first()[0] or 0
    popularity = {}
    for _, i in set(pairs):
        popularity[i] = popularity.get(i, 0) + 1
    assert shared == sum(v * v for v in popularity.values())


def test_duplicated_and_repartitioned_logs_change_nothing(spark, tiny, scratch):
    import os

    for name in ("signed_transactions", "action_receipt_actions", "contract_denylist"):
        df = spark.read.parquet(os.path.join(tiny, f"{name}.parquet"))
        df.unionAll(df).repartition(7).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    base = sorted(map(tuple, similarity.similarity_from_edges(spark, tiny).collect()))
    doubled = sorted(map(tuple, similarity.similarity_from_edges(spark, scratch).collect()))
    assert base == doubled


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators whose partition list is empty."""
    return [line for line in plan.splitlines() if "Window [" in line and line.rstrip().endswith("], [], [")]


def test_edge_scan_is_pruned_and_filtered(spark, tiny):
    from lookalike.operators.interactions import count_edges, matched_records
    from lookalike.plans.ingest import window_logs

    import contextlib
    import io

    tx, actions = window_logs(spark, tiny, "2022-12-31", 92)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        count_edges(matched_records(tx, actions)).explain("formatted")
    plan = out.getvalue()
    assert "StringStartsWith(blob_name,mainnet/daily_data/transactions/)" in plan
    assert "GreaterThanOrEqual(blob_name,mainnet/daily_data/transactions/2022-10-01)" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("transaction_hash" in line or "args" in line for line in schemas)


def test_scoring_plan_stays_in_the_jvm(spark, tiny):
    plan = _plan(similarity.similarity_from_edges(spark, tiny))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert not _unpartitioned_windows(plan)
