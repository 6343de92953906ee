"""Line removal against a comparison of all pairs of lines.  All texts are made up."""

import random

from lookalike.llm import line_dedup
from lookalike.session import materialize


def expected_removals(rows, percent=80):
    """Which lines have an earlier one with almost the same words."""
    lines = sorted((doc, no, frozenset(line.split())) for doc, text in rows for no, line in enumerate((text or "").split("\n")) if line.split())
    gone = set()
    for i, (doc, no, words) in enumerate(lines):
        if any(100 * len(words & other) >= percent * len(words | other) for _, _, other in lines[:i]):
            gone.add((doc, no))
    return gone


def made_up_rows():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    common = ["the", "of", "and", "to"]
    base = rng.sample(words, 18) + common
    lines = []
    for _ in range(120):  # near copies that differ from one another at several places
        near = list(base)
        for _ in range(rng.randint(0, 4)):
            near[rng.randrange(len(near))] = rng.choice(words)
        lines.append(" ".join(near))
    lines += [" ".join(rng.choices(words, k=rng.randint(1, 12)) + rng.choices(common, k=3)) for _ in range(300)]
    lines += [" ".join(rng.choices(common, k=rng.randint(1, 5))) for _ in range(40)]
    long = rng.sample(words, 900)
    lines += [" ".join(long), " \t".join(long[:-50]) + "\r", " ".join(long[200:]), "", "   "]
    rng.shuffle(lines)
    return [(i, "\n".join(lines[i * 5 : i * 5 + 5])) for i in range(len(lines) // 5 + 1)] + [(1000, None), (1001, "")]


def test_every_repeated_line_goes_and_no_other(spark):
    rows = made_up_rows()
    gone = expected_removals(rows)
    assert 100 < len(gone) < 250
    frame = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, n_dropped int, word string").repartition(4)
    found = {r["doc_id"]: (r["text"], r["n_dropped_lines"]) for r in line_dedup.drop_repeated_lines(frame).collect()}
    for doc, text in rows:
        kept = [line for no, line in enumerate((text or "").split("\n")) if (doc, no) not in gone]
        n = sum(d == doc for d, _ in gone)
        assert found[doc] == ("\n".join(kept) if n else text, n)


def test_the_index_is_made_in_parts_that_are_whole_together(spark):
    frame = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    sets = materialize(line_dedup.word_sets(frame, 80))
    parts = [{(r.set_id, r.word) for r in line_dedup._entries(sets, part).collect()} for part in range(line_dedup.PARTS)]
    whole = {(r.set_id, word) for r in sets.collect() for word in r.prefix}
    assert len(whole) > 1000 and set().union(*parts) == whole
    assert sum(map(len, parts)) == len(whole) and max(map(len, parts)) < len(whole) / 2
    assert len({word for _, word in whole}) == sum(len({word for _, word in part}) for part in parts)


def test_parts_of_the_index_are_made_from_stored_tables(spark, monkeypatch):
    """A join below the index would run, and shuffle all sets, once for every part."""
    plans, entries = [], line_dedup._entries

    def watched(sets, *args):
        plans.append(sets._jdf.queryExecution().optimizedPlan().toString())
        return entries(sets, *args)

    monkeypatch.setattr(line_dedup, "_entries", watched)
    frame = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    line_dedup.repeated_lines(frame)
    assert len(plans) == 7 * line_dedup.PARTS
    assert not any("Join" in plan for plan in plans)
