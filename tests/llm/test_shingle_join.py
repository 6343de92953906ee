"""Components of near-copies against a comparison of all pairs.  All texts are made up."""

import random

from lookalike.llm import shingle_join


def expected_components(rows, size, percent):
    """The smallest id that each document reaches over links."""
    sets = {}
    for doc, text in rows:
        words = text.lower().split()
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    least = {doc: doc for doc in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != least[b]
            least[a] = least[b] = low
    return {doc: (len(sets[doc]), least[doc]) for doc in sets}, len(links)


def made_up_rows():
    """Two large groups whose members link with some of the others only, unrelated texts and copies."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(2000)]
    texts = []
    for most in (5, 9):
        base = rng.choices(words, k=150)
        for _ in range(70):
            near = list(base)
            for _ in range(rng.randint(0, most)):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near))
    texts += [" ".join(rng.choices(words[:60], k=rng.randint(1, 40))) for _ in range(60)]
    texts += [texts[3], texts[3].upper(), "Two words", "two  WORDS", "same " * 700, "same " * 90, "", " \n"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_of_large_groups_equal_all_pairs(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n long, few string").repartition(4)
    for size, percent in ((4, 85), (5, 80)):
        expected, links = expected_components(rows, size, percent)
        assert links > 500
        found = shingle_join.near_duplicates(frame, size, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
