import random

import pytest

from transitlab.llm import mixing, queries


def reshared_targets(sizes, weights=(5, 2, 1), share=1.5, limit=2):
    """Targets by repeated resharing; sizes: {source: words}."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= limit * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = limit * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_and_copies_on_made_up_sources(table):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", "é", "Z", None, "hot", "hot", "hot"]), rng.choice([
        0, 1, 7, 7, 7, rng.randrange(900)]), 1.5, "x") for i in range(3000)]
    rows += [(7, "a", 7, 0.0, ""), (7, "a", 7, 0.0, ""), (None, "b", None, 0.0, None),
             (9000, "empty", 0, 0.0, None)]
    docs = table("doc_id long, source string, words int, target double, _rank string", rows)
    got = mixing.mix(docs, "words").collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, s, n, *_ in rows:
        sizes[s] = sizes.get(s, 0) + (n or 0)
    want = reshared_targets(sizes)
    for s, size in sizes.items():
        own = [r for r in got if r["source"] == s]
        assert {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(want[s])
        assert sum(r["rate"] * r["size"] for r in own) == pytest.approx(want[s], rel=1e-6)
        assert abs(sum(r["copies"] * r["size"] for r in own) - want[s]) <= 4
    assert all(0 <= r["copies"] <= 2 for r in got)
    again = mixing.mix(docs.repartition(7), "words").collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(key, again)) == sorted(map(key, got))


def test_rates_are_exponential_in_the_word_count(table):
    import math
    docs = table("doc_id long, source string, words int",
                 [(i, "a", 10 + i) for i in range(50)] + [(99, "b", 5000)])
    rates = {r["size"]: r["rate"] for r in mixing.mix(docs, "words", weights=(1, 9)).collect()
             if r["source"] == "a" and r["rate"] < 2}
    slopes = {round(math.log(v) / k, 9) for k, v in rates.items()}
    assert len(rates) > 5 and len(slopes) == 1


def test_empty_table(table):
    assert mixing.mix(table("doc_id long, source string, words int", []), "words").count() == 0


def test_mix_of_documents_stays_near_its_targets(spark, sf01):
    rows = queries.source_mix(spark, sf01).groupBy("source_size", "target").sum("taken").collect()
    assert len(rows) == 20
    assert all(abs(r["sum(taken)"] - r["target"]) < 0.02 * r["target"] for r in rows)
