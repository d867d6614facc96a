import math
import random
from collections import Counter

import pytest

from transitlab.llm import language_model


def test_probabilities_after_a_context_add_up_to_one(table):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    weights = [1 / (i + 1) ** 1.3 for i in range(26)]
    rows = [(i, " ".join(rng.choices(letters, weights, k=rng.randrange(30)))) for i in range(150)]
    rows += [(900, "A once"), (901, None), (902, "")]
    docs = table("doc_id long, text string, w int", [(*r, 0) for r in rows])
    model = language_model.fit(docs)
    counts = Counter(w for _, t in rows for w in [*(t or "").lower().split(), ""])
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))

    probes = [(0, ""), (1, "b")]  # a text's score less that of its start is one token's
    vocabulary = [w for w in counts if w] + ["neverseen"]
    probes += [(10 + i, f"b {w}") for i, w in enumerate(vocabulary)]
    probes += [(1000 + i, w) for i, w in enumerate(vocabulary)]
    got = {r["_id"]: r for r in language_model.score(
        model, table("doc_id long, text string", probes + probes[:1])).collect()}
    total = 10 ** got[0]["score"]  # the first token is the end, or one of the words
    ends = {r["_id"]: r["score"] for r in got.values()}
    base = {i: sum(math.log10((counts[w] + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                   for w in [*t.split(), ""]) for i, t in probes}
    assert all(r["base_score"] == pytest.approx(base[i]) for i, r in got.items())
    tables = docs.sparkSession.read.parquet
    pairs = tables(f"{model.path}/pairs").collect()
    single = {r["w"]: r["p"] for r in tables(f"{model.path}/words").collect()}
    assert sum(single.values()) + model.unknown == pytest.approx(1)
    for c in tables(f"{model.path}/contexts").collect():
        seen = {r["w"]: r["kept"] / c["size"] for r in pairs if r["v"] == c["v"]}
        rest = sum(p for w, p in single.items() if w not in seen) + model.unknown
        assert sum(seen.values()) + c["backoff"] * rest == pytest.approx(1)
    assert 0 < total < 1 and all(s < 0 for s in ends.values())


def test_unseen_word_after_a_frequent_context_lowers_the_score(table):
    rows = [(i, "a b") for i in range(20)] + [(100 + i, "c") for i in range(20)]
    model = language_model.fit(table("doc_id long, text string", rows))
    probes = table("doc_id long, text string", [(0, "a b"), (1, "a c"), (2, "a neverseen")])
    score = {r["_id"]: r["score"] for r in language_model.score(model, probes).collect()}
    assert score[2] < score[1] < score[0] - 1
