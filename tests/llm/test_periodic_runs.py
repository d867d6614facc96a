import random

import pytest

from transitlab.llm import periodic_runs, queries


def plain_runs(words):
    """All runs by trying every period."""
    found = {}
    n = len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if length >= max(6, 4 * q):
                found.setdefault((start, length), q)
    return sorted((s, q, m) for (s, m), q in found.items())


def plain_collapse(words, runs):
    dropped = {i for s, q, m in runs for i in range(s + q, s + m)}
    return " ".join(x for i, x in enumerate(words) if i not in dropped)


def made_up_texts(rng, longest, count):
    """Words from small alphabets with repeated passages inside and across each other."""
    for _ in range(count):
        letters = rng.choice(["ab", "abc", "abcdefgh"])
        words = []
        while len(words) < rng.randrange(0, longest):
            passage = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 13, rng.randrange(1, max(2, longest // 5))]))
            words += passage * rng.choice([1, 1, 2, 4, 5, 7]) + passage[:rng.randrange(len(passage))]
        yield words[:longest]


def check(table, texts):
    docs = table("doc_id long, text string, runs int", [(i, t, 7) for i, t in enumerate(texts)])
    got = {r["_id"]: r for r in periodic_runs.find_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split(" ") if text else []
        want = plain_runs(words)
        assert [(r["start"], r["period"], r["length"]) for r in got[i]["runs"]] == want, text[:300]
        assert got[i]["collapsed"] == plain_collapse(words, want)
        assert got[i]["n_words"] == len(words)


def test_runs_equal_trying_every_period(table):
    rng = random.Random(3)
    fixed = [None, "", "a", " ".join("a" * 5), " ".join("a" * 6), " ".join("ab" * 3), " ".join("ab" * 4),
             " ".join("aab" * 9), " ".join("a" * 700), " ".join(["x"] * 6 + ["y"] * 6)]
    check(table, fixed + [" ".join(x) for x in made_up_texts(rng, 60, 300)]
          + [" ".join(x) for x in made_up_texts(rng, 900, 40)])


def test_runs_across_tiles(table, monkeypatch):
    """Tiles small enough that most runs cross several of them."""
    rng = random.Random(4)
    texts = [" ".join(x) for x in made_up_texts(rng, 1200, 60)] + [" ".join("ab" * 500), " ".join("a" * 999)]
    for tile, octaves in ((64, 3), (32, 2)):
        monkeypatch.setattr(periodic_runs, "TILE", tile)
        monkeypatch.setattr(periodic_runs, "SHORT_OCTAVES", octaves)
        fragments = []
        for i, text in enumerate(texts):
            fragments += [row for tiles in periodic_runs._tiles(iter([_arrow(i, text)]))
                          for b in periodic_runs._tile_fragments(iter([tiles]))
                          for row in zip(*(c.to_pylist() for c in b.columns))]
        found = periodic_runs._stitched(table(periodic_runs.FRAGMENTS, fragments)).collect()
        got = {i: set() for i in range(len(texts))}
        for r in found:
            got[r["_place"]].add((r["start"], r["period"], r["length"]))
        for i, text in enumerate(texts):
            assert sorted(got[i]) == plain_runs(text.split(" "))


def _arrow(place, text):
    import pyarrow as pa

    return pa.RecordBatch.from_arrays([pa.array([place]), pa.array([text])], names=["_place", "_text"])


def test_very_long_text(table):
    rng = random.Random(5)
    passage = [str(rng.randrange(10 ** 9)) for _ in range(30_000)]
    words = ["head"] + passage * 5 + ["x"] * 20_000 + ["tail"]
    found = periodic_runs.find_runs(table("doc_id long, text string", [(1, " ".join(words))])).first()
    assert [tuple(r) for r in found["runs"]] == [(1, 150_000, 30_000), (150_001, 20_000, 1)]
    assert found["collapsed"] == " ".join(["head", *passage, "x", "tail"])


def test_sequences_that_fool_running_sums_have_no_runs(table):
    """Words in an order whose halves differ everywhere and yet have equal sums."""
    words = ["ab"[bin(i).count("1") % 2] for i in range(1 << 14)]
    found = periodic_runs.find_runs(table("doc_id long, text string", [(1, " ".join(words))])).first()
    assert found["runs"] == []


def test_ids_that_repeat_and_no_rows(table):
    rows = [(None, "a a a a a a a"), (1, "b b b b b b"), (1, "b b b b b b"), (1, "c")]
    got = queries.repeated_passages(table("doc_id long, text string", rows)).collect()
    assert sorted((str(r["doc_id"]), r["n_runs"], r["length"], r["exponent_milli"]) for r in got if r["length"]) == [
        ("1", 1, 6, 6000), ("1", 1, 6, 6000), ("None", 1, 7, 7000)]
    assert len(got) == 4
    assert queries.repeated_passages(table("doc_id long, text string", [])).count() == 0


@pytest.mark.parametrize("runs, best", [
    ([(0, 8, 2), (9, 12, 3), (30, 9, 2)], (30, 9, 2)), ([(5, 8, 2), (2, 12, 3), (2, 8, 2)], (2, 8, 2)), ([], None)])
def test_greatest_run(table, runs, best):
    docs = table("runs array<struct<start: bigint, length: bigint, period: bigint>>", [(runs,)])
    got = docs.select(periodic_runs.greatest_run(docs["runs"]).alias("r")).first()["r"]
    assert (tuple(got) if got else None) == best
