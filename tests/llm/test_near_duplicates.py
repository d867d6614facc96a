import random
import re

from transitlab.llm import near_duplicates
from transitlab.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def roots(nodes, links):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


def shingle_set(text, length=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1)))


def test_components_equal_union_find(table):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(230)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(2000 + i, 2100) for i in range(60)] + [(5, 5)]
    got = {r["node"]: r["component"] for r in components(table("a long, b long", links)).collect()}
    want = roots({n for pair in links for n in pair}, links)
    assert all(want[n] == c for n, c in got.items())
    assert {n for a, b in links if a != b for n in (a, b)} == set(got)


def test_size_estimates_do_not_grow_with_the_rounds(table, capsys):
    chain = [(i, i + 1) for i in range(40)]
    components(table("a long, b long", chain)).explain("cost")
    sizes = re.findall(r"sizeInBytes=(\S+) (\w+)", capsys.readouterr().out)
    assert sizes and all(unit in ("B", "KiB") and float(size) < 1024 for size, unit in sizes)


def test_equals_all_pairs(table):
    rng = random.Random(8)  # made-up words
    word = lambda: "".join(rng.choices("aeinrst", k=5))
    texts = ["", None, " ", "a", "A", "a b c", "a b c d", "A b\nc"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([30, 80, 300]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    sets = {i: shingle_set(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    got = near_duplicates.near_duplicates(
        table("doc_id long, text string, node int, kept int", [(*r, 0, 0) for r in rows])).collect()
    assert sorted((r["_id"], r["n_shingles"], r["component"], r["kept"]) for r in got) == sorted(
        (i, len(s), want[i], want[i] == i) for i, s in sets.items())


def test_repeated_ids_and_no_rows(table):
    docs = table("doc_id long, text string", [(1, "a b"), (1, "a b"), (None, "a b"), (2, None)])
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((str(r["_id"]), r["kept"]) for r in got) == [
        ("1", False), ("1", True), ("2", True), ("None", False)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_similar_pair_in_a_family_of_less_similar_texts(table):
    rng = random.Random(3)  # made-up words
    word = lambda: "".join(rng.choices("aeinrst", k=6))
    template = [word() for _ in range(200)]
    rows = []
    for i in range(50):  # two texts of the family share about 0.7 of their shingles
        own = list(template)
        for at in range(4):
            own[rng.randrange(200)] = word()
        rows.append((i, " ".join(own)))
    for i in range(0, 50, 10):
        rows.append((1000 + i, rows[i][1] + " " + word()))
    sets = {i: shingle_set(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    assert len(set(want.values())) > 40
    got = near_duplicates.near_duplicates(table("doc_id long, text string", rows)).collect()
    assert {r["_id"]: r["component"] for r in got} == want
