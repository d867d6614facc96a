import random
import re


from transitlab.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_hits(text, items, length):
    words, hit, found = plain_words(text), set(), set()
    for item, body in items:
        own = plain_words(body)
        size = min(length, len(own))
        for s in range(len(own) - size + 1) if own else ():
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[s:s + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_equals_a_plain_search(table):
    rng = random.Random(3)
    some = lambda n: "".join(rng.choice(["a", "B", "é", "É", "7", "the", "The"]) + rng.choice(
        [" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(i, some(rng.randrange(1, 12))) for i in range(12)]
    items += [(12, "Rare words in order"), (12, "other rare item"), (13, ""), (14, None), (15, "one")]
    texts = ["", None, "...", "rare WORDS in order", "x rare words, in; order other", "One"]
    texts += [some(rng.randrange(40)) for _ in range(150)]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(3, "one", 0, "x"), (3, "one", 0, "x"), (None, "one", 0, "x")]
    out = decontamination.find_items(
        table("doc_id long, text string, n_words int, item string", rows),
        table("item_id int, text string, window int", [(*r, 0) for r in items]), length=4)
    got = sorted((str(r["_id"]), r["n_words"], r["n_hit"], r["items"]) for r in out.collect())
    assert got == sorted((str(r[0]), *plain_hits(r[1], items, 4)) for r in rows)


def test_no_items_and_no_documents(table):
    docs = table("doc_id long, text string", [(1, "a b")])
    none = table("item_id int, text string", [])
    assert [r["n_hit"] for r in decontamination.find_items(docs, none).collect()] == [0]
    assert decontamination.find_items(docs.limit(0), none).where(
        decontamination.contaminated()).count() == 0
