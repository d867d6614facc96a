import random
import re

import numpy as np
import pytest

from transitlab.llm import substring_dedup, windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(rows, length):
    """rows in order: words left and their number removed, by looking up every window."""
    seen, out = set(), []
    for _, text in rows:
        words = WORD.findall(text or "")
        hit = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                hit.update(range(i, i + length))
            seen.add(window)
        out.append((len(words), len(hit), " ".join(w for i, w in enumerate(words) if i not in hit)))
    return out


@pytest.mark.parametrize("repeated_ids", [False, True])
def test_equals_plain_removal(table, repeated_ids):
    rng = random.Random(7)
    passage = " ".join(f"p{i}" for i in range(9))
    texts = ["", " \n", "a", passage, f"x {passage}\ty", passage.replace(" ", "\n\n"), "é " * 30]
    texts += ["".join(rng.choice(["a ", "b ", "é\n", "漢 ", passage + " "]) for _ in range(
        rng.randrange(40))) for _ in range(300)]
    rows = [(i * 3 - 100, t) for i, t in enumerate(texts)]
    if repeated_ids:
        rows += [(5, texts[9]), (5, texts[9]), (8, "a b a b a b a b"), (8, None), (None, passage)]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    want = sorted((str(r[0]), *x) for r, x in zip(rows, plain_removal(rows, 5)))
    shuffled = random.Random(1).sample(rows, len(rows))
    docs = table("doc_id long, text string, bucket int, _place int", [(*r, 0, 0) for r in shuffled])
    got = substring_dedup.remove_repeated_windows(docs.repartition(5), length=5).collect()
    assert sorted((str(r["_id"]), r["n_words"], r["n_removed"], r["kept"]) for r in got) == want


def test_empty_table(table):
    assert substring_dedup.remove_repeated_windows(table("doc_id long, text string", [])).count() == 0


def test_packed_numbers_come_back():
    rng = np.random.default_rng(1)
    for top in (1, 255, 256, 2 ** 40, 2 ** 64 - 1):
        x = rng.integers(0, top, 100, dtype=np.uint64, endpoint=True)
        assert (windows.unpack(windows.pack(x)) == x).all()
        assert (windows.unpack_sorted(windows.pack_sorted(np.sort(x))) == np.sort(x)).all()
    ids = rng.integers(-2 ** 62, 2 ** 62, 50)
    assert (windows.unpack_ids(windows.pack_ids(ids)) == ids).all()


def test_word_hash_depends_on_the_bytes_alone():
    text = ("ab " * 100_000 + "long" * 100_000 + " ab long").encode()
    data = np.frombuffer(text, np.uint8)
    starts, ends = windows.word_bounds(data, np.array([0, len(data)]))
    hashes = windows.word_hashes(data, starts, ends)
    assert len(hashes) == 100_003
    assert len(set(hashes[:100_000])) == 1 and hashes[-2] == hashes[0]
    assert len({hashes[0], hashes[-1], hashes[-3]}) == 3
