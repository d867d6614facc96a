import random

from transitlab.llm import line_dedup


def runs(line):
    return {line[i:i + 5] for i in range(len(line) - 4)}


def similar(a, b):
    return len(runs(a) & runs(b)) >= 0.8 * len(runs(a) | runs(b))


def components(table, lines):
    got = line_dedup.line_components(table("node long, line string", list(enumerate(lines)))).collect()
    return {r["node"]: r["component"] for r in got}


def test_exact_and_near_lines_go_and_others_stay(table):
    rng = random.Random(6)  # made-up words
    line = lambda n=25: " ".join("".join(rng.choices("aeinrstlo", k=6)) for _ in range(n))
    shared, other = line(), line()
    near = shared.replace(shared.split()[7], "change", 1)
    rows = [(1, f"{line()}\n{shared}\n\n- short\n---"), (2, f"{shared}\n{line()}\n\n- short\n---\n{shared}"),
            (3, f"{near}\n{line()}"), (4, other), (5, other), (6, None), (7, ""), (None, other),
            (8, "x" * 30 + "\n" + line(3000)), (8, "another text of this id, with a line")]
    docs = table("doc_id long, text string, node int, line string", [(*r, 0, "") for r in rows])
    got = {(r["_id"], r["_text_hash"]): r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert len(got) == len(rows)
    removed = {}
    for (i, _), r in got.items():
        removed[i] = removed.get(i, 0) + r["n_removed"]
    assert removed == {1: 0, 2: 3, 3: 1, 4: 0, 5: 1, 6: 0, 7: 0, 8: 0, None: 1}
    texts = {r["_id"]: r["kept"] for r in got.values()}
    assert texts[2] == "\n".join([rows[1][1].split("\n")[1], "", "---"])
    assert texts[3] == rows[2][1].split("\n")[1]
    assert texts[5] == "" and texts[6] is None and texts[7] == ""


def test_no_rows(table):
    assert line_dedup.remove_repeated_lines(table("doc_id long, text string", [])).count() == 0


def test_near_copies_among_many_lines_of_one_template(table):
    rng = random.Random(4)  # made-up names
    name = lambda n: "".join(rng.choices("aeinrstlo", k=n))
    lines = [f"photo and text for the evening edition by {name(9)} {name(9)}" for _ in range(60)]
    lines += [line + "s" for line in lines[::6]]
    found = components(table, lines)
    assert not any(similar(a, b) for i, a in enumerate(lines[:60]) for b in lines[:i])
    assert found == {n: i * 6 for i in range(10) for n in (i * 6, 60 + i)}


def test_similar_lines_share_a_bucket_with_and_without_spaces(table):
    rng = random.Random(5)  # made-up lines
    lines = []
    for alphabet in ("aeinrstlo    ", "aeinrstlo/-.", [chr(0x4E00 + i) for i in range(2000)]):
        for _ in range(100):
            line = "x" + "".join(rng.choices(alphabet, k=rng.randrange(60, 160)))
            near = list(line)
            while similar(line, "".join(near)):
                last = "".join(near)
                near[rng.randrange(len(near))] = "z"
            lines += [line, last]
    found = components(table, lines)
    pairs = [i for i in range(0, len(lines), 2) if lines[i] != lines[i + 1]]
    assert len(pairs) > 250
    assert sum(i in found and found[i] == found.get(i + 1) for i in pairs) > 0.99 * len(pairs)
