import base64
import hashlib
import os
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlab.llm import byte_pair_codec as codec
from transitlab.llm import queries
from transitlab.llm.token_counts import PIECES


@pytest.fixture(scope="module")
def ranks():
    return codec.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PIECES.pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in map(
                                 str.split, ranks.splitlines())})


#: Texts made up for the test: ties, overlaps, other scripts, white space, long runs.
TEXTS = ["", " ", "aaaaaaa aaaa", "abababab", "Hello world, it's 2025!\n\n  x", "你好，世界 émigré 🙂🙂",
         "<|endoftext|>", "\t\t \r\n" * 5, "ab" * 3000, "word " * 2000, "9" * 5000, "\x00\x01 z"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, table, ranks, library):
    docs = table("id long, text string", [(i, t) for i, t in enumerate([*TEXTS, None, TEXTS[4]])])
    rows = (docs.withColumn("ids", codec.encode(ranks, F.col("text")))
            .select("text", "ids", codec.token_count(F.col("ids")).alias("n"),
                    codec.decode(ranks, F.col("ids")).alias("back")).collect())
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        want = library.encode_ordinary(r["text"] or "")
        assert bytes(r["ids"]) == struct.pack(f"<{len(want)}I", *want)
        assert r["n"] == len(want)
        assert bytes(r["back"]).decode("utf-8") == (r["text"] or "")


@settings(max_examples=200, deadline=None)
@given(words=st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=6),
       tokens=st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25))
def test_any_order_of_ranks_merges_like_one_pair_at_a_time(words, tokens):
    """Ranks in no sensible order: merges can make pairs of lower rank."""
    every = [bytes([b]) for b in range(256)] + [t.encode() for t in tokens]
    # single bytes come last, so that ids and order differ from their codes
    order = {token: (i + len(tokens)) % len(every) for i, token in enumerate(every)}
    vocabulary = codec.Vocabulary("\n".join(
        f"{base64.b64encode(t).decode()} {r}" for t, r in order.items()))

    def plain(word: bytes) -> list[int]:
        parts = [bytes([b]) for b in word]
        while found := [(order[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in order]:
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [order[p] for p in parts]

    want = [plain(word.encode()) for word in words]
    ids, counts = vocabulary.merge([word.encode() for word in words])
    assert ids.tolist() == sum(want, [])
    assert counts.tolist() == list(map(len, want))


def test_every_document_gets_its_ids_and_text_back(spark, tmp_path, table, library):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "an id again"), (50, None)]
    table("doc_id long, text string", rows).withColumn("ids", F.lit("a clashing name")).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = queries.encoded_texts(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        want.append((doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_no_documents(spark, tmp_path, table):
    table("doc_id long, text string", []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.encoded_texts(spark, str(tmp_path)).count() == 0
