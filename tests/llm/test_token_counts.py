import os
import random

import pytest
from pyspark.sql import functions as F

from transitlab.llm import token_counts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    if not os.path.exists(FILE):
        pytest.skip("no vocabulary file")
    t = tokenizers.Tokenizer.from_file(FILE)
    return lambda text: len(t.encode(text, add_special_tokens=False).ids)


def test_counts_equal_the_library(table, library):
    rng = random.Random(1)
    letters = "aeht 'sdlmn.,!?\n\t\r  019é漢🙂  \u0085\u001c​́ßЖ²½_|<>"
    texts = ["", "a", " ", "\n\n a", "x<|endoftext|>y", "<|endoftext|><|endoftext|> z", "<|endoftext",
             "we'll they've I'm 'S", "a" * 3000, "ab " * 5000, "!" * 999, " " * 2000 + "x",
             *("".join(rng.choices(letters, k=rng.randrange(1, 80))) for _ in range(3000))]
    docs = table("i int, text string", [*enumerate(texts), (-1, None)])
    counts = token_counts.count_tokens(token_counts.read_vocabulary(FILE), F.col("text"))
    got = {r[0]: r[1] for r in docs.select("i", counts).collect()}
    assert got.pop(-1) == 0
    wrong = [(texts[i], n, library(texts[i])) for i, n in got.items() if n != library(texts[i])]
    assert not wrong, wrong[:5]


def test_counts_equal_the_library_on_documents(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = token_counts.count_tokens(token_counts.read_vocabulary(FILE), F.col("text"))
    for text, n in docs.select("text", counts).collect():
        assert n == library(text or "")
