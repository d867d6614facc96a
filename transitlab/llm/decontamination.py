"""Benchmark passages inside documents, found by a prefix-filtered join.

A benchmark item is cut into windows of a fixed number of words. A document that
holds a window holds each of its words, so it is enough to look for one of them:
the one that is rarest in the documents. Documents' words are joined with these
necessary words; where one matches, its place in the window says where the
window would start. Candidates that would stick out of the document fall away,
and the others are compared word by word.

Everything is column expressions and joins. The windows are broadcast in blocks
of a fixed number; a larger benchmark takes more passes over the documents.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlab.llm.texts import join_keys
from transitlab.session import checkpoint_root

#: All but ASCII letters and digits and what lies beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_WINDOWS = 100_000


def item_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _token(word: Column) -> Column:
    """Number of a word in any case, to find candidates by."""
    return F.xxhash64(F.lower(word))


def _plain(words: Column) -> Column:
    """Words in one text with A-Z lower-cased, to compare exactly."""
    return F.translate(F.array_join(words, " "), ascii_uppercase, ascii_lowercase)


def _windows(items: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """(item, window, tokens): every window of every item; an item of fewer
    words is one window."""
    words = items.select(F.col(item_id).cast("string").alias("item"),
                         item_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    cut = words.select("item", F.explode(F.transform(
        starts, lambda s: F.slice("words", s, length))).alias("words"))
    return cut.select("item", _plain(F.col("words")).alias("window"),
                      F.transform("words", _token).alias("tokens")).distinct()


def find_items(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text",
               length: int = 13) -> DataFrame:
    """Benchmark words in every document: (_id, _text_hash, n_words, n_hit, items).

    ``n_hit`` counts the document's words inside any window of an item, ``items``
    lists the ids of those items as sorted text. NULL and empty texts have no
    words and match nothing. Repeated rows each get their own result, and items
    that share an id count as one.
    """
    checkpoint_root(docs.sparkSession)
    key = (F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_text_hash"))
    split = docs.select(*key, item_words(F.col(text)).alias("words"))
    placed = split.select("*", F.posexplode("words").alias("at", "word")).withColumn(
        "token", _token(F.col("word")))

    windows = _windows(items, item_id, item_text, length).checkpoint()
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    block = lambda i: windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i)
    found = []
    for i in range(blocks):
        tokens = block(i).select(F.explode("tokens").alias("token")).distinct()
        counts = placed.select("token").join(F.broadcast(tokens), "token").groupBy("token").count()
        # a window with a word that no document has can't occur, and falls out here
        rarest = (block(i).select("item", "window", F.size("tokens").alias("size"),
                                  F.posexplode("tokens").alias("offset", "token"))
                  .join(F.broadcast(counts), "token", "left")
                  .groupBy("item", "window", "size")
                  .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token",
                                      "offset")).alias("rare"))
                  .where("rare.count > 0")
                  .select("item", "window", "size", "rare.token", "rare.offset"))
        start = F.col("at") - F.col("offset")
        found.append(
            placed.join(F.broadcast(rarest), "token")
            .where((start >= 0) & (start + F.col("size") <= F.size("words")))
            .where(_plain(F.slice("words", start + 1, F.col("size"))) == F.col("window"))
            .select("_id", "_text_hash", "item", F.struct(start.alias("start"), "size").alias("span")))
    spans = reduce(DataFrame.union, found).groupBy("_id", "_text_hash").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"))

    def cover(state: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        new = F.greatest(end - F.greatest(state["end"], span["start"]), F.lit(0))
        return F.struct(F.greatest(state["end"], end).alias("end"), (state["hit"] + new).alias("hit"))

    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")), cover)
    hits = spans.select("_id", "_text_hash", covered["hit"].cast("long").alias("n_hit"), "items")
    sizes = split.select("_id", "_text_hash", F.size("words").cast("long").alias("n_words"))
    return join_keys(sizes, hits, "_id", "_text_hash", how="left").select(
        "_id", "_text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` belongs to benchmark items."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
