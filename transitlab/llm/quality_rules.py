"""Rules that decide which documents are worth keeping.

Plain measures of a text find the clear failures: too few words, or too much of
the text repeating itself. For the rest, a text is compared with trusted text.
Single words and pairs of neighbours are hashed into a fixed number of cells,
and two multinomials over the cells are estimated, one from the trusted
documents and one from all of them. The mean log-likelihood ratio over a text's
words and pairs says which it resembles; below a threshold the text is dropped.

All of it is column expressions over whole texts. The only shared state is one
weight per cell, whose number is fixed.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlab.llm.texts import words

CELLS = 1 << 15
LEAST_SCORE = -0.055
SYMBOLS = "[#*$%&|<>]"
RUN = 3


def _cell(number: Column, cells: int) -> Column:
    return F.pmod(number, F.lit(cells)).cast("int")


def _once(value: Column) -> Column:
    """``value`` as a generated row. Filters on it stay above it; pushed below,
    they would compute the arrays it is made from anew for every element."""
    return F.explode(F.array(value))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    and the words' hashes ``_words``. NULL has no words.

    For the words in repeated runs of three, each run's hash shares a number
    with its place, which takes as many low bits as the text's length needs.
    Sorting the numbers brings equal runs together.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "*", words(F.col(text)).alias("_split"),
        (F.char_length(content) - F.char_length(F.regexp_replace(content, SYMBOLS, "")))
        .cast("long").alias("n_symbols"),
        lines.alias("_lines"))
    hashed = split.select(
        *docs.columns, "n_symbols", F.transform("_split", lambda w: F.xxhash64(w)).alias("_words"),
        F.size("_split").cast("long").alias("n_words"),
        F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(F.size("_split")))).alias("_high"),
        F.char_length(F.array_join("_split", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))

    hashes, runs, starts, high = F.col("_words"), F.col("_runs"), F.col("_starts"), F.col("_high")
    placed = hashed.withColumn("_runs", F.sort_array(F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (RUN - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))
        .bitwiseAND(high).bitwiseOR(i.cast("long")))))
    # beyond either end there is no neighbour, and NULL counts as different
    same = lambda x, i: x.bitwiseXOR(F.get(runs, i)).bitwiseAND(high) == 0
    repeated = placed.withColumn("_starts", F.sort_array(F.transform(
        F.filter(runs, lambda x, i: same(x, i - 1) | same(x, i + 1)),
        lambda x: x - x.bitwiseAND(high))))
    whole = F.lit(RUN).cast("long")
    covered = F.transform(starts, lambda p, i: F.least(
        whole, F.coalesce(F.get(starts, i + 1) - p, whole)))
    return repeated.withColumn("n_repeat_words", _once(F.aggregate(
        covered, F.lit(0).cast("long"), lambda a, x: a + x))).drop("_starts", "_runs", "_high")


def cell_weights(docs: DataFrame, trusted: DataFrame, *, doc_id: str = "doc_id",
                 text: str = "text", cells: int = CELLS) -> list[float]:
    """Log ratio of each cell's share in trusted text to its share in all text.

    ``trusted`` has the trusted documents' ids in column ``_id``. Every word and
    pair of every document counts. Trusted text starts with half a count per
    cell, spread like all text. What reaches the driver is one number per cell.
    Without trusted text all weights are 0.
    """
    # texts are split after the join; as arrays of words they take twice the space
    flagged = docs.select(F.col(doc_id).alias("_key"), F.col(text).alias("_text")).join(
        # the ids grow with the corpus, so they are never broadcast
        trusted.select("_id", F.lit(1).alias("_trusted")).distinct().hint("merge"), F.col("_key") == F.col("_id"), "left"
    ).select("_trusted", words(F.col("_text")).alias("_split"))
    # every word beside the next one; the last has none
    beside = flagged.select("_trusted", F.inline(F.arrays_zip(
        F.col("_split").alias("word"), F.slice("_split", 2, F.greatest(F.size("_split"), F.lit(1))).alias("next"))))
    first, second = F.xxhash64("word"), F.xxhash64("next")
    cell = F.explode(F.array(_cell(first, cells), F.when(
        F.col("next").isNotNull(), _cell(F.xxhash64(first, second), cells)))).alias("_cell")
    found = beside.select("_trusted", cell).where("_cell IS NOT NULL").groupBy("_cell").agg(
        F.count("*").alias("n"), F.count("_trusted").alias("good")).collect()
    everything, target = ({r["_cell"]: r[k] for r in found} for k in ("n", "good"))
    n_all, n_target, prior = sum(everything.values()), sum(target.values()), cells / 2
    if not n_target:
        return [0.0] * cells
    return [log((target[c] * n_all / everything[c] + prior) / (n_target + prior))
            if c in everything else 0.0 for c in range(cells)]


def judge(docs: DataFrame, weights: list[float], *, text: str = "text",
          least_words: int = 50, most_repeated: float = 0.5,
          least_score: float = LEAST_SCORE) -> DataFrame:
    """Every row of ``docs`` as ``_row`` with its measures and the verdict.

    ``base_failed`` marks fewer than ``least_words`` words or more than the share
    ``most_repeated`` of them in repeated runs; ``score`` is the mean log ratio of
    the text's cells, 0 for a text without words; ``kept`` needs a pass and a
    score of ``least_score`` at least.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"))
    # as one text the weights are a single constant, not a column for each
    ratio = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    weight = lambda number: F.get(ratio, _cell(number, len(weights)))
    hashes = F.col("_words")
    sums = F.transform(hashes, lambda h, i: weight(h) + F.when(
        i + 1 < F.col("n_words"), weight(F.xxhash64(h, F.get(hashes, i + 1)))).otherwise(0.0))
    measured = measures(rows, "_text").drop("_text").withColumn("score", _once(F.coalesce(
        F.try_divide(F.aggregate(sums, F.lit(0.0), lambda a, x: a + x), 2 * F.col("n_words") - 1), F.lit(0.0)))).drop("_words")
    failed = (F.col("n_words") < least_words) | (
        F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)))
