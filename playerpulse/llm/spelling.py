"""Spelling variants: frequent words that differ by one character, and the form each stands for.

Asymmetric q-chunks find the pairs. The shorter word of a pair (either, if they
are equally long) is cut into two disjoint chunks that cover it. One edit leaves
one chunk whole, and in the other word that chunk stands at its own place or,
behind an inserted character, one place further on. The other word therefore
offers its positional grams as keys; those at places where no chunk could meet
them are not made. Words that share a key are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.tables import stored

#: Maximal runs of these characters are words.
LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form must be at least this many times as frequent as its variant.
DOMINANCE = 2
#: Chunks of one key that are compared in one cell.
CELL_ROWS = 5_000

_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_runs(docs: DataFrame) -> DataFrame:
    """doc_id and ``word`` of every run of letters in the whole texts of ``docs`` (doc_id, text).

    Only A to Z are lower-cased. Null texts have no words.
    """
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    # ``lower`` is much faster than ``translate``, but would change accented capitals too.
    lowered = F.when(F.col("word").rlike("[À-Þ]"), F.translate("word", _A_TO_Z, _A_TO_Z.lower()))
    return found.withColumn("word", lowered.otherwise(F.lower("word")))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Each ``word`` of at least ``min_length`` characters with its number of rows ``n``, if that is ``min_count`` or more."""
    long = words.where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _first_chunk(length: Column) -> Column:
    return F.ceil(length / 2).cast("int")


def near_pairs(words: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Every pair (a, n_a, b, n_b) of distinct ``words`` (word, n) that differ by one inserted, deleted or replaced character.

    Each pair occurs once. A key with more than ``cell_rows`` chunks is dealt into
    cells of that size, each of which meets all grams of the key.
    """
    size = F.length("word")

    def key(chunked: Column, part: int, text: Column) -> Column:
        return F.struct(chunked.alias("size"), F.lit(part).alias("part"), text.alias("gram"))

    half = _first_chunk(size)
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(F.array(
        key(size, 1, F.substring("word", F.lit(1), half)), key(size, 2, F.substring("word", half + 1, size)))).alias("key"))
    # The grams as long as the chunks of words with ``size - shift`` characters, at the chunks' places.
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(F.array(*[g for shift in (0, 1) for g in (
        key(size - shift, 1, F.substring("word", F.lit(1), _first_chunk(size - shift))),
        key(size - shift, 2, F.substring("word", _first_chunk(size - shift) + 1 + shift, size)))])).alias("key"))

    heavy = chunks.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > cell_rows)
    heavy = stored(heavy.select("key", F.ceil(F.col("rows") / cell_rows).cast("int").alias("cells")), "heavy-chunks")
    cells = F.coalesce("cells", F.lit(1))
    chunks = chunks.join(heavy, "key", "left").withColumn("cell", F.pmod(F.xxhash64("a"), cells).cast("int")).drop("cells")
    grams = grams.join(heavy, "key", "left").withColumn("cell", F.explode(F.sequence(F.lit(0), cells - 1))).drop("cells")

    half = _first_chunk(F.length("a"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    # Where both chunks are kept, the first one reports the pair.
    first = (F.col("key.part") == 1) | (F.substring("a", F.lit(1), half) != F.substring("b", F.lit(1), half))
    near = chunks.join(grams, ["key", "cell"]).where(once & first & (F.levenshtein("a", "b", 1) == 1))
    return near.select("a", "n_a", "b", "n_b")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it, for every row of ``forms`` (word, form) without cycles.

    Each round doubles the steps taken, so the rounds grow with the logarithm of the longest chain.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("__word"), F.col("root").alias("__root"))
        step = reached.join(further, F.col("root") == F.col("__word"), "left")
        moved = stored(step.select("word", F.coalesce("__root", "root").alias("root"),
                                   F.col("__root").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``words`` (distinct word, n) with n_near, form, form_n and root.

    ``n_near`` counts the words that differ by one character. The most frequent
    of them (ties: the first in code-point order) is the word's ``form`` if it is
    at least ``dominance`` (2 or more) times as frequent as the word, else form
    and form_n are null. ``root`` is the word reached by following forms to the
    last. Other columns of ``words`` are left out; no words give no rows.
    """
    if dominance < 2:
        raise ValueError(f"dominance is {dominance}; below 2 two words could be each other's form")
    words = stored(words.select("word", "n"), "counted-words")
    pairs = stored(near_pairs(words), "near-words")
    links = pairs.selectExpr("a as word", "b as other", "n_b as other_n").union(pairs.selectExpr("b", "a", "n_a"))
    near = links.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    chosen = -F.col("best.minus_n") >= dominance * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(chosen, F.col("best.other")).alias("form"), F.when(chosen, -F.col("best.minus_n")).alias("form_n")), "word-forms")
    roots = follow_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
