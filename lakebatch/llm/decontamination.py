"""Find benchmark passages in documents by winnowed fingerprints, then extend the hits.

A passage counts as leaked when ``WINDOW`` consecutive words of a benchmark item stand in a document.
Of every three neighbouring runs of eight words, which span ``WINDOW`` words, the smallest hash is kept
as a fingerprint. The choice depends on those words alone, so a document and an item that share the
words share the fingerprint: no leak of full length is missed, while half of the runs leave no row.
Documents that share a fingerprint with an item are then compared with it window by window.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakebatch.llm.words import let, with_later, words
from lakebatch.session import checkpoint_dir

WINDOW = 10


def _fingerprints(tokens: Column) -> Column:
    runs = F.transform(tokens, lambda w: F.xxhash64(w))
    for distance in (1, 2, 4):  # runs of two, four, then eight words
        runs = with_later(runs, distance, lambda a, b: F.xxhash64(a, b))
    smallest = runs
    for _ in range(2):
        smallest = with_later(smallest, 1, lambda a, b: F.least(a, b))
    return let(smallest, lambda a: F.array_distinct(F.slice(a, 1, F.greatest(F.size(a) - (WINDOW - 1), F.lit(0)))))


def _windows(tokens: Column, length: Column) -> Column:
    """Hashes of all runs of ``length`` words (``length`` at least 1)."""
    return F.when(F.size(tokens) >= length, F.transform(
        F.sequence(F.lit(1), F.size(tokens) - length + 1), lambda i: F.xxhash64(F.slice(tokens, i, length))
    )).otherwise(F.array().cast("array<bigint>"))


def _covered(tokens: Column, suspect: Column) -> Column:
    """Positions of the words inside any window of the item; some may repeat."""
    return F.flatten(F.transform(
        _windows(tokens, suspect["length"]),
        lambda w, i: F.when(F.array_contains(suspect["windows"], w), F.sequence(i, i + suspect["length"] - 1))
        .otherwise(F.array().cast("array<int>")),
    ))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document, repeated rows included: (``id``, ``text_key``, ``n_words``, ``n_hit``, ``items``).

    A window is ``WINDOW`` consecutive item words; an item of fewer words is one window, an item
    without words has none. ``n_hit`` counts the document's words inside any occurrence of a window
    and ``items`` lists the ids of the items found, sorted as strings. ``text_key`` is
    ``xxhash64`` of the text. Null and empty texts have no words. Items with a null id mark words but
    are not listed.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("tokens"))
    items = items.where(F.size("tokens") > 0).withColumn("length", F.least(F.size("tokens"), F.lit(WINDOW)))
    items = items.select("item", "tokens", "length", F.xxhash64("tokens", "item").alias("item_key")).distinct()
    short = items.where(F.col("length") < WINDOW)
    short_lengths = [n for (n,) in short.select("length").distinct().collect()]

    marked = texts.select("id", "text_key", let(words(F.col("text")), lambda t: F.struct(
        F.size(t).cast("long").alias("n_words"), _fingerprints(t).alias("marks"),
        # items too short for a fingerprint are looked up as a whole
        F.concat(F.array().cast("array<bigint>"), *[_windows(t, F.lit(n)) for n in short_lengths]).alias("runs"),
    )).alias("found")).select("id", "text_key", "found.*").checkpoint()
    wanted = items.where(F.col("length") == WINDOW).select("item_key", F.explode(_fingerprints(F.col("tokens"))).alias("mark"))
    pairs = marked.select("text_key", F.explode("marks").alias("mark")).join(wanted, "mark").select("text_key", "item_key")
    if short_lengths:
        whole = short.select("item_key", F.xxhash64("tokens").alias("mark"))
        runs = marked.select("text_key", F.explode("runs").alias("mark"))
        pairs = pairs.unionByName(runs.join(whole, "mark").select("text_key", "item_key"))

    windows = items.select("item_key", "item", "length", _windows(F.col("tokens"), F.col("length")).alias("windows"))
    suspects = pairs.distinct().join(windows, "item_key").groupBy("text_key").agg(
        F.collect_list(F.struct("item", "length", "windows")).alias("suspects")
    )
    # copies are merged before the shuffle and compared once
    distinct_texts = texts.groupBy("text_key").agg(F.any_value("text").alias("text"))
    hits = let(words(F.col("text")), lambda t: F.filter(
        F.transform("suspects", lambda s: F.struct(s["item"].alias("item"), _covered(t, s).alias("covered"))),
        lambda h: F.size(h["covered"]) > 0,
    ))
    leaks = distinct_texts.join(suspects, "text_key").select("text_key", let(hits, lambda h: F.struct(
        F.size(F.array_distinct(F.flatten(F.transform(h, lambda x: x["covered"])))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact(F.transform(h, lambda x: x["item"])))).alias("items"),
    )).alias("leak")).select("text_key", "leak.*")
    return marked.select("id", "text_key", "n_words").join(leaks, "text_key", "left").select(
        "id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, all columns as they are."""
    found = contamination(docs.select(text_col, F.lit(None).cast("long").alias("row")), benchmark, "row", text_col)
    leaked = found.where("n_hit > 0").select(F.col("text_key").alias("leaked_key")).distinct().alias("leaks")
    key = F.xxhash64(F.coalesce(F.col(f"d.{text_col}"), F.lit("")))
    return docs.alias("d").join(leaked, key == F.col("leaks.leaked_key"), "left_anti")
