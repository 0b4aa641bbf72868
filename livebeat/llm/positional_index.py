"""Find test passages in training texts with a positional inverted index.

The index holds one posting (term, document, place) for each word of a training
text that any test item uses. A test window is looked up from its rarest term:
that term's postings, moved back by the term's place in the window, are the
possible starts; the list of the second rarest term thins them out, and the
lists of all terms confirm them. Everything runs as joins and sums, so no task
holds a whole list, however frequent a word is.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from livebeat.llm.common import documents
from livebeat.session import stored

WINDOW_WORDS = 10
# Runs of ASCII characters other than digits and letters part words; texts are
# in lower case by then.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Stands after the last word of each document, so that its length is in the index too.
END = ""


def words(text: Column) -> Column:
    """Words of a text with A to Z in lower case; an empty array for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BETWEEN_WORDS), "")


def test_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every run of ``size`` words of the items (item_id, text), as (item_id, window).

    A shorter item is one window of all its words; one without words has none.
    """
    split = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (split.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), size).alias("window")).distinct())


def index_terms(windows: DataFrame) -> DataFrame:
    """A number for each word of the windows, and for the end mark."""
    terms = windows.select(F.explode("window").alias("word")).distinct()
    end = windows.sparkSession.createDataFrame([(END,)], "word string")
    return stored(terms.unionByName(end).withColumn("term", F.monotonically_increasing_id()), "index-terms")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc, place, doc_id) of all ``docs`` (doc_id, text) for the given terms.

    ``doc`` numbers the rows, so repeated rows and ids stay apart. The end mark's
    posting has the document's number of words as its place, and alone its id.
    """
    placed = (docs.select("doc_id", F.monotonically_increasing_id().alias("doc"), words(F.col("text")).alias("words"))
              .select("doc_id", "doc", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("place", "word")))
    return stored(placed.join(terms, "word").select(
        "term", "doc", "place", F.when(F.col("word") == END, F.col("doc_id")).alias("doc_id")), "postings")


def order_by_rarity(windows: DataFrame, terms: DataFrame, index: DataFrame) -> DataFrame:
    """One row per term of each different window: (window_id, rank, term, shift, size).

    Rank 1 is the window's rarest term in the index; ``shift`` is its place in the window.
    Windows with a term that no document holds are left out. The table is stored, so
    that its size is known when the index is joined with it.
    """
    frequency = terms.join(index.groupBy("term").count(), "term")
    placed = windows.select("window_id", F.size("window").alias("size"), F.posexplode("window").alias("shift", "word"))
    window = Window.partitionBy("window_id")
    return stored(placed.join(frequency, "word")
            .withColumn("rank", F.row_number().over(window.orderBy("count", "shift")))
            .withColumn("held", F.count(F.lit(1)).over(window)).where(F.col("held") == F.col("size"))
            .select("window_id", "rank", "term", "shift", "size"), "ordered-terms")


def find_windows(index: DataFrame, ordered: DataFrame, reach: int = 0) -> DataFrame:
    """Places (window_id, doc, start, size) where the index holds all terms of a window.

    With ``reach`` 0 these are exact phrases. A larger one also finds windows
    whose words each stand up to so many places off their own, counted from
    the rarest term.
    """
    first = ordered.where(F.col("rank") == 1)
    # A window of one word has no second term: its first one is looked up again.
    second = ordered.where(F.col("rank") == F.least(F.lit(2), F.col("size"))).select(
        "window_id", F.col("term").alias("next_term"), F.col("shift").alias("next_shift"))
    around = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))

    starts = (index.join(first.join(second, "window_id"), "term")
              .withColumn("start", F.col("place") - F.col("shift")).where(F.col("start") >= -reach)
              .select("window_id", "doc", "start", "size", F.col("next_term").alias("term"),
                      F.col("next_shift").alias("shift"), around.alias("off"))
              .withColumn("place", F.col("start") + F.col("shift") + F.col("off")))
    second_lists = index.join(second.select(F.col("next_term").alias("term")), "term", "left_semi")
    thinned = stored(starts.join(second_lists.select("term", "doc", "place"), ["term", "doc", "place"], "left_semi")
                     .select("window_id", "doc", "start", "size").distinct(), "possible-places")

    wanted = (thinned.join(ordered.select("window_id", "term", "shift"), "window_id")
              .select("*", around.alias("off")).withColumn("place", F.col("start") + F.col("shift") + F.col("off")))
    possible = stored(thinned.select("doc").distinct(), "possible-documents")
    lists = index.join(possible, "doc", "left_semi").select("term", "doc", "place")
    found = wanted.join(lists, ["term", "doc", "place"])
    if reach:
        found = found.select("window_id", "doc", "start", "size", "shift").distinct()
    return (found.groupBy("window_id", "doc", "start", "size").count()
            .where(F.col("count") == F.col("size")).drop("count"))


def find_leaks(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """What each document of ``docs`` (doc_id, text) holds of the test ``items`` (item_id, text).

    Returns one row per input row: doc_id, its number of words, the number of
    words inside any occurrence of a test window, and the sorted ids (text) of
    the items whose windows occur. Repeated rows and ids each get their own row.
    A null or empty text has no words. Items without words match nothing, those
    without an id count as the empty id, and copies of an item are named each by
    its id. Other columns are ignored; an empty table of items leaves every document clean.
    """
    item_windows = stored(test_windows(items, size), "test-windows")
    windows = stored(item_windows.select("window").distinct()
                     .withColumn("window_id", F.monotonically_increasing_id()), "different-windows")
    terms = index_terms(windows)
    index = build_index(docs, terms)
    found = stored(find_windows(index, order_by_rarity(windows, terms, index)), "found-windows")

    last = F.col("start") + F.col("size") - 1
    hit = (found.select("doc", F.explode(F.sequence("start", last)).alias("place")).distinct()
           .groupBy("doc").agg(F.count("*").alias("n_hit")))
    named = (found.select("doc", "window_id").distinct().join(windows, "window_id").join(item_windows, "window")
             .groupBy("doc").agg(F.array_sort(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))))
                                 .alias("items")))
    ends = index.join(terms.where(F.col("word") == END), "term", "left_semi")
    return (ends.join(hit.join(named, "doc"), "doc", "left")
            .select("doc_id", F.col("place").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document of the table ``documents`` for passages of the table ``benchmark``."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_leaks(documents(spark, folder), items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
