"""Benchmark passages in documents: an exact window search as a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a window is a set
of short shingles with their places. A document can hold a window only if it
holds all of its shingles, so the rarest one is enough to find candidates: each
document place of that shingle tells where the window would start. Candidates
that stick out of the document are dropped, and the others are verified shingle
by shingle at their exact places. Shingles are compared by 64-bit hashes.

Words are runs of letters, digits and non-ASCII characters; A to Z count as a
to z. An item with fewer words than a window is one window; one without words
has none. Null texts have no words. Repeated rows get equal results; documents
that share an id share what is found in any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.llm.corpus import documents, stored
from inkstone.sources.tables import read_table

WINDOW, SHINGLE = 10, 3
#: Most benchmark shingles that are sent to every task; a larger benchmark is joined by shuffling.
SENT_SHINGLES = 1_000_000

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def words_of(text: Column) -> Column:
    """The words of a text, with only A to Z in lower case."""
    plain = F.octet_length(text) == F.length(text)
    return _split(F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)))


def _shingle(words: str, i: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, i + k) for k in range(size)), F.lit(size))


def _places(count: Column) -> Column:
    """0 to ``count`` - 1; none if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of all items: ``window`` (hash), ``length`` and ``shingles`` (hash, offset), with ``item_id``."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.lit(window), F.size("words"))
    starts = words.withColumn("length", length).select("item_id", "words", "length", F.explode(_places(F.size("words") - F.col("length") + 1)).alias("start"))
    cut = starts.select("item_id", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("own"))
    rows = []
    for size in range(1, SHINGLE + 1):  # a window of fewer words than a shingle is a shingle of its own
        some = cut.where(F.col("length") == size if size < SHINGLE else F.col("length") >= size)
        shingles = F.transform(_places(F.size("own") - size + 1), lambda i: F.struct(_shingle("own", i, size).alias("shingle"), i.alias("offset")))
        rows.append(some.select("item_id", "length", F.xxhash64("own").alias("window"), shingles.alias("shingles")))
    return rows[0].union(rows[1]).union(rows[2]).distinct()


def _send(small: DataFrame) -> DataFrame:
    """``small`` with a broadcast hint if it is known to be small."""
    return F.broadcast(small) if small.count() <= SENT_SHINGLES else small


def shingle_places(texts: DataFrame, size: int) -> DataFrame:
    """Every ``place`` of a text with its ``shingle`` of ``size`` words, from ``doc_id`` and ``words``; ``n`` counts the words.

    Places become rows before they are hashed: Spark compiles that, but interprets a lambda over an array.
    """
    places = texts.select("doc_id", "words", F.explode(_places(F.size("words") - size + 1)).alias("place"))
    return places.select("doc_id", F.size("words").alias("n"), "place", _shingle("words", F.col("place"), size).alias("shingle"))


def find_windows(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``length`` and ``window`` wherever a benchmark window occurs in a document."""
    shingles = windows.select("window", "length", F.inline("shingles")).distinct()
    sizes = [r.size for r in windows.select(F.least(F.col("length"), F.lit(SHINGLE)).alias("size")).distinct().collect()]
    texts = texts.select("doc_id", words_of(F.col("text")).alias("words"))
    places = [shingle_places(texts, size) for size in sorted(sizes)]
    if not places:
        return texts.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("window")).limit(0)
    every = places[0]
    for more in places[1:]:
        every = every.union(more)
    hits = stored(every.join(_send(shingles.select("shingle").distinct()), "shingle"))
    rarity = hits.groupBy("shingle").agg(F.count("*").alias("n_places"))
    rarest = F.min(F.struct("n_places", "offset", "shingle")).alias("rarest")
    # A window with a shingle that no document has cannot occur, so only complete ones stay.
    complete = shingles.join(rarity, "shingle").groupBy("window", "length").agg(rarest, F.count("*").alias("found"))
    complete = complete.where(F.col("found") == F.greatest(F.col("length") - SHINGLE + 1, F.lit(1)))
    prefixes = complete.select("window", "length", "rarest.offset", "rarest.shingle")
    start = F.col("place") - F.col("offset")
    candidates = hits.join(_send(prefixes), "shingle").where((start >= 0) & (start + F.col("length") <= F.col("n")))
    candidates = candidates.select("doc_id", start.alias("start"), "window", "length").distinct()
    wanted = candidates.join(_send(shingles.drop("length")), "window").select("doc_id", "window", "length", "start", "shingle", (F.col("start") + F.col("offset")).alias("place"))
    there = hits.select(F.col("doc_id").alias("at"), "shingle", "place").distinct()
    same = wanted["doc_id"].eqNullSafe(there["at"]) & (wanted["shingle"] == there["shingle"]) & (wanted["place"] == there["place"])
    verified = wanted.join(there, same, "left_semi").groupBy("doc_id", "start", "length", "window").agg(F.count("*").alias("found"))
    return verified.where(F.col("found") == F.greatest(F.col("length") - SHINGLE + 1, F.lit(1))).drop("found")


def contamination(texts: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents that hold benchmark windows: words inside them (``n_hit``) and the items' ids as sorted strings."""
    windows = stored(benchmark_windows(items, window))
    found = stored(find_windows(texts, windows))
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    spans = found.select("doc_id", "start", "length").distinct().withColumn("covered", F.coalesce(F.max(end).over(before), F.lit(0)))
    hit = spans.groupBy("doc_id").agg(F.sum(F.greatest(end - F.greatest("start", "covered"), F.lit(0))).alias("n_hit"))
    owners = windows.select("window", F.col("item_id").cast("string").alias("item_id")).distinct()
    items_of = found.select("doc_id", "window").distinct().join(owners, "window").groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return hit.join(items_of.withColumnRenamed("doc_id", "same"), F.col("doc_id").eqNullSafe(F.col("same"))).drop("same")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words and benchmark items of passages that it shares with the benchmark."""
    texts = documents(spark, tables_dir)
    found = contamination(texts, read_table(spark, tables_dir, "benchmark")).withColumnRenamed("doc_id", "same")
    counted = texts.select("doc_id", F.size(_split(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("same")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    found = contamination(docs, items).select(F.col("doc_id").alias("contaminated_doc"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["contaminated_doc"]), "left_anti")
