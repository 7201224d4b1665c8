"""Benchmark items inside documents, by MinHash containment search.

A test item is short and a document may be very long, so their Jaccard
similarity says little. What counts is the share of the item's five-word
shingles that the document holds. The item's minima (its shingles with the
least hashes) are a fair sample of these, so a document that holds most of an
item holds most of its minima. Items are partitioned by size, and each size
class has its own number of minima and of hits to ask for. Documents that pass
are checked against the item's full set. An item of fewer than five words is
one shingle of its own length, looked for anywhere in the documents.

Everything is DataFrame functions. The items' shingles are sent to all
executors as long as their counted number allows, so that documents are
searched where they are read and only hits are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotaflow.llm.storage import saved

SHINGLE_WORDS = 5
#: Largest size of the class in shingles, minima taken, hits asked for. At a containment of 0.75
#: a class misses fewer than one item in 200,000. The smallest items are compared whole.
SIZE_CLASSES = ((16, 16, None), (128, 16, 3), (None, 32, 12))
BROADCAST_ROWS = 1_000_000     # a table of pairs of numbers this long takes under 100 MB of an executor
BLANKS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """Lower-case words of a text, split at ASCII white space; [''] for a blank one."""
    return F.split(F.lower(F.btrim(text, F.lit(BLANKS))), r"[ \t-\r]+")


def shingled(rows: DataFrame, *keys: str, width: int = SHINGLE_WORDS) -> DataFrame:
    """The hash of each shingle of ``width`` words of ``text``, with the key columns of its row.

    Texts of fewer words have none.
    """
    split = rows.select(*keys, words_of(F.col("text")).alias("_words")).where(F.size("_words") >= width)
    places = split.select(*keys, "_words", F.explode(F.sequence(F.lit(0), F.size("_words") - width)).alias("_at"))
    return places.select(*keys, F.xxhash64(*[F.get("_words", F.col("_at") + k) for k in range(width)]).alias("shingle"))


def _sent(rows: DataFrame) -> DataFrame:
    """A written table, marked for broadcasting if its counted rows are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _by_class(size: Column, field: int) -> Column:
    chosen = None
    for limit, *values in reversed(SIZE_CLASSES):
        value = F.lit(values[field])
        chosen = value if chosen is None else F.when(size <= limit, value).otherwise(chosen)
    return chosen


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.75, min_words: int = 1) -> DataFrame:
    """Pairs of a document and a test item of which it holds ``threshold`` or more.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Returns ``doc_id``, ``text_key`` (hash of the
    document's text, for joins where ids repeat or are null), ``item_id``,
    ``n_shared`` and ``containment``, one row per distinct document and item.

    Null and blank texts match nothing. Items of fewer than ``min_words`` words
    are left out: a document may well hold a phrase of two words by chance.
    """
    words = F.size(words_of(F.col("text")))
    asked = (items.where((F.length(F.btrim("text", F.lit(BLANKS))) > 0) & (words >= min_words))
             .select("item_id", "text", F.xxhash64("item_id", "text").alias("item"), F.least(words, F.lit(SHINGLE_WORDS)).alias("width")))
    widths = [r["width"] for r in asked.select("width").distinct().collect()] or [SHINGLE_WORDS]  # five at most

    def all_widths(rows: DataFrame, *keys: str) -> DataFrame:
        return reduce(DataFrame.unionAll, [shingled(rows, *keys, width=k) for k in widths])

    wanted = saved(reduce(DataFrame.unionAll, [shingled(asked.where(F.col("width") == k), "item", width=k) for k in widths]).distinct(), "item-shingles")
    sizes = wanted.groupBy("item").agg(F.count("*").alias("size"))
    least_first = Window.partitionBy("item").orderBy(F.xxhash64("shingle"), "shingle")
    hits_asked = F.coalesce(_by_class(F.col("size"), 1), F.ceil(F.col("size") * threshold)).cast("int")
    minima = saved(wanted.join(sizes, "item").withColumn("place", F.row_number().over(least_first))
                   .where(F.col("place") <= _by_class(F.col("size"), 0)).select("item", "shingle", hits_asked.alias("asked")), "item-minima")

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where("text is not null")
    likely = saved(all_widths(texts, "text_key").join(_sent(minima), "shingle").select("text_key", "item", "asked", "shingle").distinct()
                   .groupBy("text_key", "item", "asked").count().where("count >= asked").select("text_key", "item"), "likely-leaks")
    leaky = texts.join(_sent(saved(likely.select("text_key").distinct(), "leaky-texts")), "text_key", "left_semi")
    shared = (all_widths(leaky, "text_key").join(_sent(wanted), "shingle").join(likely, ["text_key", "item"]).distinct()
              .groupBy("text_key", "item").agg(F.count("*").alias("n_shared"))
              .join(sizes, "item").where(F.col("n_shared") >= F.ceil(F.col("size") * threshold))
              .join(asked.select("item", "item_id").distinct(), "item"))
    return (texts.select("doc_id", "text_key").join(shared, "text_key")
            .select("doc_id", "text_key", "item_id", "n_shared", (F.col("n_shared") / F.col("size")).alias("containment")).distinct())
