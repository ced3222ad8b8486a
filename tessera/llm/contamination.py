"""Finding benchmark passages in training documents by winnowing.

A passage is any ten consecutive words of a benchmark item. Each text is cut
into five-word phrases, and of every six neighbouring phrases the one with the
smallest hash is kept as a fingerprint. Ten words hold exactly six phrases,
so a passage that stands in a document and in an item leaves the same
fingerprint in both. Fingerprints are joined, and each hit is extended to the
passages around it, which are compared word by word. An item of fewer than ten
words is one passage; documents then keep all phrases of its length too.

Everything here is built-in column functions: texts stay inside Spark's own
engine. They are searched where they are read, so that only the passages found
are shuffled. Results are merged by text and joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import free_name
from tessera.session import checkpoint, read_table

PASSAGE_WORDS = 10
PHRASE_WORDS = 5
#: Fingerprints of a benchmark that every task may hold, at 12 bytes each; those of a larger one are joined by a shuffle.
SENT_PRINTS = 4_000_000
#: Rows with the same text, or without one, are dealt to this many groups.
COPY_GROUPS = 32
#: Bits for a word's place: no text has more words.
PLACE_BITS = 31

#: What stands between words: ASCII characters other than digits and lower-case letters.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    # translate() changes ASCII letters only, unlike lower(). A gap at either end of a text leaves an empty word.
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _GAP), "")


def _starts(words: str, length: int) -> Column:
    """The places, from 1, where ``length`` words begin; none if there are fewer."""
    last = F.size(words) - (length - 1)
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _phrases(words: str, length: int) -> Column:
    """Each phrase of ``length`` words as one number: its hash above its place, from 1."""
    return F.transform(_starts(words, length), lambda i: F.shiftleft(
        F.xxhash64(F.slice(words, i, length)), PLACE_BITS).bitwiseOR(i.cast("long")))


def _hash(mark: Column) -> Column:
    return F.shiftright(mark, PLACE_BITS)


def fingerprints(texts: DataFrame, passage: int, short: Iterable[int] = ()) -> DataFrame:
    """``texts`` with ``print, place`` for the phrases of ``words`` that winnowing keeps, and for all phrases of ``short`` lengths."""
    phrase = min(PHRASE_WORDS, passage)
    width = passage - phrase + 1
    kept = F.transform(_starts("marks", width), lambda i: F.array_min(F.slice("marks", i, width)))
    marks = texts.withColumn("marks", _phrases("words", phrase)).withColumn(
        "marks", F.concat(kept, *[_phrases("words", length) for length in short]))
    # Lambda functions stay out of explode(): Spark then compiles it together with the steps after it, and copies no words.
    return marks.select(*texts.columns, F.explode(F.array_distinct("marks")).alias("mark")).select(
        *texts.columns, _hash(F.col("mark")).alias("print"),
        F.col("mark").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("place"))


def _known_prints(items: DataFrame, passage: int) -> DataFrame:
    """``print, length`` for the passages of all items; an item of fewer words is one passage."""
    words = items.select("words")
    whole = words.where(F.size("words").between(1, passage - 1)).select(
        _hash(F.shiftleft(F.xxhash64("words"), PLACE_BITS)).alias("print"), F.size("words").alias("length"))
    return fingerprints(words, passage).select("print", F.lit(passage).alias("length")).union(whole).distinct()


def _near(docs: DataFrame, known: DataFrame, passage: int) -> DataFrame:
    """``text_key, words, place, length`` for the phrases of ``docs`` that are known from a passage of ``length`` words."""
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    words = _words("text").alias("words")
    short = [row.length for row in known.where(F.col("length") < passage).select("length").distinct().collect()]
    if known.count() <= SENT_PRINTS:
        return fingerprints(texts.select("text_key", words), passage, short).join(F.broadcast(known), "print")
    # Phrases have to be shuffled: they go without their words, which are joined to those found. Equal texts are searched once.
    texts = texts.dropDuplicates(["text_key"])
    found = (fingerprints(texts.select("text_key", words), passage, short).select("text_key", "print", "place")
             .join(known, "print").groupBy("text_key").agg(F.collect_set(F.struct("place", "length")).alias("near")))
    return (texts.join(found, "text_key").select("text_key", words, "near")
            .select("text_key", "words", F.explode("near").alias("at")).select("text_key", "words", "at.*"))


def all_hits(docs: DataFrame, benchmark: DataFrame, passage: int) -> DataFrame:
    """``text_key, start, length, item_id`` wherever a passage of an item stands in a text of ``docs``.

    All documents are read and cut into words once, whatever the lengths of the
    items. Hits in equal texts are merged.
    """
    items = benchmark.select("item_id", _words("text").alias("words"))
    near = _near(docs, checkpoint(_known_prints(items, passage)), passage)
    # A passage that holds the phrase at a place begins there or up to five words before; a short item begins there.
    last = F.size("words") - F.col("length") + 1
    first = F.col("place") - F.when(F.col("length") == passage, passage - min(PHRASE_WORDS, passage)).otherwise(0)
    starts = F.sequence(F.least(F.greatest(first, F.lit(1)), last), F.least("place", last))
    placed = (near.where(F.size("words") >= F.col("length"))
              .select("text_key", "words", "length", F.explode(starts).alias("start"))
              .select("text_key", "start", "length", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("passage"))
              .distinct())
    exact = items.withColumn("length", F.least(F.size("words"), F.lit(passage))).where("length > 0").select(
        "item_id", F.explode(F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
            lambda i: F.array_join(F.slice("words", i, F.col("length")), " ")))).alias("passage"))
    return placed.join(exact, "passage").select("text_key", "start", "length", "item_id")


def _copy_group() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(COPY_GROUPS))


def _for_copies(found: DataFrame, group: str) -> DataFrame:
    """``found`` once for each group that rows with the same text are dealt to."""
    return found.withColumn(group, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPY_GROUPS - 1).cast("long"))))


def contamination(docs: DataFrame, benchmark: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for each row of ``docs``.

    ``n_hit`` counts the words that lie in some passage of the benchmark, and
    ``n_items`` the items whose passages occur; the digest is that of their
    ids, sorted as text and joined by commas. Null and empty texts have no
    words, on either side. Passages of items without an id count as hits but
    add no item.
    """
    inside = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1)))
    found = all_hits(docs, benchmark, passage).groupBy("text_key").agg(
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _copy_group().alias("copies"),
                       F.coalesce(F.size(_words("text")), F.lit(0)).cast("long").alias("n_words"))
    return rows.join(_for_copies(found, "copies"), ["text_key", "copies"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without the rows whose text holds a passage of the benchmark."""
    key, group = free_name(docs, "text_key"), free_name(docs, "copies")
    hits = all_hits(docs, benchmark, passage).select(F.col("text_key").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("text")).withColumn(group, _copy_group()).join(
        _for_copies(hits, group), [key, group], "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in how many of its items."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
