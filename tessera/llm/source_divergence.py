"""How far the sources of each language differ in the words they use.

Terms are runs of letters, of which A-Z are lower-cased. Each language keeps
the terms that stand in enough of its documents. The kept terms are sorted and
cut into sections; each section becomes a minimal acyclic transducer, through
which the texts' words are streamed to be counted anew by source. Shares of
terms are whole billionths, so sums over any number of tasks are exact.

The driver holds the first term of each section, and a task one section: its
counts take 8 bytes for each of the language's sources and the section's terms.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts
from tessera.llm.transducer import Transducer
from tessera.llm.vectors import first_ranks, runs
from tessera.operators.graph import row_number_by
from tessera.session import checkpoint, read_table

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
#: Kept terms of one transducer.
SECTION_TERMS = 4_096
#: Distinct words a task counts before it hands them on.
COUNTED_WORDS = 500_000

# ASCII letters stay (upper case becomes lower case), bytes of other scripts stay, all else separates terms.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def _counts(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], distinct: bool) -> Iterator[dict[tuple, Counter]]:
    """Counts of terms per value of ``keys``, handed on whenever they have grown large; ``distinct`` counts documents."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    held = 0
    for batch in batches:
        for key, text in zip(zip(*(batch.column(name).to_pylist() for name in keys)), byte_texts(batch)):
            found, own = terms(text), counts[key]
            held -= len(own)
            own.update(set(found) if distinct else found)
            held += len(own)
            if held > COUNTED_WORDS:
                yield counts
                counts, held = defaultdict(Counter), 0
    yield counts


def kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang, term, ordinal`` (from 0, in byte order) of the terms that stand in ``least`` documents of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _counts(batches, ("lang",), distinct=True):
            for (lang,), found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()),
                     pa.array(list(found.values()), pa.int64())], ["lang", "term", "documents"])

    held = docs.select("lang", "text").mapInArrow(count, "lang string, term binary, documents long")
    kept = held.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
    return row_number_by(kept.select("lang", "term"), ["lang"], [F.col("term")], "ordinal").withColumn(
        "ordinal", F.col("ordinal") - 1)


def recount(docs: DataFrame, kept: DataFrame, section_terms: int) -> DataFrame:
    """``lang, section, source, places, counts``: how often each source uses the terms of each section.

    ``places`` are the ordinals, within the section, of the terms that occur.
    """
    starts: dict[str, list[bytes]] = defaultdict(list)
    for row in kept.where(F.col("ordinal") % section_terms == 0).orderBy("lang", "ordinal").collect():
        starts[row["lang"]].append(bytes(row["term"]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each source with the section that each would stand in."""
        for counts in _counts(batches, ("lang", "source"), distinct=False):
            for (lang, source), found in counts.items():
                if lang in starts:
                    words = sorted(found)
                    cuts = [bisect_left(words, start) for start in starts[lang][1:]]
                    sections = np.searchsorted(cuts, np.arange(len(words)), side="right").astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(words), pa.string()), pa.array(sections), pa.array([source] * len(words), pa.string()),
                         pa.array(words, pa.binary()), pa.array([found[word] for word in words], pa.int64())],
                        ["lang", "section", "source", "term", "count"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build each section's transducer from its terms, which come first, and count the words that follow."""
        transducer, size = Transducer([]), 0
        for _, pieces in runs(batches, "run"):
            table = pa.Table.from_batches(pieces)
            lang, section, source = (table.column(name)[0].as_py() for name in ("lang", "section", "source"))
            words = table.column("term").to_pylist()
            if source is None:
                transducer, size = Transducer(words), len(words)
                continue
            ordinals = transducer.ordinals(b"\0".join(words) + b"\0")
            totals = np.zeros(size, np.int64)
            totals[ordinals[ordinals >= 0]] = table.column("count").to_numpy()[ordinals >= 0]
            places = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([section], pa.int32()), pa.array([source]),
                 pa.array([places.astype(np.int32)]), pa.array([totals[places]])],
                ["lang", "section", "source", "places", "counts"])

    words = docs.select("lang", "source", "text").mapInArrow(
        deal, "lang string, section int, source string, term binary, count long")
    used = words.groupBy("lang", "section", "source", "term").agg(F.sum("count").alias("count"))
    listed = kept.select("lang", (F.col("ordinal") / section_terms).cast("int").alias("section"), "term")
    return (listed.unionByName(used, allowMissingColumns=True)
            .select("*", F.xxhash64("lang", "section", "source").alias("run")).repartition("lang", "section")
            .sortWithinPartitions("lang", "section", F.asc_nulls_first("source"), "term")
            .mapInArrow(stream, "lang string, section int, source string, places array<int>, counts array<long>"))


def shares(counts: np.ndarray, total: np.ndarray, kept: int) -> np.ndarray:
    """Smoothed shares in whole billionths, 1 + floor(10^9 * (count + 2) / (total + 2 * kept)), by long division."""
    rest, whole = counts + 2, total + 2 * kept
    out = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // whole, rest % whole
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compared(group: Iterator[tuple], kept: int, most: int, section_terms: int) -> tuple[list[tuple], list[tuple]]:
    """Distances between all sources, summed over one section, and each source's most typical terms there.

    ``group`` first names all sources of the language with their totals.
    """
    totals: dict[str, int] = {}
    counts = None
    section = 0
    for _, section, total, source, places, found in group:
        if places is None:
            totals[source] = total
            continue
        if counts is None:
            counts = np.zeros((len(totals), min(section_terms, kept - section * section_terms)), np.int64)
            row = {name: number for number, name in enumerate(totals)}
        counts[row[source], places] = found
    names = list(totals)
    if counts is None:
        counts = np.zeros((len(names), max(0, min(section_terms, kept - section * section_terms))), np.int64)
    total = np.array(list(totals.values()), np.int64)
    p = shares(counts, total[:, None], kept) if kept else counts
    pairs = []
    for i, name in enumerate(names):
        sums = distance(p[i], p[i + 1 :]).sum(axis=1).tolist()
        for other, value in zip(names[i + 1 :], sums):
            pairs += [(name, other, value), (other, name, value)]
    typical = []
    if kept:
        everyone = shares(counts.sum(axis=0), total.sum(), kept)
        for i, name in enumerate(names):
            places = np.flatnonzero((counts[i] > 0) & (p[i] > everyone))
            values = distance(p[i, places], everyone[places])
            for at in np.lexsort((places, -values))[:most]:
                typical.append((name, section * section_terms + int(places[at]), int(values[at])))
    return pairs, typical


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, most: int = 10,
                      section_terms: int = SECTION_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    In part ``pair`` the items are the language's other sources, and the value is
    how far the two differ over all kept terms. In part ``term`` they are the
    ``most`` terms that the source uses more than its language does. A term that
    two sources use with shares p and q adds (p - q)^2 / (p + q). Ranks go from
    the largest value down, ties by item in byte order. A null text, language
    or source counts as an empty one; repeated rows count as further documents.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    kept = checkpoint(kept_terms(docs, least))
    counted = checkpoint(recount(docs, kept, section_terms))
    totals = counted.groupBy("lang", "source").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    named = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
             .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept")))
    last = F.greatest(F.ceil(F.col("kept") / section_terms), F.lit(1)) - 1
    everywhere = named.select("*", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("section"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("lang", "section", "total", "source", "places", "counts", "kept")
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in names)))
        for (lang, _), group in groupby(rows, key=lambda row: row[:2]):
            first = next(group)
            pairs, typical = _compared((row[:6] for row in (first, *group)), first[6], most, section_terms)
            sources, items, values = zip(*pairs, *typical) if pairs or typical else ((), (), ())
            n = len(pairs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(values), pa.string()), pa.array(sources, pa.string()),
                 pa.array([*items[:n], *[None] * len(typical)], pa.string()),
                 pa.array([*[None] * n, *items[n:]], pa.int32()), pa.array(values, pa.int64())],
                ["lang", "source", "item", "ordinal", "score"])

    compared = checkpoint(
        everywhere.unionByName(counted, allowMissingColumns=True).repartition("lang", "section")
        .sortWithinPartitions("lang", "section", F.col("places").isNotNull(), "source")
        .mapInArrow(compare, "lang string, source string, item string, ordinal int, score long"))
    group = ["lang", "source"]
    pairs = compared.where("item is not null").groupBy(*group, "item").agg(F.sum("score").alias("score"))
    pairs = row_number_by(pairs, group, [F.desc("score"), F.col("item")], "rank").withColumn("part", F.lit("pair"))
    typical = first_ranks(compared.where("ordinal is not null"), most, *group, item="ordinal").drop("item").join(
        kept, ["lang", "ordinal"]).withColumns({"part": F.lit("term"), "item": F.col("term").cast("string")})
    columns = ["lang", "source", "part", "item", F.col("score").alias("value"), "rank"]
    return pairs.select(*columns).unionByName(typical.select(*columns))


def divergence_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of all documents differ, and their most typical terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
