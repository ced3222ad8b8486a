"""Groups of near copies: documents whose shingles overlap by some percentage or more.

A document's set holds hashes of its distinct shingles, runs of a few words;
unless told otherwise, runs of three that overlap by 90 %. Documents with equal
sets are one set from then on. Similar sets differ in few shingles: at 90 %
overlap, in about a tenth of their size. So each set is cut by hash into more
parts than there can be differences, and two similar sets must agree on one
whole part at least. Sets that agree on a part are nearly always copies.

Sets that share a part meet in one block. There they form a tree whose nodes
hold the combined bitmap of their sets' shingles and the range of their sizes.
Two nodes are opened together only if some pair below them could overlap
enough, and if they aren't linked already; what remains is compared exactly.
Large blocks are split, and each pair of pieces is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from math import exp, log, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text import byte_texts, in_batches, mix, rolling_hashes, word_hashes
from tessera.session import checkpoint, read_table

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 90
#: A piece of a block holds at most about this many sets and shingles (8 bytes each).
PIECE_SETS = 1_000
PIECE_SHINGLES = 2_000_000
LEAF_SETS = 32
#: Sets are cut alike within a size class, whose largest set is this many times its smallest.
SIZE_STEP = 1.5
#: Parts beyond those that differences could spoil, at least; large or less similar sets need more.
SPARE_PARTS = 2


def shingles(text: bytes, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``text``; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    return np.unique(rolling_hashes(word_hashes(words), min(length, len(words))).view(np.int64))


def _sets(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    return zip(batch.column("doc_id").to_pylist(), (shingles(text, length) for text in byte_texts(batch)))


def _set_id(found: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(found.tobytes()) - (1 << 63)


def _differences(sizes: int, percent: int) -> int:
    """How many shingles stand in only one of two similar sets at most, given the sum of their sizes."""
    return (100 - percent) * sizes // (100 + percent)


def _largest(size_class: int) -> int:
    return int(SIZE_STEP ** (size_class + 1)) + 1


@cache
def _class_edges(size_class: int, percent: int) -> np.ndarray:
    """Where the parts of a size class begin in the range of all hashes.

    There are so many parts that even the smallest set cut this way nearly
    always fills more of them than differences could spoil.
    """
    smallest, spoilt = SIZE_STEP**size_class * percent / 100, _differences(2 * _largest(size_class), percent)
    parts = spoilt + 1 + SPARE_PARTS
    while parts < 32 * _largest(size_class):
        load = smallest / parts
        empty = exp(-load)
        if parts * (1 - empty) - 4 * sqrt(parts * (empty - empty**2 * (1 + load))) > spoilt:
            break
        parts += parts // 16 + 1
    return np.array([(i << 64) // parts - (1 << 63) for i in range(parts)], np.int64)


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of some of a set's parts; any set that is similar enough has one of them too.

    A set is cut as its own size class is, and as each later one is that a
    similar set could belong to. Of its filled parts, the fullest have keys,
    one more than differences could spoil: the first part in this order that
    two similar sets agree on is among them for both. A set that fills too few
    parts has keys for all, also for the empty ones.
    """
    size = len(found)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found.view(np.uint64)))])
    first, last = (int(log(n) / log(SIZE_STEP) + 1e-9) for n in (size, size * 100 // percent))
    keys = []
    for size_class in range(first, last + 1):
        ends = np.append(np.searchsorted(found, _class_edges(size_class, percent)), size)
        held, largest = np.diff(ends), _largest(size_class)
        content = mix(np.diff(sums[ends]) + mix(np.arange(len(held), dtype=np.uint64) + np.uint64(size_class << 32)))
        if np.count_nonzero(held) > _differences(2 * largest, percent):
            spoilt = _differences(size + min(largest, size * 100 // percent), percent)
            content = content[np.lexsort((content, -held))[: spoilt + 1]]
        keys.append(content)
    return np.concatenate(keys).view(np.int64)


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, n_shingles, set_id`` of each row; ``set_id`` is null without words."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field("doc_id"), ("n_shingles", pa.int64()), ("set_id", pa.int64())])
            yield from in_batches(((doc, len(found), _set_id(found) if len(found) else None)
                                   for doc, found in _sets(batch, length)), schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(signed, f"doc_id {kind}, n_shingles long, set_id long")


def set_parts(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``part, set_id``: the keys of each row's parts, dealt out by key."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in (shingles(text, length) for text in byte_texts(batch)):
                if len(found):
                    keys = part_keys(found, percent)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), _set_id(found)))], ["part", "set_id"])

    return docs.select("text").mapInArrow(keyed, "part long, set_id long").repartition("part")


def shared_blocks(parts: DataFrame, signed: DataFrame) -> DataFrame:
    """``block, set_id`` for sets that share a part with another set.

    A part's block is named by the smallest of its sets, so that the many
    parts which the same sets share lead to one block. Blocks over the limits
    are split in pieces by set, with a block for each pair of pieces.
    ``parts`` are by far the largest table here. They are dealt out by part
    once; both the grouping and the join read that exchange.
    """
    leads = (parts.groupBy("part").agg(F.min("set_id").alias("lead"), F.max("set_id").alias("last"))
             .where("lead < last").select("part", "lead"))
    sizes = signed.where("set_id is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n"))
    members = checkpoint(parts.join(leads, "part").select("lead", "set_id").distinct().join(sizes, "set_id"))
    pieces = F.greatest(F.ceil(F.count("*") / PIECE_SETS), F.ceil(F.sum("n") / PIECE_SHINGLES)).cast("long")
    split = members.join(members.groupBy("lead").agg(pieces.alias("pieces")), "lead")
    own = F.pmod(F.xxhash64("set_id"), F.col("pieces"))
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    pair = F.xxhash64("lead", F.least("own", "other"), F.greatest("own", "other"))
    return split.select("set_id", "lead", own.alias("own"), other.alias("other")).select(pair.alias("block"), "set_id")


class Node:
    """Sets ``low`` to ``high`` of a block: their combined bitmap and the range of their sizes."""

    def __init__(self, low: int, high: int, bits: np.ndarray, sizes: np.ndarray, spare: np.ndarray):
        self.low, self.high = low, high
        self.smallest, self.largest = int(sizes[low:high].min()), int(sizes[low:high].max())
        self.spare = int(spare[low:high].max())
        middle = (low + high) // 2
        self.below = () if high - low <= LEAF_SETS else (
            Node(low, middle, bits, sizes, spare), Node(middle, high, bits, sizes, spare))
        self.bits = self.below[0].bits | self.below[1].bits if self.below else np.bitwise_or.reduce(bits[low:high])


def bitmaps(found: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set, wide enough that few shingles of one set share a bit."""
    width = min(max(1 << (16 * max(map(len, found)) - 1).bit_length(), 64), 1 << 16)
    bits = np.zeros((len(found), width), bool)
    for row, values in zip(bits, found):
        row[values & (width - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def block_links(ids: list[int], found: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect each group of similar sets of a block: its first member with each other."""
    order = sorted(range(len(ids)), key=lambda i: len(found[i]))
    ids, found = [ids[i] for i in order], [found[i] for i in order]
    sizes, bits = np.array(list(map(len, found))), bitmaps(found)
    spare = sizes - np.bitwise_count(bits).sum(axis=1)
    root = np.arange(len(ids))
    top = Node(0, len(ids), bits, sizes, spare)
    pairs = [(top, top)]
    while pairs:
        a, b = pairs.pop()
        # |A and B| is at most the bits in common and the shingles that share a bit within a set.
        most = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.spare, b.spare)
        if ((100 + percent) * most < percent * (a.smallest + b.smallest)
                or 100 * a.largest < percent * b.smallest or 100 * b.largest < percent * a.smallest
                or (root[a.low : a.high] == root[b.low]).all() and (root[b.low : b.high] == root[b.low]).all()):
            continue
        if a.below or b.below:
            if a is b:
                left, right = a.below
                pairs += [(left, right), (right, right), (left, left)]
            elif a.below and (not b.below or a.high - a.low >= b.high - b.low):
                pairs += [(part, b) for part in a.below]
            else:
                pairs += [(a, part) for part in b.below]
            continue
        common = np.bitwise_count(bits[a.low : a.high, None] & bits[None, b.low : b.high]).sum(axis=2)
        common = common + np.minimum(spare[a.low : a.high, None], spare[None, b.low : b.high])
        total = sizes[a.low : a.high, None] + sizes[None, b.low : b.high]
        for i, j in np.argwhere((100 + percent) * common >= percent * total).tolist():
            i, j = i + a.low, j + b.low
            if root[i] != root[j]:
                shared = len(np.intersect1d(found[i], found[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    root[root == root[j]] = root[i]
    for i in np.flatnonzero(root != np.arange(len(ids))).tolist():
        yield ids[root[i]], ids[i]


def similar_sets(docs: DataFrame, signed: DataFrame, length: int, percent: int) -> DataFrame:
    """``a, b``: links between set ids that connect all similar sets."""
    holders = signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = (shared_blocks(set_parts(docs, length, percent), signed).groupBy("set_id").agg(F.collect_set("block").alias("blocks"))
              .join(holders, "set_id").groupBy("doc_id").agg(F.flatten(F.collect_list(F.transform(
                  "blocks", lambda block: F.struct("set_id", block.alias("block"))))).alias("wanted")))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int64()), ("set_id", pa.int64()), ("shingles", pa.binary())])
        for batch in batches:
            yield from in_batches(((to["block"], to["set_id"], found.tobytes())
                                   for (_, found), wants in zip(_sets(batch, length), batch.column("wanted").to_pylist())
                                   for own in (_set_id(found) if len(found) else None,)
                                   for to in wants if to["set_id"] == own), schema, size=500)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3))))

        def links() -> Iterator[tuple[int, int]]:
            for _, block in groupby(rows, key=lambda row: row[0]):
                sets = {set_id: np.frombuffer(found, np.int64) for _, set_id, found in block}
                if len(sets) > 1:
                    yield from block_links(list(sets), list(sets.values()), percent)

        yield from in_batches(links(), pa.schema([("a", pa.int64()), ("b", pa.int64())]), size=10_000)

    return (docs.select("doc_id", "text").join(wanted, "doc_id")
            .mapInArrow(dealt, "block long, set_id long, shingles binary")
            .repartition("block").sortWithinPartitions("block").mapInArrow(linked, "a long, b long"))


def similar_groups(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links between
    documents whose shingles of ``length`` words overlap by ``percent`` or more.
    Documents without words link with nothing. A row without an id gets the component of its text, or
    null if no row with an id is linked to it.
    """
    signed = checkpoint(signatures(docs, length))
    roots = connected_components(similar_sets(docs, signed, length, percent))
    sets = (signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
            .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))
    named = sets.groupBy("root").agg(F.min("first").alias("component_id"))
    return (signed.join(sets.join(named, "root").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one row for each group of near copies: that with the smallest id.

    Rows that share this id all stay, and so do rows without an id.
    """
    groups = similar_groups(docs, length, percent)
    later = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read_table(spark, data_dir, "documents"))
