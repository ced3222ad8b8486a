"""Token counts that follow edits without encoding whole texts again.

A text's words are the leaves of a segment tree whose nodes hold token counts.
An edit replaces a range of characters. Only the words that it touches, with
the one on either side, are encoded again; their leaves change, and so do the
sums above them. The count after any number of edits is the root.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.text import byte_texts, in_batches
from tessera.llm.tokens import vocabulary_path, word_tokenizer
from tessera.session import read_table

_WORD = re.compile(rb"[^ \t\n\v\f\r]+")
#: What must not stay in training text, and what replaces it.
REDACTIONS = (
    (re.compile(rb"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), b"<email>"),
    (re.compile(rb"\b(?:\d[ -]?){13,16}\b"), b"<card>"),
    (re.compile(rb"\+?\d{1,3}[ -]?\(\d{2,4}\)[ -]?\d{3}[ -]?\d{4}"), b"<phone>"),
    (re.compile(rb"\b(?:\d{1,3}\.){3}\d{1,3}\b"), b"<address>"),
)


class CountTree:
    """Sums of token counts over the words of one text.

    A leaf stands for one word of the first text. After edits it holds the
    tokens of whatever stands there now, which may be several words or none.
    """

    def __init__(self, text: bytes, count: Callable[[bytes], int]):
        self.text, self.count = text, count
        spans = [match.span() for match in _WORD.finditer(text)]
        self.starts = np.array([a for a, _ in spans], np.int64)
        self.ends = np.array([b for _, b in spans], np.int64)
        self.width = 1 << max(len(spans) - 1, 0).bit_length()
        self.sums = np.zeros(2 * self.width, np.int64)
        self.sums[self.width : self.width + len(spans)] = [count(text[a:b]) for a, b in spans]
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2).sum(axis=1)
            level //= 2
        self.encoded = 0

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _set(self, leaf: int, value: int) -> None:
        at = self.width + leaf
        change = value - self.sums[at]
        while at and change:
            self.sums[at] += change
            at //= 2

    def replace(self, edits: list[tuple[int, int, bytes]]) -> None:
        """Apply edits ``(start, end, new text)`` in bytes of the first text, in order and without overlap.

        Edits whose surroundings meet are encoded together.
        """
        regions: list[list] = []
        for start, end, new in edits:
            # The words that the edit touches or adjoins, and one more on each side.
            first = max(int(np.searchsorted(self.ends, start)) - 1, 0)
            last = min(int(np.searchsorted(self.starts, end, "right")), len(self.starts) - 1)
            if regions and first <= regions[-1][1]:
                regions[-1][1] = max(last, regions[-1][1])
                regions[-1][2].append((start, end, new))
            else:
                regions.append([first, last, [(start, end, new)]])
        for first, last, inside in regions:
            if last < 0:
                self._set(0, self.count(b"".join(new for _, _, new in inside)))
                continue
            at, parts = min(int(self.starts[first]), inside[0][0]), []
            for start, end, new in inside:
                parts += [self.text[at:start], new]
                at = end
            region = b"".join(parts) + self.text[at : max(int(self.ends[last]), at)]
            self.encoded += len(region)
            self._set(first, self.count(region))
            for leaf in range(first + 1, last + 1):
                self._set(leaf, 0)


def redactions(text: bytes) -> list[tuple[int, int, bytes]]:
    """Edits that replace personal data in ``text``; of overlapping finds the first and longest counts."""
    found = sorted(((m.start(), -m.end(), new) for pattern, new in REDACTIONS for m in pattern.finditer(text)))
    edits: list[tuple[int, int, bytes]] = []
    for start, end, new in found:
        if not edits or start >= edits[-1][1]:
            edits.append((start, -end, new))
    return edits


def recount(docs: DataFrame, tokenizer_path: str, edit: Callable[[bytes], list] = redactions) -> DataFrame:
    """``doc_id, n_tokens, n_edits, n_tokens_after, bytes_encoded`` for each row of ``docs``.

    ``edit`` lists the edits of a text. ``bytes_encoded`` tells how much had to
    be encoded again. Null and empty texts have no tokens and no edits.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path)
        names = ("n_tokens", "n_edits", "n_tokens_after", "bytes_encoded")

        def row(text: bytes) -> tuple[int, int, int, int]:
            edits = edit(text)
            if not edits:
                total = len(encode(text)) // 4
                return total, 0, total, 0
            tree = CountTree(text, lambda part: len(encode(part)) // 4)
            before = tree.total
            tree.replace(edits)
            return before, len(edits), tree.total, tree.encoded

        for batch in batches:
            schema = pa.schema([batch.schema.field("doc_id"), *((name, pa.int64()) for name in names)])
            yield from in_batches(((doc, *row(text)) for doc, text in zip(
                batch.column("doc_id").to_pylist(), byte_texts(batch))), schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, n_tokens long, n_edits long, n_tokens_after long, bytes_encoded long")


def recounted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document before and after personal data is taken out."""
    return recount(read_table(spark, data_dir, "documents"), vocabulary_path())
