"""Finding licence notices and tags in texts, and evaluating licence expressions.

One Aho-Corasick automaton holds all notice phrases and the words that open an
identifier tag, so a text is read once however many phrases there are. Text
after a tag is a licence expression such as ``(MIT OR Apache-2.0) AND BSD-3-Clause``;
a shunting-yard parser turns it into postfix order and evaluates it against
a set of accepted licences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.text import alnum_words, byte_texts, in_batches
from tessera.session import read_table

#: Phrases that name a licence, and the label that each gives.
NAMED = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases, in the same form, that this scanner adds.
ADDED = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: Phrases that say that some licence applies.
GRANTS = ("licensed under", "released under", "under the terms of")
TAG = "spdx license identifier"
#: Identifiers, without version numbers, that ``accepted`` takes as permissive.
PERMISSIVE = frozenset({"mit", "apache", "bsd", "isc", "cc0", "unlicense", "zlib", "cc-by"})

_TAG_LINE = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}

_FOUND = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


def to_postfix(expression: str) -> list[str]:
    """The identifiers and operators of a licence expression in postfix order (shunting yard).

    ``with`` binds closest, then ``and``, then ``or``. Reading stops at the
    first token that can't follow, so prose after a tag does no harm; an
    expression that is broken from the start gives an empty list.
    """
    out: list[str] = []
    waiting: list[str] = []
    wants_name = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if wants_name:
            if word == "(":
                waiting.append(word)
            elif word in _BINDING or word == ")":
                return []
            else:
                out.append(word)
                wants_name = False
        elif word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            wants_name = True
        elif word == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            break
    return [] if wants_name or "(" in waiting else out + waiting[::-1]


def family(identifier: str) -> str:
    """An identifier without its version and variant: ``apache-2.0`` is ``apache``."""
    return re.sub(r"(-v?\d.*|-only|-or-later|\+)$", "", identifier)


def accepts(postfix: list[str], accepted: frozenset[str] = PERMISSIVE) -> bool:
    """Whether the licences named allow use under ``accepted`` ones: any side of ``or``, both of ``and``.

    An exception after ``with`` only adds rights, so the licence before it decides.
    """
    stack: list[bool] = []
    for token in postfix:
        if token in _BINDING:
            right, left = stack.pop(), stack.pop()
            stack.append(left or right if token == "or" else left and right if token == "and" else left)
        else:
            stack.append(family(token) in accepted)
    return stack[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("base", NAMED), ("added", ADDED), ("grant", dict.fromkeys(GRANTS)), ("tag", {TAG: None})):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, label, len(phrase) + 1))
    found.make_automaton()
    return found


def scan_text(text: bytes) -> tuple:
    """Word count, places and labels of the phrases, score and verdict of one text."""
    words = alnum_words(text)
    # Every word stands between single spaces, so phrases match whole words only.
    plain = b" %s " % b" ".join(words)
    found = list(_automaton().iter(plain.decode("latin-1")))
    if not found:
        return len(words), 0, None, None, "", "", 0.0, None
    base = [(end - length, label) for end, (kind, label, length) in found if kind == "base"]
    labels = {label for _, (_, label, _) in found if label}
    kinds = {kind for _, (kind, _, _) in found}
    first = last = verdict = None
    if base:
        spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 0x20)
        first, last = (int(np.searchsorted(spaces, f(at for at, _ in base))) for f in (min, max))
    if "tag" in kinds:
        expressions = [p for m in _TAG_LINE.findall(text) if (p := to_postfix(m.decode("utf-8", "replace")))]
        labels |= {token for p in expressions for token in p if token not in _BINDING}
        verdict = all(map(accepts, expressions)) if expressions else None
    # Each kind of evidence leaves a part of the doubt: a tag 1 %, a licence's name 10 %, a grant 50 %.
    doubt = 1.0
    for kind, left in (("tag", 0.01), ("base", 0.1), ("added", 0.3), ("grant", 0.5)):
        doubt *= left if kind in kinds else 1
    return (len(words), len(base), first, last, ",".join(sorted({label for _, label in base})),
            ",".join(sorted(labels)), 1 - doubt, verdict)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` with the licences that its whole text names.

    ``n_base``, ``first_word`` and ``last_word`` are about the phrases of
    ``NAMED``; ``labels`` adds those of ``ADDED`` and the identifiers of tags.
    ``accepted`` tells whether all tagged expressions allow permissive use, and
    is null without any. A null or empty text has no words and no labels.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field("doc_id"), *_FOUND])
            rows = zip(batch.column("doc_id").to_pylist(), map(scan_text, byte_texts(batch)))
            yield from in_batches(((doc, *found) for doc, found in rows), schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
                 "base_labels string, labels string, score double, accepted boolean")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence findings for every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
