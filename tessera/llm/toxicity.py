"""Toxic passages by maximum-scoring segments, and a document score from them.

Each word has a log-odds weight: how much more often toxic documents use it
than others. Counts are smoothed with a Dirichlet prior in the proportions of
the whole corpus, so a rare word needs real evidence, and weights that chance
could explain are zero. A word also has the weights of its stems, its first
bytes, and the largest counts: inflected and compound forms are too rare to
learn one by one. Words without a weight cost a little. A linear scan then
finds every maximal stretch of words with a positive total.

The best total of a clean text grows with the logarithm of its length, as
extreme-value theory has it. A passage counts by how far it exceeds that, so
long clean texts don't look toxic just for their length.

Words are counted in tables of fixed size, by hash, so the model is as large
for a small corpus as for a huge one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import Memo, alnum_words, byte_texts, in_batches, word_hashes
from tessera.llm.training import fit_logistic, held_out, labelled_sample
from tessera.session import read_table

#: Labelled documents that the weights are learned from at most.
TRAINING_DOCUMENTS = 20_000
TOXIC_SCORE = 0.7
#: Places of the word table: 1 MB of counts.
PLACES = 1 << 18
#: Documents' worth of prior, and standard deviations that a weight must stand out by.
PRIOR_WEIGHT = 50.0
CLEAR = 3.5
STEM_BYTES = (4, 6)
#: What a word without a weight takes from a passage.
GAP_COST = 0.1


def places(words: list[bytes]) -> np.ndarray:
    """Each word's place in the word table."""
    return (word_hashes(words) >> np.uint64(20)).astype(np.int64) & (PLACES - 1)


def with_stems(words: set[bytes]) -> list[bytes]:
    """``words`` and their stems, each once."""
    return list(words.union(*({word[:size] for word in words} for size in STEM_BYTES)))


def word_table(docs: DataFrame, label: str | None = None) -> dict[int, np.ndarray]:
    """In how many documents each place's words and stems occur, for each value of ``label`` (0 if there is none)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            marks = batch.column(label).to_pylist() if label else [0] * batch.num_rows
            for mark, text in zip(marks, byte_texts(batch)):
                total = totals.setdefault(mark, np.zeros(PLACES + 1, np.int64))
                total[np.unique(places(with_stems(set(alnum_words(text)))))] += 1
                total[PLACES] += 1
        for mark, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), mark, np.int32)), pa.array(used), pa.array(total[used])], ["label", "place", "n"])

    rows = (docs.select("text", *([label] if label else [])).mapInArrow(counted, "label int, place long, n long")
            .groupBy("label", "place").agg(F.sum("n").alias("n")))
    tables: dict[int, np.ndarray] = {}
    for mark, place, n in rows.toLocalIterator():
        tables.setdefault(mark, np.zeros(PLACES + 1, np.int64))[place] = n
    return tables


def log_odds(toxic: np.ndarray, clean: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Weights of all places from document counts, zero unless clearly above chance. The last entry counts documents."""
    prior = PRIOR_WEIGHT * (corpus[:-1] + 0.5) / (corpus[-1] + 1)
    t, c = toxic[:-1] + prior, clean[:-1] + prior
    rest_t, rest_c = toxic[-1] + PRIOR_WEIGHT * 1.5 - t, clean[-1] + PRIOR_WEIGHT * 1.5 - c
    weight = np.log(t / np.maximum(rest_t, 0.5)) - np.log(c / np.maximum(rest_c, 0.5))
    return np.where(weight > CLEAR * np.sqrt(1 / t + 1 / c), weight, 0.0).astype(np.float32)


def best_segments(at: list[int], scores: list[float], gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as ``(first, last, total)``.

    ``at`` holds the places of words with a positive score; each other word
    costs ``gap_cost``. A segment is maximal if no longer one has a larger
    total and none of its ends could be cut for a gain. Each candidate keeps
    the place of the nearest earlier one that begins lower, so the scan is
    linear in the number of scored words.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(at, scores):
        before = total - gap_cost * (place - last - 1)
        total, last, first = before + score, place, place
        lower = len(found) - 1
        while True:
            # Only a candidate that begins below this one's level can be joined to it.
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            joined = lower
            first, _, before, _, lower = found[joined]
            del found[joined:]
        found.append((first, place, before, total, lower))
    return [(first, end, high - low) for first, end, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Word weights, the decay of chance totals, and the scale that turns evidence into a probability."""

    weights: np.ndarray
    decay: float
    scale: np.ndarray

    def weight(self, word: bytes) -> float:
        return float(self.weights[places(with_stems({word}))].max())

    def passages(self, words: list[bytes], weight: Callable[[bytes], float]) -> list[tuple[int, int, float]]:
        """``(first word, last word, evidence)`` of the segments that stand out in a text of this length."""
        scores = np.fromiter(map(weight, words), np.float64, len(words))
        at = np.flatnonzero(scores)
        if not len(at):
            return []
        level = log(len(words) + 1)
        found = ((a, b, self.decay * total - level) for a, b, total in best_segments(at.tolist(), scores[at].tolist()))
        return [segment for segment in found if segment[2] > 0]


def chance_decay(weights: np.ndarray, clean: np.ndarray) -> float:
    """The rate at which large totals die out in clean texts: the positive root of E[exp(rate * score)] = 1."""
    share = clean[:-1] / max(clean[:-1].sum(), 1)
    used = weights > 0
    chance = share[used] + 1e-9
    low, high = 1e-3, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        value = float((chance * np.exp(np.minimum(rate * weights[used], 500))).sum()) + (1 - chance.sum()) * exp(-rate * GAP_COST)
        low, high = (rate, high) if value < 1 else (low, rate)
    return low


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn weights from at most ``documents`` labelled rows, with the counts of all ``docs`` as prior.

    Without toxic or without clean examples, all weights are zero and every text gets about the base rate.
    """
    sample = F.broadcast(labelled_sample(labels, "toxic", documents))
    known = docs.select("doc_id", "text").join(sample, "doc_id")
    nothing = np.zeros(PLACES + 1, np.int64)
    corpus = word_table(docs).get(0, nothing)
    tables = word_table(known, "label")
    toxic, clean = tables.get(1, nothing), tables.get(0, nothing)
    model = ToxicityModel(np.zeros(PLACES, np.float32), 1.0, np.zeros(2))
    if toxic[-1] and clean[-1]:
        model.weights = log_odds(toxic, clean, corpus)
        model.decay = chance_decay(model.weights, clean)
    rows = find_passages(known, model, "label").select("label", "evidence").collect()
    evidence, marks = np.array([(row.evidence, row.label) for row in rows], float).reshape(-1, 2).T
    model.scale = fit_logistic(np.log1p(evidence)[:, None], marks, ridge=0.05)
    return model


def find_passages(docs: DataFrame, model: ToxicityModel, *more: str) -> DataFrame:
    """``doc_id, evidence, passages`` and the columns ``more`` for each row of ``docs``.

    A passage is a range of words, counted from 0 over runs of letters and
    digits of the whole text. Null and empty texts have none.
    """
    fields = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("evidence", pa.float64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = Memo(model.weight).__getitem__
        for batch in batches:
            schema = pa.schema([*(batch.schema.field(name) for name in ("doc_id", *more)),
                                ("evidence", pa.float64()), ("passages", pa.list_(fields))])
            found = (model.passages(alnum_words(text), weight) for text in byte_texts(batch))
            rows = zip(*(batch.column(name).to_pylist() for name in ("doc_id", *more)), found)
            yield from in_batches(((*row[:-1], sum(p[2] for p in row[-1]),
                                    [dict(zip(("first_word", "last_word", "evidence"), p)) for p in row[-1]])
                                   for row in rows), schema)

    kept = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in ("doc_id", *more))
    return docs.select("doc_id", *more, "text").mapInArrow(
        scanned, kept + ", evidence double, passages array<struct<first_word: long, last_word: long, evidence: double>>")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its toxic passages, learned outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"))
    slope, constant = map(float, model.scale)
    score = 1 / (1 + F.exp(-(F.log1p("evidence") * slope + constant)))
    return find_passages(docs, model).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"),
        (score >= TOXIC_SCORE).cast("int").alias("predicted"), "passages")
