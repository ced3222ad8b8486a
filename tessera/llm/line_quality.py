"""Document quality from a conditional random field over lines.

Every line is good or bad. How it looks (symbols, capitals, repetition, digits,
length) and how its neighbours look speak for one or the other, and so does
the label of the line before: junk comes in stretches. Forward and backward
passes give each line's probability of being bad; weighted by line length they
make the document's share of bad text, from which its quality follows.

Only documents are labelled. Lines of good documents are good; lines of bad
documents start as bad and are relabelled by the model between fits, except
that the worst line of a bad document stays bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts, in_batches
from tessera.llm.training import fit_logistic, held_out, labelled_sample, sigmoid
from tessera.session import read_table

#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 4_000
#: Longer documents are fitted in consecutive pieces of so many lines.
PIECE_LINES = 60
GOOD_SCORE = 0.5

_SYMBOLS = b"#*$%&|<>~^=_\\{}[]@+"
_CAPITALS = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
OWN_FEATURES = 7
#: Own features, those of the line before and after, and a constant.
FEATURES = 3 * OWN_FEATURES + 1


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row of features, each 0 to 1, for each line and its neighbours."""
    own = np.zeros((len(lines) + 2, OWN_FEATURES))
    seen: set[bytes] = set()
    for row, line in zip(own[1:], lines):
        size, words = len(line), line.split()
        count = max(len(words), 1)
        row[0] = min(1.0, 4 * (size - len(line.translate(None, _SYMBOLS))) / size)
        row[1] = (size - len(line.translate(None, _CAPITALS))) / size
        row[2] = min(1.0, 4 * line.count(b"!") / size)
        row[3] = (size - len(line.translate(None, _DIGITS))) / size
        row[4] = 1 - len(set(words)) / count
        row[5] = sum(map(bytes.__eq__, words, words[1:])) / count
        row[6] = line in seen
        seen.add(line)
    return np.hstack([own[1:-1], own[:-2], own[2:], np.ones((len(lines), 1))])


def text_lines(text: bytes) -> list[bytes]:
    """The lines of a text that hold more than white space."""
    return [line for line in text.split(b"\n") if line and not line.isspace()]


@dataclass
class LineModel:
    """Weights for "bad" of a line's features, log potentials of label pairs, and the document's scale."""

    weights: np.ndarray
    pairs: np.ndarray
    scale: np.ndarray

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Each line's probability of being bad, given all lines of its document."""
        odds = np.exp(np.clip(features @ self.weights, -20, 20)).tolist()
        (gg, gb), (bg, bb) = np.exp(self.pairs).tolist()
        forward, backward = [odds[0]], [1.0]
        for own in odds[1:]:
            last = forward[-1]
            forward.append(min(max(own * (gb + bb * last) / (gg + bg * last), 1e-12), 1e12))
        for own in odds[:0:-1]:
            after = own * backward[-1]
            backward.append(min(max((bg + bb * after) / (gg + gb * after), 1e-12), 1e12))
        both = np.array(forward) * np.array(backward[::-1])
        return both / (1 + both)

    def bad_share(self, lines: list[bytes]) -> float:
        """The share of a text's bytes that stands in bad lines, 0 for a text without lines."""
        if not lines:
            return 0.0
        sizes = np.fromiter(map(len, lines), np.float64, len(lines))
        return float(self.marginals(line_features(lines)) @ sizes / sizes.sum())

    def quality(self, bad_share: np.ndarray, empty: np.ndarray) -> np.ndarray:
        """The probability that a document is good; one without text counts as bad through and through."""
        return sigmoid(np.column_stack([np.where(empty, 1.0, bad_share), np.ones(len(bad_share))]) @ self.scale)


def fit_chain(features: list[np.ndarray], labels: list[np.ndarray], weights: np.ndarray, pairs: np.ndarray,
              steps: int = 60, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and pair potentials for labelled lines, by gradient steps (Adam).

    All documents are worked on together, one line place after the other.
    """
    n, longest = len(features), max(map(len, features))
    x = np.zeros((n, longest, FEATURES))
    y, real = np.zeros((n, longest)), np.zeros((n, longest), bool)
    for i, (rows, marks) in enumerate(zip(features, labels)):
        x[i, : len(rows)], y[i, : len(rows)], real[i, : len(rows)] = rows, marks, True
    total, joined = real.sum(), real[:, 1:]
    seen = np.array([[((1 - y[:, :-1]) * (1 - y[:, 1:]) * joined).sum(), ((1 - y[:, :-1]) * y[:, 1:] * joined).sum()],
                     [(y[:, :-1] * (1 - y[:, 1:]) * joined).sum(), (y[:, :-1] * y[:, 1:] * joined).sum()]])
    theta = np.concatenate([weights, pairs.ravel()])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, pairs = theta[:FEATURES], theta[FEATURES:].reshape(2, 2)
        odds, pair = np.exp(np.clip(x @ weights, -20, 20)), np.exp(pairs)
        forward, backward = np.ones((n, longest)), np.ones((n, longest))
        forward[:, 0] = odds[:, 0]
        for t in range(1, longest):
            last = forward[:, t - 1]
            forward[:, t] = np.clip(odds[:, t] * (pair[0, 1] + pair[1, 1] * last) / (pair[0, 0] + pair[1, 0] * last), 1e-12, 1e12)
        for t in range(longest - 2, -1, -1):
            after = odds[:, t + 1] * backward[:, t + 1]
            ahead = np.clip((pair[1, 0] + pair[1, 1] * after) / (pair[0, 0] + pair[0, 1] * after), 1e-12, 1e12)
            backward[:, t] = np.where(real[:, t + 1], ahead, 1.0)
        both = forward * backward
        bad = both / (1 + both)
        after = odds[:, 1:] * backward[:, 1:]
        joint = np.stack([np.full_like(after, pair[0, 0]), pair[0, 1] * after,
                          pair[1, 0] * forward[:, :-1], pair[1, 1] * forward[:, :-1] * after])
        expected = (joint / joint.sum(axis=0) * joined).sum(axis=(1, 2))
        slope = np.concatenate([np.einsum("nt,ntf->f", (bad - y) * real, x), expected - seen.ravel()]) / total + 1e-4 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[:FEATURES], theta[FEATURES:].reshape(2, 2)


def pieces(documents: list[np.ndarray]) -> list[np.ndarray]:
    """All rows of each document, in pieces of at most ``PIECE_LINES``."""
    return [rows[at : at + PIECE_LINES] for rows in documents for at in range(0, len(rows), PIECE_LINES)]


def fit_lines(features: list[np.ndarray], sizes: list[np.ndarray], good: np.ndarray, rounds: int = 3) -> LineModel:
    """The model for documents with line features and sizes, of which ``good`` tells the good ones.

    Without documents of both kinds nothing can be told apart, and every text gets about the base rate.
    """
    model = LineModel(np.zeros(FEATURES), np.zeros((2, 2)), np.array([0.0, 0.0]))
    if 0 < good.sum() < len(good):
        labels = [np.full(len(rows), 0.0 if fine else 1.0) for rows, fine in zip(features, good)]
        for _ in range(rounds):
            model.weights, model.pairs = fit_chain(pieces(features), pieces(labels), model.weights, model.pairs)
            for i in np.flatnonzero(~good):
                bad = model.marginals(features[i])
                labels[i] = (bad > 0.5).astype(float)
                labels[i][bad.argmax()] = 1.0
    shares = np.array([model.marginals(rows) @ size / size.sum() for rows, size in zip(features, sizes)])
    model.scale = fit_logistic(shares[:, None] if len(shares) else np.zeros((0, 1)), good.astype(float), ridge=0.05)
    return model


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the model on all lines of at most ``documents`` labelled rows of ``docs``."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("label", pa.int32()), ("features", pa.binary()), ("sizes", pa.binary())])
        for batch in batches:
            rows = ((label, text_lines(text))
                    for label, text in zip(batch.column("label").to_pylist(), byte_texts(batch)))
            yield from in_batches(((label, line_features(lines).astype(np.float32).tobytes(),
                                    np.fromiter(map(len, lines), np.float32).tobytes())
                                   for label, lines in rows if lines), schema, size=200)

    sample = F.broadcast(labelled_sample(labels, "quality", documents))
    rows = (docs.select("doc_id", "text").join(sample, "doc_id").select("label", "text")
            .mapInArrow(described, "label int, features binary, sizes binary").collect())
    rows.sort(key=lambda row: bytes(row.features))
    features = [np.frombuffer(row.features, np.float32).reshape(-1, FEATURES).astype(float) for row in rows]
    sizes = [np.frombuffer(row.sizes, np.float32).astype(float) for row in rows]
    return fit_lines(features, sizes, np.array([row.label > 0 for row in rows], bool))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score, bad_share, n_lines`` for each row of ``docs``, from its whole text.

    Null and empty texts have no lines and score like a text that is all bad.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [(len(found), model.bad_share(found)) for found in map(text_lines, byte_texts(batch))]
            count, share = np.array(lines, float).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.quality(share, count == 0)), pa.array(share),
                 pa.array(count.astype(np.int64))], ["doc_id", "score", "bad_share", "n_lines"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, score double, bad_share double, n_lines long")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the model, fitted on ``labels``, scores as bad."""
    model, columns = train(docs, labels), docs.columns

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [(len(found), model.bad_share(found)) for found in map(text_lines, byte_texts(batch))]
            count, share = np.array(lines, float).reshape(-1, 2).T
            yield batch.filter(pa.array(model.quality(share, count == 0) >= GOOD_SCORE)).select(columns)

    return docs.mapInArrow(kept, docs.schema)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model fitted on the labelled documents outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"), "bad_share", "n_lines")
