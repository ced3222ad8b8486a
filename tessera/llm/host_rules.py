"""Quality rules judged with the help of each host's record.

Two rules always reject a document: too few words, and mostly repeated
phrases. Three softer rules (symbols, repeated lines, word length) catch junk
but also odd, good documents. How much a soft failure counts depends on where
the document comes from: failures are counted for each host and rule, the
rates are shrunk towards the rate of all hosts with a beta prior fitted to the
spread between hosts, and a soft failure stands only where such failures are
usual for the host. A document that fails no rule is always kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts, in_batches
from tessera.session import checkpoint, read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
#: A soft failure stands where the host's shrunken failure rate reaches this.
HOST_RATE_LIMIT = 0.02

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs twice or more in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    total = end = 0
    for at, window in enumerate(windows):
        if often[window] > 1:
            total += at + 3 - max(at, end)
            end = at + 3
    return total


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of one text."""
    words = text.split()
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line and not line.isspace():
            seen.add(line)
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)), repeated_lines, repeated_words(words))


def count_texts(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id``, ``host`` and the counts of each document's whole text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field("doc_id"), batch.schema.field("host"),
                                *((name, pa.int64()) for name in _COUNTS)])
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("host").to_pylist(),
                       map(text_counts, byte_texts(batch)))
            yield from in_batches(((doc, at, *counts) for doc, at, counts in rows), schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(
        counted, f"doc_id {kind}, host string, " + ", ".join(f"{name} long" for name in _COUNTS))


def soft_rules() -> dict[str, Column]:
    """The rules whose failures are weighed by host; true means that the document fails."""
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") * 20 > F.col("n_words"),
        "word_length": (F.col("word_chars") < F.col("n_words") * 2.5) | (F.col("word_chars") > F.col("n_words") * 12),
    }


def host_rates(checked: DataFrame, rules: list[str]) -> tuple[DataFrame, dict[str, float]]:
    """Each host's shrunken failure rate for each rule, and the rates of a host never seen.

    The beta prior comes from the mean and the variance of the hosts' raw
    rates, less the variance that counting alone would give. Where hosts differ
    no more than chance allows, all get the common rate.
    """
    hosts = checked.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("docs"), *(F.sum(F.col(r).cast("long")).alias(r) for r in rules))
    hosts = checkpoint(hosts)
    rate = lambda r: F.col(r) / F.col("docs")
    totals = hosts.agg(*(m for r in rules for m in (
        (F.sum(r) / F.sum("docs")).alias(f"{r}_mean"), F.var_pop(rate(r)).alias(f"{r}_var"),
        F.avg(1 / F.col("docs")).alias(f"{r}_noise")))).first()
    shrunk, common = [], {}
    for r in rules:
        mean = totals[f"{r}_mean"] or 0.0
        binomial = mean * (1 - mean)
        between = (totals[f"{r}_var"] or 0.0) - binomial * (totals[f"{r}_noise"] or 0.0)
        weight = max(binomial / between - 1, 1.0) if between > binomial * 1e-6 and binomial else 1e6
        shrunk.append(((F.col(r) + F.lit(mean * weight)) / (F.col("docs") + F.lit(weight))).alias(f"{r}_rate"))
        common[f"{r}_rate"] = mean
    return hosts.select("host", *shrunk), common


def judge(docs: DataFrame, host: str = "source", rate_limit: float = HOST_RATE_LIMIT) -> DataFrame:
    """Counts and a verdict for each row of ``docs``.

    ``base_failed`` marks the two hard rules. ``kept`` is false for those and
    for soft failures that are usual for the host; ``failed_rules`` names the
    soft rules that the text fails. A null or empty text has no words and
    fails; a document without a host is weighed by the rate of all hosts.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    rules = soft_rules()
    checked = checkpoint(count_texts(docs, host).withColumns(rules))
    rates, common = host_rates(checked, list(rules))
    judged = checked.join(rates, "host", "left").fillna(common)
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > F.col("n_words") * MAX_REPEAT_SHARE)
    stands = [F.col(r) & (F.col(f"{r}_rate") >= rate_limit) for r in rules]
    soft_failed = stands[0] | stands[1] | stands[2]
    failed = F.concat_ws(",", *(F.when(F.col(r), F.lit(r)) for r in rules))
    return judged.select("doc_id", *_COUNTS, base.alias("base_failed"), (~base & ~soft_failed).alias("kept"),
                         "host", failed.alias("failed_rules"), *common)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document, with its source as the host."""
    return judge(read_table(spark, data_dir, "documents"))
