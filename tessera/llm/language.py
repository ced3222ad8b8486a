"""The language of web pages, from their text, their markup and their host.

Three kinds of evidence are fused by Bayes' rule. The text gives a likelihood
for each language from letter triples. The page's declared language and the
address's country suffix are witnesses that are sometimes wrong; how far to
trust each is counted from pages whose text alone is clear. The prior is the
host's own mix of languages, smoothed towards that of its domain, and that
towards the mix of all pages, so a host with few pages leans on its domain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts
from tessera.session import checkpoint, read_table

#: Labelled texts that letter counts are learned from at most.
TRAINING_TEXTS = 5_000
TRIPLE_PLACES = 1 << 14
#: Pages' worth of the wider mix in a host's or a domain's own.
HOST_SMOOTHING = 10.0
#: Triples of one text aren't independent; each counts as this part of one.
TRIPLE_WEIGHT = 0.2
CLEAR_TEXT = 0.95

_NOT_TEXT = re.compile(rb"<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>|&[#\w]+;", re.DOTALL | re.IGNORECASE)


def triple_counts(text: bytes) -> np.ndarray:
    """How often each place's byte triples occur in ``text``, lower-cased."""
    letters = np.frombuffer(text.lower(), np.uint8).astype(np.int64)
    if len(letters) < 3:
        return np.zeros(TRIPLE_PLACES, np.int64)
    triples = (letters[:-2] * 961 + letters[1:-1]) * 31 + letters[2:]
    return np.bincount(triples % TRIPLE_PLACES, minlength=TRIPLE_PLACES)


def train_triples(texts: DataFrame, rows: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and the log share of each triple place in each, from at most ``rows`` texts with a ``lang``."""
    sample = texts.where("lang is not null and text is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), byte_texts(batch)):
                totals.setdefault(lang, np.zeros(TRIPLE_PLACES, np.int64))
                totals[lang] += triple_counts(text)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])],
                                             ["lang", "place", "n"])

    ids = F.broadcast(sample.select("doc_id"))
    found = (texts.where("lang is not null").join(ids, "doc_id", "left_semi").select("lang", "text")
             .mapInArrow(counted, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n")).collect())
    languages = sorted({row[0] for row in found})
    counts = np.full((len(languages), TRIPLE_PLACES), 0.5)
    for lang, place, n in found:
        counts[languages.index(lang), place] += n
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_likelihoods(pages: DataFrame, languages: list[str], shares: np.ndarray) -> DataFrame:
    """``page_id, url, declared, likelihoods``: log likelihoods of the visible text, the best being 0."""
    declared = re.compile(rb"<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", re.IGNORECASE)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, marks = [], []
            for html in byte_texts(batch, "html"):
                value = TRIPLE_WEIGHT * (shares @ triple_counts(b" ".join(_NOT_TEXT.sub(b" ", html).split())))
                values.append(value - value.max())
                mark = declared.search(html)
                marks.append(mark[1].decode().lower() if mark else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(marks, pa.string()),
                 pa.array(values, pa.list_(pa.float64()))], ["page_id", "url", "declared", "likelihoods"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        scored, f"page_id {kind}, url string, declared string, likelihoods array<double>")


def _mix(pages: DataFrame, key: str, languages: list[str], wider: list[Column]) -> list[Column]:
    """Smoothed shares of each language for the groups of ``key``."""
    return [((F.sum(F.col("clear")[i]) + HOST_SMOOTHING * share) / (F.count("*") + HOST_SMOOTHING))
            for i, share in enumerate(wider)]


def witness_trust(pages: DataFrame, witness: str, languages: list[str]) -> DataFrame:
    """``witness`` and ``<witness>_trust``: each value's log probability in each language, from clear pages.

    A value needn't be spelled like a language: .at and .ch speak for German
    if their clear pages do. Values are codes of two or three letters, so there
    are few however many pages there are. One that no clear page has says nothing.
    """
    known = pages.where(F.col("sure") & (F.col(witness) != "")).groupBy(witness, "best").count().collect()
    places = {value: place for place, value in enumerate(sorted({row[0] for row in known}))}
    counts = np.full((len(places), len(languages)), 0.5)
    for value, best, n in known:
        counts[places[value], best] += n
    trust = np.log(counts / counts.sum(axis=0)).tolist()
    return pages.sparkSession.createDataFrame(list(zip(places, trust)), f"{witness} string, {witness}_trust array<double>")


def page_languages(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """``page_id, language, probability, text_language, declared, host`` for each row of ``pages``.

    ``texts`` (``doc_id, text, lang``) teach what each language looks like.
    A page without text, markup or address gets the mix of all pages.
    Without any labelled text there are no languages, and they are null.
    """
    languages, shares = train_triples(texts)
    if not languages:
        return pages.select("page_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("language", "string"), ("probability", "double"), ("text_language", "string"),
            ("declared", "string"), ("host", "string"))))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    weights = F.transform("likelihoods", F.exp)
    total = F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)
    scored = checkpoint(
        text_likelihoods(pages, languages, shares).withColumn("host", F.coalesce(host, F.lit("")))
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"\.([a-z]{2})$", 1))
        .withColumn("weights", weights).withColumn("clear", F.transform("weights", lambda w: w / total))
        .withColumn("best", (F.array_position("clear", F.array_max("clear")) - 1).cast("int"))
        .withColumn("sure", F.array_max("clear") >= CLEAR_TEXT).drop("weights"))
    n = range(len(languages))
    common = scored.agg(*(F.avg(F.col("clear")[i]) for i in n)).first()
    common = [share if share is not None else 1 / len(languages) for share in common]
    domains = scored.groupBy("domain").agg(F.array(*_mix(scored, "domain", languages, [F.lit(c) for c in common])).alias("domain_mix"))
    hosts = scored.groupBy("domain", "host").agg(
        F.count("*").alias("pages"), F.array(*(F.sum(F.col("clear")[i]) for i in n)).alias("sums")).join(domains, "domain")
    prior = F.zip_with("sums", "domain_mix", lambda s, m: F.log((s + HOST_SMOOTHING * m) / (F.col("pages") + HOST_SMOOTHING)))
    told = scored.join(hosts.select("host", prior.alias("prior")), "host", "left")
    for witness in ("declared", "suffix"):
        told = told.join(F.broadcast(witness_trust(scored, witness, languages)), witness, "left")
    fused = told.select("page_id", "declared", "host", "best", F.array(*(
        F.col("likelihoods")[i] + F.col("prior")[i] + F.coalesce(F.col("declared_trust")[i], F.lit(0.0))
        + F.coalesce(F.col("suffix_trust")[i], F.lit(0.0)) for i in n)).alias("evidence"))
    top = F.array_max("evidence")
    spread = F.aggregate(F.transform("evidence", lambda e: F.exp(e - top)), F.lit(0.0), lambda a, b: a + b)
    names = F.array(*map(F.lit, languages))
    return fused.select("page_id", names[(F.array_position("evidence", top) - 1).cast("int")].alias("language"),
                        (1 / spread).alias("probability"), names[F.col("best")].alias("text_language"), "declared", "host")


def languages_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, with letter counts learned from the documents."""
    return page_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))
