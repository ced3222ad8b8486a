"""Daily sensor archive files: fetch log, manifest and header-bound CSV parsing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import day_sequence, parse_archive_time
from tessera.schemas import ARCHIVE_FIELDS
from tessera.session import checkpoint

ARCHIVE_BASE_URL = "https://archive.airdata.example"


# Line ends inside a file body.
LINE_BREAK = "\r?\n"
FIELD_SEPARATOR = ";"
# Urls with several fetches that every task may hold, about 200 bytes each.
SENT_URLS = 500_000


def archive_manifest(keys: DataFrame, begin: dt.date | str, end: dt.date | str,
                     base_url: str = ARCHIVE_BASE_URL) -> DataFrame:
    """Every key for every day from ``begin`` to ``end``: ``<base>/<day>/<day>_<key>.csv``.

    Days are generated per key row, so no join is needed; a reversed range
    gives no rows.
    """
    day_text = F.date_format("day", "yyyy-MM-dd")
    return (
        keys.select("*", F.explode(day_sequence(begin, end)).alias("day"))
        .withColumn("url", F.concat(F.lit(base_url + "/"), day_text, F.lit("/"), day_text,
                                    F.lit("_"), F.col("sensor_key"), F.lit(".csv")))
    )


def latest_fetches(files: DataFrame) -> DataFrame:
    """One row per url: the fetch with the latest ``fetched_at`` (ties: larger ``file_id``).

    Written as an aggregate, so each task first keeps its own latest row per
    url and only those cross the shuffle.
    """
    order = F.struct("fetched_at", "file_id")
    others = [c for c in files.columns if c != "url"]
    return (
        files.groupBy("url")
        .agg(F.max_by(F.struct(*others), order).alias("f"))
        .select("url", "f.*")
    )


def loaded_files(files: DataFrame) -> DataFrame:
    """Latest fetch per url, kept when it succeeded with a body; bodies stay in the task that reads them.

    Urls with several fetches are found first, without reading bodies, and
    sent to every task with their latest fetch. Only where that is a repeated
    row do bodies move, to keep one of them. Beyond ``SENT_URLS`` such urls,
    all files are shuffled by url instead.
    """
    good = (F.col("status") == 200) & F.col("body").isNotNull()
    fetch = F.struct("fetched_at", "file_id")
    rows = files.select("url", fetch.alias("_fetch")).groupBy("url", "_fetch").agg(F.count(F.lit(1)).alias("_rows"))
    again = checkpoint(rows.groupBy(F.col("url").alias("_url")).agg(
        F.sum("_rows").alias("_all"), F.max("_fetch").alias("_latest"), F.max_by("_rows", "_fetch").alias("_rows")).where("_all > 1"))
    urls, repeated = again.agg(F.count(F.lit(1)), F.count(F.when(F.col("_rows") > 1, 1))).first()
    if urls > SENT_URLS:
        return latest_fetches(files).where(good)
    columns = ["url", *[c for c in files.columns if c != "url"]]
    latest = files.join(F.broadcast(again), F.col("url").eqNullSafe(F.col("_url")), "left").where(
        F.col("_latest").isNull() | fetch.eqNullSafe(F.col("_latest"))).where(good)
    if not repeated:
        return latest.select(*columns)
    single = F.coalesce("_rows", F.lit(1)) == 1
    return latest.where(single).select(*columns).unionByName(latest_fetches(latest.where(~single).select(*columns)))


def failed_fetches(files: DataFrame) -> DataFrame:
    """Urls whose latest fetch failed, with the error; a later success clears a failure. Bodies are not read."""
    return (
        latest_fetches(files.select("url", "file_id", "status", "error", "fetched_at"))
        .where(F.col("error").isNotNull())
        .select("url", "status", "error", "fetched_at")
    )


def header_fields(files: DataFrame, keep: tuple[str, ...] = (), names: tuple[str, ...] = ()) -> DataFrame:
    """Split files into one row per non-empty data line with its ``fields`` array.

    The header is split once per file, and for each of ``names`` its field
    position is looked up once per file (``_pos_<name>``, 0 when absent);
    only the data lines are exploded, so a line row never carries its whole
    file.
    """
    lines = F.split(F.col("body"), LINE_BREAK, -1)
    per_file = files.select("url", *keep, lines.alias("lines")).select(
        "url", *keep, F.split(F.element_at("lines", 1), FIELD_SEPARATOR, -1).alias("header"),
        F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))).alias("data"))
    per_file = per_file.select(
        "url", *keep, "header", "data",
        *[F.array_position("header", F.lit(n)).cast("int").alias(f"_pos_{n}") for n in names])
    pos_cols = [f"_pos_{n}" for n in names]
    return (
        per_file.select("url", *keep, "header", *pos_cols, F.explode("data").alias("line"))
        .where(F.col("line") != "")
        .select("url", *keep, "header", *pos_cols, F.split("line", FIELD_SEPARATOR, -1).alias("fields"))
    )


def field_by_name(name: str) -> Column:
    """The line's field under header ``name``; null when absent or empty.

    Uses the per-file position column when :func:`header_fields` made one.
    """
    pos = F.col(f"_pos_{name}")
    value = F.when(pos > 0, F.get(F.col("fields"), pos - 1))
    return F.when(value != "", value)


def read_sensor_archive(files: DataFrame, keep_time_text: bool = False) -> DataFrame:
    """Parse the latest successful fetch of every url into typed readings."""
    return parse_archive_files(loaded_files(files), keep_time_text)


def parse_archive_files(loaded: DataFrame, keep_time_text: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse fetched archive files into typed readings, binding fields by header name.

    Each file keeps its own header, so files whose columns come in another
    order, or lack a column, still bind correctly. Lines ending in '\\r\\n'
    and '\\n' both work; empty lines are skipped; repeated lines stay.
    ``keep`` names extra file columns carried to every reading.
    """
    rows = header_fields(loaded, keep, tuple(n for n, _ in ARCHIVE_FIELDS))
    cols = [F.col("url"), *[F.col(k) for k in keep]]
    for name, dtype in ARCHIVE_FIELDS:
        raw = field_by_name(name)
        out = name.lower()
        if name == "timestamp":
            if keep_time_text:
                cols.append(raw.alias("timestamp_text"))
            cols.append(parse_archive_time(raw).alias(out))
        else:
            cols.append(raw.cast(dtype).alias(out))
    return rows.select(*cols)


def union_by_name(files: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Stack loaded files as text tables named by their headers.

    Columns are every header name seen, in order of first appearance over
    files sorted by url; a file lacking a column gives null there. Without
    ``names`` the distinct column names are collected to fix the output; with ``names`` exactly those
    columns are produced.
    """
    loaded = loaded_files(files)
    if names is not None:
        return header_fields(loaded, (), tuple(names)).select(
            "url", *[field_by_name(n).alias(n) for n in names])
    first = F.split(F.element_at(F.split(F.col("body"), LINE_BREAK, 2), 1), FIELD_SEPARATOR, -1)
    seen = (loaded.select("url", F.posexplode(first).alias("position", "name"))
            .groupBy("name").agg(F.min(F.struct("url", "position")).alias("first")).orderBy("first").collect())
    # Fields are taken by their place in the header, so names may hold dots or differ in case only.
    place = lambda name: F.array_position("header", F.lit(name)).cast("int")
    value = lambda name: F.when(place(name) > 0, F.get(F.col("fields"), place(name) - 1))
    return header_fields(loaded).select(
        "url", *[F.when(value(row["name"]) != "", value(row["name"])).alias(row["name"]) for row in seen])
