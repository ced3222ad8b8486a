"""Each operator against a plain Python version on small, odd tables. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import (contamination, host_rules, language, licenses, line_quality, packing, recounting,
                         repeated_passages, similar_documents, toxicity)
from tessera.llm.text import alnum_words
from tessera.llm.tokens import vocabulary_path, word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, windows int, text_key string, found_doc long"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abdeiklmnorstuéß", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base, other = prose(1, 180), prose(2, 3_000)
    near = base[:90] + ["changed"] + base[91:]
    return [
        (5, " ".join(base)), (3, " ".join(near)), (9, " ".join(base)), (9, " ".join(base)), (7, None), (8, ""),
        (4, " \n\t "), (2, "one two"), (1, "One  two"), (6, " ".join(other)), (10, " ".join(other[:60] + base[:70])),
        (None, " ".join(base)), (11, "mmm " * 200), (12, "mmm " * 120), (13, "A-b! É é x, MIT License"),
        (14, " ".join(base[:49])), (15, "\n".join(["same line here"] * 30)), (0, "İstanbul K. " + " ".join(base[100:112])),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "host" if i else None, 1, "x", 2) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_repeated_passages(docs, texts, empty):
    first: dict[tuple, int] = {}
    for doc, text in texts:
        words = (text or "").encode().split()
        for at in range(len(words) - 49):
            if doc is not None:
                window = tuple(words[at : at + 50])
                first[window] = min(first.get(window, doc), doc)
    expected = []
    for doc, text in texts:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 49):
            if doc is not None and first[tuple(words[at : at + 50])] < doc:
                gone.update(range(at, at + 50))
        kept = b" ".join(word for at, word in enumerate(words) if at not in gone)
        expected.append((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    assert rows(repeated_passages.removal_digest(docs)) == sorted(expected, key=str)
    cut = repeated_passages.remove_repeated(docs)
    assert cut.schema == docs.schema
    kept = [(row.doc_id, hashlib.sha256(b" ".join((row.text or "").encode().split())).hexdigest()) for row in cut.collect()]
    assert sorted(kept, key=str) == sorted(((e[0], e[3]) for e in expected), key=str)
    assert repeated_passages.remove_repeated(empty).count() == 0


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:], words[2:])) if len(words) > 2 else frozenset([tuple(words)] if words else [])


def test_near_copies(spark, docs, texts, empty, monkeypatch):
    many = prose(3, 150)
    chain = []
    for k in range(60):  # each copy changes further words, so groups hold together by links only
        many = list(many)
        many[(k * 7) % 150] = f"w{k}"
        chain.append((100 + k, " ".join(many)))
    table = texts + chain
    frame = spark.createDataFrame(table, "doc_id long, text string")
    sets = [shingle_set(text) for _, text in table]
    group = list(range(len(table)))
    for a in range(len(table)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    low: dict[int, int] = {}
    for g, (doc, _) in zip(group, table):
        if doc is not None:
            low[g] = min(low.get(g, doc), doc)
    expected = sorted(((doc, len(s), low.get(g)) for (doc, _), s, g in zip(table, sets, group)), key=str)
    assert rows(similar_documents.similar_groups(frame)) == expected
    monkeypatch.setattr(similar_documents, "PIECE_SETS", 7)
    assert rows(similar_documents.similar_groups(frame)) == expected
    kept = similar_documents.one_of_each(docs)
    assert kept.columns == docs.columns
    assert similar_documents.similar_groups(empty).count() == 0


def test_near_copies_by_longer_shingles(spark):
    words = prose(4, 200)
    changed = list(words)
    changed[40::40] = "wxyz"  # 176 of 216 shingles of five words are in both, and 186 of 210 of three words
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words[:150]))],
                                 "doc_id long, text string")
    assert rows(corpus_pipeline.drop_near_copies(spark, docs, "")) == [(1, " ".join(words)), (3, " ".join(words[:150]))]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_part(percent):
    rng = np.random.default_rng(6)
    for size in [*range(4, 60), 100, 333, 1_000, 5_000]:
        for _ in range(10):
            both = rng.integers(-(1 << 63), 1 << 63, size)
            gone = size * (100 - percent) // 100
            cut = rng.integers(0, gone + 1)
            a, b = np.sort(both[cut:]), np.sort(np.delete(both, np.s_[cut:gone]))
            assert set(similar_documents.part_keys(a, percent)) & set(similar_documents.part_keys(b, percent))
    # Unrelated sets meet in no block, though some of their parts are empty.
    keys = [set(similar_documents.part_keys(np.sort(rng.integers(-(1 << 63), 1 << 63, size)), percent))
            for size in range(500, 3_000, 10)]
    assert len(set().union(*keys)) == sum(map(len, keys))


def test_contamination(spark, docs, texts, empty):
    base = prose(1, 180)
    items = [(1, " ".join(base[20:45])), (2, " ".join(base[30:39]).upper() + "!"), (3, None), (4, ""), (5, "One, two"),
             (6, "i̇stanbul k " + " ".join(base[100:112])), (1, "unseen words of no document at all stand in this item")]
    windows: dict[tuple, set[int]] = {}
    for item, text in items:
        words = alnum_words((text or "").encode())
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    expected = []
    for doc, text in texts:
        words, hit, found = alnum_words((text or "").encode()), set(), set()
        for length in {len(window) for window in windows}:
            for at in range(len(words) - length + 1):
                if items_here := windows.get(tuple(words[at : at + length])):
                    found |= items_here
                    hit.update(range(at, at + length))
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((doc, len(words), len(hit), len(found), digest, bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows(contamination.contamination(docs, benchmark)) == sorted(expected, key=str)
    clean = contamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not e[5] for e in expected)
    assert contamination.contamination(empty, benchmark).count() == 0
    assert contamination.without_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_contamination_of_a_long_text_and_many_copies(spark, monkeypatch):
    words = prose(3, 60_000)
    items = [(i, " ".join(words[at : at + 600])) for i, at in enumerate(range(0, 60_000, 600))]
    items += [(1_000 + n, " ".join(words[:n])) for n in range(1, 10)]
    tail = ["not", "known"] * 4
    docs = spark.createDataFrame(
        [(1, " ".join(words + tail)), *[(i, " ".join(tail + words[:12])) for i in range(2, 60)], (60, None), (61, words[0])],
        "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for sent in (contamination.SENT_PRINTS, 0):
        monkeypatch.setattr(contamination, "SENT_PRINTS", sent)
        found = {row.doc_id: (row.n_words, row.n_hit, row.n_items) for row in contamination.contamination(docs, benchmark).collect()}
        assert found == {1: (60_008, 60_000, 109)} | {i: (20, 12, 10) for i in range(2, 60)} | {60: (0, 0, 0), 61: (1, 1, 1)}


def test_contamination_shuffles_no_texts(spark):
    words = prose(4, 40)
    leak = "".join(f"{word}, " for word in words)
    docs = spark.createDataFrame(
        [(1, leak), (1, leak), (None, leak), (2, None), (2, None), (3, ""), (4, " ?! "), (5, "-" + leak.encode().upper().decode()), (6, "no leak")],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words[5:30])), (7, None), (None, " ".join(words[:10]))], "item_id long, text string")
    found = contamination.contamination(docs, benchmark)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\(\d+\) Exchange\s+Input \[\d+\]: \[(.*)\]", plan)
    # Spark calls the text of a group's first row "first".
    assert shuffled and not [columns for columns in shuffled if re.search(r"\b(text|words|marks|first)#", columns)]
    assert sorted(((row.doc_id, row.n_words, row.n_hit, row.n_items) for row in found.collect()), key=str) == sorted(
        [(1, 40, 30, 1), (1, 40, 30, 1), (None, 40, 30, 1), (2, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 0), (5, 40, 30, 1),
         (6, 2, 0, 0)], key=str)


def test_contamination_with_capital_sigma(spark):
    words = [f"{a}{b}ΑΣ" for a in "ΒΓΔΛ" for b in "ΠΡΤ"]
    docs = spark.createDataFrame([(1, ".".join(words)), (2, " ".join(words))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert [row[2] for row in rows(contamination.contamination(docs, benchmark))] == [12, 12]


def test_packing_is_exact_and_tight(docs, texts, empty):
    tokenizer = word_tokenizer(vocabulary_path())
    packed = packing.pack_documents(docs, vocabulary_path(), capacity=64).collect()
    pieces = sorted((str(doc), k // 256, k // 4, len(ids[k : k + 256]) // 4, zlib.crc32(ids[k : k + 256]))
                    for doc, text in texts for ids in (tokenizer((text or "").encode()) + b"\1\0\0\0",)
                    for k in range(0, len(ids), 256))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in packed) == pieces
    places: dict[int, list] = {}
    for row in packed:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for filled in places.values():
        ends = [0]
        for offset, length in sorted(filled):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(places) <= packing.least_bins(np.array([r.length for r in packed]), 64) + 1
    assert packing.pack_documents(empty, vocabulary_path()).count() == 0


def test_packing_over_many_tasks(spark):
    lengths = spark.range(3_000).selectExpr("id as doc_id", "0 as piece", "cast(1 + id * 7919 % 60 as bigint) as length")
    packed = packing.pack(lengths, capacity=64, pieces_per_task=200)
    sums = packed.groupBy("sequence_id").sum("length").collect()
    assert packed.count() == 3_000 and max(r[1] for r in sums) <= 64
    found = packed.collect()
    least = packing.least_bins(np.array([row.length for row in found]), 64)
    assert {row.least_sequences for row in found} == {least} and least <= len(sums) <= 1.05 * least
    assert max(row.sequence_id for row in found) >> packing.ROUND_BITS, "pooling the gaps of several tasks saves sequences"


def test_packing_without_a_certificate(spark):
    # Three pieces of 22 never fill 64, so two go to a sequence: the bound says 11, and no packing needs fewer than 15.
    pieces = spark.createDataFrame([(i, 0, 22) for i in range(30)], "doc_id long, piece int, length long")
    found = packing.pack(pieces, capacity=64).collect()
    assert len(found) == 30 and len({row.sequence_id for row in found}) == 15
    assert not any(row.certified for row in found) and {row.least_sequences for row in found} == {11}


def test_tokenizer_equals_full_encoding():
    tokenizer = word_tokenizer(vocabulary_path())
    text = "Don't STOP: naïve É́ ß <|endoftext|> 12 x_y   İ K 日本 a b <|ENDOFTEXT|> ###!!"
    ids = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer(text.encode()), "<u4").tolist() == ids


def test_host_rules(docs, texts, empty):
    for row in host_rules.judge(docs).collect():
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert row.kept or row.base_failed or row.failed_rules
    words = "a b c a b c d e a b c".encode().split()
    assert host_rules.repeated_words(words) == 9
    assert host_rules.text_counts("é* b\nx\n \n \nx".encode()) == (4, 5, 1, 1, 0)
    assert host_rules.judge(empty).count() == 0


def test_license_expressions_and_places():
    assert licenses.to_postfix("(MIT OR Apache-2.0) AND BSD-3-Clause WITH x */") == [
        "mit", "apache-2.0", "or", "bsd-3-clause", "x", "with", "and"]
    assert licenses.to_postfix("AND MIT") == [] and licenses.to_postfix("(MIT") == []
    assert licenses.accepts(licenses.to_postfix("GPL-3.0 OR MIT")) and not licenses.accepts(licenses.to_postfix("GPL-3.0 AND MIT"))
    found = licenses.scan_text(b"The MIT--License, mit license. limit license\nSPDX-License-Identifier: GPL-2.0-only")
    assert found[:6] == (14, 2, 1, 3, "mit", "gpl-2.0-only,mit") and found[7] is False
    assert licenses.scan_text(b"") == (0, 0, None, None, "", "", 0.0, None)


def test_recount_matches_full_encoding(docs, empty):
    tokenizer = word_tokenizer(vocabulary_path())
    count = lambda part: len(tokenizer(part)) // 4
    rng = random.Random(5)
    for _ in range(200):
        text = " ".join(prose(rng.random(), rng.randint(0, 30))).encode()
        cuts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(1, 4)) // 2 * 2))
        edits = [(a, b, rng.choice([b"", b"x", b" new words ", b"<email>"])) for a, b in zip(cuts[::2], cuts[1::2])]
        if any(b < len(text) and text[b] & 0xC0 == 0x80 or text[a] & 0xC0 == 0x80 for a, b, _ in edits):
            continue  # an edit never cuts a character in two
        tree, parts, at = recounting.CountTree(text, count), [], 0
        tree.replace(edits)
        for a, b, new in edits:
            parts, at = [*parts, text[at:a], new], b
        assert tree.total == count(b"".join(parts) + text[at:])
    assert recounting.recount(docs, vocabulary_path()).count() == docs.count()
    assert recounting.recount(empty, vocabulary_path()).count() == 0


def test_best_segments_match_brute_force():
    rng = random.Random(7)
    for _ in range(300):
        n = rng.randint(1, 25)
        at = sorted(rng.sample(range(n), rng.randint(1, n)))
        scores = [rng.choice([0.05, 0.3, 1.0, 2.0]) for _ in at]
        values = [-0.1] * n
        for place, score in zip(at, scores):
            values[place] = score
        best = max(sum(values[a:b]) for a in range(n) for b in range(a + 1, n + 1))
        found = toxicity.best_segments(at, scores)
        assert max(total for _, _, total in found) == pytest.approx(best)
        assert all(sum(values[a : b + 1]) == pytest.approx(total) for a, b, total in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:]))


def test_best_segments_take_linear_time():
    def seconds(n: int) -> float:
        start = time.process_time()
        toxicity.best_segments(list(range(0, 5 * n, 5)), [0.3, 0.35] * (n // 2))
        return time.process_time() - start

    assert seconds(80_000) < 12 * max(seconds(20_000), 0.01)


def accuracy(spark, folder: str, job, label: str) -> float:
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    scored = job(spark, folder).where("held_out").join(known, "doc_id").select(label, "predicted").collect()
    return sum(a == b for a, b in scored) / len(scored)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert accuracy(spark, folder, line_quality.scored_documents, "quality") > 0.97
    assert accuracy(spark, folder, toxicity.scored_documents, "toxic") > 0.93


def test_quality_learns_from_late_lines(spark):
    clean = [" ".join(prose(k, 8)) for k in range(100)]
    junk = [f"$$$ {k} ### WIN {k} !!! $$$" for k in range(40)]  # made up for the test
    table = [(k, "\n".join(clean[k % 9 :] if k % 3 else clean[k % 9 : 75] + junk)) for k in range(60)]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(60)], "doc_id long, quality int")
    assert sorted(row.doc_id for row in line_quality.keep_good(docs, labels).collect()) == [k for k in range(60) if k % 3]


def test_models_without_labels(spark, docs, empty):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_quality.keep_good(docs, none).columns == docs.columns
    assert toxicity.find_passages(docs, toxicity.train(docs, none)).count() == docs.count()
    assert toxicity.find_passages(empty, toxicity.train(empty, none)).count() == 0


def test_page_languages(spark, data_root, empty):
    folder = os.path.join(data_root, "sf0.01")
    found = language.languages_of_pages(spark, folder).collect()
    assert sum(r.language == r.declared for r in found) > 0.97 * len(found)
    pages = spark.createDataFrame([(1, None, None), (2, "no address", ""), (2, "http://a.de/", "<html lang=xx>")],
                                  "page_id long, url string, html string")
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    assert language.page_languages(pages, texts).count() == 3
    assert language.page_languages(pages, empty).count() == 3


def test_country_suffixes_speak_for_languages(spark):
    german, english = "der hund und die katze schlafen nicht ", "the dog and this cat will never sleep "
    texts = spark.createDataFrame([(1, german * 9, "de"), (2, english * 9, "en")], "doc_id long, text string, lang string")
    table = [(k, f"http://h{k}.{'at' if k % 2 else 'uk'}/", (german if k % 2 else english) * 9) for k in range(200)]
    pages = spark.createDataFrame([*table, (200, "http://new.at/", ""), (201, "http://new.uk/", ""), (202, "http://new.xy/", "")],
                                  "page_id long, url string, html string")
    found = {row.page_id: row for row in language.page_languages(pages, texts).where("page_id >= 200").collect()}
    assert (found[200].language, found[201].language) == ("de", "en")
    assert min(found[200].probability, found[201].probability) > 0.9 > 0.6 > found[202].probability
