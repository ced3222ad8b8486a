"""The word audit of sources against exact arithmetic in plain Python. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import source_divergence as audit
from tessera.llm.transducer import Transducer

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, section int, rank int"


def expected(rows: list[tuple], least: int, most: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    documents, used = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        found = [term.translate(lower) for term in TERM.findall(text or "")]
        documents[lang or ""].update(set(found))
        used[lang or ""][source or ""].update(found)
    out = []
    for lang, sources in used.items():
        kept = sorted((term for term, n in documents[lang].items() if n >= least), key=str.encode)

        def share(counts: Counter) -> dict[str, int]:
            total = sum(counts[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (counts[term] + 2) // total for term in kept}

        far = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {name: share(counts) for name, counts in sources.items()}, share(sum(sources.values(), Counter()))
        for name, counts in sources.items():
            pairs = sorted((-sum(far(p[name][t], p[other][t]) for t in kept), other) for other in sources if other != name)
            typical = sorted((-far(p[name][t], q[t]), t.encode()) for t in kept if counts[t] and p[name][t] > q[t])[:most]
            out += [(lang, name, "pair", other, -value, rank + 1) for rank, (value, other) in enumerate(pairs)]
            out += [(lang, name, "term", t.decode(), -value, rank + 1) for rank, (value, t) in enumerate(typical)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeÉß中", k=rng.randint(1, 5))) for _ in range(300)]
    rows = [(" ".join(rng.choices(words, weights=range(1, 301), k=rng.randint(0, 60))) + "3x-Y", f"l{i % 3}", f"s{i % 7}")
            for i in range(400)]
    return rows + [(None, "l0", "only null"), ("", None, "s1"), ("Mmm " * 50_000, None, None), ("x" * 200_000, "l1", "s2"),
                   ("same Same", "l2", None), ("few words", "rare", "a"), ("other words", "rare", "b"), *[rows[0]] * 30]


@pytest.mark.parametrize("section", [4_096, 7])
def test_audit_matches_exact_arithmetic(spark, texts, section):
    docs = spark.createDataFrame([(i, *row, "t", 1, 2) for i, row in enumerate(texts)], SCHEMA).repartition(4)
    assert sorted(map(tuple, audit.source_divergence(docs, section_terms=section).collect())) == expected(texts, 10, 10)


def test_empty_table_gives_no_rows(spark):
    assert audit.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_very_large_counts_are_exact():
    counts, total = [0, 1, 10**13, 7 * 10**14], 8 * 10**14
    assert audit.shares(np.array(counts), np.int64(total), 10**8).tolist() == [
        1 + 10**9 * (n + 2) // (total + 2 * 10**8) for n in counts]


def test_transducer_gives_places_in_the_sorted_list():
    rng = random.Random(8)
    words = sorted({bytes(rng.choices(b"abc\xc3\xa9", k=rng.randint(1, 7))) for _ in range(900)})
    built = Transducer(words)
    assert built.ordinals(b"\0".join(words) + b"\0").tolist() == list(range(len(words)))
    unknown = [word + b"z" for word in words[:50]] + [b"q", words[3] + b"aaaaaaaa"]
    assert (built.ordinals(b"\0".join(unknown) + b"\0") == -1).all()
    endings = Transducer(sorted(head + tail for head in (b"re", b"un", b"over") for tail in (b"doing", b"done")))
    assert len(endings.final) - 1 <= 16  # equal endings are stored once
    assert Transducer([]).ordinals(b"a\0").tolist() == [-1]
