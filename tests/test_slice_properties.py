"""Slice replacement agrees with a plain Python model on generated rows."""

from __future__ import annotations

import collections
import datetime as dt
import uuid

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tessera.operators import tables as t
from tessera.schemas import RAW_SCHEMA
from tessera.session import job_dir

UTC = dt.timezone.utc
CITIES = [("PL", "Krakow"), ("PL", "Kraków"), ("PL", "Warszawa"), ("DE", "Krakow")]

# lat, lon and p1 are exact in FLOAT, the table's own type, so the model needs no narrowing
row = st.builds(
    lambda place, day, hour, sensor, p1: (place[0], place[1], sensor, "SDS011", 1, 50.0, 19.5,
                                          dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour),
                                          p1, None),
    st.sampled_from(CITIES), st.integers(0, 4), st.integers(0, 23), st.integers(1, 3),
    st.sampled_from([1.0, 2.5, float("nan"), None]),
)


def _key(r):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in r)


def _inside(r, begin, end):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=begin)
    stop = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=end + 1)
    return r[0] == "PL" and r[1] == "Krakow" and start <= r[7] < stop


@settings(max_examples=4, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=25), st.lists(row, max_size=15), st.integers(0, 3), st.integers(0, 3))
def test_replace_matches_model(spark, existing, incoming, begin, span):
    end = begin + span
    folder = job_dir(spark, "test_slice_model")
    name = f"raw_{uuid.uuid4().hex[:8]}"
    t.ensure_table(spark, name, RAW_SCHEMA, f"{folder}/raw")
    if existing:
        t.import_rows(spark, spark.createDataFrame(existing, RAW_SCHEMA), name, RAW_SCHEMA, "timestamp")
    sl = t.Slice("PL", "Krakow", dt.date(2024, 1, 1) + dt.timedelta(days=begin),
                 dt.date(2024, 1, 1) + dt.timedelta(days=end))
    new = spark.createDataFrame(incoming, RAW_SCHEMA)
    report = t.replace_slice(spark, new, name, RAW_SCHEMA, sl, f"{folder}/a")
    t.replace_slice(spark, new, name, RAW_SCHEMA, sl, f"{folder}/b")  # a rerun changes nothing
    want = [r for r in existing if not _inside(r, begin, end)] + [r for r in incoming if _inside(r, begin, end)]
    got = [tuple(r) for r in t.table_rows(spark, name, RAW_SCHEMA).collect()]
    norm = [(*r[:7], r[7].replace(tzinfo=None) if r[7].tzinfo is None else r[7].astimezone(UTC).replace(tzinfo=None),
             *r[8:]) for r in got]
    model = [(*r[:7], r[7].astimezone(UTC).replace(tzinfo=None), *r[8:]) for r in want]
    assert collections.Counter(map(_key, norm)) == collections.Counter(map(_key, model))
    assert report.deleted == sum(1 for r in existing if _inside(r, begin, end))
    assert report.added == sum(1 for r in incoming if _inside(r, begin, end))
    assert report.rejected == len(incoming) - report.added
