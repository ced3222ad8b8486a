"""Header-bound archive parsing agrees with a plain Python reading of the same files."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tessera.sources import archive

UTC = dt.timezone.utc
FIELDS = ["sensor_id", "sensor_type", "location", "lat", "lon", "timestamp", "P1", "P2", "durP1", "temperature"]

line_values = st.fixed_dictionaries({
    "sensor_id": st.sampled_from(["7", "999", ""]),
    "sensor_type": st.sampled_from(["SDS011", "PMD011", ""]),
    "location": st.sampled_from(["12", ""]),
    "lat": st.sampled_from(["50.061", "-1.5", ""]),
    "lon": st.sampled_from(["19.937", ""]),
    "timestamp": st.sampled_from(["2024-01-01T00:00:27", "2023-12-31T23:59:59", ""]),
    "P1": st.sampled_from(["9.13", "1999.90", ""]),
    "P2": st.sampled_from(["4.41", "0", ""]),
    "durP1": st.sampled_from(["", "3"]),
    "temperature": st.sampled_from(["-3.2", ""]),
})

archive_file = st.tuples(
    st.permutations(FIELDS).flatmap(lambda order: st.integers(3, len(FIELDS)).map(lambda k: order[:k])),
    st.lists(line_values, max_size=6),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)


def _render(header, lines, end, trailing_blank):
    text = ";".join(header) + end + "".join(";".join(v[h] for h in header) + end for v in lines)
    return text + (end if trailing_blank else "")


def _model(url, header, lines):
    def get(v, name):
        return v[name] if name in header and v[name] != "" else None

    out = []
    for v in lines:
        ts = get(v, "timestamp")
        out.append((url, int(get(v, "sensor_id")) if get(v, "sensor_id") else None, get(v, "sensor_type"),
                    int(get(v, "location")) if get(v, "location") else None,
                    float(get(v, "lat")) if get(v, "lat") else None, float(get(v, "lon")) if get(v, "lon") else None,
                    dt.datetime.fromisoformat(ts).replace(tzinfo=UTC) if ts else None,
                    float(get(v, "P1")) if get(v, "P1") else None, float(get(v, "P2")) if get(v, "P2") else None))
    return out


@settings(max_examples=10, deadline=None, phases=[Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(archive_file, min_size=1, max_size=4))
def test_parsing_matches_python_reading(spark, files):
    rows, want = [], []
    for i, (header, lines, end, blank) in enumerate(files):
        url = f"u{i}"
        rows.append((i, url, 200, _render(header, lines, end, blank), None, dt.datetime(2024, 1, 2, tzinfo=UTC)))
        want += _model(url, header, lines)
    df = spark.createDataFrame(rows, "file_id long, url string, status int, body string, error string, "
                                     "fetched_at timestamp")
    got = [(r.url, r.sensor_id, r.sensor_type, r.location, r.lat, r.lon,
            r.timestamp.replace(tzinfo=UTC) if r.timestamp is not None and r.timestamp.tzinfo is None
            else r.timestamp, r.p1, r.p2) for r in archive.read_sensor_archive(df).collect()]
    key = repr
    assert sorted(got, key=key) == sorted(want, key=key)


def test_latest_files_are_chosen_without_moving_bodies(spark, monkeypatch):
    day = lambda n: dt.datetime(2024, 1, n)
    fetches = [("a", 1, 200, "a1", day(1)), ("a", 2, 200, "a2", day(2)), ("b", 3, 200, "b3", day(2)), ("b", 4, 500, None, day(3)),
               ("c", 5, 200, "c5", day(1)), ("d", 6, 200, "d6", day(1)), ("d", 7, 200, "d7", day(1)), ("e", 8, 200, "e8", None),
               ("e", 9, 200, "e9", day(1)), (None, 10, 200, "n10", day(1)), (None, 11, 200, "n11", day(2)), ("f", None, 200, "f", None)]
    files = spark.createDataFrame(fetches, "url string, file_id long, status int, body string, fetched_at timestamp").repartition(3)
    latest = ["a2", "c5", "d7", "e9", "f", "n11"]
    bodies = lambda table: sorted(row.body for row in archive.loaded_files(table).collect())
    assert bodies(files) == latest
    plan = archive.loaded_files(files.coalesce(2))._jdf.queryExecution().executedPlan().toString()
    after_read = plan[: plan.index("Coalesce")]
    assert "BroadcastHashJoin" in after_read and "hashpartitioning" not in after_read and "Sort" not in after_read
    repeated = files.union(files).union(files.where("file_id = 5"))
    assert bodies(repeated) == latest
    monkeypatch.setattr(archive, "SENT_URLS", 0)
    assert bodies(files) == bodies(repeated) == latest
    assert bodies(files.limit(0)) == []
