"""Only texts that are exactly one JSON value count; all texts here are made up for the test."""

from __future__ import annotations

import pytest

from ebbtide.operators import features
from ebbtide.operators import messages as msg
from ebbtide.plans import reports
from ebbtide.sources.archive import reject_lines, scan_lines
from ebbtide.sources.pages import expand_pages

OBJECTS = [b'{"id":"1"}', b' {"id":"2","extra":[1,{"a":null}]} ', b'{"id":3}', b'{"id":"4","repo":null}', b"{}"]
OTHERS = [
    b'{"id":"1"} garbage', b'{"id":"2"}{"id":"3"}', b"{'id':'4'}", b'{"id":"7"}}', b'{"id":"8"},',
    b'{"id":"1"},{"id":"2"}', b'{"id":"9","x":NaN}', b'{"id":"5","type":"\xff"}', b"", b"null", b"[]",
    b'{"id":"1"}]', b'{"id":"1"}] junk', b'{"id":"1"}],[{"id":"2"}', b'{"id":"1"},null] {"id":"2"}',
    b'{"id":"1"},{"seal":"5"}] {}', b'[{"id":"1"}]', b'"text"', b"{oops", b'\xef\xbb\xbf{"id":"1"}',
]


def test_messages_hold_exactly_one_object(spark):
    rows = [(i, bytearray(v)) for i, v in enumerate(OBJECTS + OTHERS)]
    found = msg.decode_messages(spark.createDataFrame(rows, "n int, value binary")).collect()
    assert {r["n"] for r in found if r["is_object"]} == set(range(len(OBJECTS)))
    assert len(found) == len(rows)


def test_lines_are_split_into_events_and_rejects(spark):
    texts = [v.decode() for v in OBJECTS + OTHERS if b"\xff" not in v]
    rows = [("f", i, text) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert {r["line_no"] for r in scan_lines(lines).collect()} == set(range(len(OBJECTS)))
    assert reject_lines(lines).count() == len(texts) - len(OBJECTS)


@pytest.mark.parametrize(
    ("body", "events"),
    [('[{"id":"1"},{"id":"2"}]', 2), ("[]", 0), ('[{"id":"1"}] x', 0), ('[{"id":"1"}],[]', 0),
     ('[{"id":"1"}]] x', 0), ('[{"id":"1"}],["5"]] []', 0), (' [{"id":"1"}]\n', 1), ('{"id":"1"}', 0), (None, 0)],
)
def test_pages_are_exactly_one_array(spark, body, events):
    pages = spark.createDataFrame(
        [("a/b", None, 200, body)], "repo_name string, polled_at timestamp, status int, body string"
    )
    assert expand_pages(pages).count() == events


def test_an_id_ends_with_its_digits(spark):
    rows = [(bytearray(b'{"id":"5\\n"}'),), (bytearray(b'{"id":"5"}'),)]
    checked = msg.with_validation(msg.decode_messages(spark.createDataFrame(rows, "value binary")))
    assert sorted(str(r["id"]) for r in checked.collect()) == ["5", "None"]


def test_dense_weeks_read_the_archive_once(spark, sf001):
    plan = reports.dense_weeks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2  # the archive and the watchlist


def test_dense_weeks_fill_gaps(spark):
    zeros = ", ".join(f"0L AS {c}" for c in features.COUNT_COLUMNS[1:])
    first = features.COUNT_COLUMNS[0]
    weeks = spark.sql(
        f"SELECT 'a/b' AS repo_name, timestamp(w) AS week_start, 5L AS {first}, {zeros} "
        "FROM VALUES ('2024-01-01'), ('2024-01-22') AS t(w)"
    )
    found = features.dense_counts(weeks, "2024-02-05T00:00:00Z").orderBy("week_start").collect()
    assert [r[first] for r in found] == [5, 0, 0, 5, 0]
