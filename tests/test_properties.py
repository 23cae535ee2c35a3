"""Property tests on generated archive events and messages (all made up)."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ebbtide.functions.schemas import ARCHIVE_EVENTS, COUNT_COLUMNS, LIVE_TABLE, MESSAGES
from ebbtide.operators import events as ev
from ebbtide.operators import features as feat
from ebbtide.operators import messages as msg

REPOS = ["a/x", "a/y", "b/x", "A/x"]
TYPES = ["PushEvent", "WatchEvent", "ForkEvent", "IssuesEvent", "PullRequestEvent",
         "CreateEvent", "IssueCommentEvent", "DeleteEvent", None]

event = st.tuples(
    st.integers(1, 50),
    st.sampled_from(TYPES),
    st.sampled_from(REPOS + [None]),
    st.integers(0, 24 * 70),
    st.sampled_from(["Z", "+02:00", "-07:30", "bad"]),
)

SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _archive(spark, rows):
    out = []
    for i, t, repo, hours, zone in rows:
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)
        text = "junk" if zone == "bad" else ts.strftime("%Y-%m-%dT%H:%M:%S") + zone
        out.append((str(i), t, {"id": 1, "login": f"u{i % 3}"}, {"id": 2, "name": repo} if repo else None,
                    "{}", True, text))
    return spark.createDataFrame(out, ARCHIVE_EVENTS)


def _names(spark):
    return spark.createDataFrame([("a/x",), ("a/y",), ("a/x",)], "repo_name string")


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40))
def test_counts_sum_to_bronze_rows(spark, rows):
    bronze = ev.to_bronze(_archive(spark, rows), _names(spark))
    counts = feat.weekly_counts(bronze)
    total = counts.selectExpr(f"sum({' + '.join(COUNT_COLUMNS)})").first()[0] or 0
    assert total == bronze.count()


def _hours(row) -> float:
    """When an event of the list above happened, in UTC."""
    return row[3] - {"+02:00": 2, "-07:30": -7.5}.get(row[4], 0)


def _row_key(r):
    return (r.repo_name, r.week_start or dt.datetime.min)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40), st.randoms())
def test_input_order_does_not_matter(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = feat.weekly_features(ev.to_bronze(_archive(spark, rows), _names(spark)))
    b = feat.weekly_features(ev.to_bronze(_archive(spark, shuffled), _names(spark)))
    assert sorted(a.collect(), key=_row_key) == sorted(b.collect(), key=_row_key)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40), st.integers(0, 24 * 70))
def test_future_rows_never_change_past_features(spark, rows, cut_hours):
    cut = dt.datetime(2024, 1, 1) + dt.timedelta(hours=cut_hours)
    cut_week = cut - dt.timedelta(days=cut.weekday(), hours=cut.hour, minutes=cut.minute)
    # Events without a readable time belong to no week, so they are part of both.
    early = [r for r in rows if r[4] == "bad" or dt.datetime(2024, 1, 1) + dt.timedelta(hours=_hours(r)) < cut_week]
    names = _names(spark)
    full = feat.weekly_features(ev.to_bronze(_archive(spark, rows), names))
    part = feat.weekly_features(ev.to_bronze(_archive(spark, early), names))
    keep = f"week_start < timestamp'{cut_week:%Y-%m-%d %H:%M:%S}' and week_start is not null"
    old_full = {(r.repo_name, r.week_start): r for r in full.filter(keep).collect()}
    old_part = {(r.repo_name, r.week_start): r for r in part.filter(keep).collect()}
    assert old_full == old_part


message = st.tuples(st.integers(1, 30), st.sampled_from(TYPES[:3]), st.integers(0, 500))


@SETTINGS
@given(st.lists(message, min_size=1, max_size=30))
def test_merging_twice_equals_merging_once(spark, rows):
    base = dt.datetime(2024, 1, 1)
    msgs = [
        (0, o, base + dt.timedelta(minutes=o),
         bytearray(json.dumps({"id": str(i), "type": t, "repo": {"name": "a/x"},
                               "created_at": (base + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%SZ")}).encode()))
        for o, (i, t, m) in enumerate(rows)
    ]
    messages = spark.createDataFrame(msgs, MESSAGES)
    empty = spark.createDataFrame([], LIVE_TABLE)
    once = msg.merge_live(empty, messages)
    once_rows = sorted(tuple(r) for r in once.collect())
    again = msg.merge_live(spark.createDataFrame(once_rows, LIVE_TABLE), messages)
    assert sorted(tuple(r) for r in again.collect()) == once_rows
    assert len(once_rows) == len({i for i, _, _ in rows})


ID_VALUES = st.one_of(
    st.integers(-5, 10**20).map(lambda i: i),
    st.sampled_from(["123", "0042", "abc", "", "12e3", "-", "-5", "9223372036854775807",
                     "9223372036854775808", " 7"]),
    st.none(),
)
TIME_VALUES = st.sampled_from(
    ["2024-03-01T00:00:00Z", "2024-03-01T00:00:00.123456+00:00", "2024-03-01T01:00:00+05:30",
     "junk", "", "2024-02-30T25:61:00Z", "2024/03/01 00:00:00", None, ...]
)


def _message_text(draw_id, draw_time, shape: str) -> str:
    if shape == "not_object":
        return "[1, 2]"
    if shape == "broken":
        return '{"id": "1", "type": "Pu'
    if shape == "bom":
        # Deliberately broken for the test: a leading byte-order mark.
        return "\ufeff{}"
    event = {"type": "PushEvent", "repo": {"name": "a/x"}}
    if draw_id is not ...:
        event["id"] = draw_id
    if draw_time is not ...:
        event["created_at"] = draw_time
    return json.dumps(event)


def _expected_reason(text: str) -> str | None:
    """Reference classification of one message, written plainly in Python."""
    try:
        value = json.loads(text)
    except ValueError:
        return "not_json"
    if text.startswith("\ufeff") or not isinstance(value, dict):
        return "not_json"
    raw = value.get("id")
    ok = (isinstance(raw, int) and not isinstance(raw, bool)) or (
        isinstance(raw, str) and raw.isascii() and raw.isdigit()
    )
    if not ok or not (-(2**63) <= int(raw) < 2**63):
        return "bad_id"
    ts = value.get("created_at")
    if ts is not None:
        pattern = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"
        if not isinstance(ts, str) or not re.fullmatch(pattern, ts):
            return "bad_created_at"
        try:
            dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        except ValueError:
            return "bad_created_at"
    return None


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.one_of(ID_VALUES, st.just(...)),
            TIME_VALUES,
            st.sampled_from(["object", "object", "object", "not_object", "broken", "bom"]),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_validation_matches_a_plain_reference(spark, drawn):
    texts = [_message_text(i, t, shape) for i, t, shape in drawn]
    rows = [(0, o, dt.datetime(2024, 3, 1), bytearray(x.encode())) for o, x in enumerate(texts)]
    checked = msg.with_validation(msg.decode_messages(spark.createDataFrame(rows, MESSAGES)))
    got = {r.msg_offset: r.reject_reason for r in checked.select("msg_offset", "reject_reason").collect()}
    assert got == {o: _expected_reason(x) for o, x in enumerate(texts)}
