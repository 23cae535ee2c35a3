"""Small hand-checkable inputs, made up for the tests.

The archive fixture exercises week edges, offsets, gaps, a repository
listed twice, a bad timestamp, a repeated line, an uncounted type, an
unlisted repository and a wrong-case name.  The message fixture exercises
redelivery, numeric and bad ids, missing fields, invalid JSON and old events.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

# The watchlist as exact bytes: a name repeated with a CRLF ending, a blank
# line and a padded name.
WATCHLIST_BYTES = b"acme/api\nacme/dup\nacme/dup\r\n\n  acme/pad\t\nacme/quiet\n"

# (id, type, repo name, created_at) of the archive fixture.
ARCHIVE_ROWS = [
    ("1", "PushEvent", "acme/api", "2024-01-01T00:00:00Z"),
    ("2", "PushEvent", "acme/api", "2024-01-07T23:59:59Z"),
    ("3", "PushEvent", "acme/api", "2024-01-08T01:00:00+02:00"),
    ("4", "WatchEvent", "acme/api", "2024-01-03T12:00:00Z"),
    ("5", "PushEvent", "acme/api", "2024-01-08T00:00:00Z"),
    ("6", "PullRequestEvent", "acme/api", "2024-01-09T12:00:00Z"),
    ("7", "IssuesEvent", "acme/api", "2024-01-10T12:00:00Z"),
    ("8", "ForkEvent", "acme/api", "2024-01-15T12:00:00Z"),
    ("9", "CreateEvent", "acme/api", "2024-01-16T12:00:00Z"),
    ("10", "IssueCommentEvent", "acme/api", "2024-01-17T12:00:00Z"),
    ("11", "PushEvent", "acme/api", "2024-02-05T12:00:00Z"),
    ("12", "PushEvent", "acme/api", "2024-02-06T12:00:00Z"),
    ("13", "WatchEvent", "acme/api", "2024-02-12T12:00:00Z"),
    ("14", "PushEvent", "acme/api", "2024-02-19T12:00:00Z"),
    ("15", "PushEvent", "acme/dup", "2024-01-02T12:00:00Z"),
    ("16", "PushEvent", "acme/pad", "junk"),
    ("17", "PushEvent", "acme/pad", "2024-01-02T12:00:00Z"),
    ("17", "PushEvent", "acme/pad", "2024-01-02T12:00:00Z"),
    ("18", "DeleteEvent", "acme/api", "2024-01-24T12:00:00Z"),
    ("19", "PushEvent", "other/repo", "2024-01-02T12:00:00Z"),
    ("20", "PushEvent", "ACME/api", "2024-01-02T12:00:00Z"),
]

W = dt.datetime
# Expected gold: repo, week, push, star, fork, issue, pr, create, comment,
# push avg, star avg, score, momentum.
EXPECTED_GOLD = [
    ("acme/api", W(2024, 1, 1), 3, 1, 0, 0, 0, 0, 0, None, None, 3, 3.0),
    ("acme/api", W(2024, 1, 8), 1, 0, 0, 1, 1, 0, 0, 3.0, 1.0, 4, -2.0),
    ("acme/api", W(2024, 1, 15), 0, 0, 1, 0, 0, 1, 1, 2.0, 0.5, 0, -2.0),
    ("acme/api", W(2024, 2, 5), 2, 0, 0, 0, 0, 0, 0, 4 / 3, 1 / 3, 2, 2 / 3),
    ("acme/api", W(2024, 2, 12), 0, 1, 0, 0, 0, 0, 0, 1.5, 0.25, 0, -1.5),
    ("acme/api", W(2024, 2, 19), 1, 0, 0, 0, 0, 0, 0, 0.75, 0.25, 1, 0.25),
    ("acme/dup", W(2024, 1, 1), 1, 0, 0, 0, 0, 0, 0, None, None, 1, 1.0),
    ("acme/pad", None, 1, 0, 0, 0, 0, 0, 0, None, None, 1, 1.0),
    ("acme/pad", W(2024, 1, 1), 2, 0, 0, 0, 0, 0, 0, 1.0, 0.0, 2, 1.0),
]


def archive_lines() -> list[str]:
    lines = [
        json.dumps(
            {
                "id": i,
                "type": t,
                "repo": {"name": r},
                "actor": {"login": f"u{i}"},
                "created_at": c,
                "payload": {"n": 1},
            }
        )
        for i, t, r, c in ARCHIVE_ROWS
    ]
    return lines + ["{oops"]


def write_archive(folder: str) -> tuple[str, str]:
    """Write the archive as one gzipped JSON-lines file plus the watchlist."""
    archive = os.path.join(folder, "2024-01-01-0.json.gz")
    with gzip.open(archive, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(archive_lines()) + "\n")
    watchlist = os.path.join(folder, "watchlist.txt")
    with open(watchlist, "wb") as fh:
        fh.write(WATCHLIST_BYTES)
    return archive, watchlist


def _push(id_value, **extra) -> str:
    event = {"id": id_value, "type": "PushEvent", "repo": {"name": "acme/api"},
             "created_at": "2024-03-01T00:00:00Z"}
    event.update(extra)
    return json.dumps({k: v for k, v in event.items() if v is not ...})


# Message texts by offset; offsets 0-4 are one micro-batch and 5-9 the next.
MESSAGES = [
    _push("100"),
    _push("100", type="ForkEvent"),
    _push(101, repo=..., created_at="2024-03-01T01:00:00Z"),
    _push("102", created_at=...),
    _push("abc"),
    _push("103", created_at="junk"),
    _push("104", repo=None, created_at="2024-03-01T02:00:00Z"),
    "{oops",
    _push("105", type="DeleteEvent", repo={"name": "other/repo"}, created_at="2023-01-01T00:00:00Z"),
    _push("103", created_at="2024-03-01T03:00:00.123456+00:00"),
]

EXPECTED_FEED_IDS = [102, 103, 104, 101, 100, 105]


def message_rows(offsets: range) -> list[tuple]:
    base = dt.datetime(2024, 3, 1, 4, 0, 0)
    return [
        (0, o, base + dt.timedelta(minutes=o), bytearray(MESSAGES[o].encode("utf-8")))
        for o in offsets
    ]
