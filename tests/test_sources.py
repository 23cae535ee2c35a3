"""Source readers on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ebbtide.functions.schemas import POLL_PAGES
from ebbtide.sources import archive as arc
from ebbtide.sources.pages import expand_pages
from tests import fixtures as fx


def test_archive_inference_keeps_payload_as_struct(spark, scratch):
    archive, _ = fx.write_archive(scratch)
    inferred = arc.read_archive(spark, archive, infer=True)
    assert inferred.schema["payload"].dataType.simpleString() == "struct<n:bigint>"
    explicit = arc.read_archive(spark, archive)
    assert explicit.schema["payload"].dataType.simpleString() == "string"
    assert json.loads(explicit.filter("id = '1'").first().payload) == {"n": 1}


def test_expand_pages_edge_cases(spark):
    t = dt.datetime(2024, 3, 1)
    event = {"id": 7, "type": "PushEvent", "repo": {"name": "a/b"}, "created_at": "2024-03-01T00:00:00Z"}
    rows = [
        ("a/b", t, 200, json.dumps([event, {"id": "8"}])),
        ("a/b", t + dt.timedelta(hours=1), 200, "[]"),
        ("a/b", t + dt.timedelta(hours=2), 200, '{"message": "Not Found"}'),
        ("a/b", t + dt.timedelta(hours=3), 404, json.dumps([event])),
        ("a/b", t + dt.timedelta(hours=4), 200, None),
    ]
    out = expand_pages(spark.createDataFrame(rows, POLL_PAGES)).orderBy("position").collect()
    assert [(r.position, r.id, r.type, r.event_repo_name) for r in out] == [
        (0, "7", "PushEvent", "a/b"),
        (1, "8", None, None),
    ]
    assert all(r.polled_at == t for r in out)
    assert json.loads(out[0].value) == event


def test_file_hour_reads_hour_without_leading_zero(spark):
    df = spark.createDataFrame(
        [("2024-03-05-4.json.gz",), ("2024-03-05-14.json.gz",), ("notes.txt",)], "file_name string"
    )
    hours = [r.h for r in df.select(arc.file_hour().alias("h")).collect()]
    assert hours == [dt.datetime(2024, 3, 5, 4), dt.datetime(2024, 3, 5, 14), None]


def test_scan_lines_reads_numbers_and_missing_members(spark):
    lines = spark.createDataFrame(
        [
            ("f.json.gz", 1, '{"id": 12, "type": "PushEvent", "payload": {"a": [1, 2]}}'),
            ("f.json.gz", 2, "\ufeff" + '{"id": "13"}'),  # deliberately broken: leading byte-order mark
            ("f.json.gz", 3, "null"),
            ("f.json.gz", 4, '{"id": "14", "repo": null, "org": {"x": 1}}'),
        ],
        "file_name string, line_no bigint, line string",
    )
    scanned = {r.line_no: r for r in arc.scan_lines(lines).collect()}
    assert set(scanned) == {1, 4}
    assert scanned[1].id == "12" and json.loads(scanned[1].payload) == {"a": [1, 2]}
    assert scanned[4].repo_name is None and scanned[4].type is None
    rejected = sorted(r.line_no for r in arc.reject_lines(lines).collect())
    assert rejected == [2, 3]
    assert arc.scan_lines(lines).filter(F.col("id").isNull()).count() == 0
