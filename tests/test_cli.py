"""The command-line jobs on small made-up inputs."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from ebbtide import cli
from tests import fixtures as fx


def test_batch_command(spark, scratch, capsys):
    archive, watchlist = fx.write_archive(scratch)
    assert cli.main(["batch", "--archive", archive, "--watchlist", watchlist, "--out", f"{scratch}/out"], spark) == 0
    assert '"gold": 9' in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch}/out/repo_weekly_features").count() == 9
