"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import uuid

from featloom import cli
from featloom.plans import daily


def test_cli_writes_the_job_result(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = f"{scratch}/cli-{uuid.uuid4().hex}"
    assert cli.main(["city_ctr", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() == daily.city_ctr(spark, folder).count()
