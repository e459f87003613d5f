"""Reruns: each run writes a fresh folder, the latest finished run is current, nothing is removed."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from reelhouse.plans import catalog
from reelhouse.session import latest_run, runs, shared_dir


def test_rerun_becomes_current_and_keeps_the_earlier_run(spark, small_dir):
    assert latest_run(spark, "backfill_movie_year", f"{small_dir}/missing") is None
    first = catalog.backfill_movie_year(spark, small_dir)
    first_dir = latest_run(spark, "backfill_movie_year", small_dir)
    second = catalog.backfill_movie_year(spark, small_dir)
    second_dir = latest_run(spark, "backfill_movie_year", small_dir)
    assert first_dir != second_dir
    assert [r.run_dir for r in runs(spark, "backfill_movie_year", small_dir).collect()][:2] == [
        second_dir,
        first_dir,
    ]
    assert spark.read.parquet(f"{first_dir}/movies").count() == first.count()
    assert sorted(second.collect()) == sorted(first.collect())


def test_command_line_lists_and_runs_jobs(spark, small_dir, scratch_dir, capsys):
    from reelhouse.__main__ import main

    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "count_ratings" in listed and "page_nodes" in listed
    main(["count_ratings", small_dir, "--out", f"{scratch_dir}/count"])
    assert spark.read.parquet(f"{scratch_dir}/count").first().ratings > 0


def test_a_cluster_needs_a_shared_folder():
    # A stand-in for a cluster's session, made up for the test.
    context = SimpleNamespace(master="spark://host:7077", getConf=dict, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context))
