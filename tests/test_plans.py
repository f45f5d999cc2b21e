"""Physical plans: filters reach the scans, partitions are pruned, no Python in
the relational queries, and queries that show no images never read them."""

from __future__ import annotations

import os

import pytest

from dexforge import jobs
from dexforge.plans import overview as ov
from dexforge.plans.catalog import Catalog
from dexforge.sources.feeds import Feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_learnset_filter_reaches_the_scan(spark, folder):
    cat = Catalog(Feeds(spark, folder))
    text = plan(ov.learnset(cat["pokemon_moves"], cat["moves"], 25, 7))
    scans = [line for line in text.splitlines() if "pokemon_moves.parquet" in line]
    assert scans and all("EqualTo(pokemon_id,25)" in line for line in scans)


def test_learnset_by_game_prunes_partitions(spark, folder):
    df = jobs.learnset_by_game(spark, folder, 7)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(version_group_id" in text
    assert "(version_group_id" in text and "= 7)" in text
    assert df.count() == jobs.load_learnsets(spark, folder).filter("version_group_id = 7").count()


@pytest.mark.parametrize("name", ["overview", "top_by_total", "move_learner_counts",
                                  "stat_rank_in_generation", "damaging_coverage"])
def test_no_python_in_relational_queries(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in text and "MapInPandas" not in text


def test_top_by_total_reads_no_sprites(spark, folder):
    assert "sprite_files" not in plan(jobs.top_by_total(spark, folder))


def test_code_lists_are_broadcast(spark, folder):
    text = plan(jobs.load_moves(spark, folder))
    assert "BroadcastHashJoin" in text
