"""Results do not depend on partitioning, and the overview has one row per form."""

from __future__ import annotations

import os

import pytest

from dexforge import jobs


@pytest.mark.parametrize("name", ["load_learnsets", "load_species", "overview",
                                  "move_learner_counts", "stat_rank_in_generation"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = getattr(jobs, name)(spark, folder)
            cols = [c for c, t in df.dtypes if t != "binary"]
            results.append(sorted(map(tuple, df.select(*cols).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_overview_has_one_row_per_form_with_a_species(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    view = jobs.overview(spark, folder)
    forms = jobs.load_forms(spark, folder).filter("species_id IS NOT NULL")
    assert view.count() == view.select("id").distinct().count() == forms.count()
    assert spark.sql("SELECT count(*) FROM pokemon_overview").first()[0] == view.count()
