"""Queries without one exact answer, checked by their stated laws."""

from __future__ import annotations

import math
import os
import unicodedata

import pytest
from pyspark.sql import functions as F
from dexforge import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _key(s):
    d = unicodedata.normalize("NFKD", s)
    return "".join(c for c in d if not unicodedata.combining(c)).strip().casefold()


def test_species_name_search_laws(spark, folder):
    feeds_names = spark.read.parquet(os.path.join(folder, "local_names.parquet"))
    name = feeds_names.filter("kind = 'species' AND name IS NOT NULL AND local_language_id = 9") \
                      .orderBy("entity_id").first()["name"]
    from dexforge.sources.feeds import Feeds
    from dexforge.plans.analytics import species_name_search
    f = Feeds(spark, folder)
    variants = [name, f"  {name.upper()} ", unicodedata.normalize("NFD", name.lower())]
    results = [sorted(map(tuple, species_name_search(f["pokemon_species"], f["local_names"], q)
                          .collect())) for q in variants]
    assert results[0] and results[0] == results[1] == results[2]
    assert all(_key(r[2]) == _key(name) for r in results[0])


def test_stat_profile_clusters_cover_every_complete_form(spark, folder):
    out = jobs.stat_profile_clusters(spark, folder)
    ov = jobs.overview(spark, folder).filter(
        "hp IS NOT NULL AND attack IS NOT NULL AND defense IS NOT NULL AND "
        "sp_attack IS NOT NULL AND sp_defense IS NOT NULL AND speed IS NOT NULL")
    assert out.count() == ov.count() == out.select("id").distinct().count()
    assert out.agg(F.min("cluster"), F.max("cluster")).first() == (0, 7)
