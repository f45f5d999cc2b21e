"""The batch build: publish together, strict mode, restart after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import spark_rows
from dexforge.operators.constraints import LoadError
from dexforge.operators.writes import TableStore, list_names, path_exists, publish_batch
from dexforge.plans.catalog import ALL_TABLES, BUILD_ORDER, Catalog, build_catalog, read_published
from dexforge.sources.feeds import Feeds


def counts(df):
    return {r["table"]: r["rows"] for r in df.collect()}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_build_publishes_every_table_and_repeats_identically(spark, small, scratch):
    first = counts(build_catalog(Catalog(Feeds(spark, small)), scratch + "/a"))
    assert set(first) == set(BUILD_ORDER)
    direct = {n: Catalog(Feeds(spark, small))[n].count() for n in BUILD_ORDER}
    assert first == direct
    second = counts(build_catalog(Catalog(Feeds(spark, small)), scratch + "/b"))
    assert second == first
    published = read_published(spark, scratch + "/a")
    assert set(published) == set(BUILD_ORDER)


def test_strict_build_publishes_nothing(spark, small, scratch):
    with pytest.raises(LoadError):
        build_catalog(Catalog(Feeds(spark, small)), scratch + "/s", strict=True)
    assert TableStore(spark, scratch + "/s").current() is None


def test_a_stopped_build_resumes_and_publishes_once(spark, small, scratch):
    class Broken(Feeds):
        """Feeds whose moves fail while they are read."""

        def __getitem__(self, name):
            df = super().__getitem__(name)
            lost = F.raise_error(F.lit("lost")).cast("string")
            return df.withColumn("identifier", F.when(F.col("id") > 3, lost)) if name == "moves" else df

    full = counts(build_catalog(Catalog(Feeds(spark, small)), scratch + "/full"))
    root = scratch + "/resume"
    with pytest.raises(PySparkException):
        build_catalog(Catalog(Broken(spark, small)), root, run_id="nightly")
    store = TableStore(spark, root)
    assert store.current() is None and not path_exists(spark, store.table_path("nightly", "type_efficacy"))
    written = list_names(spark, store.table_path("nightly", "pokemon"))
    assert counts(build_catalog(Catalog(Feeds(spark, small)), root, run_id="nightly")) == full
    assert list_names(spark, store.table_path("nightly", "pokemon")) == written      # not built again
    assert counts(build_catalog(Catalog({"code_lists": Feeds(spark, small)["code_lists"]}), root, run_id="nightly")) == full
    assert store.manifests() == ["000000000001.json"]


def test_published_rows_win_over_those_of_a_resumed_build(spark, small, scratch):
    root = scratch + "/kept"
    old = [(1, "elsewhere", "first"), (900, None, "only here")]
    publish_batch(TableStore(spark, root), {"generations": spark.createDataFrame(old, "id bigint, main_region string, identifier string")})
    found = counts(build_catalog(Catalog(Feeds(spark, small)), root, tables=["generations"], run_id="a", keep_published=True))
    rows = {r["id"]: r["identifier"] for r in read_published(spark, root)["generations"].collect()}
    assert rows[1] == "first" and rows[900] == "only here" and len(rows) == found["generations"] > 2


@pytest.mark.parametrize("name", ALL_TABLES)
def test_judged_rows_hold_the_table_and_every_other_feed_row(spark, data_root, name, shared):
    loaded = shared.loaded(name)
    judged = loaded.judged.cache()
    good = judged.filter("_outcome = 'loaded'").select(*loaded.table.columns)
    assert spark_rows(good)[1] == spark_rows(loaded.table)[1]
    bad = judged.filter("_outcome != 'loaded'")
    assert bad.filter("_rule IS NULL OR _record IS NULL").isEmpty() and judged.count() == loaded.feed.count()


@pytest.fixture(scope="module")
def shared(spark, data_root):
    cat = Catalog(Feeds(spark, os.path.join(data_root, "odd")))
    for name in ("generations", "types", "pokemon", "moves", "abilities", "egg_groups"):
        cat.use_published(name, cat[name].checkpoint())
    return cat
