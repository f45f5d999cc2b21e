"""The catalogue: every curated table built from the raw feeds, parents first.

``Catalog`` plans each curated table on first use and reuses it, so a query
that needs forms, species and generations plans each load once.

``build_catalog`` writes all tables of a run and publishes them together. Each
feed is read and judged once: one write holds the table and, beside it, the
rejected rows with the rule that they broke. The files of a run are its
journal: a run that stopped is given the same run id again, keeps every table
that was completely written, and builds only the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexforge.operators.constraints import SET_ASIDE, LoadError, union_rejects
from dexforge.operators.sieve import LOADED, OUTCOME, RECORD, RULE, Loaded, rejects_in
from dexforge.operators.writes import TableStore, insert_ignore, list_names, path_exists
from dexforge.plans import loads
from dexforge.sources.feeds import Feeds

# Primary keys of the curated tables; parents come before their children.
TABLE_KEYS = {
    "generations": ["id"],
    "types": ["id"],
    "pokemon_species": ["id"],
    "pokemon": ["id"],
    "pokemon_stats": ["pokemon_id", "stat_id"],
    "pokemon_types": ["pokemon_id", "slot"],
    "moves": ["id"],
    "type_efficacy": ["damage_type_id", "target_type_id"],
    "pokemon_flavor_text": ["species_id", "version_id"],
    "pokemon_evolution": ["id"],
    "pokemon_moves": ["pokemon_id", "version_group_id", "move_id", "learn_method"],
    "pokemon_sprites": ["pokemon_id"],
    "abilities": ["id"],
    "pokemon_abilities": ["pokemon_id", "slot"],
    "egg_groups": ["id"],
    "pokemon_egg_groups": ["species_id", "egg_group_id"],
    "ability_prose": ["ability_id"],
}
ALL_TABLES = tuple(TABLE_KEYS)

# Curated tables of the batch job, without abilities and egg groups.
BUILD_ORDER = ALL_TABLES[:12]

# Curated tables written once per catalogue because many plans read them.
MATERIALISED = ("pokemon_species",)


class Catalog:
    """Curated tables derived lazily from raw feeds.

    ``tables`` may pre-seed curated tables (for example the published ones),
    in which case they are used instead of being rebuilt from the feeds.
    """

    def __init__(self, feeds: Mapping[str, DataFrame], strict: bool = False,
                 tables: Mapping[str, DataFrame] | None = None,
                 sprite_root: str = loads.SPRITE_ROOT):
        self.feeds = feeds
        self.strict = strict
        self.sprite_root = sprite_root
        self._loaded: dict[str, Loaded] = {}
        self._given = dict(tables or {})
        self._codes = None

    @classmethod
    def from_folder(cls, spark: SparkSession, feed_dir: str, **kw) -> "Catalog":
        return cls(Feeds(spark, feed_dir), **kw)

    @property
    def codes(self) -> loads.CodeLists:
        if self._codes is None:
            self._codes = loads.CodeLists(self.feeds["code_lists"])
        return self._codes

    def loaded(self, name: str) -> Loaded:
        if name not in self._loaded:
            self._loaded[name] = self._build(name)
        return self._loaded[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._given:
            table = self.loaded(name).table
            # Species come out of an iterative chain resolution and are read by
            # forms, dex texts, evolutions and the overview: write them once to
            # the checkpoint folder and let every reader scan that copy.
            self._given[name] = table.checkpoint() if name in MATERIALISED else table
        return self._given[name]

    def use_published(self, name: str, df: DataFrame) -> None:
        """Read ``name`` from ``df`` (e.g. its written copy) from now on."""
        self._given[name] = df

    __getitem__ = table

    def _build(self, name: str) -> Loaded:
        f, t, c = self.feeds, self.table, self.codes
        if name == "generations":
            return loads.load_generations(f["code_lists"], c)
        if name == "types":
            return loads.load_types(f["code_lists"], t("generations"))
        if name == "pokemon_species":
            return loads.load_species(f["pokemon_species"], f["code_lists"], f["local_names"],
                                      t("generations"), c)
        if name == "pokemon":
            return loads.load_forms(f["pokemon"], t("pokemon_species"))
        if name == "pokemon_stats":
            return loads.load_stats(f["pokemon_stats"], t("pokemon"), self.strict)
        if name == "pokemon_types":
            return loads.load_type_slots(f["pokemon_types"], t("pokemon"), t("types"),
                                         self.strict)
        if name == "moves":
            return loads.load_moves(f["moves"], f["code_lists"], f["local_names"],
                                    t("generations"), t("types"), c)
        if name == "type_efficacy":
            return loads.load_type_efficacy(f["type_efficacy"], t("types"))
        if name == "pokemon_flavor_text":
            return loads.load_flavor_text(f["flavor_texts"], t("pokemon_species"))
        if name == "pokemon_evolution":
            return loads.load_evolution(f["evolution_records"], f["code_lists"],
                                        t("pokemon_species"), t("moves"), c)
        if name == "pokemon_moves":
            return loads.load_learnsets(f["pokemon_moves"], f["code_lists"], t("pokemon"),
                                        t("moves"), c)
        if name == "pokemon_sprites":
            return loads.load_sprites(f["sprite_files"], t("pokemon"), self.sprite_root)
        if name == "abilities":
            return loads.load_abilities(f["trait_lists"].filter("list = 'ability'"),
                                        t("generations"))
        if name == "pokemon_abilities":
            return loads.load_form_abilities(f["pokemon_abilities"], t("pokemon"), t("abilities"),
                                             self.strict)
        if name == "egg_groups":
            return loads.load_egg_groups(f["trait_lists"].filter("list = 'egg_group'"))
        if name == "pokemon_egg_groups":
            return loads.load_species_egg_groups(f["pokemon_egg_groups"], t("pokemon_species"),
                                                 t("egg_groups"), self.strict)
        if name == "ability_prose":
            return loads.load_ability_prose(f["ability_prose"], t("abilities"))
        raise KeyError(name)


def _judge(catalog: Catalog, store: TableStore, run_id: str, name: str) -> tuple[str, DataFrame]:
    """Write all judged rows of a load, unless this run has done so already.

    Returns the folder and the curated table in it. A write that was cut off
    has no success marker; the next attempt leaves it alone and takes a folder
    of its own.
    """
    spark = store.spark
    base = store.table_path(run_id, name)
    done = [a for a in list_names(spark, base) if path_exists(spark, f"{base}/{a}/_SUCCESS")]
    loaded = catalog.loaded(name)
    if not done:
        done = [f"attempt-{uuid.uuid4().hex[:12]}"]
        loaded.judged.write.partitionBy(OUTCOME).parquet(f"{base}/{done[0]}")
    path = f"{base}/{done[0]}"
    rows = spark.read.schema(loaded.judged.schema).parquet(path)
    return path, rows.filter(F.col(OUTCOME) == LOADED).drop(OUTCOME, RULE, RECORD)


def build_catalog(catalog: Catalog, out_root: str, strict: bool = False,
                  tables: Sequence[str] = BUILD_ORDER, run_id: str | None = None,
                  keep_published: bool = False) -> DataFrame:
    """Load curated tables and publish them together; returns (table, rows published).

    Readers see the previous release until all tables are written. In strict
    mode a set-aside row stops the build before anything is published.

    A ``run_id`` names the run. When a run with this id was stopped, its
    complete tables are taken as they are and only the missing ones are built;
    when it was published, nothing is done. With ``keep_published``, rows of
    the current release win over new ones with the same key, and only keys that
    it lacks are added; else the new tables replace it.
    """
    spark = catalog.feeds["code_lists"].sparkSession
    store = TableStore(spark, out_root)
    run_id = run_id or store.new_version()
    if (store.current() or {}).get("version") == run_id:
        return _count_rows(store, tables)
    before = store.published() if keep_published else {}
    paths, rejects = {}, {}
    for name in tables:
        path, table = _judge(catalog, store, run_id, name)
        if strict and path_exists(spark, f"{path}/{OUTCOME}={SET_ASIDE}"):
            bad = spark.read.parquet(f"{path}/{OUTCOME}={SET_ASIDE}").first()
            raise LoadError(f"strict build: {name} set a row aside: {bad[RULE]} {bad[RECORD]}")
        if name in before:
            table = insert_ignore(store.read(name), table, TABLE_KEYS[name], TABLE_KEYS[name])
            merged = store.write(table, run_id, f"merged/{name}-{uuid.uuid4().hex[:12]}")
            table = spark.read.parquet(merged)
            paths[name] = merged
        elif path_exists(spark, f"{path}/{OUTCOME}={LOADED}"):
            paths[name] = f"{path}/{OUTCOME}={LOADED}"
        else:  # no row was loaded
            paths[name] = store.write(table, run_id, f"merged/{name}-{uuid.uuid4().hex[:12]}")
        rejects[name] = path
        # Children check their references against the written copy.
        catalog.use_published(name, table)
    store.publish(paths, {"version": run_id, "rejects": rejects})
    return _count_rows(store, tables)


def _count_rows(store: TableStore, tables: Sequence[str]) -> DataFrame:
    """(table, rows) of published tables, counted from their files."""
    return store.spark.createDataFrame([(name, store.read(name).count()) for name in tables],
                                       "table string, rows bigint")


def read_published(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The curated tables of the newest published release."""
    store = TableStore(spark, out_root)
    return {n: store.read(n) for n in store.published()}


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """(table, rule, outcome, record) of every feed row that the newest release does not hold."""
    found = (TableStore(spark, out_root).current() or {}).get("rejects", {})
    columns = f"{RULE} string, {RECORD} string, {OUTCOME} string"
    return union_rejects([rejects_in(spark.read.schema(columns).parquet(path), name)
                          for name, path in found.items()])


def reject_counts(catalog: Catalog, out_root: str, tables: Sequence[str] = BUILD_ORDER) -> DataFrame:
    """(table, rule, outcome, rows): how many feed rows each load dropped, set aside or overwrote.

    The loads are written under ``out_root`` without being published; sprites,
    which reject only files that are no form's image, are not loaded for it.
    """
    store = TableStore(catalog.feeds["code_lists"].sparkSession, out_root)
    run_id = store.new_version()
    parts = []
    for name in tables:
        if name == "pokemon_sprites":
            parts.append(loads.stray_files(catalog.feeds["sprite_files"], catalog.sprite_root))
            continue
        path, table = _judge(catalog, store, run_id, name)
        catalog.use_published(name, table)
        parts.append(rejects_in(store.spark.read.schema(catalog.loaded(name).judged.schema)
                                .parquet(path), name))
    return union_rejects([p.groupBy("table", "rule", "outcome")
                          .agg(F.count(F.lit(1)).cast("bigint").alias("rows")) for p in parts])
