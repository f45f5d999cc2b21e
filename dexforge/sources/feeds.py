"""Raw feed tables: declared schemas and reads that keep the stored order.

Many loads keep "the first row in stored order" per key. A Parquet scan
exposes each row's file and position as hidden metadata, so the order is
captured at the scan as two columns, ``_src_file`` and ``_src_row``, without
any extra pass over the data. Sorting by them restores the feed order across
any number of files and splits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SRC_FILE = "_src_file"
SRC_ROW = "_src_row"
ORDER = (SRC_FILE, SRC_ROW)

# Declared schemas of the raw feeds, in file column order.
FEED_SCHEMAS: dict[str, str] = {
    "code_lists": "list string, id bigint, identifier string, parent_id bigint, class_id bigint",
    "type_efficacy": "damage_type_id bigint, target_type_id bigint, damage_factor int",
    "pokemon_species": (
        "id bigint, identifier string, generation_id bigint, evolves_from_species_id string, "
        "evolution_chain_id bigint, color_id bigint, shape_id bigint, habitat_id string, "
        "gender_rate int, capture_rate int, base_happiness int, is_baby int, hatch_counter int, "
        "has_gender_differences int, growth_rate_id bigint, forms_switchable int, is_legendary int, "
        "is_mythical int, sort_order int, conquest_order string"),
    "pokemon": (
        "id bigint, identifier string, species_id bigint, height int, weight int, "
        "base_experience string, sort_order int, is_default int"),
    "pokemon_stats": "pokemon_id bigint, stat_id int, base_stat int, effort int",
    "pokemon_types": "pokemon_id bigint, type_id bigint, slot int",
    "moves": (
        "id bigint, identifier string, generation_id bigint, type_id bigint, power string, pp string, "
        "accuracy string, priority int, target_id bigint, damage_class_id bigint, effect_id bigint, "
        "effect_chance string, contest_type_id string, contest_effect_id string, "
        "super_contest_effect_id string"),
    "pokemon_moves": (
        "pokemon_id bigint, version_group_id bigint, move_id bigint, pokemon_move_method_id bigint, "
        "level int, sort_order string, mastery string"),
    "local_names": (
        "kind string, entity_id bigint, local_language_id bigint, name string, genus string"),
    "flavor_texts": "species_id bigint, version_id bigint, language_id bigint, flavor_text string",
    "evolution_records": "line bigint, fields array<string>",
    "sprite_files": "path string, modification_time timestamp, length bigint, content binary",
    "trait_lists": (
        "list string, id bigint, identifier string, generation_id bigint, is_main_series int"),
    "ability_prose": (
        "ability_id bigint, local_language_id bigint, short_effect string, effect string"),
    "pokemon_egg_groups": "species_id bigint, egg_group_id bigint",
    "pokemon_abilities": "pokemon_id bigint, ability_id bigint, is_hidden int, slot int",
}

FEED_NAMES = tuple(FEED_SCHEMAS)


def read_feed(spark: SparkSession, path: str, schema: str | None = None,
              with_order: bool = True) -> DataFrame:
    """Read one Parquet feed with its declared schema.

    With ``with_order`` the result carries ``_src_file`` and ``_src_row``,
    the row's file and position, so that "first in stored order" can be
    decided later by any operator.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias(SRC_FILE),
                       F.col("_metadata.row_index").alias(SRC_ROW))
    return df


class Feeds(Mapping):
    """Lazily opened raw feeds under one folder, ``{base}/{name}.parquet``.

    Each feed is read once per ``Feeds`` object and then reused, so a job
    that touches a feed from several loaders plans a single scan source.
    """

    def __init__(self, spark: SparkSession, base: str, with_order: bool = True):
        self.spark = spark
        self.base = base.rstrip("/")
        self.with_order = with_order
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in FEED_SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.path(name), FEED_SCHEMAS[name],
                                          self.with_order)
        return self._cache[name]

    def __iter__(self):
        return iter(FEED_SCHEMAS)

    def __len__(self):
        return len(FEED_SCHEMAS)


def drop_order(df: DataFrame) -> DataFrame:
    """Remove the stored-order columns."""
    return df.drop(*ORDER)
