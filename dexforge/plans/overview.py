"""The flat overview of forms and the published example queries.

The overview has one row per curated form with a known species. Stats, type
slots and sprites are each aggregated to one row per form *before* they are
joined, so every join is on a unique key and the per-form joins share one
hash partitioning on the form id (no join fan-out and no wide regrouping).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexforge.operators.relational import filter_equals, pivot_measures
from dexforge.operators.writes import register_view

STAT_NAMES = {1: "hp", 2: "attack", 3: "defense", 4: "sp_attack", 5: "sp_defense", 6: "speed"}

OVERVIEW_COLUMNS = (
    "id", "name", "height", "weight", "base_experience", "color", "shape", "habitat", "genus",
    "gender_rate", "capture_rate", "base_happiness", "is_baby", "hatch_counter", "growth_rate",
    "is_legendary", "is_mythical", "evolves_from_species_id", "evolution_chain_id",
    "generation", "region", "type1", "type2", "hp", "attack", "defense", "sp_attack",
    "sp_defense", "speed", "base_stat_total", "ev_hp", "ev_attack", "ev_defense",
    "ev_sp_attack", "ev_sp_defense", "ev_speed", "front_default", "official_artwork_url")


def stat_pivot(stats: DataFrame) -> DataFrame:
    """One row per form: six base stats, their total and six effort yields."""
    return pivot_measures(stats, "pokemon_id", "stat_id", STAT_NAMES,
                          {"base_stat": "", "effort": "ev_"},
                          total=("base_stat", "base_stat_total"))


def type_pivot(slots: DataFrame, types: DataFrame) -> DataFrame:
    """One row per form with the type labels of slots 1 and 2."""
    labelled = slots.join(types.select(F.col("id").alias("__tid"), "identifier"),
                          F.col("type_id") == F.col("__tid"), "left")
    return labelled.groupBy("pokemon_id").agg(
        F.max(F.when(F.col("slot") == 1, F.col("identifier"))).alias("type1"),
        F.max(F.when(F.col("slot") == 2, F.col("identifier"))).alias("type2"))


def overview(tables: Mapping[str, DataFrame], with_sprites: bool = True,
             view_name: str | None = "pokemon_overview") -> DataFrame:
    """The 38-column overview (one row per form that has a curated species).

    ``with_sprites=False`` leaves the two sprite columns NULL without reading
    the sprite table, for callers that never look at images.
    """
    forms = tables["pokemon"]
    species = tables["pokemon_species"]
    gens = tables["generations"].select(F.col("id").alias("__gid"),
                                        F.col("identifier").alias("generation"),
                                        F.col("main_region").alias("region"))
    sp = species.select(
        F.col("id").alias("__sid"), "color", "shape", "habitat", "genus", "gender_rate",
        "capture_rate", "base_happiness", "is_baby", "hatch_counter", "growth_rate",
        "is_legendary", "is_mythical", "evolves_from_species_id", "evolution_chain_id",
        F.col("generation_id").alias("__gen"))
    base = forms.select("id", F.col("identifier").alias("name"), "height", "weight",
                        "base_experience", "species_id") \
        .join(sp, F.col("species_id") == F.col("__sid"), "inner") \
        .join(gens, F.col("__gen") == F.col("__gid"), "left")
    stats = stat_pivot(tables["pokemon_stats"]).withColumnRenamed("pokemon_id", "__st")
    slots = type_pivot(tables["pokemon_types"], tables["types"]) \
        .withColumnRenamed("pokemon_id", "__ty")
    out = base.join(slots, F.col("id") == F.col("__ty"), "left") \
              .join(stats, F.col("id") == F.col("__st"), "left")
    if with_sprites:
        sprites = tables["pokemon_sprites"].select(F.col("pokemon_id").alias("__sp"),
                                                   "front_default", "official_artwork_url")
        out = out.join(sprites, F.col("id") == F.col("__sp"), "left")
    else:
        out = out.withColumns({"front_default": F.lit(None).cast("binary"),
                               "official_artwork_url": F.lit(None).cast("string")})
    out = out.select(*OVERVIEW_COLUMNS)
    if view_name:
        register_view(view_name, out)
    return out


def top_by_total(ov: DataFrame, k: int = 10, drop_null_totals: bool = False) -> DataFrame:
    """The k strongest forms, highest total first, NULL totals first unless
    dropped; ties by id. A distributed take-ordered keeps k rows per task."""
    if drop_null_totals:
        ov = ov.filter(F.col("base_stat_total").isNotNull())
    order = [F.desc_nulls_first("base_stat_total"), F.asc("id")]
    top = ov.select("id", "name", "type1", "type2", "base_stat_total").orderBy(*order).limit(k)
    # The window runs over at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "id", "name", "type1", "type2", "base_stat_total")


ENTITY_CARD_COLUMNS = ("id", "name", "genus", "generation", "region", "type1", "type2",
                       "height", "weight", "habitat", "capture_rate", "hp", "attack",
                       "defense", "sp_attack", "sp_defense", "speed")


def entity_card(ov: DataFrame, name: str | None) -> DataFrame:
    """Card fields of every form whose name equals ``name`` exactly."""
    if name is None:
        return ov.select(*ENTITY_CARD_COLUMNS).limit(0)
    return filter_equals(ov, name=name).select(*ENTITY_CARD_COLUMNS)


def learnset(learnsets: DataFrame, moves: DataFrame, form_id: int, version_group_id: int
             ) -> DataFrame:
    """Moves one form can learn in one version group, in method then level order.

    The filter on the two key columns reaches the learnset scan; the window
    numbers only that one form's rows.
    """
    rows = learnsets.filter((F.col("pokemon_id") == F.lit(form_id))
                            & (F.col("version_group_id") == F.lit(version_group_id)))
    mv = moves.select(F.col("id").alias("__mid"), "name", "damage_class", "power", "pp")
    joined = rows.join(mv, F.col("move_id") == F.col("__mid"), "inner")
    order = [F.asc_nulls_last("learn_method"), F.asc_nulls_last("level"), F.asc("move_id")]
    ranked = joined.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", "move_id", "name", "damage_class", "power", "pp",
                         "learn_method", "level").orderBy("position")


def sprite_coverage(sprites: DataFrame) -> DataFrame:
    """Number of curated sprite rows with a front image; always one row."""
    return sprites.agg(F.count_if(F.col("front_default").isNotNull()).cast("bigint")
                       .alias("forms_with_front"))


def preview_species(ov: DataFrame, n: int = 10) -> DataFrame:
    """Any n overview rows: id, name, genus, generation, region."""
    return ov.select("id", "name", "genus", "generation", "region").limit(n)


def preview_artwork(forms: DataFrame, sprites: DataFrame, n: int = 5) -> DataFrame:
    """Any n curated forms with their artwork URL."""
    s = sprites.select(F.col("pokemon_id").alias("__sp"), "official_artwork_url")
    return forms.select("id", F.col("identifier").alias("name")) \
        .join(s, F.col("id") == F.col("__sp"), "inner") \
        .select("id", "name", "official_artwork_url").limit(n)
