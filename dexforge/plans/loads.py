"""Table loaders: raw feed -> curated table plus its rejects.

Each ``load_*`` takes the raw feed frames (read with their stored order by
``dexforge.sources.feeds``) and the curated parent tables it references, and
returns a ``Loaded``, whose table and rejects follow from the same rules. Rules
shared by all loaders:

* "first in stored order" is decided on ``(_src_file, _src_row)``;
* labels come from the first row per id of a code list;
* a reference to an unknown parent either drops the row silently (semi
  join), sets it aside (quarantine), or stops the load, as each table
  defines;
* text numbers parse strictly: '' is NULL and any other non-integer text
  stops the job.

Joins carry no hints: adaptive execution broadcasts small sides, such as the
code lists, and splits skewed partitions from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexforge.functions.columns import (blank_to_int, blank_to_null, damage_class,
                                        flatten_breaks, int_to_bool, is_bad_integer,
                                        is_present, try_blank_to_int)
from dexforge.operators.graph import BROKEN, resolve_chains
from dexforge.operators.relational import rank_within_key
from dexforge.operators.sieve import DROPPED, SET_ASIDE, Loaded, Sieve
from dexforge.sources.feeds import ORDER, SRC_FILE, SRC_ROW

ENGLISH = 9
SPRITE_ROOT = "file:///mirror/sprites/pokemon/"


def _order():
    return [F.col(SRC_FILE), F.col(SRC_ROW)]


def code_list(code_lists: DataFrame, name: str, label: str = "identifier") -> DataFrame:
    """First (id, label) row per id of one code list."""
    rows = code_lists.filter(F.col("list") == name)
    ranked = rank_within_key(rows, ["id"], _order())
    out = ranked.filter("__rn = 1").select("id", F.col("identifier").alias(label),
                                           "parent_id", "class_id")
    return out


class CodeLists:
    """First-row-per-id views of the code lists."""

    def __init__(self, code_lists: DataFrame):
        self.raw = code_lists
        self._cache = {}

    def get(self, name: str, label: str = "identifier") -> DataFrame:
        key = (name, label)
        if key not in self._cache:
            self._cache[key] = code_list(self.raw, name, label)
        return self._cache[key]

    def labels(self, name: str) -> DataFrame:
        """(id, identifier) pairs of one list."""
        return self.get(name).select("id", "identifier")


# --- generations and types ---------------------------------------------------

def load_generations(code_lists: DataFrame, codes: CodeLists | None = None) -> Loaded:
    """Curated generations: id, main_region (label of the parent region), identifier."""
    codes = codes or CodeLists(code_lists)

    def rules(s: Sieve):
        s.first_wins(["id"])
        s.not_null("identifier")
        s.lookup("parent_id", codes.labels("region"), "main_region")
        return "id", "main_region", "identifier"

    return Loaded("generations", code_lists.filter(F.col("list") == "generation"), rules)


def load_types(code_lists: DataFrame, generations: DataFrame) -> Loaded:
    """Curated types: id, identifier, generation_id, damage_class."""

    def rules(s: Sieve):
        s.first_wins(["id"])
        s.not_null("identifier")
        s.compute({"generation_id": s.col("parent_id"), "damage_class": damage_class("class_id")})
        s.known("generation_id", generations)
        return "id", "identifier", "generation_id", "damage_class"

    return Loaded("types", code_lists.filter(F.col("list") == "type"), rules)


# --- species -----------------------------------------------------------------

SPECIES_FLAGS = ("is_baby", "has_gender_differences", "forms_switchable", "is_legendary",
                 "is_mythical")

SPECIES_COLUMNS = (
    "id", "identifier", "generation_id", "evolves_from_species_id", "evolution_chain_id",
    "color", "shape", "habitat", "gender_rate", "capture_rate", "base_happiness", "is_baby",
    "hatch_counter", "has_gender_differences", "growth_rate", "forms_switchable",
    "is_legendary", "is_mythical", "sort_order", "conquest_order", "genus")


def english_genus(local_names: DataFrame) -> DataFrame:
    """(entity_id, genus): the first usable English species genus per species."""
    rows = local_names.filter((F.col("kind") == "species")
                              & (F.col("local_language_id") == ENGLISH)
                              & is_present("genus"))
    ranked = rank_within_key(rows, ["entity_id"], _order())
    return ranked.filter("__rn = 1").select("entity_id", "genus")


def load_species(species: DataFrame, code_lists: DataFrame, local_names: DataFrame,
                 generations: DataFrame, codes: CodeLists | None = None) -> Loaded:
    """Curated species.

    First row per id; text numbers parsed strictly; colour, shape, habitat and
    growth rate resolved; flags made boolean; English genus filled in. Rows
    with a NULL identifier or an unknown generation are set aside, then every
    species whose pre-evolution chain reaches a species missing from the
    result is set aside too (repeatedly, which is the same as following each
    chain to its end).
    """
    codes = codes or CodeLists(code_lists)

    def rules(s: Sieve):
        s.first_wins(["id"])
        s.parse({c: blank_to_int(c, kind, f"pokemon_species.{c}") for c, kind in (
            ("evolves_from_species_id", "bigint"), ("habitat_id", "bigint"),
            ("conquest_order", "int"))})
        s.not_null("identifier")
        s.known("generation_id", generations)
        nodes = s.rows.filter(s.sound).select("id", s.col("evolves_from_species_id").alias("parent"))
        broken = resolve_chains(nodes).filter(F.col("status") == BROKEN)
        s.rows = s.rows.join(broken.select(F.col("id").alias("__broken")),
                             s.sound & (F.col("id") == F.col("__broken")), "left")
        s.reject(F.col("__broken").isNotNull(), "foreign_key:evolves_from_species_id")
        for name in ("color", "shape", "habitat", "growth_rate"):
            s.lookup(f"{name}_id", codes.labels(name), name)
        s.compute({f: int_to_bool(f) for f in SPECIES_FLAGS})
        s.lookup("id", english_genus(local_names), "genus")
        return SPECIES_COLUMNS

    return Loaded("pokemon_species", species, rules)


# --- forms, stats, type slots ------------------------------------------------

FORM_COLUMNS = ("id", "identifier", "species_id", "height", "weight", "base_experience",
                "sort_order", "is_default")


def load_forms(pokemon: DataFrame, species: DataFrame) -> Loaded:
    """Curated forms: first row per id, parsed base experience, boolean default flag.

    Forms with a NULL identifier or an unknown (non-NULL) species are set aside.
    """

    def rules(s: Sieve):
        s.first_wins(["id"])
        s.parse({"base_experience": blank_to_int("base_experience", "int",
                                                 "pokemon.base_experience")})
        s.compute({"is_default": int_to_bool("is_default")})
        s.not_null("identifier")
        s.known("species_id", species)
        return FORM_COLUMNS

    return Loaded("pokemon", pokemon, rules)


def load_stats(stats: DataFrame, forms: DataFrame, strict: bool = False) -> Loaded:
    """Curated base stats: one row per (form, stat 1-6). Rows bind as they are: one that
    breaks a rule is set aside, and stops a strict load."""
    columns = ("pokemon_id", "stat_id", "base_stat", "effort")

    def rules(s: Sieve):
        s.not_null(*columns)
        s.reject(~F.col("stat_id").between(1, 6), "range:stat_id")
        s.unique(["pokemon_id", "stat_id"])
        s.known("pokemon_id", forms)
        return columns

    loaded = Loaded("pokemon_stats", stats, rules)
    return loaded.stop_if_set_aside("strict load of pokemon_stats") if strict else loaded


def load_type_slots(types_feed: DataFrame, forms: DataFrame, types: DataFrame,
                    strict: bool = False) -> Loaded:
    """Curated type slots: one row per (form, slot 1 or 2). Rows bind as they are: one that
    breaks a rule is set aside, and stops a strict load."""

    def rules(s: Sieve):
        s.not_null("pokemon_id", "slot")
        s.reject(~F.col("slot").isin(1, 2), "range:slot")
        s.unique(["pokemon_id", "slot"])
        s.known("pokemon_id", forms)
        s.known("type_id", types)
        return "pokemon_id", "slot", "type_id"

    loaded = Loaded("pokemon_types", types_feed, rules)
    return loaded.stop_if_set_aside("strict load of pokemon_types") if strict else loaded


# --- moves -----------------------------------------------------------------------

MOVE_NUMBERS = ("power", "pp", "accuracy", "effect_chance", "contest_type_id",
                "contest_effect_id", "super_contest_effect_id")

MOVE_COLUMNS = ("id", "identifier", "name", "generation_id", "type_id", "power", "pp",
                "accuracy", "priority", "target", "damage_class", "effect_id", "effect_chance",
                "contest_type_id", "contest_effect_id", "super_contest_effect_id")


def english_move_names(local_names: DataFrame, language: int = ENGLISH) -> DataFrame:
    """Rows of the names feed for moves in one language: (move_id, name), repeats kept."""
    rows = local_names.filter((F.col("kind") == "move")
                              & (F.col("local_language_id") == F.lit(language)))
    return rows.select(F.col("entity_id").alias("move_id"), "name", *ORDER)


def load_moves(moves: DataFrame, code_lists: DataFrame, local_names: DataFrame,
               generations: DataFrame, types: DataFrame,
               codes: CodeLists | None = None) -> Loaded:
    """Curated moves: seven optional numbers parsed, target resolved, damage
    class decoded, English name backfilled (a NULL or '' name is taken as is)."""
    codes = codes or CodeLists(code_lists)

    def rules(s: Sieve):
        s.first_wins(["id"])
        s.parse({c: blank_to_int(c, "int", f"moves.{c}") for c in MOVE_NUMBERS})
        s.not_null("identifier", "priority")
        s.known("generation_id", generations)
        s.known("type_id", types)
        s.lookup("target_id", codes.labels("move_target"), "target")
        s.compute({"damage_class": damage_class("damage_class_id")})
        names = rank_within_key(english_move_names(local_names), ["move_id"], _order())
        s.lookup("id", names.filter("__rn = 1").select("move_id", "name"), "name")
        return MOVE_COLUMNS

    return Loaded("moves", moves, rules)


# --- matchup matrix ------------------------------------------------------------

def load_type_efficacy(cells: DataFrame, types: DataFrame) -> Loaded:
    """Curated matchup cells whose two types exist; first cell per pair wins."""

    def rules(s: Sieve):
        for end in ("damage_type_id", "target_type_id"):
            s.known(end, types, outcome=DROPPED, null_passes=False)
        s.first_wins(["damage_type_id", "target_type_id"])
        s.not_null("damage_factor")
        return "damage_type_id", "target_type_id", "damage_factor"

    return Loaded("type_efficacy", cells, rules)


# --- dex texts -------------------------------------------------------------------

def load_flavor_text(texts: DataFrame, species: DataFrame) -> Loaded:
    """Curated English dex entries with line-break runs flattened to one space.

    Other languages and unknown species are dropped silently; NULL texts are
    set aside; then the first remaining row per (species, version) wins.
    """

    def rules(s: Sieve):
        s.reject(~F.col("language_id").eqNullSafe(F.lit(ENGLISH)), "language", DROPPED)
        s.known("species_id", species, outcome=DROPPED, null_passes=False)
        s.not_null("flavor_text")
        s.first_wins(["species_id", "version_id"])
        s.compute({"flavor_text": flatten_breaks("flavor_text")})
        return "species_id", "version_id", "flavor_text"

    return Loaded("pokemon_flavor_text", texts, rules)


# --- evolution -------------------------------------------------------------------

EVOLUTION_FIELDS = (
    "id", "evolved_species_id", "evolution_trigger_id", "trigger_item_id", "minimum_level",
    "gender_id", "location_id", "held_item_id", "time_of_day", "known_move_id",
    "known_move_type_id", "minimum_happiness", "minimum_beauty", "minimum_affection",
    "relative_physical_stats", "party_species_id", "party_type_id", "trade_species_id",
    "needs_overworld_rain", "turn_upside_down")
EVOLUTION_TEXT_FIELDS = ("time_of_day",)
EVOLUTION_BIGINT_FIELDS = ("id", "evolved_species_id", "evolution_trigger_id",
                           "trigger_item_id", "gender_id", "location_id", "held_item_id",
                           "known_move_id", "known_move_type_id", "party_species_id",
                           "party_type_id", "trade_species_id")

EVOLUTION_COLUMNS = (
    "id", "evolved_species_id", "evolution_trigger", "minimum_level", "trigger_item",
    "held_item", "time_of_day", "minimum_happiness", "minimum_beauty", "minimum_affection",
    "known_move_id", "trade_species_id", "relative_physical_stats", "needs_overworld_rain",
    "turn_upside_down")


def truncate_records(records: DataFrame, n: int, fields_col: str = "fields"
                     ) -> tuple[DataFrame, DataFrame]:
    """(records cut to their first ``n`` fields, records with fewer than ``n``)."""
    size = F.size(F.col(fields_col))
    kept = records.filter(size >= n).withColumn(fields_col, F.slice(fields_col, 1, n))
    short = records.filter(size < n)
    return kept, short


def load_evolution(records: DataFrame, code_lists: DataFrame, species: DataFrame,
                   moves: DataFrame, codes: CodeLists | None = None) -> Loaded:
    """Curated evolution conditions from field lists.

    Records are cut to the 20 known fields (short ones are quarantined), each
    numeric field must be blank or an integer (else the record is
    quarantined), the first record per id by line wins, labels are resolved,
    and winners naming an unknown species or move are set aside.
    """
    codes = codes or CodeLists(code_lists)
    kinds = {f: "bigint" if f in EVOLUTION_BIGINT_FIELDS else "int"
             for f in EVOLUTION_FIELDS if f not in EVOLUTION_TEXT_FIELDS}

    def rules(s: Sieve):
        s.reject(F.size("fields") < len(EVOLUTION_FIELDS), "field_count")
        # Fields beyond the known ones are never looked at.
        s.compute({f: F.get("fields", F.lit(i)) for i, f in enumerate(EVOLUTION_FIELDS)})
        s.reject(F.lit(False), "not_integer", SET_ASIDE,
                 *[is_bad_integer(s.col(f), kind) for f, kind in kinds.items()])
        s.compute({f: try_blank_to_int(s.col(f), kind) for f, kind in kinds.items()}
                  | {"time_of_day": blank_to_null(s.col("time_of_day"))})
        s.first_wins(["id"], ["line"])
        for name, codes_of, label in (("evolution_trigger_id", "evolution_trigger", "evolution_trigger"),
                                      ("trigger_item_id", "item", "trigger_item"),
                                      ("held_item_id", "item", "held_item")):
            s.lookup(name, codes.labels(codes_of), label)
        s.compute({f: int_to_bool(s.col(f)) for f in ("needs_overworld_rain", "turn_upside_down")})
        s.known("evolved_species_id", species)
        s.known("trade_species_id", species)
        s.known("known_move_id", moves)
        return EVOLUTION_COLUMNS

    return Loaded("pokemon_evolution", records, rules)


# --- learnsets -------------------------------------------------------------------

LEARNSET_KEY = ("pokemon_id", "version_group_id", "move_id", "learn_method")
LEARNSET_COLUMNS = ("pokemon_id", "version_group_id", "move_id", "learn_method", "level")


def _known_learnsets(s: Sieve, codes: CodeLists, forms: DataFrame, moves: DataFrame) -> None:
    """Drop rows without a labelled method, a curated move and a curated form; a NULL level is 0."""
    s.lookup("pokemon_move_method_id", codes.labels("move_method"), "learn_method")
    s.reject(s.col("learn_method").isNull(), "foreign_key:pokemon_move_method_id", DROPPED)
    # Forms last: the first-row window then works on the forms' partitioning. On the
    # moves' partitioning one widely learnt move would fill a single task.
    s.known("move_id", moves, outcome=DROPPED, null_passes=False)
    s.known("pokemon_id", forms, outcome=DROPPED, null_passes=False)
    s.compute({"level": F.coalesce(F.col("level"), F.lit(0))})


def clean_learnset_rows(feed: DataFrame, codes: CodeLists, forms: DataFrame,
                        moves: DataFrame) -> DataFrame:
    """Feed rows with a labelled method, a curated form and a curated move, and their stored order,
    so that a later step can choose the first per key."""
    s = Sieve(feed, track=False)
    _known_learnsets(s, codes, forms, moves)
    return s.rows.select(*[s.col(c).alias(c) for c in LEARNSET_COLUMNS], *ORDER)


def load_learnsets(feed: DataFrame, code_lists: DataFrame, forms: DataFrame, moves: DataFrame,
                   codes: CodeLists | None = None) -> Loaded:
    """Curated learnsets: the first kept feed row per (form, version group,
    move, method) in stored order. Rows with an unknown method, form or move
    are dropped."""
    codes = codes or CodeLists(code_lists)

    def rules(s: Sieve):
        _known_learnsets(s, codes, forms, moves)
        s.spread("pokemon_id")
        s.first_wins(LEARNSET_KEY)
        return LEARNSET_COLUMNS

    return Loaded("pokemon_moves", feed, rules)


# --- sprites -----------------------------------------------------------------------

SPRITE_KINDS = {"front_default": "", "front_shiny": "shiny/", "back_default": "back/"}


def latest_files(files: DataFrame) -> DataFrame:
    """One row per path: the file with the latest modification time.

    Copies with equal (path, time) are interchangeable, so any one is kept.
    """
    ranked = rank_within_key(files, ["path"], [F.col("modification_time").desc()])
    return ranked.filter("__rn = 1").drop("__rn")


def sprite_pattern(root: str) -> str:
    return "^" + root.replace(".", r"\.") + r"(?:(shiny|back)/)?([0-9]+)\.png$"


def latest_sprites(files: DataFrame, value: Column, root: str = SPRITE_ROOT) -> DataFrame:
    """Per form id in the paths, ``value`` of the latest file of each kind; an empty file gives NULL.

    Only ``value`` crosses the network, once per task and form.
    """
    parsed = files.select(*_image_path(root), "modification_time",
                          F.when(F.length("content") > 0, value).alias("__value"))
    aggs = []
    for column, folder in SPRITE_KINDS.items():
        is_kind = F.col("__folder") == folder
        aggs.append(F.max_by("__value", F.when(is_kind, F.col("modification_time"))).alias(column))
    return parsed.filter(F.col("__form").isNotNull()).groupBy("__form").agg(*aggs)


def _image_path(root: str) -> tuple[Column, Column]:
    """Form id and folder of a path; the id is NULL unless the path is exactly the one built from it."""
    pattern = sprite_pattern(root)
    kind = F.regexp_extract("path", pattern, 1)
    folder = F.when(kind == "", "").otherwise(F.concat(kind, F.lit("/")))
    form = F.regexp_extract("path", pattern, 2).try_cast("bigint")
    # '007.png' is no form's image.
    own = F.col("path") == F.concat(F.lit(root), folder, form.cast("string"), F.lit(".png"))
    return F.when(own, form).alias("__form"), folder.alias("__folder")


def stray_files(files: DataFrame, root: str = SPRITE_ROOT) -> DataFrame:
    """Fetched files that are no form's image, as rejects of the sprite load."""
    return files.select("path", *_image_path(root)).filter(F.col("__form").isNull()).select(
        F.lit("pokemon_sprites").alias("table"), F.lit("path").alias("rule"),
        F.lit(DROPPED).alias("outcome"), F.to_json(F.struct("path")).alias("record"))


def forms_with_front(files: DataFrame, forms: DataFrame, root: str = SPRITE_ROOT) -> DataFrame:
    """(pokemon_id, front_default) of every curated form, with true for an image instead of its bytes."""
    return forms.select(F.col("id").alias("pokemon_id")).join(
        latest_sprites(files, F.lit(True), root), F.col("pokemon_id") == F.col("__form"), "left") \
        .select("pokemon_id", "front_default")


def load_sprites(files: DataFrame, forms: DataFrame, root: str = SPRITE_ROOT) -> Loaded:
    """Curated sprites: one row per curated form with front, shiny and back bytes.

    Paths are parsed into (form id, kind); per kind the latest file counts,
    and an empty latest file gives NULL. Aggregating per form before the join
    moves each image across the network once. The artwork URL is built for
    every form. ``stray_files`` lists the files of other paths.
    """

    def rules(s: Sieve):
        s.rows = s.rows.join(latest_sprites(files, F.col("content"), root),
                             F.col("pokemon_id") == F.col("__form"), "left")
        s.compute({"official_artwork_url": F.concat(
            F.lit(root + "other/official-artwork/"), F.col("pokemon_id").cast("string"), F.lit(".png"))})
        return "pokemon_id", *SPRITE_KINDS, "official_artwork_url"

    return Loaded("pokemon_sprites", forms.select(F.col("id").alias("pokemon_id")), rules)


# --- abilities and egg groups ----------------------------------------------------

def load_abilities(abilities: DataFrame, generations: DataFrame) -> Loaded:
    """Curated abilities: first row per id, boolean main-series flag; a NULL
    label or an unknown generation is set aside."""

    def rules(s: Sieve):
        s.first_wins(["id"])
        s.not_null("identifier")
        s.known("generation_id", generations)
        s.compute({"is_main_series": int_to_bool("is_main_series")})
        return "id", "identifier", "generation_id", "is_main_series"

    return Loaded("abilities", abilities, rules)


def load_form_abilities(rows: DataFrame, forms: DataFrame, abilities: DataFrame,
                        strict: bool = True) -> Loaded:
    """Curated form abilities: one ability per (form, slot), first row wins.

    A form or ability that is not curated stops a strict load (``LoadError``);
    otherwise its row is set aside. No ability at all is as unknown as one that is not in the list."""

    def rules(s: Sieve):
        s.not_null("pokemon_id", "slot")
        s.first_wins(["pokemon_id", "slot"])
        s.known("pokemon_id", forms)
        s.known("ability_id", abilities, null_passes=False)
        s.compute({"is_hidden": int_to_bool("is_hidden")})
        return "pokemon_id", "slot", "ability_id", "is_hidden"

    loaded = Loaded("pokemon_abilities", rows, rules)
    return loaded.stop_if_set_aside("pokemon_abilities names an unknown form or ability",
                                    "foreign_key:pokemon_id", "foreign_key:ability_id") if strict else loaded


def load_egg_groups(groups: DataFrame) -> Loaded:
    """Curated egg groups: one (id, identifier) per id, first row wins."""

    def rules(s: Sieve):
        s.first_wins(["id"])
        s.not_null("identifier")
        return "id", "identifier"

    return Loaded("egg_groups", groups, rules)


def load_species_egg_groups(rows: DataFrame, species: DataFrame, groups: DataFrame,
                            strict: bool = True) -> Loaded:
    """Curated species egg groups: one row per (species, egg group).

    Unknown species are dropped. An unknown egg group stops a strict load
    (``LoadError``); otherwise its row is set aside."""

    def rules(s: Sieve):
        s.known("species_id", species, outcome=DROPPED, null_passes=False)
        s.reject(F.col("egg_group_id").isNull(), "not_null:egg_group_id", DROPPED)
        s.known("egg_group_id", groups)
        s.first_wins(["species_id", "egg_group_id"])
        return "species_id", "egg_group_id"

    loaded = Loaded("pokemon_egg_groups", rows, rules)
    return loaded.stop_if_set_aside("pokemon_egg_groups names an unknown egg group",
                                    "foreign_key:egg_group_id") if strict else loaded


def load_ability_prose(prose: DataFrame, abilities: DataFrame) -> Loaded:
    """Curated ability prose: the English short effect of each known ability;
    the long text is dropped."""

    def rules(s: Sieve):
        s.reject(~F.col("local_language_id").eqNullSafe(F.lit(ENGLISH)), "language", DROPPED)
        s.known("ability_id", abilities, outcome=DROPPED, null_passes=False)
        s.first_wins(["ability_id"])
        return "ability_id", "short_effect"

    return Loaded("ability_prose", prose, rules)
