"""One entry point per catalogue query: ``job(spark, feed_dir) -> DataFrame``.

Each job opens the raw feeds under ``feed_dir`` (``{feed_dir}/{feed}.parquet``),
builds the curated tables it needs with ``Catalog`` and returns the query's
result as a lazy DataFrame. Jobs that must write (exports, publishes,
streams) write under a fresh folder below the session's checkpoint
directory, the folder the cluster shares.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexforge.plans import analytics, guides, overview as ov, quality
from dexforge.plans import catalog as catalogs, loads
from dexforge.plans.catalog import Catalog
from dexforge.session import configure, new_work_dir
from dexforge.sources.feeds import Feeds

log = logging.getLogger(__name__)


def _catalog(spark: SparkSession, feed_dir: str) -> Catalog:
    configure(spark)
    return Catalog(Feeds(spark, feed_dir))


def _overview(cat: Catalog, sprites: bool = False) -> DataFrame:
    tables = {n: cat[n] for n in ("pokemon", "pokemon_species", "generations",
                                  "pokemon_stats", "pokemon_types", "types")}
    if sprites:
        tables["pokemon_sprites"] = cat["pokemon_sprites"]
    # Only the full overview is registered for SQL.
    return ov.overview(tables, with_sprites=sprites,
                       view_name="pokemon_overview" if sprites else None)


# --- loaders -------------------------------------------------------------------

def load_generations(spark, feed_dir):
    return _catalog(spark, feed_dir)["generations"]


def load_types(spark, feed_dir):
    return _catalog(spark, feed_dir)["types"]


def load_species(spark, feed_dir):
    return _catalog(spark, feed_dir)["pokemon_species"]


def load_forms(spark, feed_dir):
    return _catalog(spark, feed_dir)["pokemon"]


def load_stats(spark, feed_dir):
    return _catalog(spark, feed_dir)["pokemon_stats"]


def load_type_slots(spark, feed_dir):
    return _catalog(spark, feed_dir)["pokemon_types"]


def load_moves(spark, feed_dir):
    return _catalog(spark, feed_dir)["moves"]


def load_type_efficacy(spark, feed_dir):
    return _catalog(spark, feed_dir)["type_efficacy"]


def load_flavor_text(spark, feed_dir):
    return _catalog(spark, feed_dir)["pokemon_flavor_text"]


def load_evolution(spark, feed_dir):
    return _catalog(spark, feed_dir)["pokemon_evolution"]


def load_learnsets(spark, feed_dir):
    return _catalog(spark, feed_dir)["pokemon_moves"]


def load_sprites(spark, feed_dir):
    """Publish the sprite table once the whole batch is written, and read it."""
    from dexforge.operators.writes import TableStore, publish_batch
    store = TableStore(spark, new_work_dir(spark, "sprites"))
    publish_batch(store, {"pokemon_sprites": _catalog(spark, feed_dir)["pokemon_sprites"]})
    return store.read("pokemon_sprites")


def load_abilities(spark, feed_dir):
    return _catalog(spark, feed_dir)["abilities"]


def load_form_abilities(spark, feed_dir):
    return _catalog(spark, feed_dir)["pokemon_abilities"]


def load_egg_groups(spark, feed_dir):
    return _catalog(spark, feed_dir)["egg_groups"]


def load_species_egg_groups(spark, feed_dir):
    return _catalog(spark, feed_dir)["pokemon_egg_groups"]


def load_ability_prose(spark, feed_dir):
    return _catalog(spark, feed_dir)["ability_prose"]


# --- batch build -----------------------------------------------------------------

def build_catalog(spark, feed_dir):
    return catalogs.build_catalog(_catalog(spark, feed_dir), new_work_dir(spark, "catalog"))


def resume_build(spark, feed_dir, out_root: str, run_id: str):
    """Finish the catalogue build of this run id, which may have stopped at any point.

    Tables that it wrote completely are kept, the others are built, and all are published together;
    rows that are published already stay as they are."""
    return catalogs.build_catalog(_catalog(spark, feed_dir), out_root, run_id=run_id, keep_published=True)


def catalog_from_csv(spark, csv_dir, sprite_files: DataFrame, out_root: str):
    """Load all seventeen tables from CSV feeds and fetched images, and publish them together."""
    from dexforge.sources.csv import CsvFeeds
    configure(spark)
    feeds = CsvFeeds(spark, csv_dir, new_work_dir(spark, "csv-feeds"), {"sprite_files": sprite_files})
    return catalogs.build_catalog(Catalog(feeds), out_root, tables=catalogs.ALL_TABLES)


def refresh_catalog(spark, out_root: str, release: dict[str, DataFrame]):
    """Replace the published catalogue by a newer release, log the changes and count them."""
    from dexforge.operators.releases import publish_release
    from dexforge.operators.writes import TableStore
    return publish_release(TableStore(spark, out_root), release, catalogs.TABLE_KEYS)


# --- overview and published queries --------------------------------------------

def overview(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return _overview(cat, sprites=True)


def top_by_total(spark, feed_dir, k: int = 10, drop_null_totals: bool = False):
    return ov.top_by_total(_overview(_catalog(spark, feed_dir)), k, drop_null_totals)


def entity_card(spark, feed_dir, name: str | None = None):
    """Card of the forms with this name; by default that of the lowest form id."""
    cat = _catalog(spark, feed_dir)
    view = _overview(cat)
    if name is None:
        name = cat["pokemon"].agg(F.min_by("identifier", "id")).first()[0]
    return ov.entity_card(view, name)


def learnset(spark, feed_dir, form_id: int | None = None, version_group_id: int | None = None):
    """One form's moves in one version group; by default the first pair with any."""
    cat = _catalog(spark, feed_dir)
    ls = cat["pokemon_moves"]
    if form_id is not None and version_group_id is not None:
        return ov.learnset(ls, cat["moves"], form_id, version_group_id)
    for column, value in (("pokemon_id", form_id), ("version_group_id", version_group_id)):
        if value is not None:
            ls = ls.filter(F.col(column) == value)
    first = ls.agg(F.min(F.struct("pokemon_id", "version_group_id")).alias("k")).first()["k"]
    if first is None:
        return ov.learnset(ls, cat["moves"], -1, -1)
    return ov.learnset(ls, cat["moves"], first["pokemon_id"], first["version_group_id"])


def sprite_coverage(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return ov.sprite_coverage(loads.forms_with_front(cat.feeds["sprite_files"], cat["pokemon"]))


def preview_species(spark, feed_dir):
    return ov.preview_species(_overview(_catalog(spark, feed_dir)), 10)


def preview_artwork(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return ov.preview_artwork(cat["pokemon"], cat["pokemon_sprites"], 5)


# --- types, moves and ranking ------------------------------------------------------

def form_defensive_matchups(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return analytics.form_defensive_matchups(cat["pokemon_types"], cat["type_efficacy"])


def type_efficacy_matrix(spark, feed_dir):
    return analytics.type_efficacy_matrix(_catalog(spark, feed_dir)["type_efficacy"])


def damaging_coverage(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return analytics.damaging_coverage(cat["pokemon_moves"], cat["moves"], cat["type_efficacy"])


def move_power_by_type(spark, feed_dir):
    return analytics.move_power_by_type(_catalog(spark, feed_dir)["moves"])


def stat_rank_in_generation(spark, feed_dir):
    return analytics.stat_rank_in_generation(_overview(_catalog(spark, feed_dir)))


def type_combo_summary(spark, feed_dir):
    return analytics.type_combo_summary(_overview(_catalog(spark, feed_dir)))


def strongest_by_type(spark, feed_dir):
    return analytics.strongest_by_type(_overview(_catalog(spark, feed_dir)), 3)


def heaviest_by_generation(spark, feed_dir):
    return analytics.heaviest_by_generation(_overview(_catalog(spark, feed_dir)))


def stat_outliers(spark, feed_dir):
    return analytics.stat_outliers(_overview(_catalog(spark, feed_dir)))


def approx_total_quantiles_by_type(spark, feed_dir):
    return analytics.approx_total_quantiles_by_type(_overview(_catalog(spark, feed_dir)))


def nearest_forms_by_stats(spark, feed_dir):
    from dexforge.operators.similarity import exact_knn
    from dexforge.plans.overview import STAT_NAMES
    view = _overview(_catalog(spark, feed_dir))
    stats = list(STAT_NAMES.values())
    pts = view.filter(" AND ".join(f"{s} IS NOT NULL" for s in stats)).select("id", *stats)
    return exact_knn(pts, "id", stats, k=5)


# --- species, forms and evolution ---------------------------------------------------

def generation_summary(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return analytics.generation_summary(cat["pokemon_species"], cat["pokemon"])


def forms_per_species(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return analytics.forms_per_species(cat["pokemon_species"], cat["pokemon"])


def duplicate_form_names(spark, feed_dir):
    return analytics.duplicate_form_names(_catalog(spark, feed_dir)["pokemon"])


def evolution_stat_gain(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return analytics.evolution_stat_gain(cat["pokemon_species"], cat["pokemon"], _overview(cat))


def chain_consistency(spark, feed_dir):
    return analytics.chain_consistency(_catalog(spark, feed_dir)["pokemon_species"])


def evolution_chain_roots(spark, feed_dir):
    return analytics.evolution_chain_roots(_catalog(spark, feed_dir)["pokemon_species"])


def evolution_trigger_summary(spark, feed_dir):
    return analytics.evolution_trigger_summary(_catalog(spark, feed_dir)["pokemon_evolution"])


def species_name_search(spark, feed_dir, query: str | None = None):
    cat = _catalog(spark, feed_dir)
    feeds = cat.feeds
    if query is None:
        # Search for the English name of the lowest species id, typed in capitals.
        row = feeds["local_names"].filter((F.col("kind") == "species")
                                          & (F.col("local_language_id") == 9)
                                          & F.col("name").isNotNull()) \
            .agg(F.min_by("name", "entity_id")).first()
        query = (row[0] or "").upper()
    return analytics.species_name_search(feeds["pokemon_species"], feeds["local_names"], query)


def missing_english_names(spark, feed_dir):
    feeds = _catalog(spark, feed_dir).feeds
    return analytics.missing_english_names(feeds["local_names"], feeds["pokemon_species"],
                                           feeds["moves"])


def english_move_names(spark, feed_dir):
    return analytics.english_move_names(_catalog(spark, feed_dir).feeds["local_names"], 9)


# --- learnsets ---------------------------------------------------------------------

def move_learner_counts(spark, feed_dir):
    return analytics.move_learner_counts(_catalog(spark, feed_dir)["pokemon_moves"])


def signature_moves(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return analytics.signature_moves(cat["pokemon_moves"], cat["pokemon"])


def learn_method_mix(spark, feed_dir):
    return analytics.learn_method_mix(_catalog(spark, feed_dir)["pokemon_moves"])


def learnset_changes_between_versions(spark, feed_dir):
    return analytics.learnset_changes_between_versions(_catalog(spark, feed_dir)["pokemon_moves"])


def level_up_sequence(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    level_up = cat.codes.get("move_method").filter(F.col("id") == 1)
    return analytics.level_up_sequence(cat["pokemon_moves"], level_up)


def hot_move_learners(spark, feed_dir, move_id: int = 1):
    return analytics.hot_move_learners(_catalog(spark, feed_dir)["pokemon_moves"], move_id)


def approx_learners_per_move(spark, feed_dir):
    return analytics.approx_learners_per_move(_catalog(spark, feed_dir)["pokemon_moves"])


# --- dex texts ---------------------------------------------------------------------

def flavor_text_distinct(spark, feed_dir):
    return analytics.flavor_text_distinct(_catalog(spark, feed_dir)["pokemon_flavor_text"])


def flavor_word_counts(spark, feed_dir):
    return analytics.flavor_word_counts(_catalog(spark, feed_dir)["pokemon_flavor_text"])


def similar_flavor_texts(spark, feed_dir):
    from dexforge.operators.similarity import similar_sets
    texts = _catalog(spark, feed_dir)["pokemon_flavor_text"]
    docs = analytics.folded_words(texts).select(
        "species_id", "version_id", F.array_distinct("__words").alias("word_set"))
    pairs = similar_sets(docs, "species_id", "version_id", "word_set", min_similarity=0.7)
    return pairs.select("species_id", F.col("item_a").alias("version_a"),
                        F.col("item_b").alias("version_b"), "similarity")


# --- data quality ------------------------------------------------------------------

def stat_key_violations(spark, feed_dir):
    return quality.stat_key_violations(_catalog(spark, feed_dir).feeds["pokemon_stats"])


def required_field_violations(spark, feed_dir):
    return quality.required_field_violations(_catalog(spark, feed_dir).feeds)


def orphan_references(spark, feed_dir):
    return quality.orphan_references(_catalog(spark, feed_dir).feeds)


def species_parent_orphans(spark, feed_dir):
    return quality.species_parent_orphans(_catalog(spark, feed_dir).feeds["pokemon_species"])


def domain_violations(spark, feed_dir):
    feeds = _catalog(spark, feed_dir).feeds
    return quality.domain_violations(feeds["pokemon_stats"], feeds["pokemon_types"])


def null_profile(spark, feed_dir):
    return quality.null_profile(_catalog(spark, feed_dir).feeds)


def data_quality_report(spark, feed_dir):
    return catalogs.reject_counts(_catalog(spark, feed_dir), new_work_dir(spark, "quality-report"))


# --- models ------------------------------------------------------------------------

def legendary_classifier(spark, feed_dir):
    from dexforge.plans import learning
    cat = _catalog(spark, feed_dir)
    return learning.legendary_classifier(cat["pokemon_species"], cat["pokemon"], _overview(cat))


def stat_profile_clusters(spark, feed_dir):
    from dexforge.plans import learning
    return learning.stat_profile_clusters(_overview(_catalog(spark, feed_dir)))


# --- sprites ----------------------------------------------------------------------

def sprite_base64(spark, feed_dir):
    from dexforge.plans import sprites
    return sprites.sprite_base64(_catalog(spark, feed_dir).feeds["sprite_files"])


def sprite_size_summary(spark, feed_dir):
    from dexforge.plans import sprites
    return sprites.sprite_size_summary(_catalog(spark, feed_dir).feeds["sprite_files"])


# --- files written and read back ------------------------------------------------------

def export_form_ids(spark, feed_dir):
    """Write the sorted curated form ids as a text list and read it back."""
    from dexforge.sources.keylist import export_keys, read_keys
    cat = _catalog(spark, feed_dir)
    path = new_work_dir(spark, "form-ids")
    written = export_keys(cat["pokemon"], "id", path)
    log.info("wrote %d form ids to %s", written, path)
    return read_keys(spark, path, "pokemon_id")


def publish_learnsets_by_version(spark, feed_dir):
    from dexforge.operators.writes import TableStore, publish_batch
    cat = _catalog(spark, feed_dir)
    store = TableStore(spark, new_work_dir(spark, "learnsets"))
    publish_batch(store, {"pokemon_moves": cat["pokemon_moves"]},
                  {"pokemon_moves": ["version_group_id"]})
    from dexforge.plans.loads import LEARNSET_COLUMNS
    # The type of a partition column is guessed from the folder names.
    return store.read("pokemon_moves").select(*LEARNSET_COLUMNS) \
                .withColumn("version_group_id", F.col("version_group_id").cast("bigint"))


def csv_truncate_evolution(spark, feed_dir):
    from dexforge.plans.loads import EVOLUTION_FIELDS, truncate_records
    cat = _catalog(spark, feed_dir)
    kept, short = truncate_records(cat.feeds["evolution_records"], len(EVOLUTION_FIELDS))
    short.select("line", "fields").write.parquet(new_work_dir(spark, "evolution-rejects"))
    return kept.select("line", "fields")


def fetch_feeds(spark, feed_dir):
    """Fetch every feed file and each curated form's three images.

    The feed files are the Parquet feeds under ``feed_dir``, each a file or a
    folder of files (a missing one aborts); the images are fetched from the
    sprite mirror and count as absent when they cannot be read. Returns
    (kind, key, url, length), one row per file.
    """
    from dexforge.sources.assets import fetch_optional, fetch_required, file_manifest
    from dexforge.plans.loads import SPRITE_ROOT
    cat = _catalog(spark, feed_dir)
    manifest = file_manifest(spark, {name: cat.feeds.path(name) for name in cat.feeds})
    feeds = fetch_required(manifest, concurrency=8).groupBy("kind", "key", "url") \
        .agg(F.sum(F.length("content")).cast("bigint").alias("length"))
    images = fetch_optional(cat["pokemon"].select("id"), "id", {
        "front_default": SPRITE_ROOT + "{id}.png",
        "front_shiny": SPRITE_ROOT + "shiny/{id}.png",
        "back_default": SPRITE_ROOT + "back/{id}.png"}, concurrency=8)
    return feeds.unionByName(images.select("kind", "key", "url", F.length("content").cast("bigint").alias("length")))


# --- guides ------------------------------------------------------------------------

def ability_summary(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return guides.ability_summary(cat["abilities"], cat["ability_prose"],
                                  cat["pokemon_abilities"], cat["pokemon"])


def best_counters(spark, feed_dir, k: int = 5):
    cat = _catalog(spark, feed_dir)
    return guides.best_counters(_overview(cat), cat["pokemon_types"], cat["type_efficacy"], k)


def best_movesets(spark, feed_dir, k: int = 4):
    cat = _catalog(spark, feed_dir)
    return guides.best_movesets(cat["pokemon_moves"], cat["moves"], cat["pokemon_types"], k)


def dex_text_search(spark, feed_dir, query: str = "Warm stones, bright moon", k: int = 20):
    return guides.dex_text_search(_catalog(spark, feed_dir)["pokemon_flavor_text"], query, k)


def egg_move_parents(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    return guides.egg_move_parents(cat["pokemon_moves"], cat["pokemon"], cat["pokemon_egg_groups"],
                                   cat.codes.get("move_method").filter(F.col("id") == 2))


def evolution_chain_members(spark, feed_dir):
    return guides.evolution_chain_members(_catalog(spark, feed_dir)["pokemon_species"])


def species_documents(spark, feed_dir):
    """Write one JSON document per species and read the documents back."""
    cat = _catalog(spark, feed_dir)
    docs = guides.species_documents(
        cat["pokemon_species"], cat.feeds["local_names"], cat["pokemon"], _overview(cat),
        cat["pokemon_egg_groups"], cat["egg_groups"], cat["pokemon_flavor_text"])
    path = f"{new_work_dir(spark, 'species-documents')}/documents"
    docs.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(docs.schema).json(path)


# --- further catalogue queries -------------------------------------------------------

def type_attack_reach(spark, feed_dir):
    cat = _catalog(spark, feed_dir)
    matchups = analytics.form_defensive_matchups(cat["pokemon_types"], cat["type_efficacy"])
    return analytics.type_attack_reach(matchups)


def learnset_by_game(spark, feed_dir, version_group_id: int | None = None):
    """One version group's learnsets, read from the table split by version group.

    Only that group's folder is scanned (partition pruning). Without a group
    the latest version group present is used.
    """
    from dexforge.operators.writes import TableStore, publish_batch
    from dexforge.plans.loads import LEARNSET_COLUMNS
    cat = _catalog(spark, feed_dir)
    store = TableStore(spark, new_work_dir(spark, "learnsets-by-game"))
    publish_batch(store, {"pokemon_moves": cat["pokemon_moves"]},
                  {"pokemon_moves": ["version_group_id"]})
    table = store.read("pokemon_moves")
    if version_group_id is None:
        version_group_id = table.agg(F.max("version_group_id")).first()[0]
    return table.filter(F.col("version_group_id") == F.lit(version_group_id)) \
                .select(*LEARNSET_COLUMNS) \
                .withColumn("version_group_id", F.col("version_group_id").cast("bigint"))
