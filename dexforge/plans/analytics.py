"""Analytical queries over the curated catalogue.

All take curated tables (or the overview) and return lazy DataFrames. The
shapes are chosen for skewed data: per-group results are computed with
map-side partial aggregation or group limits, ranks within huge groups are
derived from small per-value histograms instead of one sorted partition per
group, and distinct counts run as two-level aggregations keyed on the full
distinct key, so no single task ever holds a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexforge.functions.columns import is_present, words
from dexforge.functions.text import search_key, search_key_of
from dexforge.operators.graph import resolve_chains

DAMAGING = ("physical", "special")


# --- types and matchups --------------------------------------------------------

def form_defensive_matchups(slots: DataFrame, cells: DataFrame) -> DataFrame:
    """Damage multiplier each form takes from each attacking type.

    The distinct types of the slots are first paired with the attacking types
    of the curated matchup cells, both from code tables, and their factors
    looked up (a missing cell counts as 100%). Each slot then fetches the
    factors of its type, and those of a form's slots are multiplied.
    """
    typed = slots.filter(F.col("type_id").isNotNull()).select("pokemon_id", "type_id")
    one = F.lit(1).alias("__one")
    attackers = cells.agg(F.collect_set("damage_type_id").alias("__attackers")).select("*", one)
    pairs = typed.select("type_id").distinct().select("*", one).join(attackers, "__one") \
                 .select("type_id", F.explode("__attackers").alias("attacking_type_id"))
    c = cells.select(F.col("damage_type_id").alias("attacking_type_id"),
                     F.col("target_type_id").alias("type_id"), "damage_factor")
    factors = pairs.join(c, ["attacking_type_id", "type_id"], "left")
    joined = typed.join(factors, "type_id")
    factor = F.coalesce(F.col("damage_factor"), F.lit(100)).cast("double") / 100.0
    return joined.groupBy("pokemon_id", "attacking_type_id") \
                 .agg(F.product(factor).alias("multiplier"))


def type_efficacy_matrix(cells: DataFrame, targets=range(1, 19)) -> DataFrame:
    """One row per attacking type, one ``vs_<t>`` column per defending type."""
    aggs = [F.max(F.when(F.col("target_type_id") == t, F.col("damage_factor")))
            .cast("int").alias(f"vs_{t}") for t in targets]
    return cells.groupBy("damage_type_id").agg(*aggs)


def damaging_coverage(learnsets: DataFrame, moves: DataFrame, cells: DataFrame) -> DataFrame:
    """Per (form, version group): distinct damaging moves and distinct defending
    types some of them hit for 200%. Every learnset (form, group) gets a row."""
    dmg = moves.filter(F.col("damage_class").isin(*DAMAGING) & F.col("power").isNotNull()
                       & F.col("type_id").isNotNull()) \
               .select(F.col("id").alias("__mid"), F.col("type_id").alias("__mtype"))
    se = cells.filter(F.col("damage_factor") == 200) \
              .select(F.col("damage_type_id").alias("__st"), F.col("target_type_id").alias("__tt"))
    keys = learnsets.select("pokemon_id", "version_group_id", "move_id").distinct()
    # Moves are counted and reduced to their few types before targets are looked up.
    per = keys.join(dmg, F.col("move_id") == F.col("__mid"), "left") \
              .groupBy("pokemon_id", "version_group_id").agg(
                  F.count("__mid").alias("damaging_moves"), F.collect_set("__mtype").alias("__types"))
    rows = per.withColumn("__mtype", F.explode_outer("__types")) \
              .join(se, F.col("__mtype") == F.col("__st"), "left")
    return rows.groupBy("pokemon_id", "version_group_id").agg(
        F.max("damaging_moves").cast("bigint").alias("damaging_moves"),
        F.size(F.collect_set("__tt")).cast("bigint").alias("super_effective_types"))


def move_power_by_type(moves: DataFrame) -> DataFrame:
    """Damaging moves per type: count, with power, and the power range."""
    dmg = moves.filter(F.col("damage_class").isin(*DAMAGING))
    return dmg.groupBy("type_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("moves"),
        F.count("power").cast("bigint").alias("with_power"),
        F.avg("power").cast("double").alias("avg_power"),
        F.min("power").cast("int").alias("min_power"),
        F.max("power").cast("int").alias("max_power"))


# --- ranking over the overview ----------------------------------------------------

def stat_rank_in_generation(ov: DataFrame) -> DataFrame:
    """Rank of each form's total within its generation (ties share, gaps follow).

    rank = 1 + forms of the generation with a greater total. A histogram of
    (generation, total) is small whatever the number of forms, so the
    running sum runs over it and is joined back, instead of sorting every
    form of a generation in one task.
    """
    rows = ov.filter(F.col("generation").isNotNull() & F.col("base_stat_total").isNotNull()) \
             .select("id", "generation", "base_stat_total")
    hist = rows.groupBy("generation", "base_stat_total").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("generation").orderBy(F.desc("base_stat_total")) \
              .rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("rank", (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int")) \
               .drop("__n")
    return rows.join(hist, ["generation", "base_stat_total"], "inner") \
               .select("id", "generation", "base_stat_total", "rank")


def type_combo_summary(ov: DataFrame) -> DataFrame:
    """Per ordered (type1, type2), NULL a value of its own: forms, mean and max total."""
    return ov.groupBy("type1", "type2").agg(
        F.count(F.lit(1)).cast("bigint").alias("forms"),
        F.avg("base_stat_total").cast("double").alias("avg_total"),
        F.max("base_stat_total").cast("bigint").alias("max_total"))


def strongest_by_type(ov: DataFrame, k: int = 3) -> DataFrame:
    """Top k forms by total per primary type (ties by id), with their rank.

    ``row_number() <= k`` is planned with a per-group limit before the
    shuffle, so each task forwards at most k rows per type.
    """
    rows = ov.filter(F.col("type1").isNotNull() & F.col("base_stat_total").isNotNull())
    w = Window.partitionBy("type1").orderBy(F.desc("base_stat_total"), F.asc("id"))
    ranked = rows.select("type1", "id", "name", "base_stat_total") \
                 .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("type1", F.col("rank").cast("int"), "id", "name", "base_stat_total")


def heaviest_by_generation(ov: DataFrame) -> DataFrame:
    """Every form whose weight equals its generation's maximum."""
    rows = ov.filter(F.col("generation").isNotNull() & F.col("weight").isNotNull()) \
             .select("generation", "id", "name", "weight")
    top = rows.groupBy("generation").agg(F.max("weight").alias("weight"))
    return rows.join(top, ["generation", "weight"], "left_semi") \
               .select("generation", "id", "name", "weight")


def stat_outliers(ov: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Forms more than ``sigmas`` population standard deviations from their
    primary type's mean total."""
    rows = ov.filter(F.col("type1").isNotNull() & F.col("base_stat_total").isNotNull()) \
             .select("id", "type1", "base_stat_total")
    stats = rows.groupBy("type1").agg(F.avg("base_stat_total").alias("__mean"),
                                      F.stddev_pop("base_stat_total").alias("__std"))
    z = (F.col("base_stat_total") - F.col("__mean")) / F.col("__std")
    return rows.join(stats, "type1").filter(F.col("__std") > 0) \
               .filter(F.abs(F.col("base_stat_total") - F.col("__mean"))
                       > F.lit(sigmas) * F.col("__std")) \
               .select("id", "type1", "base_stat_total", z.cast("double").alias("z"))


def approx_total_quantiles_by_type(ov: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact form counts and approximate quartiles and 90th percentile of
    totals per primary type (relative rank error about 1/accuracy)."""
    rows = ov.filter(F.col("type1").isNotNull() & F.col("base_stat_total").isNotNull())
    q = F.percentile_approx("base_stat_total", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = rows.groupBy("type1").agg(F.count(F.lit(1)).cast("bigint").alias("forms"),
                                    q.alias("__q"))
    return out.select("type1", "forms", *[F.col("__q")[i].cast("bigint").alias(n)
                                          for i, n in enumerate(["p25", "p50", "p75", "p90"])])


# --- species and forms -------------------------------------------------------------

def generation_summary(species: DataFrame, forms: DataFrame) -> DataFrame:
    """Per species generation (NULL a group): species, legendary, mythical, forms."""
    per_species = forms.groupBy("species_id").agg(F.count(F.lit(1)).alias("__forms"))
    sp = species.join(per_species, F.col("id") == F.col("species_id"), "left")
    return sp.groupBy("generation_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("species"),
        F.count_if(F.col("is_legendary")).cast("bigint").alias("legendary"),
        F.count_if(F.col("is_mythical")).cast("bigint").alias("mythical"),
        F.coalesce(F.sum("__forms"), F.lit(0)).cast("bigint").alias("forms"))


def forms_per_species(species: DataFrame, forms: DataFrame) -> DataFrame:
    """Per curated species: number of forms and of default forms (0 if none)."""
    per = forms.groupBy("species_id").agg(F.count(F.lit(1)).alias("__f"),
                                          F.count_if(F.col("is_default")).alias("__d"))
    return species.select(F.col("id").alias("species_id")) \
        .join(per, "species_id", "left") \
        .select("species_id", F.coalesce("__f", F.lit(0)).cast("bigint").alias("forms"),
                F.coalesce("__d", F.lit(0)).cast("bigint").alias("defaults"))


def duplicate_form_names(forms: DataFrame) -> DataFrame:
    """Form names carried by two or more form ids, with the ids ascending."""
    per = forms.select(F.col("identifier").alias("name"), "id").distinct()
    out = per.groupBy("name").agg(F.count(F.lit(1)).cast("bigint").alias("forms"),
                                  F.sort_array(F.collect_list("id")).alias("ids"))
    return out.filter(F.col("forms") >= 2)


def default_forms(forms: DataFrame) -> DataFrame:
    """(species_id, form_id): the lowest-id default form of each species."""
    return forms.filter(F.col("is_default") & F.col("species_id").isNotNull()) \
                .groupBy("species_id").agg(F.min("id").alias("form_id"))


def evolution_stat_gain(species: DataFrame, forms: DataFrame, ov: DataFrame) -> DataFrame:
    """Stat total gained over the pre-evolution, comparing default forms."""
    totals = default_forms(forms).join(
        ov.select(F.col("id").alias("form_id"), "base_stat_total"), "form_id", "inner") \
        .filter(F.col("base_stat_total").isNotNull()) \
        .select("species_id", F.col("base_stat_total").alias("total"))
    child = species.filter(F.col("evolves_from_species_id").isNotNull()) \
        .select(F.col("id").alias("species_id"), F.col("evolves_from_species_id").alias("parent_id"))
    parent_totals = totals.select(F.col("species_id").alias("parent_id"),
                                  F.col("total").alias("parent_total"))
    out = child.join(totals, "species_id").join(parent_totals, "parent_id")
    return out.select("species_id", "parent_id", F.col("total").cast("bigint"),
                      F.col("parent_total").cast("bigint"),
                      (F.col("total") - F.col("parent_total")).cast("bigint").alias("gain"))


def chain_consistency(species: DataFrame) -> DataFrame:
    """Species whose chain id differs from their pre-evolution's (NULL is unequal)."""
    child = species.filter(F.col("evolves_from_species_id").isNotNull()) \
        .select(F.col("id").alias("species_id"), F.col("evolution_chain_id").alias("chain_id"),
                F.col("evolves_from_species_id").alias("parent_id"))
    parent = species.select(F.col("id").alias("parent_id"),
                            F.col("evolution_chain_id").alias("parent_chain_id"))
    out = child.join(parent, "parent_id", "left")
    same = F.coalesce(F.col("chain_id") == F.col("parent_chain_id"), F.lit(False))
    return out.filter(~same).select("species_id", "chain_id", "parent_id", "parent_chain_id")


def evolution_chain_roots(species: DataFrame) -> DataFrame:
    """Root ancestor and depth of every species; NULL for species on or into a cycle."""
    chains = resolve_chains(species, "id", "evolves_from_species_id")
    return chains.select(F.col("id").alias("species_id"), "root_id", "depth")


def evolution_trigger_summary(evolutions: DataFrame) -> DataFrame:
    """Per trigger label (NULL a group): evolutions and the minimum-level range."""
    return evolutions.groupBy("evolution_trigger").agg(
        F.count(F.lit(1)).cast("bigint").alias("evolutions"),
        F.count("minimum_level").cast("bigint").alias("with_level"),
        F.min("minimum_level").cast("int").alias("min_level"),
        F.max("minimum_level").cast("int").alias("max_level"),
        F.avg("minimum_level").cast("double").alias("avg_level"))


def species_name_search(species_feed: DataFrame, local_names: DataFrame, query: str
                        ) -> DataFrame:
    """Species whose identifier or localised name matches ``query`` ignoring case,
    accents and outer white space. The key of the query is computed once; the
    candidates' keys are computed in Arrow batches on the executors."""
    key = search_key_of(query)
    ids = species_feed.select(F.col("id").alias("species_id"),
                              F.lit(None).cast("bigint").alias("language_id"),
                              F.col("identifier").alias("name"))
    names = local_names.filter(F.col("kind") == "species").select(
        F.col("entity_id").alias("species_id"), F.col("local_language_id").alias("language_id"),
        "name")
    cands = ids.unionByName(names).filter(F.col("name").isNotNull())
    return cands.filter(search_key(F.col("name")) == F.lit(key)).distinct()


def missing_english_names(local_names: DataFrame, species_feed: DataFrame,
                          moves_feed: DataFrame, language: int = 9) -> DataFrame:
    """(kind, id) of species without a usable English genus and moves without a
    usable English name."""
    eng = local_names.filter(F.col("local_language_id") == language)
    good_species = eng.filter((F.col("kind") == "species") & is_present("genus")) \
                      .select(F.col("entity_id").alias("id"))
    good_moves = eng.filter((F.col("kind") == "move") & is_present("name")) \
                    .select(F.col("entity_id").alias("id"))
    sp = species_feed.select("id").distinct().join(good_species, "id", "left_anti") \
                     .select(F.lit("species").alias("kind"), "id")
    mv = moves_feed.select("id").distinct().join(good_moves, "id", "left_anti") \
                   .select(F.lit("move").alias("kind"), "id")
    return sp.unionByName(mv)


def english_move_names(local_names: DataFrame, language: int = 9) -> DataFrame:
    """(move_id, name) rows of the names feed for moves in ``language``."""
    return local_names.filter((F.col("kind") == "move")
                              & (F.col("local_language_id") == F.lit(language))) \
                      .select(F.col("entity_id").alias("move_id"), "name")


# --- learnsets ----------------------------------------------------------------------

def move_learner_counts(learnsets: DataFrame) -> DataFrame:
    """Per (move, version group): distinct learning forms and learnset rows.

    The distinct count is a two-level aggregation keyed first on
    (move, group, form), so the very popular moves are spread over tasks.
    """
    per_form = learnsets.groupBy("move_id", "version_group_id", "pokemon_id") \
                        .agg(F.count(F.lit(1)).alias("__n"))
    return per_form.groupBy("move_id", "version_group_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("learners"),
        F.sum("__n").cast("bigint").alias("entries"))


def signature_moves(learnsets: DataFrame, forms: DataFrame) -> DataFrame:
    """Moves learnt by forms of exactly one species."""
    f = forms.filter(F.col("species_id").isNotNull()) \
             .select(F.col("id").alias("pokemon_id"), "species_id")
    per = learnsets.select("move_id", "pokemon_id").distinct().join(f, "pokemon_id") \
                   .select("move_id", "species_id").distinct()
    out = per.groupBy("move_id").agg(F.count(F.lit(1)).alias("__n"),
                                     F.min("species_id").alias("species_id"))
    return out.filter(F.col("__n") == 1).select("move_id", "species_id")


def learn_method_mix(learnsets: DataFrame) -> DataFrame:
    """Entries per (version group, method) and their share of the group."""
    counts = learnsets.groupBy("version_group_id", "learn_method") \
                      .agg(F.count(F.lit(1)).cast("bigint").alias("entries"))
    total = F.sum("entries").over(Window.partitionBy("version_group_id"))
    return counts.withColumn("share", (F.col("entries") / total).cast("double"))


def learnset_changes_between_versions(learnsets: DataFrame) -> DataFrame:
    """Moves gained and lost by each form between consecutive version groups
    in which it has rows."""
    sets = learnsets.groupBy("pokemon_id", "version_group_id") \
                    .agg(F.collect_set("move_id").alias("__new"))
    w = Window.partitionBy("pokemon_id").orderBy("version_group_id")
    pairs = sets.withColumns({"__old": F.lag("__new").over(w),
                              "__before": F.lag("version_group_id").over(w)}) \
                .filter(F.col("__before") == F.col("version_group_id") - 1)

    def changes(a: str, b: str, label: str):
        return F.transform(F.array_except(a, b),
                           lambda m: F.struct(m.alias("move_id"), F.lit(label).alias("change")))

    both = F.concat(changes("__new", "__old", "gained"), changes("__old", "__new", "lost"))
    return pairs.select("pokemon_id", "version_group_id", F.inline(both))


def level_up_sequence(learnsets: DataFrame, method_label_df: DataFrame) -> DataFrame:
    """Per (form, version group): level-up moves ordered by level then move id.

    ``method_label_df`` holds the one label of the level-up method; the lists
    are bounded by a single form's learnset in one group.
    """
    lv = learnsets.join(method_label_df.select(F.col("identifier").alias("learn_method")),
                        "learn_method", "left_semi")
    agg = lv.groupBy("pokemon_id", "version_group_id").agg(
        F.sort_array(F.collect_list(F.struct("level", "move_id"))).alias("__s"))
    return agg.select("pokemon_id", "version_group_id",
                      F.transform("__s", lambda x: x["move_id"]).alias("moves"),
                      F.transform("__s", lambda x: x["level"]).alias("levels"))


def hot_move_learners(learnsets: DataFrame, move_id: int = 1) -> DataFrame:
    """Learnset rows of one move (the filter reaches the scan)."""
    return learnsets.filter(F.col("move_id") == F.lit(move_id)) \
                    .select("pokemon_id", "version_group_id", "learn_method", "level")


def approx_learners_per_move(learnsets: DataFrame, rsd: float = 0.01, exact_below: int = 200
                             ) -> DataFrame:
    """Approximate distinct learning forms per move over all version groups.

    A HyperLogLog++ sketch per move (mergeable, partial on the map side)
    gives the estimate; moves whose estimate is under ``exact_below`` are
    then counted exactly, over their own rows only, so small counts are
    exact.
    """
    est = learnsets.groupBy("move_id").agg(
        F.approx_count_distinct("pokemon_id", rsd).cast("bigint").alias("__est"))
    small = est.filter(F.col("__est") < exact_below).select("move_id")
    exact = learnsets.join(small, "move_id", "left_semi") \
                     .select("move_id", "pokemon_id").distinct() \
                     .groupBy("move_id").agg(F.count(F.lit(1)).cast("bigint").alias("__exact"))
    return est.join(exact, "move_id", "left").select(
        "move_id", F.coalesce("__exact", "__est").cast("bigint").alias("learners"))


# --- dex texts ----------------------------------------------------------------------

def flavor_text_distinct(texts: DataFrame) -> DataFrame:
    """Per species: entries, distinct texts and the longest text in characters."""
    per_text = texts.groupBy("species_id", "flavor_text").agg(F.count(F.lit(1)).alias("__n"))
    return per_text.groupBy("species_id").agg(
        F.sum("__n").cast("bigint").alias("versions"),
        F.count("flavor_text").cast("bigint").alias("distinct_texts"),
        F.max(F.char_length("flavor_text")).cast("int").alias("longest"))


def folded_words(texts: DataFrame, text_col: str = "flavor_text") -> DataFrame:
    """Texts with ``__words``: their words after full case folding, in order."""
    from dexforge.functions.text import casefold
    # Split first: folding can turn a letter into a letter and a combining mark.
    joined = casefold(F.array_join(words(F.col(text_col)), " "))
    return texts.withColumn("__words", F.array_remove(F.split(joined, " "), ""))


def flavor_word_counts(texts: DataFrame) -> DataFrame:
    """Per (version, word): occurrences and the number of entries containing it."""
    w = folded_words(texts).select("version_id", "species_id",
                                   F.explode("__words").alias("word"))
    per_entry = w.groupBy("version_id", "species_id", "word").agg(F.count(F.lit(1)).alias("__n"))
    return per_entry.groupBy("version_id", "word").agg(
        F.sum("__n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("entries"))


def type_attack_reach(matchups: DataFrame) -> DataFrame:
    """Per attacking type: forms it hits for at least double damage, forms that
    resist it, forms immune to it, out of all typed forms."""
    m = F.col("multiplier")
    return matchups.groupBy("attacking_type_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("forms"),
        F.count_if(m >= 2.0).cast("bigint").alias("super_effective"),
        F.count_if((m > 0.0) & (m < 1.0)).cast("bigint").alias("resisted"),
        F.count_if(m == 0.0).cast("bigint").alias("immune"))
