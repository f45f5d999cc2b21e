"""Data-quality queries over the raw feeds.

They size the cleaning work before (or instead of) a load: repeated keys,
NULLs in required columns, references to absent parents, values outside
their domain, and a per-column profile. Each feed is scanned once per query
and child values are pre-aggregated before any join, so a hot key costs one
row in the join instead of all its repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexforge.functions.columns import blank_to_int
from dexforge.operators.constraints import union_rejects
from dexforge.sources.feeds import FEED_NAMES, ORDER

# Feed columns that the curated tables declare NOT NULL (or key).
REQUIRED_COLUMNS = {
    "pokemon_stats": ["pokemon_id", "stat_id", "base_stat", "effort"],
    "pokemon_types": ["pokemon_id", "slot"],
    "pokemon_moves": ["pokemon_id", "version_group_id", "move_id", "pokemon_move_method_id"],
    "flavor_texts": ["species_id", "version_id", "flavor_text"],
    "pokemon": ["id", "identifier"],
    "pokemon_species": ["id", "identifier"],
    "moves": ["id", "identifier", "priority"],
    "type_efficacy": ["damage_type_id", "target_type_id", "damage_factor"],
}

# References between feeds: (child feed, column, parent feed, parent column, code list).
REFERENCES = (
    ("pokemon", "species_id", "pokemon_species", "id", None),
    ("pokemon_stats", "pokemon_id", "pokemon", "id", None),
    ("pokemon_types", "pokemon_id", "pokemon", "id", None),
    ("pokemon_moves", "pokemon_id", "pokemon", "id", None),
    ("pokemon_moves", "move_id", "moves", "id", None),
    ("flavor_texts", "species_id", "pokemon_species", "id", None),
    ("pokemon_types", "type_id", "code_lists", "id", "type"),
    ("moves", "type_id", "code_lists", "id", "type"),
    ("pokemon_species", "generation_id", "code_lists", "id", "generation"),
    ("moves", "generation_id", "code_lists", "id", "generation"),
    ("pokemon_moves", "pokemon_move_method_id", "code_lists", "id", "move_method"),
)

def stat_key_violations(stats: DataFrame) -> DataFrame:
    """(form, stat) pairs on more than one row; NULL stat ids form their own pair.

    n counts the rows; distinct_values the distinct (base_stat, effort)
    combinations, NULL counting as a value.
    """
    per_value = stats.groupBy("pokemon_id", "stat_id", "base_stat", "effort") \
                     .agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_value.groupBy("pokemon_id", "stat_id").agg(
        F.sum("__n").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    return per_key.filter(F.col("n") > 1)


def required_field_violations(feeds: Mapping[str, DataFrame],
                              required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
                              ) -> DataFrame:
    """NULL count of every required feed column, one row each, zeros included."""
    parts = []
    for table, cols in required.items():
        counts = feeds[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(
            f"stack({len(cols)}, {stack}) as (column, nulls)")
            .select(F.lit(table).alias("table"), "column", F.col("nulls").cast("bigint")))
    return union_rejects(parts)


def orphan_references(feeds: Mapping[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference: non-NULL child rows and those naming no parent value.

    All references of a feed are counted in one scan of it, by value, and all of them are
    looked up in one join. A parent feed is scanned once for all references to it.
    """
    children, parents = defaultdict(list), defaultdict(list)
    for child, col, parent, key, code in references:
        children[child].append(col)
        parents[parent, key, code].append(f"{child}.{col}")
    values = union_rejects([
        feeds[child].select(F.explode(F.array(*[F.struct(F.lit(f"{child}.{c}").alias("reference"), F.col(c).cast("bigint").alias("v"))
                                                for c in cols])).alias("r")).select("r.*")
        for child, cols in children.items()])
    counted = values.filter("v IS NOT NULL").groupBy("reference", "v").agg(F.count(F.lit(1)).alias("n"))
    known = union_rejects([
        (feeds[parent].filter(F.col("list") == code) if code else feeds[parent])
        .select(F.col(key).alias("v")).distinct()
        .select(F.explode(F.array(*map(F.lit, names))).alias("reference"), "v", F.lit(True).alias("hit"))
        for (parent, key, code), names in parents.items()])
    joined = counted.join(known, ["reference", "v"], "left")
    # References without any value still get their row.
    every = feeds["code_lists"].sparkSession.createDataFrame([(f"{r[0]}.{r[1]}", 0) for r in references], "reference string, n bigint")
    return joined.unionByName(every.withColumn("hit", F.lit(True)), allowMissingColumns=True).groupBy("reference").agg(
        F.sum(F.when(F.col("hit").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("orphans"),
        F.sum("n").cast("bigint").alias("checked"))


def species_parent_orphans(species: DataFrame) -> DataFrame:
    """(id, parent_id) pairs whose parent id names no species anywhere in the feed."""
    pairs = species.filter(F.col("evolves_from_species_id").isNotNull()
                           & (F.col("evolves_from_species_id") != "")) \
                   .select("id", blank_to_int("evolves_from_species_id", "bigint",
                                              "pokemon_species.evolves_from_species_id")
                           .alias("parent_id")).distinct()
    ids = species.select(F.col("id").alias("parent_id")).distinct()
    return pairs.join(ids, "parent_id", "left_anti").select("id", "parent_id")


def domain_violations(stats: DataFrame, slots: DataFrame) -> DataFrame:
    """Counts of each stat id outside 1-6 and each slot outside {1, 2}."""
    s = stats.filter(~F.col("stat_id").between(1, 6)) \
             .groupBy(F.col("stat_id").cast("int").alias("value")).agg(F.count(F.lit(1)).alias("rows")) \
             .select(F.lit("stat_id").alias("rule"), "value", F.col("rows").cast("bigint"))
    t = slots.filter(~F.col("slot").isin(1, 2)) \
             .groupBy(F.col("slot").cast("int").alias("value")).agg(F.count(F.lit(1)).alias("rows")) \
             .select(F.lit("slot").alias("rule"), "value", F.col("rows").cast("bigint"))
    return s.unionByName(t)


def null_profile(feeds: Mapping[str, DataFrame], tables: Sequence[str] = FEED_NAMES
                 ) -> DataFrame:
    """Per (feed, column): rows, NULLs and exact '' values (text columns only).

    One aggregate per feed computes all of its columns in a single scan.
    """
    parts = []
    for table in tables:
        df = feeds[table].drop(*[c for c in ORDER if c in feeds[table].columns])
        types = dict(df.dtypes)
        cols = list(df.columns)
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).cast("bigint").alias(f"n{i}"))
            blank = F.count_if(F.col(c) == "") if types[c] == "string" else F.lit(0)
            aggs.append(blank.cast("bigint").alias(f"b{i}"))
        counts = df.agg(*aggs)
        stack = ", ".join(f"'{c}', n{i}, b{i}" for i, c in enumerate(cols))
        parts.append(counts.selectExpr(
            "__rows", f"stack({len(cols)}, {stack}) as (column, nulls, blanks)")
            .select(F.lit(table).alias("table"), "column",
                    F.col("__rows").cast("bigint").alias("rows"),
                    F.col("nulls").cast("bigint"), F.col("blanks").cast("bigint")))
    return union_rejects(parts)
