"""Generic relational operators over DataFrames: projections, filters,
lookups, joins, pivots, counts, sorts and numbering.

None of them knows the catalogue; they take column names. Join algorithms
are left to Catalyst and AQE, which broadcast a side only when its measured
size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and split
skewed partitions otherwise. ``broadcast_bounded`` is the one explicit
broadcast, for inputs whose row count is checked first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexforge.functions.columns import is_present

# Row bound under which a checked side is broadcast explicitly.
BROADCAST_MAX_ROWS = 1_000_000


# --- projections and filters -------------------------------------------------

def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select, reorder and rename: ``{new: old}`` or a list of names."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(old).alias(new) for new, old in mapping.items()])
    return df.select(*mapping)


def filter_language(df: DataFrame, col: str, language: int = 9) -> DataFrame:
    """Keep one locale of a translation table (9 is English); no fallback."""
    return df.filter(F.col(col) == F.lit(language))


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Case-sensitive equality on one or more columns, joined by AND.

    A NULL parameter matches nothing, as in SQL.
    """
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Keep non-NULL values and, for text, non-empty ones."""
    dtype = dict(df.dtypes)[col]
    if dtype == "string":
        return df.filter(is_present(col))
    return df.filter(F.col(col).isNotNull())


# --- joins -----------------------------------------------------------------

def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    Over the bound the frame is returned unchanged and the join shuffles.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_left(df: DataFrame, fk: str, dim: DataFrame, key: str, label: str,
                alias: str | None = None) -> DataFrame:
    """Replace an id by its label: an unknown or NULL id gives NULL, rows stay.

    ``dim`` must be unique on ``key`` (use ``first_per_key`` first).
    """
    out = alias or label
    d = dim.select(F.col(key).alias("__k"), F.col(label).alias(out))
    return df.join(d, F.col(fk) == F.col("__k"), "left").drop("__k")


def lookup_star(df: DataFrame, lookups: Iterable[tuple]) -> DataFrame:
    """Several ``lookup_left`` in a chain: (fk, dim, key, label, alias) tuples."""
    for fk, dim, key, label, alias in lookups:
        df = lookup_left(df, fk, dim, key, label, alias)
    return df


def lookup_computed_key(df: DataFrame, key_expr: Column, dim: DataFrame, key: str,
                        label: str, alias: str) -> DataFrame:
    """Left join on a key computed from the row (e.g. parsed from text)."""
    tmp = "__ck"
    return lookup_left(df.withColumn(tmp, key_expr), tmp, dim, key, label, alias).drop(tmp)


def lookup_roles(df: DataFrame, dim: DataFrame, key: str, label: str,
                 roles: Mapping[str, str]) -> DataFrame:
    """Join one dimension under several roles: ``{alias: fk_column}``."""
    for alias, fk in roles.items():
        df = lookup_left(df, fk, dim, key, label, alias)
    return df


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner join; rows with an unknown or NULL key are dropped."""
    return left.join(right, on, "inner")


def keep_known(df: DataFrame, fk: str, parent: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``fk`` exists in ``parent.key`` (a left semi join).

    NULL keys are dropped; rows are never multiplied.
    """
    p = parent.select(F.col(key).alias("__pk"))
    return df.join(p, F.col(fk) == F.col("__pk"), "left_semi")


def keep_known_all(df: DataFrame, references: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Every listed reference must exist: a chain of ``keep_known``."""
    for fk, parent, key in references:
        df = keep_known(df, fk, parent, key)
    return df


def join_slots(df: DataFrame, bridge: DataFrame, key: str, bridge_key: str, slot_col: str,
               value_col: str, slots: Mapping[int, str]) -> DataFrame:
    """Turn slot rows into columns: ``{slot: output column}``.

    The bridge is pivoted per key first (one aggregate, partial on the map
    side), so an empty slot gives NULL and no row is multiplied.
    """
    aggs = [F.max(F.when(F.col(slot_col) == s, F.col(value_col))).alias(name)
            for s, name in slots.items()]
    wide = bridge.groupBy(F.col(bridge_key).alias("__bk")).agg(*aggs)
    return df.join(wide, F.col(key) == F.col("__bk"), "left").drop("__bk")


def join_optional_child(df: DataFrame, child: DataFrame, on) -> DataFrame:
    """Left join to a child table, keeping parents without children."""
    return df.join(child, on, "left")


# --- aggregations ----------------------------------------------------------

def pivot_measures(df: DataFrame, key: str, attr: str, names: Mapping[int, str],
                   measures: Mapping[str, str], total: tuple[str, str] | None = None
                   ) -> DataFrame:
    """``MAX(CASE WHEN attr = k THEN m END)`` per attribute and measure.

    ``names`` maps attribute codes to a base name, ``measures`` maps a measure
    column to a prefix (``''`` for none). ``total=(measure, alias)`` adds the
    sum of the measure over the listed attributes, NULL when none is present.
    One shuffle on ``key`` with map-side partial aggregation.
    """
    aggs = []
    for measure, prefix in measures.items():
        for code, name in names.items():
            aggs.append(F.max(F.when(F.col(attr) == code, F.col(measure))).alias(prefix + name))
    if total:
        measure, alias = total
        codes = list(names)
        aggs.append(F.sum(F.when(F.col(attr).isin(codes), F.col(measure))).cast("bigint")
                    .alias(alias))
    return df.groupBy(key).agg(*aggs)


def group_total(df: DataFrame, key: str, col: str, alias: str) -> DataFrame:
    """Sum per key; NULL when no value is present."""
    return df.groupBy(key).agg(F.sum(col).cast("bigint").alias(alias))


def group_wide(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Group on many columns (NULL and binary keys allowed)."""
    return df.groupBy(*keys).agg(*aggs)


def count_where(df: DataFrame, predicate: Column, alias: str = "count") -> DataFrame:
    """Filtered global count; always exactly one row."""
    return df.agg(F.count_if(predicate).cast("bigint").alias(alias))


# --- sorting and numbering -------------------------------------------------

def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the first row per key under ``order`` (ties broken by ``order`` only).

    Planned as a per-key window with a group limit of one on both sides of
    the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def rank_within_key(df: DataFrame, keys: Sequence[str], order: Sequence, alias: str = "__rn"
                    ) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(alias, F.row_number().over(w))


def top_k(df: DataFrame, col: str, k: int, tie_break: Sequence[str] = (),
          nulls_first: bool = True) -> DataFrame:
    """Descending sort and limit; NULLs first by default. Planned as a
    distributed take-ordered (each task keeps k rows)."""
    primary = F.desc_nulls_first(col) if nulls_first else F.desc_nulls_last(col)
    return df.orderBy(primary, *[F.asc(c) for c in tie_break]).limit(k)


def sort_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort on one or more keys, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any n rows."""
    return df.limit(n)


def with_row_numbers(df: DataFrame, order: Sequence, alias: str = "line") -> DataFrame:
    """Number rows 1..n in a global order without moving all rows to one task.

    The frame is range-partitioned and sorted; each row gets its position
    inside its partition, and a prefix sum over the per-partition counts
    (one small row per partition) gives the offset of each partition.
    """
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("__part", F.shiftright("__mid", 33)) \
                   .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
    # Fix the partitioning once: both uses below must see the same partitions.
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__n").over(
            Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("__part", "__off")), "__part")
    return out.withColumn(alias, (F.col("__off") + F.col("__pos") + 1).cast("bigint")) \
              .drop("__mid", "__part", "__pos", "__off")
