"""Key, not-null, range and reference rules as data-quality operators.

Parquet tables carry no constraints, so each rule is a DataFrame of the rows
that break it. Loaders set those rows aside (with the rule's name) instead of
loading them, and a strict load fails when any row was set aside.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SET_ASIDE = "set_aside"
DROPPED = "dropped"
OVERWRITTEN = "overwritten"


class LoadError(RuntimeError):
    """A load broke a rule that must stop it (strict mode or a fatal reference)."""


def union_rejects(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- rule finders (C1-C5) ----------------------------------------------------

def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any listed column, tagged with the first such column."""
    rule = None
    for c in cols:
        cond = F.col(c).isNull()
        rule = F.when(cond, F.lit(f"not_null:{c}")) if rule is None else \
            rule.when(cond, F.lit(f"not_null:{c}"))
    return df.withColumn("__rule", rule).filter(F.col("__rule").isNotNull())


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One-row summary: NULLs per column, in one pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with their count."""
    return df.groupBy(*key).count().filter(F.col("count") > 1)


def duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (unique-key rows, rows whose key repeats).

    Keys are counted with a partial (map-side) aggregate and the counts are
    joined back, so a key repeated on a large share of the rows never has to
    sit in one task; NULL key values compare equal, as in a grouping.
    """
    renamed = [F.col(k).alias(f"__key{i}") for i, k in enumerate(key)]
    counts = df.groupBy(*renamed).agg(F.count(F.lit(1)).alias("__n"))
    cond = None
    for i, k in enumerate(key):
        c = F.col(k).eqNullSafe(F.col(f"__key{i}"))
        cond = c if cond is None else cond & c
    counted = df.join(counts, cond, "inner").drop(*[f"__key{i}" for i in range(len(key))])
    return (counted.filter(F.col("__n") == 1).drop("__n"),
            counted.filter(F.col("__n") > 1).drop("__n"))


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` names no parent row (NULL passes)."""
    p = parent.select(F.col(key).alias("__pk"))
    return child.filter(F.col(col).isNotNull()) \
                .join(p, F.col(col) == F.col("__pk"), "left_anti")


def split_foreign_key(child: DataFrame, col: str, parent: DataFrame, key: str
                      ) -> tuple[DataFrame, DataFrame]:
    """(rows passing the reference, rows breaking it); NULL passes.

    One left join against the distinct parent keys decides both sides.
    """
    p = parent.select(F.col(key).alias("__pk")).distinct().withColumn("__hit", F.lit(True))
    joined = child.join(p, F.col(col) == F.col("__pk"), "left").drop("__pk")
    ok = F.col(col).isNull() | F.col("__hit").isNotNull()
    return joined.filter(ok).drop("__hit"), joined.filter(~ok).drop("__hit")


def check_self_reference(df: DataFrame, parent_col: str, key: str) -> DataFrame:
    """Rows whose parent is absent from the same batch. A child may precede
    its parent, and cycles pass."""
    return check_foreign_key(df, parent_col, df, key)


def check_domain(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is FALSE (NULL is not a violation)."""
    return df.filter(~predicate)


def apply_defaults(df: DataFrame, defaults: dict[str, object], dtypes: dict[str, str]
                   ) -> DataFrame:
    """Fill columns that are absent with their default; an explicit NULL stays."""
    missing = {c: F.lit(v).cast(dtypes[c]) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def fail_if_any(df: DataFrame, message: str) -> None:
    """Run ``df`` as an action and raise ``LoadError`` when it has a row."""
    first = df.limit(1).collect()
    if first:
        raise LoadError(f"{message}: {first[0].asDict()}")
