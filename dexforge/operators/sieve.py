"""Feed rows passing the rules of a load, with or without a record of those that fail.

A loader states its rules once, against a ``Sieve``. Untracked, a row that breaks a rule leaves at
once: every rule is a filter or a semi join that Spark can push down. Tracked, all rows stay and carry
the first rule that they broke, so that one pass over the feed gives both the curated table and its
rejects. Rules, lookups and conversions apply only to rows that broke no earlier rule.

A rejected row has one of these outcomes:

* ``set_aside``   it broke a rule and is quarantined,
* ``dropped``     the load leaves such rows out by design (e.g. other languages),
* ``overwritten`` it lost to an earlier row with the same key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexforge.operators.constraints import (DROPPED, OVERWRITTEN, SET_ASIDE, LoadError,
                                            duplicate_key_rows)
from dexforge.sources.feeds import ORDER

LOADED = "loaded"
# Columns of judged rows beside those of the table.
OUTCOME, RULE, RECORD = "_outcome", "_rule", "_record"
VERDICT = "__verdict"
# Feed rows that one task should sort. Adaptive execution goes by compressed bytes, and narrow rows have very few.
TASK_ROWS = 500_000


class Sieve:
    """Rows of one feed under a load's rules.

    Conversions never replace a feed column: ``col`` gives the newest value of a name, and a rejected
    row's record holds the feed's own values.
    """

    def __init__(self, rows: DataFrame, track: bool):
        self.feed = [c for c in rows.columns if c not in ORDER]
        self.track = track
        self.source = rows
        # Outcome and rule in one text, so that each rule refers to earlier ones only once.
        self.rows = rows.withColumn(VERDICT, F.lit(None).cast("string")) if track else rows
        self._made: dict[str, str] = {}

    def col(self, name: str) -> Column:
        return F.col(self._made.get(name, name))

    @property
    def sound(self) -> Column:
        """True for rows that broke no rule so far."""
        return F.col(VERDICT).isNull() if self.track else F.lit(True)

    def compute(self, values: dict[str, Column]) -> None:
        """Add or convert columns by expressions that can't fail."""
        self.rows = self.rows.withColumns({f"__v_{name}": v for name, v in values.items()})
        self._made |= {name: f"__v_{name}" for name in values}

    def parse(self, values: dict[str, Column]) -> None:
        """Convert columns by expressions that fail on bad text; rejected rows are not converted."""
        self.compute({name: F.when(self.sound, v) for name, v in values.items()} if self.track else values)

    def reject(self, bad: Column, rule: str, outcome: str = SET_ASIDE, *more: Column) -> None:
        """Reject the rows for which ``bad``, or any of ``more``, is true; NULL counts as false."""
        if self.track:
            broken = F.when(reduce(or_, more, bad), f"{outcome} {rule}")
            self.rows = self.rows.withColumn(VERDICT, F.coalesce(F.col(VERDICT), broken))
            return
        # One filter each: Spark derives very many further conditions from a long disjunction.
        for condition in (bad, *more):
            self.rows = self.rows.filter(~F.coalesce(condition, F.lit(False)))

    def not_null(self, *names: str) -> None:
        for name in names:
            self.reject(self.col(name).isNull(), f"not_null:{name}")

    def first_wins(self, keys: Sequence[str], order: Sequence[str] = ORDER) -> None:
        """Keep the first sound row per key, in stored order by default."""
        window = Window.partitionBy(*[self.col(k) for k in keys],
                                    *([self.sound] if self.track else [])).orderBy(*order)
        self.rows = self.rows.withColumn("__rn", F.row_number().over(window))
        self.reject(F.col("__rn") > 1, "primary_key", OVERWRITTEN)
        self.rows = self.rows.drop("__rn")

    def spread(self, name: str) -> None:
        """Deal the rows of a large feed by this column to so many tasks that the memory of one does not grow with it."""
        parts = self.source.count() // TASK_ROWS
        if parts:
            self.rows = self.rows.repartition(parts + 1, self.col(name))

    def unique(self, keys: Sequence[str]) -> None:
        """Reject every row whose key repeats among the sound rows.

        Keys are counted before the join, so one that fills much of a feed needs no task of its own.
        """
        if not self.track:
            self.rows = duplicate_key_rows(self.rows, keys)[0]
            return
        names = [f"__k{i}" for i in range(len(keys))]
        counts = self.rows.filter(self.sound).groupBy(
            *[self.col(k).alias(n) for k, n in zip(keys, names, strict=True)]) \
            .agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
        same = self.sound
        for k, n in zip(keys, names, strict=True):
            same = same & self.col(k).eqNullSafe(F.col(n))
        self.rows = self.rows.join(counts, same, "left")
        self.reject(F.col("__n").isNotNull(), "primary_key")
        self.rows = self.rows.drop("__n", *names)

    def known(self, name: str, parent: DataFrame, key: str = "id", outcome: str = SET_ASIDE,
              null_passes: bool = True) -> None:
        """Reject rows whose value is not in the parent's unique key column."""
        ids = parent.select(F.col(key).alias("__pk"))
        value = self.col(name)
        if not self.track and not null_passes:
            self.rows = self.rows.join(ids, value == F.col("__pk"), "left_semi")
            return
        self.rows = self.rows.join(ids, value == F.col("__pk"), "left")
        missing = F.col("__pk").isNull()
        self.reject(missing & value.isNotNull() if null_passes else missing,
                    f"foreign_key:{name}", outcome)
        self.rows = self.rows.drop("__pk")

    def lookup(self, name: str, labels: DataFrame, label: str) -> None:
        """Add ``label`` from (id, label) pairs; an unknown or NULL id gives NULL."""
        pairs = labels.select(F.col(labels.columns[0]).alias("__lk"),
                              F.col(labels.columns[1]).alias(f"__v_{label}"))
        self.rows = self.rows.join(pairs, self.col(name) == F.col("__lk"), "left").drop("__lk")
        self._made[label] = f"__v_{label}"


class Loaded:
    """A curated table and the feed rows it did not take, both planned on first use.

    ``rules`` applies the load's rules to a ``Sieve`` and returns the table's columns in order.
    """

    def __init__(self, name: str, feed: DataFrame, rules: Callable[[Sieve], Sequence[str]],
                 record: Sequence[str] | None = None):
        self.name, self.feed, self.rules, self.record = name, feed, rules, record

    @cached_property
    def table(self) -> DataFrame:
        """The curated rows."""
        sieve = Sieve(self.feed, track=False)
        columns = self.rules(sieve)
        return sieve.rows.select(*[sieve.col(c).alias(c) for c in columns])

    @cached_property
    def judged(self) -> DataFrame:
        """Every feed row: its outcome, the rule it broke, its record if rejected, else the table's columns."""
        sieve = Sieve(self.feed, track=True)
        columns = self.rules(sieve)
        record = F.to_json(F.struct(*(self.record or sieve.feed)))
        return sieve.rows.select(
            F.coalesce(F.split_part(VERDICT, F.lit(" "), F.lit(1)), F.lit(LOADED)).alias(OUTCOME),
            F.split_part(VERDICT, F.lit(" "), F.lit(2)).alias(RULE),
            F.when(~sieve.sound, record).alias(RECORD),
            *[F.when(sieve.sound, sieve.col(c)).alias(c) for c in columns])

    @property
    def rejects(self) -> DataFrame:
        return rejects_in(self.judged, self.name)

    def set_aside(self) -> DataFrame:
        return self.rejects.filter(F.col("outcome") == SET_ASIDE)

    def stop_if_set_aside(self, message: str, *rules: str) -> "Loaded":
        """Raise ``LoadError`` if a row was set aside, by one of these rules if any are named."""
        bad = self.set_aside()
        first = (bad.filter(F.col("rule").isin(*rules)) if rules else bad).limit(1).collect()
        if first:
            raise LoadError(f"{message}: {first[0].asDict()}")
        return self


def rejects_in(judged: DataFrame, table: str) -> DataFrame:
    """(table, rule, outcome, record) of the rejected rows; records are JSON, so all tables share a schema."""
    return judged.filter(F.col(OUTCOME) != LOADED).select(
        F.lit(table).alias("table"), F.col(RULE).alias("rule"), F.col(OUTCOME).alias("outcome"),
        F.col(RECORD).alias("record"))


__all__ = ["DROPPED", "LOADED", "OUTCOME", "OVERWRITTEN", "RECORD", "RULE", "SET_ASIDE", "Loaded",
           "Sieve", "rejects_in"]
