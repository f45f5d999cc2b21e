"""Parent-pointer chains resolved by pointer doubling.

Each node has at most one parent. Following parents from a node ends at a
root (NULL parent), ends at a parent id that is not a node (a broken chain),
or loops forever (a cycle, or a path into one).

Pointer doubling replaces every open node's pointer by its pointer's pointer
in each round, so a chain of length L is resolved in about log2(L) rounds of
one equi-join each, whatever the chain lengths. Each round's state is
checkpointed, which cuts the lineage, and the check of a round reads the
checkpointed copy. The loop stops when no node is open, or when
the open nodes are closed under the parent relation, which proves that each
of them lies on or leads into a cycle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexforge.session import checkpoint_root

ROOT = "root"
BROKEN = "broken"
CYCLE = "cycle"
OPEN = "open"


def _hop(state: DataFrame, base: DataFrame) -> DataFrame:
    """Follow one more link for every open node (a join with the static edges)."""
    open_rows = state.filter(F.col("status") == OPEN)
    b = base.select(F.col("id").alias("b_id"), F.col("parent").alias("b_parent"),
                    F.col("pexists").alias("b_exists"))
    stepped = open_rows.join(b, F.col("anc") == F.col("b_id"), "inner").select(
        "id", "parent",
        F.when(F.col("b_parent").isNotNull() & F.col("b_exists"), F.col("b_parent"))
         .otherwise(F.col("anc")).alias("anc"),
        F.when(F.col("b_parent").isNotNull() & F.col("b_exists"), F.col("dist") + 1)
         .otherwise(F.col("dist")).alias("dist"),
        F.when(F.col("b_parent").isNull(), F.lit(ROOT))
         .when(F.col("b_exists").isNull(), F.lit(BROKEN))
         .otherwise(F.lit(OPEN)).alias("status"),
        F.when(F.col("b_parent").isNotNull() & F.col("b_exists").isNull(), F.col("b_parent"))
         .alias("missing_id"))
    return state.filter(F.col("status") != OPEN).unionByName(stepped)


def resolve_chains(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent",
                   linear_hops: int = 4) -> DataFrame:
    """Resolve every node's chain.

    ``nodes`` must be unique on ``id_col``. Returns one row per node:
    ``id``, ``root_id`` (the root reached, NULL unless the status is root),
    ``depth`` (links followed to the root, NULL unless root), ``status``
    (root, broken or cycle), and ``missing_id`` (for broken chains, the
    absent parent id that ends the chain).

    The first ``linear_hops`` links are followed one at a time inside one
    plan (chains are usually short); longer chains then continue by pointer
    doubling.
    """
    checkpoint_root(nodes.sparkSession)
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    ids = edges.select(F.col("id").alias("pid"), F.lit(True).alias("pexists"))
    base = edges.join(ids, F.col("parent") == F.col("pid"), "left").drop("pid") \
                .persist(StorageLevel.MEMORY_AND_DISK)
    # anc: the node reached so far; dist: links followed to it.
    state = base.select(
        "id", "parent",
        F.when(F.col("parent").isNull() | F.col("pexists").isNull(), F.col("id"))
         .otherwise(F.col("parent")).alias("anc"),
        F.when(F.col("parent").isNull() | F.col("pexists").isNull(), F.lit(0))
         .otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("parent").isNull(), F.lit(ROOT))
         .when(F.col("pexists").isNull(), F.lit(BROKEN))
         .otherwise(F.lit(OPEN)).alias("status"),
        F.when(F.col("parent").isNotNull() & F.col("pexists").isNull(), F.col("parent"))
         .alias("missing_id"),
    )
    for _ in range(linear_hops):
        state = _hop(state, base)
    state = state.checkpoint()
    held = [base]

    while True:
        open_rows = state.filter(F.col("status") == OPEN)
        # One job per round: how many nodes are open, and how many of them have
        # a parent that is not open. When none leaks, the open nodes are closed
        # under the parent relation: every one of them is on or leads into a cycle.
        open_ids = open_rows.select(F.col("id").alias("oid"))
        probe = open_rows.join(open_ids, F.col("parent") == F.col("oid"), "left").agg(
            F.count(F.lit(1)).alias("open"), F.count_if(F.col("oid").isNull()).alias("leaks")
        ).first()
        if probe["open"] == 0:
            break
        if probe["leaks"] == 0:
            state = state.withColumn(
                "status", F.when(F.col("status") == OPEN, F.lit(CYCLE)).otherwise(F.col("status")))
            break
        hop = state.select(F.col("id").alias("h_id"), F.col("anc").alias("h_anc"),
                           F.col("dist").alias("h_dist"), F.col("status").alias("h_status"),
                           F.col("missing_id").alias("h_missing"))
        jumped = open_rows.join(hop, F.col("anc") == F.col("h_id"), "inner").select(
            "id", "parent",
            F.col("h_anc").alias("anc"),
            (F.col("dist") + F.col("h_dist")).alias("dist"),
            F.col("h_status").alias("status"),
            F.col("h_missing").alias("missing_id"))
        state = state.filter(F.col("status") != OPEN).unionByName(jumped).checkpoint()
    for df in held:
        df.unpersist()

    is_root = F.col("status") == ROOT
    return state.select(
        "id",
        F.when(is_root, F.col("anc")).alias("root_id"),
        F.when(is_root, F.col("dist")).cast("int").alias("depth"),
        "status",
        F.when(F.col("status") == BROKEN, F.col("missing_id")).alias("missing_id"))
