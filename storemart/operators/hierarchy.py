"""The sales organisation's reporting lines: each member's chain to the top, and team totals.

Chains are walked one management level per step as a join of the open walks
with the staff table, so the work per step is one small join and the number
of steps is the depth of the organisation, not its size. Each walk carries the
members it has passed, which stops it on a cycle and gives the ancestors that
the roll-up credits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.sizing import broadcast_if_small
from storemart.session import materialize

def _cut_lineage(df: DataFrame) -> DataFrame:
    """Write a step's walks to the shared folder, so later steps start from files.

    The loop's plan then never grows with the depth, and a lost executor
    costs one step, not the whole walk.
    """
    return materialize(df, "chain-step")


def walk_chains(team: DataFrame) -> DataFrame:
    """id, top_id, depth, broken, cyclic, path (members reached by steps, in order)."""
    members = team.select("id", "manager_id").where(F.col("id").isNotNull()).dropDuplicates(["id"])
    edges = broadcast_if_small(
        members.select(F.col("id").alias("next_id"), F.col("manager_id").alias("next_manager")), bound=team
    )
    walks = members.select(
        "id",
        F.col("id").alias("at"),
        F.col("manager_id").alias("pending_manager"),
        F.array(F.col("id")).alias("seen"),
        F.array().cast("array<bigint>").alias("path"),
        F.lit(False).alias("broken"),
        F.lit(False).alias("cyclic"),
        F.col("manager_id").isNull().alias("done"),
    )
    finished = None
    while True:
        open_walks = walks.where(~F.col("done"))
        closed = walks.where(F.col("done"))
        finished = closed if finished is None else finished.unionByName(closed)
        if open_walks.isEmpty():
            break
        stepped = open_walks.join(edges, open_walks["pending_manager"] == edges["next_id"], "left")
        no_member = F.col("next_id").isNull()
        repeat = ~no_member & F.array_contains(F.col("seen"), F.col("next_id"))
        moves = ~no_member & ~repeat
        walks = stepped.select(
            "id",
            F.when(moves, F.col("next_id")).otherwise(F.col("at")).alias("at"),
            F.when(moves, F.col("next_manager")).alias("pending_manager"),
            F.when(moves, F.concat("seen", F.array("next_id"))).otherwise(F.col("seen")).alias("seen"),
            F.when(moves, F.concat("path", F.array("next_id"))).otherwise(F.col("path")).alias("path"),
            no_member.alias("broken"),
            repeat.alias("cyclic"),
            (~moves | F.col("next_manager").isNull()).alias("done"),
        )
        walks = _cut_lineage(walks)
    return finished.select(
        "id",
        F.col("at").alias("top_id"),
        F.size("path").cast("int").alias("depth"),
        "broken",
        "cyclic",
        "path",
    )


def management_chain(team: DataFrame) -> DataFrame:
    return walk_chains(team).drop("path")


def manager_rollup(team: DataFrame, own_sales: DataFrame) -> DataFrame:
    """id, own_sales, n_reports, team_sales: own sales plus those of all direct and indirect reports.

    ``own_sales`` holds (sales_person_id, own_sales). A report of X is a
    member whose chain passes through X; the (ancestor, member) pairs come
    from exploding each chain, so every member is counted once per ancestor.
    """
    chains = walk_chains(team)
    own = (
        team.select("id").where(F.col("id").isNotNull()).distinct()
        .join(own_sales.select(F.col("sales_person_id").alias("id"), "own_sales"), "id", "left")
        .select("id", F.coalesce("own_sales", F.lit(0)).try_cast("decimal(18,2)").alias("own_sales"))
    )
    pairs = chains.select(F.col("id").alias("member"), F.explode("path").alias("ancestor")).where(
        F.col("ancestor") != F.col("member")
    ).distinct()
    credited = pairs.join(own.select(F.col("id").alias("member"), F.col("own_sales").alias("member_sales")), "member")
    reports = credited.groupBy(F.col("ancestor").alias("id")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.sum("member_sales").alias("reports_sales")
    )
    return own.join(reports, "id", "left").select(
        "id",
        "own_sales",
        F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"),
        (F.col("own_sales") + F.coalesce("reports_sales", F.lit(0))).try_cast("decimal(18,2)").alias("team_sales"),
    )
