"""Groups of names that deal mostly with each other, found by votes among neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.operators.graph import symmetric
from ledgerflow.operators.indexing import dense_positions
from ledgerflow.session import broadcast_if, bucketed, cut_lineage, dealt, fits_broadcast

ROUNDS = 20
# A name shares this among its neighbours, so that a company with many customers sways none.
VOTE = 1_000_000_000
# Labels are pairs of numbers; so many take the driver some 30 MB.
MOST_SHIPPED = 500_000


def name_communities(nodes: DataFrame, edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(name, community, size) for every node (name) of the graph of edges (name_a, name_b).

    Every name starts as its own community. In each round all names at once join the one with
    the greatest weight among their neighbours' votes and their own; ties go to the smallest
    name. Votes are counted by name and community first, so a hub's never meet in one task.
    """
    links = cut_lineage(symmetric(edges))
    weights = links.groupBy("src").agg(F.expr(f"{VOTE} div count(1)").alias("weight"))
    # Numbers in the order of the names stand for them in all rounds.
    voters = cut_lineage(dense_positions(weights, [], "src", "id"))
    numbers = voters.select(F.col("src").alias("dst"), F.col("id").alias("name_id"))
    votes = links.join(voters, "src").join(numbers, "dst").select("id", "name_id", "weight")
    votes = votes.unionByName(voters.select("id", F.col("id").alias("name_id"), "weight"))
    # Few labels go to every task, and the votes for a name stay together. Many labels go to their voters.
    few = fits_broadcast(voters, min(session.BROADCAST_MAX_ROWS, MOST_SHIPPED))
    key = "name_id" if few else "id"
    votes = bucketed(dealt(votes, key), key)
    labels = voters.select("id", F.col("id").alias("label"))
    for _ in range(rounds):
        counted = votes.join(broadcast_if(labels, few), "id").groupBy("name_id", "label").agg(F.sum("weight").alias("weight"))
        best = F.min(F.struct(-F.col("weight"), "label")).alias("best")
        labels = cut_lineage(counted.groupBy(F.col("name_id").alias("id")).agg(best).select("id", "best.label"))
    named = labels.join(voters.select("id", F.col("src").alias("name")), "id").join(
        voters.select(F.col("id").alias("label"), F.col("src").alias("community")), "label"
    )
    found = nodes.join(named.select("name", "community"), "name", "left").select("name", F.coalesce("community", "name").alias("community"))
    sizes = cut_lineage(found.groupBy("community").agg(F.count(F.lit(1)).alias("size")))
    return found.join(sizes, "community").select("name", "community", "size")
