"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.session import checkpoint_root

#: Links that a task takes on, about, and tasks that any graph is spread over.
TASK_LINKS = 100_000
LEAST_TASKS = 12


def _towards_smallest(links: DataFrame, up: bool, tasks: int) -> DataFrame:
    """Link every node's neighbours to the smallest node it knows.

    ``links`` holds (a, b) with a > b. With ``up`` each node passes on its larger
    neighbours, seen from both ends of its links, else its smaller ones and itself. Minima
    are taken by partial sums before any shuffle, so a node with very many links is no
    burden to one task. At most ``tasks`` tasks join and keep the links.
    """
    around = links.union(links.select("b", "a")) if up else links
    least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = around.join(least, "a")
    if up:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", "least"))
    return moved.where("a > b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for nodes with a link.

    ``links`` has two columns of node numbers; direction, repeats and links of a node to
    itself don't matter. Each pass hooks neighbourhoods to their smallest nodes, which ends
    after about as many passes as the logarithm of the longest path. Passes are
    checkpointed in the session's shared folder. Each task of a pass leaves files on disk, so a
    small graph gets few tasks, however many partitions the session asks for.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        "a > b").distinct().checkpoint()
    tasks = links.count() // TASK_LINKS + LEAST_TASKS
    links, state = links.coalesce(tasks), None
    while True:
        links = _towards_smallest(_towards_smallest(links, True, tasks), False, tasks).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
