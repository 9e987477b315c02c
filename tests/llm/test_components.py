"""Connected components against a plain search, and the work they take."""

import random

from padron.llm.components import LEAST_TASKS, connected_components
from padron.session import setting


def test_components_of_a_small_graph_take_few_tasks(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    smallest = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in smallest:
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    sc = spark.sparkContext
    sc.setJobGroup("components", "components of a small graph")
    with setting(spark, "spark.sql.shuffle.partitions", "60"), setting(spark, "spark.sql.adaptive.enabled", "false"):
        found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    tracker = sc.statusTracker()
    jobs = sorted(tracker.getJobIdsForGroup("components"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert {r.node: r.component for r in found} == smallest
    # The first jobs find the distinct links and count them; the last one reads the result.
    stages = {s for j in jobs for s in tracker.getJobInfo(j).stageIds}
    sizes = [tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)]
    assert sum(n > 3 * LEAST_TASKS for n in sizes) < len(sizes) / 4
