"""Forests grown cell by cell against forests whose trees are each grown in one piece."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from shoplens.operators.churn import FEATURES
from shoplens.operators.forest import grow


def test_growing_many_small_nodes_takes_little_memory():
    rng = np.random.default_rng(0)
    key = np.sort(rng.integers(0, 1 << (5 * len(FEATURES) + 1), 200_000))
    tracemalloc.start()
    cell = grow(0, 1, key, np.ones(len(key)), 42, len(FEATURES), np.ones(2), 30, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(cell["split"]) > 100_000 and peak < 30 << 20


def most_tasks(spark, group: str, work) -> int:
    """The largest number of tasks in a stage of the work."""
    spark.sparkContext.setJobGroup(group, group)
    work()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
