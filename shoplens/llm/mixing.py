"""Mix sources to target weights under one token budget.

The sources form a tree, by default domain, language, source. A budget is
split from the root down: every node gets a share in proportion to its weight,
but never more than its documents can give over the allowed number of epochs.
What a node cannot use goes to its siblings first; only when a whole branch
runs short does the rest reach the branches beside it. Each leaf then takes
whole epochs of its documents and, for the rest of its budget, the first
documents of one more epoch in a seeded random order.

Everything here is a DataFrame expression. The order within a leaf is never
sorted: the place where its budget ends is found by histograms over the random
keys, refined in three steps, so a leaf may hold any share of all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize
from shoplens.llm.batches import ROW

# Bits of a document's random position, found in steps of DIGIT bits.
DIGIT = 11
STEPS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """The number of words: runs without spaces and control white space."""
    return F.regexp_count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(WORD)).cast("long")


def _same(left: str, right: str, names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{n}") == F.col(f"{right}.{n}") for n in names])


def split_budget(
    leaves: DataFrame,
    levels: list[str],
    budget: int | None = None,
    max_epochs: int = 4,
    weights: dict[tuple[str, ...], float] | None = None,
    smoothing: float = 0.7,
) -> DataFrame:
    """Give every leaf its part of a token budget.

    ``leaves`` has the columns of ``levels`` (text, not NULL) and ``tokens``.
    ``weights`` sets the weight of nodes by their path from the root; other
    nodes weigh their tokens to the power ``smoothing``. Without ``budget``
    all tokens there are make the budget. Adds the column ``budget``, 0 for
    leaves without tokens. Branches of weight 0 are left out.
    """
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)).cast("double").alias("budget"))
    above = total if budget is None else total.select(F.lit(float(budget)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[: depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens"))
        weight = F.pow(F.greatest("tokens", F.lit(1.0)), F.lit(smoothing))
        for name, value in (weights or {}).items():
            if len(name) == depth:
                here = reduce(lambda a, b: a & b, [F.col(c) == v for c, v in zip(path, name)])
                weight = F.when(here, F.lit(float(value))).otherwise(weight)
        nodes = nodes.select(*path, weight.alias("weight"), (F.col("tokens") * max_epochs).alias("room")).filter("weight > 0")
        if parent:
            nodes = nodes.join(above, parent)
        else:
            nodes = nodes.withColumn("budget", above.scalar())
        # Siblings in the order in which they fill up: while those before are full, the rest share by weight.
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), levels[depth - 1])
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        share = (F.col("budget") - full) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("share", share)
        settled = F.when(F.col("share") <= F.col("room") / F.col("weight"), F.struct(F.col("room") / F.col("weight"), "share"))
        rate = F.min(settled).over(Window.partitionBy(*parent))["share"]
        given = F.least("room", F.coalesce(rate * F.col("weight"), F.col("room")))
        above = materialize(nodes.withColumn("given", given).select(*path, F.col("given").alias("budget")), "node-budgets")
    return leaves.join(above, levels)


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    text: str = "text",
    key: str = "doc_id",
    budget: int | None = None,
    max_epochs: int = 4,
    weights: dict[tuple[str, ...], float] | None = None,
    smoothing: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """Select documents so that the branches of a source tree get their token budgets.

    ``levels`` names the tree's levels from the root and gives each one's
    column; NULL counts as a branch named "". Returns the rows of ``docs`` in
    the struct ``row`` with ``epoch`` (from 0): a document of a small source can
    appear in several epochs, one of a large source in none. Tokens are words.
    Texts without words use no budget and stay, once for every epoch of their
    leaf that is taken whole, at least once; only a branch of weight 0 goes with
    them. Repeated rows share one place in the order. The same seed gives the
    same selection.
    """
    names = list(levels)
    branch = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()]
    identity = F.xxhash64(F.col(key), F.col(text))
    slim = materialize(docs.select(*branch, word_count(text).alias("tokens"), identity.alias("identity")), "document-sizes")
    leaves = materialize(slim.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaf-sizes")
    plan = split_budget(leaves, names, budget, max_epochs, weights, smoothing)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(F.lit(1)).cast("int")
    plan = plan.withColumn("epochs", epochs).select(
        *names, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest"),
        F.lit(0).cast("long").alias("cut"), F.lit(0.0).alias("before"),
    )
    plan = materialize(plan, "leaf-plan")

    # A document's position in the epoch that its leaf takes in part.
    place = F.shiftrightunsigned(F.xxhash64("identity", "epochs", F.lit(seed)), 64 - DIGIT * STEPS)
    for step in range(STEPS - 1, -1, -1):
        shift = step * DIGIT
        near = slim.join(plan, names).filter(F.shiftright(place, shift + DIGIT) == F.col("cut"))
        bins = near.groupBy(*names, F.shiftright(place, shift).alias("bin")).agg(
            F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"), F.first("before").alias("before")
        )
        upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("bin"))
        ends = (
            bins.withColumn("upto", upto).filter("upto > rest").groupBy(*names)
            .agg(F.min(F.struct("bin", (F.col("upto") - F.col("tokens")).alias("before"))).alias("end"))
        )
        plan = materialize(
            plan.join(ends, names, "left").select(
                *names, "epochs", "rest", F.coalesce("end.bin", F.lit(0)).cast("long").alias("cut"),
                F.coalesce("end.before", F.lit(0.0)).alias("before"),
            ),
            "leaf-plan",
        )

    rows = docs.select(F.struct("*").alias(ROW), *branch, identity.alias("identity")).join(plan, names)
    worded = F.coalesce(F.col(f"{ROW}.`{text}`").rlike(WORD), F.lit(False))
    times = F.when(worded, F.col("epochs") + (place < F.col("cut")).cast("int")).otherwise(F.greatest("epochs", F.lit(1)))
    return rows.withColumn("times", times).filter("times > 0").select(
        ROW, F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")
    )
