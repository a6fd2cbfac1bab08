"""Mixing sources to target weights: budgets through a tree, then a seeded selection per leaf.

The token budget flows down a tree of columns, for example domain, language
and source.  Siblings share their parent's budget by weight.  A branch that
cannot use its share, even when repeated ``max_epochs`` times, leaves the
rest to its siblings; only what all siblings cannot use goes back to an
ancestor's siblings.

Each leaf then reads its documents in a seeded order, epoch after epoch,
until its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.llm.storage import stored


def _shared(children: DataFrame, parents: list[str]) -> DataFrame:
    """Split ``budget`` among siblings: the level ``x`` with ``sum(min(capacity, x * weight)) = budget``.

    Siblings are taken by capacity per weight.  The first ones are filled;
    the others share what is left by weight.
    """
    by = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "capacity")
    before = by.rowsBetween(Window.unboundedPreceding, -1)
    after = by.rowsBetween(0, Window.unboundedFollowing)
    rest = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    level = F.greatest(rest, F.lit(0.0)) / F.sum("weight").over(after)
    full = (F.col("capacity") <= level * F.col("weight")).cast("int")
    marked = children.withColumns({"__level": level, "__full": full})
    # Siblings after the last filled one all get the level of the first of them.
    first_open = F.min(F.when(F.col("__full") == 0, F.struct((F.col("capacity") / F.col("weight")).alias("r"), F.col("capacity").alias("c"), F.col("__level").alias("level"))))
    open_level = first_open.over(Window.partitionBy(*parents))["level"]
    share = F.when(F.col("__full") == 1, F.col("capacity")).otherwise(open_level * F.col("weight"))
    return marked.withColumn("share", share).drop("__level", "__full", "budget")


def leaf_budgets(
    sizes: DataFrame, levels: Sequence[str], total: Column, weights: Mapping[str, Mapping[str, float]], max_epochs: int
) -> DataFrame:
    """Token ``budget`` of each leaf of ``sizes`` (``levels`` without nulls, ``tokens``).

    ``total`` is the whole budget as an expression over the sum ``tokens``.
    ``weights`` gives a level's values their weight; others weigh 1.
    """
    whole = F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")
    above = sizes.agg(whole).select(F.lit(0).alias("__root"), total.cast("double").alias("budget"))
    parents = ["__root"]
    for k, level in enumerate(levels):
        keys = ["__root", *levels[: k + 1]]
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        children = sizes.withColumn("__root", F.lit(0)).groupBy(*keys).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        shares = _shared(children.withColumn("weight", weight).join(above, parents), parents)
        above, parents = shares.select(*keys, F.col("share").alias("budget")), keys
    return above.drop("__root")


def mixed(
    docs: DataFrame, levels: Sequence[str] = ("domain", "lang", "source"), total: Column | None = None,
    weights: Mapping[str, Mapping[str, float]] | None = None, max_epochs: int = 4, seed: int = 17, text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """The selected documents with ``copies``, how often each is read.

    A token is a word (a run without spaces).  ``total`` defaults to half of
    all tokens.  The last epoch of a leaf ends with the document that reaches
    the budget.  Documents have their places by ``key`` and text, so a leaf can
    end among copies; only rows equal in both are chosen together.  Null level
    values are a branch of their own; texts without words are never chosen.  A
    column already named ``copies`` is replaced.
    """
    total = F.col("tokens") * 0.5 if total is None else total
    leaf = [f"__level{k}" for k in range(len(levels))]
    named = {key: {f"={v}": w for v, w in (weights or {}).get(level, {}).items()} for level, key in zip(levels, leaf)}
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    branch = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null")).alias(k) for c, k in zip(levels, leaf)]
    slim = docs.select(*branch, F.xxhash64(key, text).alias("id"), F.size(words).cast("long").alias("tokens"))
    slim = stored(slim.filter("tokens > 0"), "mixing-sizes")
    sizes = slim.groupBy(*leaf).agg(F.sum("tokens").alias("tokens"))
    epochs = F.floor(F.col("budget") / F.col("tokens"))
    plan = sizes.join(leaf_budgets(sizes, leaf, total, named, max_epochs), leaf)
    plan = stored(plan.select(*leaf, epochs.alias("epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("part")), "mixing-plan")

    # Where the last epoch ends: first by buckets of the seeded order, then inside one bucket.
    place = F.xxhash64(F.lit(seed), "epochs", "id")
    spot = F.struct(F.shiftrightunsigned(place, 52).alias("bucket"), place.alias("place"))
    placed = slim.join(plan.filter("part > 0"), leaf).select(*leaf, "part", "tokens", spot.alias("spot"))
    run = Window.partitionBy(*leaf).orderBy("bucket")
    sums = placed.groupBy(*leaf, "part", F.col("spot.bucket").alias("bucket")).agg(F.sum("tokens").alias("n"))
    sums = sums.withColumn("before", F.sum("n").over(run) - F.col("n"))
    edge = sums.filter("before < part and before + n >= part").select(*leaf, "bucket", (F.col("part") - F.col("before")).alias("left"))
    inside = placed.withColumn("bucket", F.col("spot.bucket")).join(edge, [*leaf, "bucket"])
    each = inside.groupBy(*leaf, "left", "spot").agg(F.sum("tokens").alias("n"))
    last = each.withColumn("before", F.sum("n").over(Window.partitionBy(*leaf).orderBy("spot")) - F.col("n"))
    cuts = last.filter("before < left").groupBy(*leaf).agg(F.max("spot").alias("cut"))
    rule = plan.join(cuts, leaf, "left").select(*leaf, "epochs", "cut")

    rows = docs.select(F.struct("*").alias("__row"), *branch, F.xxhash64(key, text).alias("id"))
    rows = rows.filter(F.col("__row")[text].rlike(r"[^ \t-\r]")).join(rule, leaf)
    copies = (F.col("epochs") + F.coalesce(spot <= F.col("cut"), F.lit(False)).cast("int")).cast("int")
    return rows.withColumn("copies", copies).filter("copies > 0").select(
        *[F.col("__row")[c].alias(c) for c in docs.columns if c != "copies"], "copies"
    )
