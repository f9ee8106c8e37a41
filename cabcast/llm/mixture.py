"""Mix sources to target weights.

Sources form a tree, such as domain, language, source.  A token budget flows from the root:
each node shares its budget among its children by their weights.  A child that holds too little
takes all it has, and its siblings share the rest; only what a whole family can't use goes back
to its parent's siblings.  Each leaf then reads its documents in a seeded order, epoch after
epoch, until its budget is spent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.storage import small, stored

#: A leaf's order is cut into this many parts, a power of two, to find where its budget ends.
PARTS = 4096


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
                 budget: float) -> DataFrame:
    """Add ``budget`` to ``leaves``, which has a column per level and ``capacity``.

    ``weights`` gives the weight of a path from the root; paths not named weigh 1, and paths
    with a weight of 0 get nothing.
    """
    level_paths = [levels[:k + 1] for k in range(len(levels))]

    def weight(path: Sequence[str]) -> Column:
        given = F.lit(1.0)
        for names, value in weights.items():
            if len(names) == len(path):
                same = F.lit(True)
                for column, name in zip(path, names):
                    same &= F.col(column).eqNullSafe(name)
                given = F.when(same, float(value)).otherwise(given)
        return given

    usable = leaves
    for path in level_paths:
        usable = usable.where(weight(path) > 0)
    parents = usable.agg(F.least(F.lit(float(budget)), F.sum("capacity")).alias("given"))
    for path in level_paths:
        nodes = usable.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight(path))
        if len(path) == 1:
            nodes = nodes.join(F.broadcast(parents))
        else:
            above = parents.select(*[F.col(c).alias(f"parent_{c}") for c in path[:-1]], "given")
            nodes = nodes.join(above, [F.col(c).eqNullSafe(F.col(f"parent_{c}")) for c in path[:-1]])
        family = Window.partitionBy(*path[:-1]) if path[:-1] else Window.partitionBy(F.lit(0))
        order = family.orderBy(F.col("capacity") / F.col("weight"), path[-1])
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        onward = order.rowsBetween(0, Window.unboundedFollowing)
        # What a unit of weight gets if all children before this one take all they have: the
        # largest of these values is where the budget is spent.
        unit = (F.col("given") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
        parents = (nodes.withColumn("unit", unit).withColumn("unit", F.max("unit").over(family))
                   .select(*path, F.least(F.col("capacity"), F.col("weight") * F.col("unit")).alias("given")))
    return parents.withColumnRenamed("given", "budget")


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float],
                share: float = 1.0, epochs: int = 4, seed: int = 1) -> DataFrame:
    """The documents of a mixture, with ``copies``, how often each is read.

    ``levels`` names the tree's levels, root first, and how each follows from a document.  The
    budget is ``share`` of all white-space separated words, so that by default documents are
    left out only where the weights demand it; a source is read at most ``epochs`` times.  All columns are kept (``copies`` replaces one of that name).  Documents
    without words have no part in the budget and are read once if their source is read to the
    end, else according to their place in its order.  A null level is a source of its own;
    repeated rows are read alike; an empty table gives no rows.
    """
    names = list(levels)
    keys = [f"mix_{k}" for k in range(len(names))]
    # The document's own columns stay in one, whatever their names.
    passed = [c for c in docs.columns if c != "copies"]
    tagged = docs.select(F.struct(*[F.col(f"`{c}`") for c in passed]).alias("document"), "doc_id", "text",
                         *[levels[name].alias(key) for key, name in zip(keys, names)])
    text = F.trim(F.coalesce(F.col("text"), F.lit("")))
    own = F.xxhash64("doc_id", "text")
    sizes = stored(tagged.select(*keys, own.alias("own"), F.when(text == "", 0).otherwise(F.size(F.split(text, r"\s+"))).alias("words")),
                   "document_sizes")
    leaves = stored(sizes.groupBy(*keys).agg(F.sum("words").cast("double").alias("supply")), "leaves")
    total = leaves.agg(F.sum("supply")).first()[0] or 0.0
    plan = leaf_budgets(leaves.where("supply > 0").withColumn("capacity", F.col("supply") * epochs), keys, weights, share * total)
    plan = plan.select(*[F.col(k).alias(f"leaf_{k}") for k in keys], "budget")
    same_leaf = [F.col(k).eqNullSafe(F.col(f"leaf_{k}")) for k in keys]
    # The last, partial epoch has an order of its own.
    plan = stored(leaves.join(plan, same_leaf).withColumn("whole", F.floor(F.col("budget") / F.col("supply") + 1e-9))
                  .withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("supply"), F.lit(0.0)))
                  .select(*[f"leaf_{k}" for k in keys], "whole", "rest"), "mixture_plan")

    place = F.xxhash64("own", F.lit(seed), "whole")
    part = F.shiftrightunsigned(place, 64 - (PARTS - 1).bit_length())
    leaf = [f"leaf_{k}" for k in keys]
    placed = (sizes.join(small(plan), same_leaf).select(*leaf, "words", "rest", place.alias("place"), part.alias("part")))
    along = Window.partitionBy(*leaf).orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = placed.groupBy(*leaf, "part").agg(F.sum("words").alias("in_part"), F.first("rest").alias("rest"))
    ends = (parts.withColumn("until", F.sum("in_part").over(along)).where("until > rest")
            .groupBy(*leaf).agg(F.min(F.struct("part", (F.col("until") - F.col("in_part")).alias("before"))).alias("end"))
            .select(*[F.col(k).alias(f"end_{k}") for k in leaf], "end.part", "end.before"))
    same_end = [F.col(k).eqNullSafe(F.col(f"end_{k}")) for k in leaf]
    ends = small(stored(ends, "mixture_ends"))
    # Within the part where the budget ends, documents are read one by one.
    inside = (placed.join(ends.withColumnRenamed("part", "end_part"), [*same_end, F.col("part") == F.col("end_part")])
              .withColumn("until", F.col("before") + F.sum("words").over(
                  Window.partitionBy(*leaf).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)))
              .where("until > rest").groupBy(*leaf).agg(F.min("place").alias("first_out"))
              .select(*[F.col(k).alias(f"end_{k}") for k in leaf], "first_out"))
    plan = small(stored(plan.join(ends.select("part", *[f"end_{k}" for k in leaf]).join(inside, [f"end_{k}" for k in leaf], "left"), same_end, "left")
                        .select(*leaf, "whole", "part", "first_out"), "mixture_plan"))
    place = F.xxhash64(own, F.lit(seed), "whole")
    here = F.shiftrightunsigned(place, 64 - (PARTS - 1).bit_length())
    read_again = (F.col("part").isNull() | (here < F.col("part"))
                  | ((here == F.col("part")) & (F.col("first_out").isNull() | (place < F.col("first_out")))))
    # Without an end, the budget is a whole number of epochs, or it covers the whole order.
    read_again &= F.col("part").isNotNull()
    return (tagged.join(plan, same_leaf).withColumn("copies", (F.col("whole") + F.when(read_again, 1).otherwise(0)).cast("int"))
            .where("copies > 0").select("document.*", "copies"))
