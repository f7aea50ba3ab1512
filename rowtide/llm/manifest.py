"""A manifest of a table as a tree of SHA-256 digests, and a check of any row against its root.

Rows are the leaves. The leaves of each group stand in order, and every two
neighbours become the digest of both, level by level, until one is left: the
group's own root. The groups' roots are joined in the same way into one root.

The built levels are stored as rows that name their parent. A stored row also
holds its siblings on the way to the parent, which lies up to ``SPAN`` levels
higher, so a climb needs one join for that many levels. A recursive query takes
every leaf up to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.batches import column
from rowtide.llm.staging import written

SPAN = 8                # levels between a stored row and its parent, so 256 rows share one
TOP = -1                # number of the tree over the groups' roots
LINE = 33               # bits of a row's number within one task's output


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over a row's values as hex text; each value is preceded by its length, so no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(rows: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """``rows`` with ``tree`` (a number per group, in the groups' order), ``place`` from 0 and ``levels`` above them.

    Rows are sorted by ranges, so a large group is spread over many tasks. What
    each task holds of each group is counted, and only these counts are added up.
    """
    ordered = rows.orderBy(F.col(group).asc_nulls_first(), *order).withColumn("line", F.monotonically_increasing_id())
    ordered = written(ordered, name).withColumn("task", F.shiftright("line", LINE))
    held = ordered.groupBy(group, "task").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    all_tasks = Window.partitionBy(group)
    before = F.sum("n").over(all_tasks.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("n").over(all_tasks)
    held = held.select(F.col(group).alias("__group"), F.col("task").alias("__task"), "first",
                       F.coalesce(before, F.lit(0)).alias("before"), F.min("first").over(all_tasks).alias("tree"),
                       F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("levels"))
    joined = ordered.join(held, F.col(group).eqNullSafe(F.col("__group")) & (F.col("task") == F.col("__task")))
    return joined.select(*rows.columns, "tree", (F.col("line") - F.col("first") + F.col("before")).alias("place"), "levels")


def _pair_up(digests: Column) -> Column:
    """The level above: the digest of every two neighbours, or of a lone last one."""
    firsts = F.sequence(F.lit(0), F.size(digests) - 1, F.lit(2))
    return F.transform(firsts, lambda i: F.sha2(F.concat(F.get(digests, i), F.coalesce(F.get(digests, i + 1), F.lit(""))), 256))


def _built(rows: DataFrame) -> DataFrame:
    """Up to ``SPAN`` levels over ``rows``: one row per parent, with its children and their siblings on the way.

    ``rows`` has ``tree, place, levels, digest, item``. A child's ``path`` has one
    entry a level: the sibling's digest ``before`` or ``after`` it, else empty.
    """
    steps = F.col("steps")
    blocks = rows.groupBy("tree", F.shiftright("place", SPAN).alias("place"), "levels").agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("children")).withColumn(
        "steps", F.least("levels", F.lit(SPAN)))
    leaves = F.array(F.col("children.digest"))
    known = F.aggregate(F.sequence(F.lit(1), steps), leaves,
                        lambda levels, _: F.concat(levels, F.array(_pair_up(F.element_at(levels, -1)))))
    blocks = written(blocks.withColumn("known", F.when(steps > 0, known).otherwise(leaves)), "levels")

    def path(i: Column) -> Column:
        def sibling(level: Column) -> Column:
            at, digests = F.call_function("shiftright", i, level), F.get("known", level)
            left = at % 2 == 1
            return F.struct(F.when(left, F.get(digests, at - 1)).otherwise("").alias("before"),
                            F.when(left, "").otherwise(F.coalesce(F.get(digests, at + 1), F.lit(""))).alias("after"))
        return F.when(steps > 0, F.transform(F.sequence(F.lit(0), steps - 1), sibling)).otherwise(F.array().cast(PATH))

    children = F.transform("children", lambda c, i: F.struct(
        c["place"].alias("place"), c["digest"].alias("digest"), c["item"].alias("item"), path(i).alias("path")))
    return blocks.select("tree", "place", (F.col("levels") - steps).alias("levels"),
                         F.get(F.element_at("known", -1), F.lit(0)).alias("digest"), children.alias("children"))


PATH = "array<struct<before: string, after: string>>"
NODE = "struct<tree: bigint, stage: int, place: bigint>"


def _node(stage: int, tree: str = "tree") -> Column:
    return F.struct(F.col(tree).cast("bigint").alias("tree"), F.lit(stage).alias("stage"), F.col("place").alias("place")).cast(NODE)


def _grown(rows: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels over ``rows``: the linked children of every stage, and one row per finished tree."""
    stages, finished, stage = [], [], 0
    while True:
        stage += 1
        parents = _built(rows)
        own = parents.select("tree", "place", F.explode("children").alias("c"), _node(stage).alias("parent"))
        stages.append(own.select("c.item", "c.digest", "c.path", "parent"))
        finished.append(parents.where("levels = 0").select("tree", "digest", _node(stage).alias("item")))
        rows = parents.where("levels > 0").select("tree", "place", "levels", "digest", _node(stage).alias("item"))
        if rows.isEmpty():
            return stages, reduce(DataFrame.union, finished)


# ``siblings`` gathers the digests beside the way and ``folded`` is the digest that the claimed row leads to, as bytes.
CLIMB = """
WITH RECURSIVE climb (item, leaf, folded, siblings, subroot, root, parent) AS (
  SELECT item, unhex(digest), {fold_leaf}, {join_leaf}, CAST(NULL AS BINARY), CAST(NULL AS BINARY), parent FROM {leaves}
  UNION ALL
  SELECT c.item, c.leaf, {fold_node}, concat(c.siblings, {join_node}),
         CASE WHEN n.subroot THEN unhex(n.digest) ELSE c.subroot END,
         CASE WHEN n.parent IS NULL THEN unhex(n.digest) END, n.parent
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT item.*, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(root)) AS root,
       sha2(lower(hex(siblings)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root, folded = root AS verified
FROM climb WHERE parent IS NULL
"""
FOLD = "unhex(aggregate({path}, {start}, (d, s) -> sha2(concat(s.before, d, s.after), 256)))"
JOIN = "unhex(array_join(transform({path}, s -> concat(s.before, s.after)), ''))"


def verify_rows(rows: DataFrame, group: str, order: str, digest: str = "leaf", claimed: str = "claimed",
                keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Build the manifest of ``rows`` and take every row's claimed digest up to the root.

    ``rows`` has each row's ``digest`` and the digest ``claimed`` for it now, both
    as lower-case hex text. The leaves of a ``group`` stand in the ``order``
    column's order, and groups in their own; nulls come first, and rows that tie
    stand by their digest. Returns the columns ``keep``, ``leaf``, ``subroot`` (the
    group's root), ``root``, ``proof_sha256`` (over all siblings on the way up),
    ``folded_root`` (what the claimed digest leads to) and ``verified`` (whether
    that is the root). An empty table gives an empty result.
    """
    changed = F.when(column(claimed) != column(digest), column(claimed))       # most rows have just one digest to carry
    item = F.struct(F.struct(*[column(c).alias(c) for c in keep]).alias("row"), changed.alias("claimed"))
    leaves = rows.select(column(group).alias("grouped"), column(order).alias("ordered"), column(digest).alias("digest"),
                         item.alias("item"))
    # Equal rows may fill a large part of a table; their number in the input lets ranges part them.
    leaves = leaves.withColumn("seen", F.monotonically_increasing_id())
    leaves = _placed(leaves, "grouped", [F.col("ordered").asc_nulls_first(), F.col("digest"), F.col("seen")], "leaves")
    stages, subroots = _grown(leaves.select("tree", "place", "levels", "digest", "item"))
    subroots = subroots.withColumn("all", F.lit(TOP))
    placed = _placed(subroots.withColumnRenamed("tree", "group_tree"), "all", [F.col("group_tree")], "subroots")
    upper, root = _grown(placed.select(F.lit(TOP).cast("bigint").alias("tree"), "place", "levels", "digest", "item"))

    no_parent = F.lit(None).cast(NODE)
    nodes = [s.select(F.col("item").alias("node"), "digest", "path", "parent", F.lit(first).alias("subroot"))
             for s, first in [*((s, False) for s in stages[1:]), *((s, i == 0) for i, s in enumerate(upper))]]
    nodes.append(root.select(F.col("item").alias("node"), "digest", F.array().cast(PATH).alias("path"),
                             no_parent.alias("parent"), F.lit(False).alias("subroot")))
    nodes = written(reduce(DataFrame.union, nodes), "nodes")
    bottom = stages[0].select(F.col("item.row").alias("item"), "digest", F.coalesce("item.claimed", "digest").alias("claimed"),
                              "path", "parent")
    query = CLIMB.format(
        fold_leaf=FOLD.format(path="path", start="claimed"), fold_node=FOLD.format(path="n.path", start="lower(hex(c.folded))"),
        join_leaf=JOIN.format(path="path"), join_node=JOIN.format(path="n.path"), leaves="{leaves}", nodes="{nodes}")
    return _whole(query, leaves=bottom, nodes=nodes)


def _whole(query: str, **tables: DataFrame) -> DataFrame:
    """The written result of a recursive query, with Spark's cap on its number of rows lifted while it runs."""
    spark = next(iter(tables.values())).sparkSession
    cap, before = "spark.sql.cteRecursionRowLimit", spark.conf.get("spark.sql.cteRecursionRowLimit", None)
    spark.conf.set(cap, "-1")
    try:
        return written(spark.sql(query, **tables), "climbed")
    finally:
        if before is None:
            spark.conf.unset(cap)
        else:
            spark.conf.set(cap, before)
