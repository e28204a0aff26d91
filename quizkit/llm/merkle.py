"""A manifest of hash trees that proves every row of a table.

Rows are leaves of one tree for each group, and the trees' roots are leaves of a
last one.  Each level of a block of neighbouring leaves is kept as one string of
hexadecimal digests.  Parents are hashes of that string's substrings of fixed
width, and the substrings beside a node are what proves it.  The blocks' tops are
the leaves of a smaller table that is handled in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizkit.llm.common import cut

DIGEST = 64
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes that have one parent, and levels of a block: a block has at most ARITY ** LEVELS leaves.
ARITY, LEVELS = 2, 8
BLOCK = ARITY ** LEVELS
SIBLINGS = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and its text; null is a hyphen."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]))


def sortable(value: Column) -> Column:
    """Text that is never null and sorts as ``value`` does, with null first."""
    return F.coalesce(F.concat(F.lit("+"), value.cast("string")), F.lit(""))


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's ``position`` in its ``tree`` and the tree's ``total``.

    Sorted partitions number their own rows; the rows of earlier partitions are
    added from a table of counts."""
    rows = cut(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
               .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "sorted_nodes")
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("tree", "part", (earlier - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("total"))
    return (rows.join(offsets, ["tree", "part"]).withColumn("position", F.col("row") + F.col("offset"))
            .select("tree", "id", "node", "position", "total"))


def node_at(level: Column, first: Column, n: Column | int) -> Column:
    """``n`` nodes of a level from number ``first`` on, or as many as there are."""
    return F.substr(level, (first * DIGEST + 1).cast("int"), (F.lit(1) * n * DIGEST).cast("int"))


def parents(level: Column) -> Column:
    last = F.ceil(F.length(level) / (DIGEST * ARITY)) - 1
    return F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: digest(node_at(level, i * ARITY, ARITY))), "")


def trees(nodes: DataFrame) -> DataFrame:
    """The blocks of all trees over (tree, id, node, position, total).

    Returns (tree, block, ids, levels, above, root).  ``levels`` leads from the
    leaves to the block's top, and the nodes ``above`` prove the top.  A block
    holds at most BLOCK leaves, however large a tree is.
    """
    # A level has parents while the tree still has several nodes there.
    several = F.filter(F.array(*[F.lit(ARITY ** height) for height in range(LEVELS)]), lambda n: n < F.col("total"))
    levels = F.aggregate(several, F.array("leaves"), lambda grown, _: F.concat(grown, F.array(parents(F.element_at(grown, -1)))))
    blocks = cut(nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
                 .agg(F.array_sort(F.collect_list(F.struct("position", "node", "id"))).alias("members"), F.max("total").alias("total"))
                 .select("tree", "block", "total", "members.id", F.array_join("members.node", "").alias("leaves"))
                 .select("tree", "block", "total", F.col("id").alias("ids"), levels.alias("levels")), "tree_blocks")
    top = F.element_at("levels", -1)
    upper = blocks.where(F.col("total") > BLOCK).select(
        "tree", F.col("block").alias("id"), top.alias("node"), F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"))
    if upper.isEmpty():
        return blocks.select("tree", "block", "ids", "levels", F.array().cast(SIBLINGS).alias("above"), top.alias("root"))
    proven = proofs(trees(upper)).select("tree", F.col("id").alias("block"), F.col("siblings").alias("above"), "root")
    return (blocks.join(proven, ["tree", "block"], "left")
            .select("tree", "block", "ids", "levels", F.coalesce("above", F.array().cast(SIBLINGS)).alias("above"),
                    F.coalesce("root", top).alias("root")))


def proofs(blocks: DataFrame) -> DataFrame:
    """Every leaf of ``blocks`` as (id, node, siblings), next to the other columns.

    ``siblings`` has, from the leaf's level upwards, the nodes ``before`` and
    ``after`` it that share its parent.
    """

    def beside(level: Column, height: Column, leaf: Column) -> Column:
        own = F.floor(leaf / F.pow(F.lit(ARITY), height))
        first = own - own % ARITY
        return F.struct(node_at(level, first, own - first).alias("before"),
                        node_at(level, own + 1, first + ARITY - 1 - own).alias("after"))

    below_top = F.slice("levels", F.lit(1), F.size("levels") - 1)
    leaves = F.transform("ids", lambda id_, leaf: F.struct(
        id_.alias("id"), node_at(F.element_at("levels", 1), leaf, 1).alias("node"),
        F.concat(F.transform(below_top, lambda level, height: beside(level, height, leaf)), "above").alias("siblings")))
    return blocks.select(*[c for c in blocks.columns if c not in ("ids", "levels", "above")], F.inline_outer(leaves))


def manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, id_col: str = "doc_id", tree_col: str = "lang") -> DataFrame:
    """The hash trees of a table: one row for each block of neighbouring rows.

    Rows with the same ``tree_col`` make one tree, in order of ``id_col``; the
    trees' roots, in order of ``tree_col``, make the last one.  Nulls come first.
    Rows that share an id are ordered by their digests.  Returns (tree, block,
    ids, levels, above, subroot, root), where ``subroot`` is the tree's root and
    ``root`` that of the whole table.  An empty table has no rows.
    """
    leaves = cut(docs.select(sortable(F.col(tree_col)).alias("tree"), F.col(id_col).alias("id"), row_digest(columns).alias("node")), "leaves")
    lower = cut(trees(placed(leaves, "id", "node")), "trees")
    tops = lower.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("node"))
    upper = proofs(trees(placed(tops, "id"))).select(F.col("id").alias("tree"), "siblings", F.col("root").alias("whole"))
    return (lower.join(upper, "tree")
            .select("tree", "block", "ids", "levels", F.concat("above", "siblings").alias("above"),
                    F.col("root").alias("subroot"), F.col("whole").alias("root")))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with the given siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: digest(F.concat(s["before"], node, s["after"])))


def verify(docs: DataFrame, trusted: DataFrame, columns: tuple[str, ...] = COLUMNS, id_col: str = "doc_id",
           tree_col: str = "lang") -> DataFrame:
    """Every row of ``docs`` checked against the manifest ``trusted``.

    Returns (id, leaf, subroot, root, siblings, found, folded_root, verified):
    ``found`` is the row's digest now, and ``folded_root`` the root to which it
    leads.  A row of the manifest that is missing from ``docs`` has neither.  A
    row that only ``docs`` has comes without leaf and roots.  Neither is
    verified.  Rows that share an id are compared in order of their digests.
    Only ids and digests are shuffled.
    """
    same_id = Window.partitionBy("key")
    found = (docs.select(F.col(id_col).alias("id"), sortable(F.col(id_col)).alias("key"), sortable(F.col(tree_col)).alias("tree"),
                         row_digest(columns).alias("found"))
             .select("key", F.col("id").alias("found_id"), "found", F.row_number().over(same_id.orderBy("tree", "found")).alias("copy")))
    places = (trusted.select("tree", "block", F.posexplode("ids").alias("leaf", "id")).withColumn("key", sortable(F.col("id")))
              .withColumn("copy", F.row_number().over(same_id.orderBy("tree", "block", "leaf"))))
    pairs = cut(places.join(found, ["key", "copy"], "full"), "compared_rows")
    blocks = (pairs.where("block is not null").groupBy("tree", "block")
              .agg(F.array_sort(F.collect_list(F.struct("leaf", "id", "found"))).alias("ids")))
    known = (proofs(trusted.drop("ids").join(blocks, ["tree", "block"]))
             .select("id.id", F.col("node").alias("leaf"), "subroot", "root", "siblings", "id.found"))
    added = pairs.where("block is null").select(F.col("found_id").alias("id"), "found")
    root = folded(F.col("found"), F.col("siblings"))
    return (known.unionByName(added, allowMissingColumns=True).withColumn("folded_root", root)
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
