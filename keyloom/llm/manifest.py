"""Merkle manifests for datasets: one root hash over all rows and an inclusion proof for each row.

Every row is hashed into a leaf. The leaves of each group, such as a language, form a tree with a
*subroot*, and the subroots form a tree with the *root*. A parent is the SHA-256 of its children's
digests, encoded as lowercase hex.

Nodes are indexed within their tree, so a node's index determines its siblings. Each level is a
self-join on these indices, and the first node of each sibling group emits the parent. All trees are
built in the same joins, and the join keys are unique, so a large group causes no skew. Only
built-in functions are used, and no text is shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.corpus import repartition_if_small
from keyloom.operators.lookup import lookup_join, row_bytes
from keyloom.operators.numbering import add_row_numbers_with_stats, add_row_numbers
from keyloom.storage import (
    ScratchTable,
    checkpoint,
    checkpoint_with_metrics,
    reset_plan_stats,
)

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Proofs propagate down several levels at a time, through subtrees with at most this many leaves.
_SUBTREE_LEAVES = 32


def build_manifest(
    documents: DataFrame,
    columns: Sequence[str] = COLUMNS,
    group_by: str = "lang",
    arity: int = 2,
) -> DataFrame:
    """Build a materialized ``(doc_id, leaf, subroot, root, proof)`` table, one row per document.

    Leaves are sorted by ``doc_id`` and groups by the bytes of their name, both with nulls first.
    Until one node remains, every ``arity`` consecutive nodes are hashed into a parent, as is any
    shorter remainder. Each ``proof`` step holds the raw sibling digests ``before`` and ``after``
    the node.

    Rows with the same id are sorted by leaf, and duplicate rows each get their own leaf. Any column
    may be null, which hashes differently from an empty string, and texts are never truncated. Only
    ``columns`` are hashed. An empty table gives an empty manifest.
    """
    if arity < 2:
        raise ValueError("a parent needs at least two children")
    group_key = F.coalesce(
        F.concat(F.lit("+"), _quoted_col(group_by).cast("string")), F.lit("")
    )
    leaves = repartition_if_small(documents).select(
        group_key.alias("name"), "doc_id", F.unhex(leaf_digest(columns)).alias("digest")
    )
    leaves = add_row_numbers(checkpoint(leaves), ["name", "doc_id", "digest"], "number")
    group_ranges = leaves.groupBy("name").agg(
        F.expr("min(number) AS first"), F.expr("count(*) width")
    )
    groups, n_groups, size = add_row_numbers_with_stats(group_ranges, ["name"], "tree")
    [(max_width,)] = groups.agg(F.max("width")).collect()

    indexed_leaves = lookup_join(leaves, groups, ["name"], size=size).selectExpr(
        "*", "number - first AS index"
    )
    leaf_proofs, subroots = _build_merkle_trees(indexed_leaves, max_width or 1, arity)
    subroot_leaves = subroots.selectExpr(
        "0L AS tree",
        "tree - 1 AS index",
        f"{n_groups}L AS width",
        "digest",
        "NULL AS doc_id",
    )
    subroot_proofs, root = _build_merkle_trees(subroot_leaves, n_groups, arity)
    group_proofs = subroot_proofs.join(
        F.broadcast(root.selectExpr("tree", "digest AS root")), "tree"
    )
    group_proofs = group_proofs.selectExpr(
        "index + 1 AS tree", "digest AS subroot", "root", "proof AS crown"
    )
    group_proofs, metrics = checkpoint_with_metrics(
        group_proofs, size=F.zeroifnull(F.sum(row_bytes(group_proofs)))
    )

    entries = lookup_join(
        leaf_proofs, group_proofs, ["tree"], size=metrics["size"]
    ).select(
        "doc_id",
        _to_hex("digest").alias("leaf"),
        _to_hex("subroot").alias("subroot"),
        _to_hex("root").alias("root"),
        F.concat("proof", "crown").alias("proof"),
    )
    return ScratchTable(entries, "manifest").rows


def verify_manifest(
    documents: DataFrame, manifest: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Return the manifest with ``folded_root``, recomputed from each proof, and ``verified``.

    Each entry is matched to its unchanged row or, failing that, to the modified row with the same
    id and the smallest leaf. If neither exists, ``folded_root`` is null and ``verified`` is false.
    Added rows have no entry; use ``diff_manifest`` to find them.
    """
    diff = diff_manifest(documents, manifest, columns).withColumn(
        "id", F.struct("doc_id")
    )
    diff, metrics = checkpoint_with_metrics(
        diff, size=2 * F.zeroifnull(F.sum(row_bytes(diff)))
    )
    added = (
        diff.where("n_listed = 0").groupBy("id").agg(F.min("leaf").alias("new_leaf"))
    )
    removed = lookup_join(
        diff.where("n_present = 0"), added, ["id"], "left", metrics["size"]
    )
    changes = removed.selectExpr("leaf", "struct(new_leaf) AS change")

    entries = manifest.select("doc_id", "leaf", "subroot", "root", "proof")
    current_leaf = F.expr("nvl2(change, change.new_leaf, leaf)")
    return (
        lookup_join(entries, changes, ["leaf"], "left", metrics["size"])
        .select(
            *entries.columns,
            compute_root_from_proof(current_leaf, F.col("proof")).alias("folded_root"),
        )
        .withColumn("verified", F.expr("folded_root <=> root"))
    )


def diff_manifest(
    documents: DataFrame, manifest: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Return ``(doc_id, leaf, n_listed, n_present)`` where manifest and dataset counts differ."""
    expected = manifest.select("doc_id", "leaf", F.lit(True).alias("is_listed"))
    actual = repartition_if_small(documents).select(
        "doc_id", leaf_digest(columns), F.lit(False)
    )
    counts = F.expr("count_if(is_listed) AS n_listed"), F.expr(
        "count_if(!is_listed) AS n_present"
    )
    grouped = expected.union(actual).groupBy("doc_id", "leaf")
    return grouped.agg(*counts).where("n_listed != n_present")


def leaf_digest(columns: Sequence[str]) -> Column:
    """Hash a row, encoding each value as ``<byte length>:<value>``, or as ``-`` if null."""
    values = (_quoted_col(name).cast("string") for name in columns)
    fields = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and the sibling digests in its proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(_to_hex(step.before), node, _to_hex(step.after)), 256)

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash a proof's sibling digests, level by level and from left to right."""
    siblings = F.transform(
        proof, lambda step: _to_hex(F.concat(step.before, step.after))
    )
    return F.sha2(F.array_join(siblings, ""), 256)


def _build_merkle_trees(
    leaves: DataFrame, max_width: int, arity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the leaves with their ``proof``, and the root node of each tree.

    A node has a ``tree``, a zero-based ``index``, its level's ``width`` and a ``digest``. Roots of
    shallower trees are carried forward until the widest tree is built. Every level is checkpointed.
    """
    levels = []
    nodes = leaves.select("tree", "index", "width", "digest", "doc_id")
    while not levels or arity ** len(levels) < max_width:
        levels.append(reset_plan_stats(checkpoint(_add_siblings(nodes, arity))))
        first_children = levels[-1].where(f"index % {arity} = 0")
        nodes = first_children.selectExpr(
            "tree",
            f"index div {arity} AS index",
            f"(width + {arity - 1}) div {arity} AS width",
            "if(width = 1, digest, unhex(sha2(lower(hex(digest || after)), 256))) AS digest",
        )
    return _propagate_proofs(levels, arity), nodes


def _add_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the sibling digests ``before`` and ``after`` each node, using one join per sibling."""
    joined = nodes
    before = []
    after = []
    slot = f"index % {arity}"
    for n in range(arity - 1):
        sibling_idx = (
            "index ^ 1" if arity == 2 else f"index - {slot} + {n} + int({n} >= {slot})"
        )
        siblings = nodes.selectExpr(
            "tree", "index AS other", f"digest AS sibling{n}"
        ).hint("merge")
        joined = joined.withColumn("other", F.expr(sibling_idx)).join(
            siblings, ["tree", "other"], "left"
        )
        before.append(f"if({n} < {slot}, sibling{n}, X'')")
        after.append(f"if({n} < {slot}, X'', nvl(sibling{n}, X''))")
    sibling_cols = f"{' || '.join(before)} AS before", f"{' || '.join(after)} AS after"
    return joined.selectExpr(*nodes.columns, *sibling_cols)


def _propagate_proofs(levels: list[DataFrame], arity: int) -> DataFrame:
    """Propagate proofs top-down, joining each subtree's nodes to the proof of its root."""
    height = max(1, sum(arity**n <= _SUBTREE_LEAVES for n in range(1, _SUBTREE_LEAVES)))
    proofs = None
    for base in reversed(range(0, len(levels), height)):
        subtree_levels = levels[base : base + height]
        nodes = reduce(
            lambda acc, df: acc.unionByName(
                df.drop("digest"), allowMissingColumns=True
            ),
            (
                level.withColumn("span", F.lit(arity**n))
                for n, level in enumerate(subtree_levels)
            ),
        )
        node_cols = ["index", "digest", "doc_id"] if base == 0 else ["index"]
        subtree_nodes = F.collect_list(
            F.struct("span", *node_cols, "width", "before", "after")
        )
        root_idx = F.expr(f"index * span div {arity ** len(subtree_levels)} AS above")
        subtrees = nodes.groupBy("tree", root_idx).agg(
            F.sort_array(subtree_nodes).alias("nodes")
        )
        path = "filter(nodes, it -> it.index = node.index div it.span AND it.width > 1)"
        proof_expr = (
            f"transform({path}, it -> struct(it.before AS before, it.after AS after))"
        )
        if proofs is not None:
            subtrees = subtrees.join(
                proofs.withColumnRenamed("index", "above"), ["tree", "above"]
            )
            proof_expr += " || proof"
        subtree_leaves = subtrees.withColumn(
            "node", F.expr("explode(filter(nodes, it -> it.span = 1))")
        )
        proofs = subtree_leaves.selectExpr(
            "tree", *(f"node.{name}" for name in node_cols), f"{proof_expr} AS proof"
        )
    return proofs


def _to_hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
