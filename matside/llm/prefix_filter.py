"""Exact prefix filtering for candidate groups too large for all-pairs comparison, such as pages sharing a template.

With shingles in a global order, rarest first, the overlap of two sets is bounded by the number of shingles either has
from their first common shingle onwards. For similar sets, that shingle must therefore lie in a short *prefix* of both,
and in the even shorter *core* (indexing prefix) of the smaller set (Xiao et al., 2008). Template shingles sort last, so
templated pages only become candidate pairs through their non-template text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.llm.corpus import Store
from matside.operators.skew import HotKeys, salted_join

# Sentinel label for nodes that have no links yet and cannot be linked to each other within their group.
DISJOINT = -1

# A node that would belong to more small groups than this is compared with its entire large group instead.
_MAX_SMALL_GROUPS = 32

# Predicate on (intersection size, sum of both set sizes) that is true if the similarity threshold is met.
Test = Callable[[Column, Column], Column]


def _shared_prefix_shingles(sets: DataFrame, meets_threshold: Test) -> DataFrame:
    """Return each shared ``shingle`` in a node's prefix, with its node count ``holders`` and an ``in_core`` flag."""
    with_size = sets.selectExpr("*", "bigint(size(shingles)) AS size")
    postings = with_size.selectExpr("node", "size", "explode(shingles) AS shingle")
    shared = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    reverse_rank = "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle)) AS rest"
    ranked = salted_join(postings, shared, ["shingle"], spread_by=["node"]).selectExpr(
        "*", reverse_rank
    )
    suffix_size, size = F.col("rest"), F.col("size")
    in_core = meets_threshold(suffix_size, 2 * size).alias("in_core")
    return ranked.filter(meets_threshold(suffix_size, size + suffix_size)).select(
        "node", "shingle", "holders", in_core
    )


def prefix_filter_large_groups(
    members: DataFrame,
    sets: DataFrame,
    meets_threshold: Test,
    max_load: int,
    max_freq: int,
    store: Store,
    hot: HotKeys,
) -> DataFrame:
    """Regroup rows of ``group``, ``node``, ``label`` and ``load`` to prune candidate pairs without losing any links.

    A group is large if its load, excluding the dominant label, exceeds ``max_load``. Its members form one small group
    per prefix shingle that occurs in at most ``max_freq`` nodes. Within the large group, members with no more frequent
    shingle in their core are labelled ``DISJOINT``, and members with no shared prefix shingle are dropped.
    """
    loads = (
        members.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
    )
    large = (
        loads.agg(F.expr("sum(load) - max(load) AS open"))
        .filter(F.col("open") > max_load)
        .select("group")
    )
    if large.isEmpty():
        return members
    large_members, other_members = (
        salted_join(members, large, ["group"], how, spread_by=["node"], hot=hot)
        for how in ("left_semi", "left_anti")
    )
    large_members = store(large_members, "crowded")
    prefixes = store(
        _shared_prefix_shingles(
            sets.join(large_members, "node", "left_semi"), meets_threshold
        ),
        "prefixes",
    )

    small = (
        prefixes.filter(F.col("holders") <= max_freq)
        .groupBy("shingle")
        .agg(
            F.sort_array(F.collect_list("node")).alias("nodes"),
            F.bool_or("in_core").alias("in_core"),
        )
        .filter("in_core AND size(nodes) > 1")
        .select("nodes")
        .distinct()
        .selectExpr("xxhash64(nodes) AS group", "nodes")
        .selectExpr("group", "explode(nodes) AS node")
        .selectExpr(
            "*", f"count(*) OVER (PARTITION BY node) > {_MAX_SMALL_GROUPS} AS meets_all"
        )
    )
    node_flags = prefixes.selectExpr(
        "node", f"in_core AND holders > {max_freq} AS meets_all"
    ).union(small.drop("group"))
    remaining = large_members.join(
        node_flags.groupBy("node").agg(F.bool_or("meets_all").alias("meets_all")),
        "node",
    )
    remaining = remaining.withColumn(
        "label", F.expr(f"if(meets_all OR label != node, label, {DISJOINT})")
    )
    regrouped = small.filter("NOT meets_all").join(
        large_members.drop("group").distinct(), "node"
    )
    return store(
        remaining.unionByName(regrouped).drop("meets_all").unionByName(other_members),
        "members",
    )
