"""Groups of similar items from buckets of candidates, without comparing all pairs of a bucket.

1. In each bucket, every item is compared with the most central one: the one
   that shares most buckets with most others.  Among edited copies of one
   original, that is the copy nearest to it, to which most others are similar.
2. The links found join items to groups.
3. Where a bucket still holds items of different groups, those are compared
   with each other if their outlines, short summaries of each item, allow it.

So no two candidates stay in different groups unless they were compared or
their outlines ruled them out, while thousands of copies in one group never meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.llm.scratch import Scratch
from carespark.operators.graph import connected_components


def group_similar(
    buckets: DataFrame,
    outlines: DataFrame,
    plausible: Callable[[Column, Column], Column],
    details_of: Callable[[DataFrame], DataFrame],
    similar: Callable[[object, object], bool],
    scratch: Scratch,
    links: DataFrame,
    keep_details: bool = False,
) -> DataFrame:
    """(node, component) for every node that is similar to another.

    ``buckets`` has distinct (bucket, node) and ``outlines`` each node's
    (node, outline); only pairs whose outlines ``plausible`` accepts are
    compared.  ``details_of`` gives (node, detail) for some nodes, and
    ``similar`` compares two details.  With ``keep_details`` they are computed
    once for all candidates, otherwise for each step's pairs.  ``links``
    (src, dst) are known beforehand.  A component is named by its smallest node.
    """
    buckets = scratch.store(buckets, "buckets")
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = scratch.store(buckets.join(sizes, "bucket").join(outlines, "node"), "shared")
    scratch.discard(buckets)
    details = scratch.store(details_of(shared.select("node").distinct()), "details") if keep_details else None
    node_type = dict(shared.dtypes)["node"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["detail_a"], batch["detail_b"])
            found = pa.array([similar(a.as_py(), b.as_py()) for a, b in pairs], pa.bool_())
            yield batch.select(["src", "dst"]).filter(found)

    def linked(pairs: DataFrame) -> DataFrame:
        known = details
        if known is None:  # few of the nodes are in plausible pairs
            known = scratch.store(details_of(pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()), "details")
        with_details = pairs
        for end, name in (("dst", "detail_b"), ("src", "detail_a")):
            with_details = with_details.join(known.select(F.col("node").alias(end), F.col("detail").alias(name)), end)
        return with_details.mapInArrow(compare, f"src {node_type}, dst {node_type}")

    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    most_central = F.max_by(F.struct("node", "outline"), F.struct("company", "node"))
    heads = scratch.store(shared.join(company, "node").groupBy("bucket").agg(most_central.alias("head")), "heads")
    to_head = (F.col("node") != F.col("head.node")) & plausible(F.col("head.outline"), F.col("outline"))
    ends = [F.least("head.node", "node").alias("src"), F.greatest("head.node", "node").alias("dst")]
    first = scratch.store(shared.join(heads, "bucket").where(to_head).select(*ends).distinct(), "first-pairs")
    links = scratch.store(links.unionByName(linked(first)), "links")
    groups = scratch.store(connected_components(links, scratch.store), "groups")

    placed = shared.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"), "outline")
    placed = scratch.store(placed, "placed")
    scratch.discard(shared, heads)
    open_ = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    unsettled = scratch.store(placed.join(open_.select("bucket"), "bucket"), "unsettled")
    scratch.discard(placed)
    apart = (F.col("x.component") < F.col("y.component")) & plausible(F.col("x.outline"), F.col("y.outline"))
    across = (
        unsettled.alias("x")
        .join(unsettled.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & apart)
        .select(F.least("x.node", "y.node").alias("src"), F.greatest("x.node", "y.node").alias("dst"))
        .distinct()
        .join(first, ["src", "dst"], "left_anti")
    )
    across = scratch.store(across, "pairs-across")
    scratch.discard(unsettled, first)
    links = scratch.store(links.unionByName(linked(across)), "links")
    return scratch.store(connected_components(links, scratch.store), "groups")
