"""Assigns documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level every child gets the score ``ln(u) / weight``, where ``u`` is a hash of the key and the child's id. The
highest score wins, so children are selected in proportion to their weights. A child's score doesn't depend on its
siblings, so changing one weight only moves rows between that child and its siblings, and no rows outside their parent
move. Implemented entirely in Spark expressions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import hash_to_uniform, unwrap_rows, wrap_rows
from tillhouse.operators.joins import lookup
from tillhouse.operators.scratch import materialize
from tillhouse.session import max_group_rows, shuffle_partitions

_BLOCKS_PER_PARTITION = 16


@dataclass(frozen=True)
class Node:
    """A region, a rack or, if it has no children, a shard. The weight is relative to that of its siblings."""

    id: int
    weight: float = 1.0
    children: tuple["Node", ...] = ()

    def __post_init__(self) -> None:
        if not self.weight > 0:
            raise ValueError(f"node {self.id} needs a positive weight")
        if len({child.id for child in self.children}) < len(self.children):
            raise ValueError(f"the children of node {self.id} need distinct ids")

    def shards(self) -> Iterator[int]:
        if not self.children:
            yield self.id
        for child in self.children:
            yield from child.shards()


def build_balanced_tree(
    num_shards: int, num_regions: int = 2, racks_per_region: int = 2
) -> Node:
    """Distribute shards 0 to ``num_shards - 1`` round-robin over equally weighted racks in equally weighted regions.

    Rack and region weights stay fixed as shards are added. Adding a shard therefore only moves rows to the new shard,
    and only from its own rack. Shards are evenly loaded whenever all racks have the same number of shards.
    """
    if min(num_shards, num_regions, racks_per_region) < 1:
        raise ValueError("a tree needs at least one region, rack and shard")
    num_racks = num_regions * racks_per_region
    racks = [
        Node(rack, children=tuple(map(Node, range(rack, num_shards, num_racks))))
        for rack in range(min(num_racks, num_shards))
    ]
    nonempty_regions = range(min(num_regions, num_shards))
    return Node(
        0,
        children=tuple(
            Node(region, children=tuple(racks[region::num_regions]))
            for region in nonempty_regions
        ),
    )


def shard_of(key: Column, tree: Node, level: int = 0) -> Column:
    """Return the key's shard by descending from the root of the tree. A null key is assigned a shard like any other."""
    if not tree.children:
        return F.lit(tree.id)
    scores = [
        F.struct(
            (
                F.log(hash_to_uniform(key, F.lit(level), F.lit(child.id)))
                / child.weight
            ).alias("draw"),
            F.lit(child.id).alias("id"),
        )
        for child in tree.children
    ]
    selected_id = F.array_max(F.array(*scores))["id"]
    subtree_shards = [
        F.when(selected_id == node.id, shard_of(key, node, level + 1))
        for node in tree.children
        if node.children
    ]
    return F.coalesce(*subtree_shards, selected_id)


def assign_shards(docs: DataFrame, tree: Node) -> DataFrame:
    """Add ``shard``, determined only by ``doc_id`` and the tree, and ``slot``, a gapless zero-based index within it.

    Slots are ordered by a hash of ``doc_id``, so reading a shard in slot order gives a pseudorandom order. No single
    task numbers a whole shard: the hash range is split into blocks, each offset by the row count of the earlier ones.

    Rows with duplicate ids, including null, share a shard and get consecutive slots in unspecified order. The text is
    not inspected. Input columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    target_blocks = max(
        _BLOCKS_PER_PARTITION * shuffle_partitions(spark),
        docs.count() // max_group_rows(spark),
    )
    blocks_per_shard = target_blocks // len(set(tree.shards())) + 1
    sort_key = hash_to_uniform("doc_id", F.lit("slot"))
    sharded = wrap_rows(
        docs,
        shard=shard_of(F.col("doc_id"), tree),
        block=F.floor(sort_key * blocks_per_shard),
        place=sort_key,
    )

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    block_counts = sharded.groupBy("shard", "block").count()
    block_offsets = materialize(
        block_counts.select(
            "shard", "block", (running_count - F.col("count")).alias("start")
        )
    )
    index_in_block = (
        F.row_number().over(
            Window.partitionBy("shard", "block").orderBy("place", "row.doc_id")
        )
        - 1
    )
    numbered = lookup(sharded, block_offsets, ["shard", "block"]).withColumn(
        "slot", F.col("start") + index_in_block
    )
    return unwrap_rows(numbered, "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, partitioned by shard, with files in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
