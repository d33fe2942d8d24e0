"""Co-locate the members of each node for pairwise comparison without enumerating the pairs.

Texts that are likely to be compared form a group, which is split into blocks of bounded size. A tile is a pair of
blocks. Each text is replicated to the tiles that pair its own block with the blocks of every group it shares a node
with. Any two members of a node are therefore compared in exactly one tile, however many nodes they share. A small
group fits in one tile, so its texts are shuffled once, while a large group is split across many tiles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns
from marginbook.operators.joins import join_skewed_lookup, broadcast_if_small
from marginbook.sources.workspace import materialize

# Fixed overhead added to each text's size, so the byte limit also caps the number of texts in a block.
_BYTES_PER_TEXT = 1024


def filter_active_nodes(members: DataFrame) -> DataFrame:
    """Filter (`node`, `text_id`, `searching`) rows to nodes with multiple members, at least one of them `searching`."""
    agg_exprs = alias_columns(
        anchor=F.min("text_id"), size=F.count("*"), wanted=F.max("searching")
    )
    active_nodes = (
        members.groupBy("node")
        .agg(*agg_exprs)
        .filter((F.col("size") > 1) & F.col("wanted"))
    )
    active_nodes = broadcast_if_small(active_nodes.select("node", "anchor"))
    return materialize(
        join_skewed_lookup(members, active_nodes, ["node"], "inner", "text_id")
    )


def assign_groups(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the texts retained by `filter_active_nodes`, adding `searching` and `group` columns.

    A text's `group` is the smallest text id in any of its nodes.
    """
    groups = members.groupBy("text_id").agg(
        *alias_columns(group=F.min("anchor"), searching=F.max("searching"))
    )
    return materialize(texts.join(groups, "text_id"))


def merge_groups(texts: DataFrame) -> DataFrame:
    """Merge each group into the group of its anchor text, so peripheral texts rejoin their larger cluster."""
    parent_groups = texts.select(*alias_columns(group="text_id", wider="group")).filter(
        F.col("wider") != F.col("group")
    )
    group_mapping = broadcast_if_small(
        parent_groups.join(texts.select("group").distinct(), "group")
    )
    joined_df = join_skewed_lookup(texts, group_mapping, ["group"], identity="text_id")
    return joined_df.withColumn("group", F.coalesce("wider", "group")).drop("wider")


def with_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Add `blocks`, the block count needed for the group's total `bytes`, and `block`, the text's hash bucket."""
    num_blocks = F.ceil(F.sum(F.col("bytes") + _BYTES_PER_TEXT) / block_bytes)
    large_groups = (
        texts.groupBy("group")
        .agg(F.least(num_blocks, F.count("*")).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    joined_df = join_skewed_lookup(
        texts, broadcast_if_small(large_groups), ["group"], identity="text_id"
    ).fillna({"blocks": 1})
    return materialize(
        joined_df.withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")))
    )


def with_target_groups(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Add `visits`, the groups that each text must be compared against.

    A text with a non-null `core` skips its own group and is dropped if it has no other target groups.
    """
    own_group = F.struct("group", "blocks")
    member_groups = members.join(
        texts.select("text_id", own_group.alias("own")), "text_id"
    )
    mixed_nodes = (
        member_groups.groupBy("node")
        .agg(F.collect_set("own").alias("groups"))
        .filter(F.size("groups") > 1)
    )
    joined_df = join_skewed_lookup(
        members, broadcast_if_small(mixed_nodes), ["node"], "inner", "text_id"
    )
    targets_df = joined_df.groupBy("text_id").agg(
        F.array_distinct(F.flatten(F.collect_list("groups"))).alias("visits")
    )
    targets = F.filter(
        F.coalesce("visits", F.array(own_group)),
        lambda group: F.isnull("core") | (group != own_group),
    )
    return (
        texts.join(targets_df, "text_id", "left")
        .withColumn("visits", targets)
        .filter(F.size("visits") > 0)
    )


def in_tiles(texts: DataFrame) -> DataFrame:
    """Explode to one row per text and tile, with block keys for the text (`home`) and the tile (`low`, `high`)."""
    exploded_df = (
        texts.withColumn("home", F.xxhash64("group", "block"))
        .withColumn("visit", F.explode("visits"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("visit.blocks") - 1)))
    )
    target_block = F.xxhash64("visit.group", "block")
    tile_keys = {
        "low": F.least("home", target_block),
        "high": F.greatest("home", target_block),
    }
    return exploded_df.withColumns(tile_keys).drop(
        "group", "block", "blocks", "visit", "visits"
    )
