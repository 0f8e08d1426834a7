"""Split arbitrarily large groups into blocks small enough for pairwise comparison in one task.

Each member counts ``weight`` towards a block's ``capacity``. Both are integers, so the number of
blocks is deterministic across tasks and retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.operators.joins import with_group_totals


def assign_leader_blocks(
    df: DataFrame,
    leader_col: str,
    member_col: str,
    weight: Column,
    capacity: int,
    seed: int = 0,
) -> DataFrame:
    """Hash each leader's members to a ``block`` of ``n_blocks``, replicating the leader to all."""
    with_totals = with_group_totals(
        df, [leader_col], [member_col], n_blocks=(F.sum, weight)
    )
    n_blocks = F.col("n_blocks")
    member_block = F.array(
        F.pmod(F.xxhash64(F.lit(seed), leader_col, member_col), n_blocks)
    )
    leader_blocks = F.when(
        F.col(member_col) == F.col(leader_col), F.sequence(F.lit(0), n_blocks - 1)
    )
    with_block_count = with_totals.withColumn("n_blocks", F.ceil(n_blocks / capacity))
    return with_block_count.withColumn(
        "block", F.explode(leader_blocks.otherwise(member_block))
    )


def tile_self_join(
    df: DataFrame,
    group_col: str,
    member_col: str,
    is_settled: Column,
    weight: Column,
    capacity: int,
) -> DataFrame:
    """Replicate members to tiles (``low``, ``high``) so that every pair in a group shares a tile.

    Pairs where both members satisfy ``is_settled`` need no comparison, so the cost of a mostly
    settled group is linear in its size. A tile holds two blocks, or one if ``low`` equals ``high``;
    ``block`` is the block the member is assigned to.
    """
    with_totals = with_group_totals(
        df,
        [group_col],
        [member_col],
        _open=(F.sum, F.when(is_settled, 0).otherwise(weight)),
        _settled=(F.sum, F.when(is_settled, weight).otherwise(0)),
    )
    n_open_blocks, n_settled_blocks = (
        F.ceil(F.col(name) / capacity) for name in ("_open", "_settled")
    )
    member_hash = F.xxhash64(group_col, member_col)
    block = F.col("block")
    partner = F.col("_partner")
    n_partners = F.when(is_settled, n_open_blocks).otherwise(
        n_open_blocks + n_settled_blocks
    )
    member_block = F.when(
        is_settled, n_open_blocks + F.pmod(member_hash, n_settled_blocks)
    ).otherwise(F.pmod(member_hash, n_open_blocks))
    return (
        with_totals.filter("_open > 0")
        .withColumns(
            {
                "block": member_block,
                "_partner": F.explode(F.sequence(F.lit(0), n_partners - 1)),
            }
        )
        .withColumns(
            {"low": F.least(block, partner), "high": F.greatest(block, partner)}
        )
        .drop("_open", "_settled", "_partner")
    )


def tile_cross_join(
    df: DataFrame, group_col: str, member_col: str, is_left: Column, capacity: int
) -> DataFrame:
    """Replicate members to tiles so that every left-right pair in a group shares a ``tile``.

    A tile holds about ``capacity`` members per side. Groups with only one side are dropped.
    """
    side_counts = {
        "_left": (F.sum, is_left.cast("long")),
        "_right": (F.sum, (~is_left).cast("long")),
    }
    n_left_blocks, n_right_blocks = (
        F.ceil(F.col(name) / capacity) for name in side_counts
    )
    member_block = F.pmod(
        F.xxhash64(group_col, member_col),
        F.when(is_left, n_left_blocks).otherwise(n_right_blocks),
    )
    partner = F.col("_partner")
    n_partners = F.when(is_left, n_right_blocks).otherwise(n_left_blocks)
    tile = F.when(is_left, member_block * n_right_blocks + partner).otherwise(
        partner * n_right_blocks + member_block
    )
    return (
        with_group_totals(df, [group_col], [member_col], **side_counts)
        .filter("_left > 0 AND _right > 0")
        .withColumn("_partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(*df.columns, tile.alias("tile"))
    )
