"""SQL expressions that assign a rating to its position in the block grid.

Users and items are each partitioned by id modulo ``num_blocks``. A stratum is one diagonal of
the grid: its blocks share no users or items, so they can be trained in parallel.
"""


def block_expr(id_: str, num_blocks: int | str) -> str:
    """Return SQL for the non-negative block index of an id."""
    return f"pmod({id_}, {num_blocks})"


def stratum_expr(
    num_blocks: int | str, user: str = "user_id", item: str = "item_id"
) -> str:
    """Return SQL for ``(user - item) mod num_blocks``, reducing each id first to avoid overflow."""
    return f"pmod({block_expr(user, num_blocks)} - {block_expr(item, num_blocks)}, {num_blocks})"
