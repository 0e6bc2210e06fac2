"""Reusable DataFrame operators."""

from starmart.operators.keys import global_rank, with_dense_ids
from starmart.operators.latest import latest_by_key, top_with_ties

__all__ = ["global_rank", "latest_by_key", "top_with_ties", "with_dense_ids"]
