"""Reusable DataFrame steps."""

from marketmart.operators.frames import (
    keep_first,
    keep_last,
    share_of_total,
    small_lookup,
    top_n,
    trim_edge_months,
    rank_desc,
)
from marketmart.operators.sentiment import score_messages
from marketmart.operators.components import connected_components
from marketmart.operators.ranks import count_smaller, rank_of_values

__all__ = [
    "keep_first", "keep_last", "share_of_total", "small_lookup", "top_n",
    "trim_edge_months", "rank_desc", "score_messages", "connected_components",
    "count_smaller", "rank_of_values",
]
