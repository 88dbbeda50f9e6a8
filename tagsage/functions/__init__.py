"""Column expressions shared by the operators; all are built-in Spark functions."""

from tagsage.functions.columns import (
    floor_div,
    leading_ws_stripped,
    percentile_of_rank,
    round4,
    snake_case,
    split_tags,
)

__all__ = [
    "floor_div",
    "leading_ws_stripped",
    "percentile_of_rank",
    "round4",
    "snake_case",
    "split_tags",
]
