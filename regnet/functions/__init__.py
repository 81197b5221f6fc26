"""Reusable column expressions; all run inside the JVM under whole-stage codegen."""

from regnet.functions.columns import (
    direct_annotation,
    nan_safe_at_least,
    parse_target_list,
    seeded_order_key,
    whole_number,
)

__all__ = [
    "direct_annotation",
    "nan_safe_at_least",
    "parse_target_list",
    "seeded_order_key",
    "whole_number",
]
