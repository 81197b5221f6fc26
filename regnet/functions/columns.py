"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One `(name, weight)` pair of a list text such as `[('GENE', 0.549), ("O'X", 2e-05)]`:
# the name in single or double quotes, the weight as a plain float literal
# (fixed, scientific, or nan/inf spellings).
PAIR_PATTERN = r"""\(\s*(?:'([^']*)'|"([^"]*)")\s*,\s*([-+]?(?:[0-9.]+(?:[eE][-+]?[0-9]+)?|nan|inf|NaN|Infinity))\s*,?\s*\)"""
# What must remain once every pair is removed: brackets, commas and spaces.
LIST_SHELL_PATTERN = r"^\s*\[[\s,]*\]\s*$"

# Annotation phrases that mark a motif as directly annotated to its TF, either
# plainly or through an orthologous gene or a similar motif.
DIRECT_ANNOTATION = "gene is directly annotated"
ORTHOLOGY_PREFIX = "gene is orthologous to"
ORTHOLOGY_SUFFIX = "which is directly annotated for motif"
SIMILARITY_SUFFIX_REGEX = r"which is directly annotated$"


def parse_target_list(text: Column) -> Column:
    """Parse list text of ``(name, weight)`` pairs into ``array<struct<target, weight>>``.

    Pairs keep their order; an empty list gives an empty array. Text that is not
    such a list raises an error in the task that meets it, naming the bad value.
    """
    pairs = F.regexp_extract_all(text, F.lit(PAIR_PATTERN), 0)
    parsed = F.transform(pairs, lambda p: F.struct(
        F.coalesce(F.nullif(F.regexp_extract(p, PAIR_PATTERN, 1), F.lit("")),
                   F.regexp_extract(p, PAIR_PATTERN, 2)).alias("target"),
        F.regexp_extract(p, PAIR_PATTERN, 3).cast("double").alias("weight"),
    ))
    shell = F.regexp_replace(text, PAIR_PATTERN, "")
    return F.when(text.isNotNull() & shell.rlike(LIST_SHELL_PATTERN), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a list of (name, weight) pairs: "),
                               F.coalesce(F.substring(text, 1, 200), F.lit("null")))))


def direct_annotation(annotation: Column) -> Column:
    """True when the motif is directly annotated, or via orthology / motif similarity
    to a directly annotated motif. Case and white space matter; null is false."""
    pred = ((annotation == F.lit(DIRECT_ANNOTATION))
            | (annotation.startswith(ORTHOLOGY_PREFIX) & annotation.endswith(ORTHOLOGY_SUFFIX))
            | annotation.rlike(SIMILARITY_SUFFIX_REGEX))
    return F.coalesce(pred, F.lit(False))


def nan_safe_at_least(value: Column, minimum: float) -> Column:
    """``value >= minimum`` where NaN and null fail (Spark orders NaN above numbers).

    The leading plain comparison changes no result (``null AND false`` is false) but is
    a predicate the Parquet reader can push down to skip row groups by their statistics.
    """
    return (value >= F.lit(minimum)) & F.coalesce((value >= F.lit(minimum)) & ~F.isnan(value),
                                                   F.lit(False))


def whole_number(value: Column, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """``|x - r| <= atol + rtol * |r|`` with ``r`` = x rounded half to even."""
    r = F.bround(value, 0)
    return F.abs(value - r) <= F.lit(atol) + F.lit(rtol) * F.abs(r)


def seeded_order_key(seed: int, *cols: str | Column) -> Column:
    """A seed-dependent pseudo-random 64-bit key of the given values.

    Ordering by it gives a uniform random permutation that depends only on the seed
    and the row values, never on partitioning or task order, so draws repeat exactly.
    """
    return F.xxhash64(F.lit(f"regnet-seed:{seed}"), *cols)
