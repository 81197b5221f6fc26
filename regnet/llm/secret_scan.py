"""Secrets in texts, found through a trigram index.

A match of a regular expression holds certain fixed strings, and so does its text. From each
rule's expression a Boolean query over trigrams is derived: all trigrams of one string out of each
set of fixed strings. The index lists, per trigram that any rule asks for, the texts that hold it;
intersecting these lists gives the few texts on which the expression itself has to run. Rules
without a mandatory trigram run on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce
from operator import and_, or_
from re import _parser as expressions   # the only reader of expressions in the standard library

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regnet.llm.columns import let, lower_ascii, positions
from regnet.llm.staging import staged


MAX_STRINGS = 64
MAX_CLASS = 8


def _fixed(parts) -> tuple[set[str] | None, list[set[str]]]:
    """What the parsed ``parts`` of an expression match: all strings, or None where these are too
    many, and the sets of which every match holds one string each."""
    closed: list[set[str]] = []
    run = {""}
    whole = True
    for kind, value in parts:
        strings, inner = _options(str(kind), value)
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = {first + second for first in run for second in strings}
        else:
            closed += [run, *inner]
            run, whole = {""}, False
    return (run if whole else None), [*closed, run]


def _options(kind: str, value) -> tuple[set[str] | None, list[set[str]]]:
    if kind == "LITERAL":
        return {chr(value)}, []
    if kind == "AT":
        return {""}, []
    if kind == "SUBPATTERN":
        return _fixed(value[-1])
    if kind == "IN" and all(str(k) in ("LITERAL", "RANGE") for k, _ in value):
        spans = [(v, v) if str(k) == "LITERAL" else v for k, v in value]
        if sum(last - first + 1 for first, last in spans) <= MAX_CLASS:
            return {chr(c) for first, last in spans for c in range(first, last + 1)}, []
    if kind == "BRANCH":
        branches = [_fixed(branch)[0] for branch in value[1]]
        if None not in branches:
            return set().union(*branches), []
    if kind in ("MAX_REPEAT", "MIN_REPEAT"):
        least, most, part = value
        strings, inner = _fixed(part)
        if strings is not None and most == 1:
            return strings | ({""} if least == 0 else set()), []
        return None, inner if least else []
    return None, []


@cache
def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Conditions on a lower-cased text that ``pattern`` can match. All must hold; each lists
    alternatives, and one of these must have all its trigrams in the text."""
    query = []
    for strings in _fixed(expressions.parse(pattern))[1]:
        asked = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in map(str.lower, strings)}
        # What asks for more than another alternative adds nothing.
        least = sorted(sorted(a) for a in asked if not any(b < a for b in asked))
        if least != [[]] and least not in query:
            query.append(least)
    return query


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds spans of one kind; a span counts when its ``group`` has at least
    ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


ASSIGNED = SecretRule(
    "assign",
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2, min_length=12)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]{14,}")
HEX = SecretRule("hex", r"[0-9a-f]{16,}")

# Published formats of credentials: private key blocks, signed web tokens, and the prefixed
# tokens of code hosts, chat services and payment services.
FORMATS = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment", r"[sr]k_live_[A-Za-z0-9]{16,}"),
)
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX)
RULES = BASE_RULES + FORMATS
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def trigram_index(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(trigram, key)`` for the trigrams that ``rules`` ask for and the texts
    ``(key, text)`` that hold them, in any case."""
    asked = sorted({t for rule in rules for condition in trigram_query(rule.pattern)
                    for alternative in condition for t in alternative})
    lowered = texts.select("key", let(lower_ascii(F.col("text")), lambda text: F.filter(
        F.array(*map(F.lit, asked)), lambda t: F.contains(text, t))).alias("found"))
    return lowered.select("key", F.explode("found").alias("trigram"))


def candidates(index: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(key, kinds)``: the rules whose trigram query each text of the index meets."""
    lists = index.groupBy("key").agg(F.collect_set("trigram").alias("t"))

    def holds(alternative: list[str]) -> Column:
        return F.size(F.array_except(F.array(*map(F.lit, alternative)), "t")) == 0

    met = [F.when(reduce(and_, [reduce(or_, map(holds, condition)) for condition in trigram_query(rule.pattern)]),
                  F.lit(rule.kind)) for rule in rules if trigram_query(rule.pattern)]
    return lists.select("key", F.array_compact(F.array(*met)).alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """All spans of a rule in order of their start, leftmost first and without overlap.

    The parts between matches come from splitting at the expression, so the summed lengths
    of parts and matches are the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))

    def spans(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def add(state: Column, i: Column) -> Column:
            begin = state["at"] + F.length(F.get(found["gaps"], i))
            end = begin + F.length(F.get(found["whole"], i))
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"),
                            F.lit(rule.kind).alias("kind"), end.alias("end"))
            good = F.length(F.get(found["tested"], i)) >= rule.min_length
            return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span)))
                            .otherwise(state["spans"]).alias("spans"))

        return F.aggregate(positions(F.size(found["whole"])), start, add, lambda s: s["spans"])

    found = F.struct(whole.alias("whole"), tested.alias("tested"),
                     F.split(text, rule.pattern, -1).alias("gaps"))
    return F.when(text.rlike(rule.pattern), let(found, spans)).otherwise(F.array().cast(SPAN))


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (array of start, rank, kind, end) for every row of
    ``docs(doc_id, text)``, sorted by start and then by the order of the rules.

    Positions count code points, the end is exclusive. Null and empty texts have no spans.
    Repeated rows are scanned each. Other columns are ignored.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("key", F.xxhash64("text"))
    met = candidates(trigram_index(keyed, rules), rules)
    everywhere = [rule for rule in rules if not trigram_query(rule.pattern)]
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]

    # Each distinct candidate text is verified once.
    verified = staged(
        keyed.join(met, "key").dropDuplicates(["key"]).select("key", F.array_sort(F.concat(*[
            F.when(F.array_contains("kinds", rule.kind), matches(F.col("text"), rule, rules.index(rule)))
            .otherwise(F.array().cast(SPAN)) for rule in indexed])).alias("indexed")), "verified")
    scanned = keyed.select("doc_id", "key", F.concat(
        F.array().cast(SPAN), *[matches(F.col("text"), rule, rules.index(rule)) for rule in everywhere]
    ).alias("scanned"))
    return scanned.join(verified, "key", "left").select("doc_id", F.array_sort(F.concat(
        "scanned", F.coalesce("indexed", F.array().cast(SPAN)))).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
