"""URL filters: host and path rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path. It is
fitted on a small table of labelled URLs and then written into the query as one array of
weights, so judging a crawl is a projection over its URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regnet.llm.columns import let, lower_ascii, positions

GRAM = 4
BUCKETS = 4096
MAX_TRAINING_ROWS = 100_000


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to a slash, question mark or hash."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def features(host: Column, path: Column) -> Column:
    """Distinct buckets of the character n-grams; host and path have separate n-grams."""
    def grams(text: Column, part: int) -> Column:
        return let(text, lambda t: F.transform(
            positions(F.length(t) - GRAM + 1),
            lambda i: F.pmod(F.xxhash64(F.lit(part), F.substring(t, i + 1, F.lit(GRAM))),
                             F.lit(BUCKETS)).cast("int")))
    marked = [F.concat(F.lit("^"), part, F.lit("$")) for part in (host, path)]
    return F.array_distinct(F.concat(grams(marked[0], 0), grams(marked[1], 1)))


@dataclass(frozen=True)
class UrlModel:
    weights: list[float]
    intercept: float

    def score(self, host: Column, path: Column) -> Column:
        """Log-odds that a URL is to be blocked."""
        # A text constant is parsed once while the query is planned.
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast("array<double>")
        return F.aggregate(features(host, path), F.lit(self.intercept),
                           lambda total, i: total + F.get(weights, i))


def train(labelled: DataFrame, regularisation: float = 0.001) -> UrlModel:
    """Fit the classifier on ``labelled(url, blocked)``, of which at most
    ``MAX_TRAINING_ROWS`` rows with the lowest hashes are used. Rows without URL or label are
    left out. Both labels have equal weight, however many URLs carry them."""
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(
        "url", F.col("blocked").cast("double").alias("label")) \
        .orderBy(F.xxhash64("url")).limit(MAX_TRAINING_ROWS)
    counts = rows.agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).first()
    if not 0 < (counts["blocked"] or 0) < counts["n"]:
        raise ValueError("the labelled URLs need both blocked and allowed ones")
    share = counts["blocked"] / counts["n"]
    present = features(host(F.col("url")), path(F.col("url")))
    vector = let(present, lambda found: F.transform(
        positions(F.lit(BUCKETS)), lambda i: F.array_contains(found, i).cast("double")))
    data = rows.select("label", array_to_vector(vector).alias("features"), F.when(
        F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)).alias("weight"))
    model = LogisticRegression(regParam=regularisation, weightCol="weight", standardization=False) \
        .fit(data)
    return UrlModel([float(w) for w in model.coefficients], float(model.intercept))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], model: UrlModel) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages(page_id, url)``.

    Of the rules that fit, the longest decides; without one the model blocks URLs that are
    more likely bad than not. A null URL or one without ``://`` has neither host nor path and
    is judged by the model like any other. Repeated rows are judged each; other columns are
    ignored.
    """
    h, p = F.col("host"), F.col("path")
    fitting = [F.when((h.eqNullSafe(r.host) | h.endswith("." + r.host)) & p.startswith(r.path), F.struct(
        F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    none = F.lit(None).cast("struct<name:string,verdict:string>")
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")) \
        .withColumn("fit", F.coalesce(*fitting, none)).withColumn("score", model.score(h, p))
    return judged.select("page_id", "host", "path", F.col("fit.name").alias("rule"), F.coalesce(
        "fit.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
