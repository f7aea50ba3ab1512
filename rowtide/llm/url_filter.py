"""Allow or block web addresses: fixed rules first, a trained model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path. Training and scoring run on Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import column

GRAMS = (3, 4)
BUCKETS = 1 << 14
TRAINING_ROWS = 20_000      # labelled addresses that a model is trained on, at most

# (verdict, host and path); a rule covers subdomains and longer paths.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/"))


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):     # later ones stand before earlier ones
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with the part it comes from."""
    parts = []
    for mark, text in (("h", F.concat(F.lit("^"), host, F.lit("$"))), ("p", F.concat(F.lit("^"), path, F.lit("$")))):
        for n in GRAMS:
            at = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))))
            parts.append(F.transform(F.coalesce(at, F.array().cast("array<int>")), _gram(mark, text, n)))
    return F.concat(*parts)


def _gram(mark: str, text: Column, n: int):
    return lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n)))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | str:
    """A model from a table of ``url`` and ``verdict`` (allow or block).

    About ``rows`` different addresses are used at most, half of them for each verdict,
    chosen by a hash of the address. A table with one verdict gives that
    verdict, an empty one ``allow``.
    """
    known = labelled.where("url is not null and verdict in ('allow', 'block')").select("url", "verdict").distinct()
    counts = dict(known.groupBy("verdict").count().collect())
    if len(counts) < 2:
        return next(iter(counts), "allow")
    share = {v: min(1_000_000, rows * 500_000 // n) for v, n in counts.items()}
    chosen = known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < F.when(
        F.col("verdict") == "allow", share["allow"]).otherwise(share["block"]))
    features = chosen.select(_grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"),
                             (F.col("verdict") == "block").cast("double").alias("label"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    regression = LogisticRegression(regParam=0.01, maxIter=30)
    return PipelineModel([hashing, regression.fit(hashing.transform(features))])


def judge(df: DataFrame, model: PipelineModel | str, rules: Sequence[tuple[str, str]] = RULES, url: str = "url",
          keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every row.

    The longest fitting rule decides; without one (``rule`` is null) the model
    does. A null url, or one without ``://``, has an empty host and path.
    """
    rows = df.select(*[column(c) for c in keep], host_of(column(url)).alias("host"), path_of(column(url)).alias("path"))
    rows = rows.withColumn("__rule", rule_of(F.col("host"), F.col("path"), rules))
    if isinstance(model, str):
        scored = rows.withColumn("block_score", F.lit(float(model == "block")))
    else:
        scored = model.transform(rows.withColumn("grams", _grams(F.col("host"), F.col("path")))).withColumn(
            "block_score", vector_to_array("probability")[1])
    guess = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(*[column(c) for c in keep], "host", "path", F.col("__rule.rule").alias("rule"),
                         F.coalesce("__rule.verdict", guess).alias("verdict"), "block_score")
