"""Allowing and blocking web pages by their address.

Hand-written rules decide first.  All other addresses are judged by a logistic
regression on hashed character n-grams of host and path, trained from a small
table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.labelled_urls import BLOCKED, WANTED

_LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), *_LETTERS), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(host: Column, path: Column) -> Column:
    """Three to five characters in a row of the host, with its ends marked, and of the path."""
    cut = lambda text, mark, n: F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)), lambda x: F.concat(F.lit(mark), x)
    )
    host = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*(cut(host, "h", n) for n in (3, 4, 5)), *(cut(F.lower(path), "p", n) for n in (3, 4, 5)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table of labelled addresses that comes with the library: ``url`` and ``label`` (1: blocked)."""
    rows = [(url, 1.0) for url in BLOCKED.split()] + [(url, 0.0) for url in WANTED.split()]
    return spark.createDataFrame(rows, "url string, label double")


def train_url_model(labelled: DataFrame, slots: int = 1 << 16, blocked_weight: float = 0.3) -> PipelineModel:
    """Fit the regression on rows ``(url, label)``, label 1 for addresses to block.

    Addresses to block weigh ``blocked_weight`` and the others the rest of one, as
    most pages of the web are wanted: an address unlike all labelled ones stays.
    """
    rows = labelled.where("url is not null and label is not null")
    weight = F.when(F.col("label") == 1, blocked_weight).otherwise(1 - blocked_weight)
    grams = _grams(url_host("url"), url_path("url"))
    rows = rows.select("label", grams.alias("grams"), weight.alias("weight")).coalesce(1).cache()
    steps = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=slots, binary=True),
        LogisticRegression(regParam=0.01, standardization=False, maxIter=50, weightCol="weight"),
    ]
    try:
        return Pipeline(stages=steps).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: Mapping[str, str], model: PipelineModel, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; it becomes part of the
    query plan, so it should be short.  A rule holds for its host and all
    subdomains where the path starts with the rule's; the longest rule wins.
    Without a rule (``rule`` null) the verdict is ``block`` when the model gives
    a probability above one half.  A null address, or one without ``://``, has
    empty host and path and is allowed.  Columns of these names are replaced.
    """
    host, path, none = F.col("host"), F.col("path"), F.lit(None).cast("string")
    rule = verdict = none
    for text in sorted(rules, key=len):
        domain, _, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    judged = pages.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
    own = [c for c in judged.columns if c not in ("rule", "verdict", "block_probability")]
    scored = model.transform(judged.select(F.struct(*own).alias("page"), "host", "path", _grams(host, path).alias("grams")))
    blocked = F.when(host == "", 0.0).otherwise(vector_to_array("probability")[1])
    return scored.select(
        "page.*", rule.alias("rule"), F.coalesce(verdict, F.when(blocked > 0.5, "block").otherwise("allow")).alias("verdict"),
        blocked.alias("block_probability"),
    )
