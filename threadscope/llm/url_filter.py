"""URL filters: rules decide the URLs they fit, gradient-boosted trees judge the rest.

The trees see lexical features only: lengths, depth, digit ratio, entropy, parameter counts and
how common the host's suffix is. They learn from the URLs that a rule decides, or from labelled
URLs given by the caller.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.common import UPPER
from threadscope.session import materialise

#: (verdict, host, path); a rule fits its host and all subdomains below its path.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
FEATURES = [
    "n_chars", "host_chars", "path_chars", "depth", "host_labels", "digit_ratio", "hyphens",
    "entropy", "parameters", "suffix_share",
]


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), else null. `rules` is a short list."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def _entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters in bits, from their counts by alphabet symbol."""
    size = F.greatest(F.length(text), F.lit(1))
    symbols = "abcdefghijklmnopqrstuvwxyz0123456789-._/"
    terms = F.lit(0.0)
    for symbol in symbols:
        share = (F.length(text) - F.length(F.replace(text, F.lit(symbol), F.lit("")))) / size
        terms = terms - F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    return terms


def lexical_features(pages: DataFrame) -> DataFrame:
    """`page_id`, host, path and FEATURES of each URL; a null URL counts as empty."""
    url = F.coalesce(pages["url"], F.lit(""))
    parts = pages.select(
        pages["page_id"], url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path")
    ).withColumn("suffix", F.element_at(F.split("host", r"\."), -1))
    suffixes = materialise(
        parts.groupBy("suffix").agg(F.count("*").alias("n_urls")), "url-suffixes"
    )
    total = suffixes.agg(F.sum("n_urls")).first()[0] or 1
    digits = F.length("url") - F.length(F.translate("url", "0123456789", ""))
    return parts.join(suffixes, "suffix").select(
        "page_id",
        "host",
        "path",
        F.length("url").cast("double").alias("n_chars"),
        F.length("host").cast("double").alias("host_chars"),
        F.length("path").cast("double").alias("path_chars"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("depth"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        (digits / F.greatest(F.length("url"), F.lit(1))).alias("digit_ratio"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"),
        _entropy(F.col("host")).alias("entropy"),
        F.regexp_count("url", F.lit("[?&][^?&#=]+=")).cast("double").alias("parameters"),
        (F.col("n_urls") / total).alias("suffix_share"),
    )


def fit_trees(labelled: DataFrame, max_training_urls: int, trees: int, depth: int):
    """Trees that tell blocked (1) from allowed (0) URLs, or None where only one label occurs.
    They learn from at most `max_training_urls` rows, chosen by a hash of page_id."""
    sample = materialise(
        labelled.select("page_id", "label", *FEATURES)
        .orderBy(F.xxhash64("page_id"), "page_id")
        .limit(max_training_urls),
        "labelled-urls",
    )
    if sample.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth, seed=0,
        checkpointInterval=-1,
    )
    return model.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample))


def url_verdicts(
    pages: DataFrame,
    rules: list[tuple[str, str, str]] = RULES,
    labelled: DataFrame | None = None,
    max_training_urls: int = 20_000,
    trees: int = 10,
    depth: int = 4,
) -> DataFrame:
    """One row per page: page_id, host, path, rule (null where none fits), verdict.

    `labelled` (page_id, url, label: 1 to block) trains the trees; by default the URLs that a
    rule decides do. Without labels of both kinds the rest is allowed. Null URLs and URLs
    without `://` have an empty host and path; repeated rows each get a verdict."""
    featured = lexical_features(pages).withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    if labelled is None:
        label = (F.col("fit.verdict") == "block").cast("double")
        training = featured.where("fit is not null").withColumn("label", label)
    else:
        known = labelled.select(F.col("page_id").alias("known_id"), F.col("label").cast("double"))
        training = lexical_features(labelled).join(known, F.col("page_id") == F.col("known_id"))
    model = fit_trees(training, max_training_urls, trees, depth)
    judged = F.lit("allow")
    if model is not None:
        featured = model.transform(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured)
        )
        judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return featured.select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", judged).alias("verdict"),
    )
