"""Allowing or blocking web addresses by rules, and by boosted trees where no rule speaks.

Everything is built from Spark SQL functions and MLlib's gradient-boosted trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_table

# Host and path beginning, and the verdict; of several rules that fit, the longest holds.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Trees are fitted on at most about this many labelled addresses, chosen by a hash of the address.
TRAINING_ROWS = 20_000
FEATURES = [
    "url_length", "path_length", "depth", "digit_ratio", "entropy", "parameters",
    "host_labels", "hyphens", "suffix_length", "suffix_vowels",
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lowered) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits the host or a parent domain and the path's beginning, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Measures of an address's spelling, each a double and never null."""
    url = F.coalesce(url, F.lit(""))
    length = F.greatest(F.char_length(url), F.lit(1))
    characters = F.split(url, "")
    shares = F.transform(
        F.array_distinct(characters), lambda c: (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / length
    )
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    suffix = F.substring_index(host, ".", -1)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    columns = [
        F.char_length(url), F.char_length(path), count(path, "/"), count(url, "[0-9]") / length, entropy,
        count(url, "[?&][^=&#]+="), count(host, r"\.") + 1, count(host, "-"), F.char_length(suffix), count(suffix, "[aeiou]"),
    ]
    return {name: column.cast("double") for name, column in zip(FEATURES, columns)}


def judge(
    pages: DataFrame, url_column: str = "url", rules: dict[str, str] = RULES, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block), in the place of equal names.

    A verdict is that of the longest fitting rule.  Other addresses are judged by trees that learn
    from the addresses with a rule; if these are all of one verdict, or there are none, an address
    without a rule is allowed.  Null addresses and those without ``://`` have an empty host and path.
    """
    row = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("row"), pages[f"`{url_column}`"].alias("address"))
    host, path = host_and_path(F.col("address"))
    row = row.select("row", "address", host.alias("host"), path.alias("path"))
    row = row.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.lit(False)
    for rule, verdict in rules.items():
        blocked = F.when(F.col("rule") == rule, F.lit(verdict == "block")).otherwise(blocked)
    row = row.withColumns({"label": blocked.cast("double"), **lexical_features(F.col("address"), F.col("host"), F.col("path"))})

    labelled = row.where("rule is not null").select("address", "label", *FEATURES)
    known = labelled.agg(F.count(F.lit(1)), F.min("label"), F.max("label")).first()
    learnt = F.lit("allow")
    if known[0] and known[1] != known[2]:
        share = min(1.0, training_rows / known[0])
        sample = labelled.where(F.pmod(F.xxhash64("address"), F.lit(1_000_000)) < int(share * 1_000_000)).repartition(4)
        trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=10, maxDepth=4, seed=1)
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(sample)
        row = model.transform(row)
        learnt = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), learnt).when(F.col("label") == 1, "block").otherwise("allow")
    added = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": verdict}
    kept = [c for c in pages.columns if c.lower() not in added]
    return row.select(*[F.col("row").getField(c).alias(c) for c in kept], *[column.alias(name) for name, column in added.items()])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the rule that fits and the verdict."""
    return judge(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
