"""URL filter: rules for known hosts and paths, gradient-boosted trees for all other URLs.

The URLs that a rule decides are examples with a known verdict. Trees learn
from them what blocked URLs look like: length, depth, share of digits, entropy,
number of parameters, and how often URLs with the same host ending are blocked.
Everything but the trees is a Spark column expression.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bomwise.llm.batches import stored

# Host, slash, beginning of the path; the longest rule that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Examples that the trees learn from, drawn evenly; statistics of host endings use all.
MAX_EXAMPLES = 50_000
TREES, TREE_DEPTH = 20, 4
# Unknown host endings count as blocked in half of this many cases.
PRIOR_COUNT = 4
DIGITS = "0123456789"
ENDINGS = {"domain": 1, "site": 2}
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", *(f"{name}_{fact}" for name in ENDINGS for fact in ("blocked", "seen"))]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path the URL's path starts with; null if none."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)

    def add(bits: Column, char: Column) -> Column:
        share = (size - F.length(F.replace(text, char))) / size
        return bits - share * F.log2(share)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda bits, char: F.when(char == "", bits).otherwise(add(bits, char)))


def _lexical(urls: DataFrame) -> DataFrame:
    """Features that a URL has by itself, and its host's last labels."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    number = lambda value: value.cast("double")
    return urls.withColumns({
        "length": number(F.length(url)), "host_length": number(F.length("host")),
        "depth": number(F.size(F.array_remove(F.split("path", "/"), ""))),
        "digits": F.when(url == "", 0.0).otherwise((F.length(url) - F.length(F.translate(url, DIGITS, ""))) / F.length(url)),
        "entropy": F.when(url == "", 0.0).otherwise(_entropy(url)),
        "parameters": number(F.size(F.array_remove(F.split(query, "&"), ""))),
        **{name: F.substring_index("host", ".", -labels) for name, labels in ENDINGS.items()}})


def _with_endings(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """Add how many examples share each host ending and how many of them are blocked, the URL itself left out."""
    for name in ENDINGS:
        facts = examples.groupBy(name).agg(F.count("*").alias("n"), F.sum("label").alias("n_blocked"))
        own = F.col("label").isNotNull().cast("long")
        n, blocked = F.coalesce("n", F.lit(0)) - own, F.coalesce("n_blocked", F.lit(0)) - F.coalesce("label", F.lit(0))
        urls = urls.join(facts, name, "left").withColumns({
            f"{name}_blocked": (blocked + PRIOR_COUNT / 2) / (n + PRIOR_COUNT), f"{name}_seen": F.log1p(n.cast("double"))}).drop("n", "n_blocked")
    return urls


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id", url_col: str = "url",
                max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """A verdict, ``block`` or ``allow``, for every row of ``pages``.

    Columns: the id, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    and ``judged_by`` (``rule`` or ``trees``). Trees learn from at most
    ``max_examples`` of the URLs that rules decide. If these all have one verdict,
    other URLs get it too; without any, they are allowed. A null URL, or one
    without ``://``, has an empty host and path. Repeated rows are judged alike, an
    empty table stays empty, and other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, value in rules.items():
        verdict = F.when(F.col("rule") == rule, value).otherwise(verdict)
    urls = stored(_lexical(urls.withColumn("label", (verdict == "block").cast("long"))), "url-features")
    examples = urls.where("label is not null")
    seen = {row["label"] for row in examples.select("label").distinct().collect()}
    if len(seen) == 2:
        urls = stored(_with_endings(urls, examples).select("id", "url", "host", "path", "rule", "label", *FEATURES), "url-statistics")
        drawn = urls.where("label is not null").orderBy(F.xxhash64("url"), "id").limit(max_examples)
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=TREE_DEPTH, seed=1)
        model = trees.fit(assembler.transform(stored(drawn.select("label", *FEATURES), "url-examples")))
        guess = F.col("prediction") == 1
        urls = model.transform(assembler.transform(urls))
    else:
        guess = F.lit(seen == {1})
    blocked = F.coalesce(F.col("label") == 1, guess)
    return urls.select(F.col("id").alias(id_col), "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"),
                       F.when(F.col("rule").isNull(), "trees").otherwise("rule").alias("judged_by"))


def page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts for the URLs of the pages table."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"))
