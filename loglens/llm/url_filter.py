"""Judge urls by given rules first, then by associations mined from labelled urls.

FP-growth finds combinations of url tokens that go with a bad label often
enough (support) and reliably enough (confidence).  The urls that given rules
judge are labelled examples: what several rules agree on is carried over to the
urls that none of them fits.  Matching uses an inverted index: each mined rule
is filed under its rarest token, a url looks up its own tokens, and a found rule
fits if the url has all its tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import broadcast_if_small, cut_lineage

BAD = "label:bad"
#: Mined rules that are broadcast; with more, the join by token is shuffled.
BROADCAST_RULES = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://`` or url."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the words of the host, also those around a hyphen, and of the path, each marked as such."""
    words = lambda text, kind, pattern: F.transform(
        F.filter(F.split(text, pattern), lambda w: w != ""), lambda w: F.concat(F.lit(kind), w))
    return F.array_distinct(F.concat(words(host, "host:", "[.-]"), words(F.lower(path), "path:", "[^\\p{L}\\p{N}]+")))


def given_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host and path prefix, like ``example.com/en/``) that fits, else null.

    A rule fits its host and all subdomains.  ``rules`` is a short list that a person wrote.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        same = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(same & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def labelled_by_rules(pages: DataFrame, block: list[str], allow: list[str]) -> DataFrame:
    """The urls of ``pages`` that a given rule judges: url, bad (whether it blocks them), origin (the rule)."""
    judged = pages.select("url", given_rule(url_host(F.col("url")), url_path(F.col("url")), [*block, *allow]).alias("origin"))
    return judged.where("origin IS NOT NULL").select("url", F.col("origin").isin(block).alias("bad"), "origin")


def mine_url_rules(
    labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.7, min_examples: int = 20
) -> DataFrame:
    """Token combinations that predict a bad label; ``labelled`` has columns url and bad, and may have origin.

    A rule needs a share of ``min_support`` of the labelled urls and ``min_examples``
    of them, so that a few urls prove nothing in a small table either.  Where labels name
    their origin, the bad urls behind a rule must have two origins at least: what is
    known from one origin alone only repeats it.
    Columns: tokens, confidence, support, key (the rarest token).  Rows without a url
    or a label teach nothing; without labelled urls there are no rules.
    """
    tokens = url_tokens(url_host(F.col("url")), url_path(F.col("url")))
    by_origin = "origin" in labelled.columns
    baskets = cut_lineage(
        labelled.where("url IS NOT NULL AND bad IS NOT NULL").select(
            F.col("origin") if by_origin else F.lit(None).cast("string").alias("origin"), F.concat(tokens, F.when(F.col("bad").cast("boolean"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items")))
    none = "tokens array<string>, confidence double, support double, key string"
    examples = baskets.count()
    if examples < min_examples:
        return labelled.sparkSession.createDataFrame([], none)
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, min_examples / examples), minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.array_contains("consequent", BAD)).select(
        F.col("antecedent").alias("tokens"), "confidence", "support")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("_token"), "freq")
    filed = cut_lineage(
        rules.withColumn("_token", F.explode("tokens"))
        .join(single, "_token")
        .groupBy("tokens", "confidence", "support")
        .agg(F.min(F.struct("freq", "_token"))["_token"].alias("key"))
    )
    if not by_origin:
        return filed
    bad = baskets.where(F.array_contains("items", BAD)).select("items", "origin", F.explode("items").alias("key"))
    behind = bad.join(broadcast_if_small(filed, BROADCAST_RULES), "key").where(F.size(F.array_except("tokens", "items")) == 0)
    origins = behind.groupBy("tokens").agg(F.min("origin").alias("_least"), F.max("origin").alias("_most"))
    return cut_lineage(filed.join(origins.where("_least != _most").select("tokens"), "tokens"))


def judge_urls(pages: DataFrame, mined: DataFrame, block: list[str], allow: list[str]) -> DataFrame:
    """``pages`` with host, path, rule, verdict (``allow`` or ``block``) and the mined rule behind it, if any.

    A given rule decides if one fits, the longest first.  Otherwise a url is blocked if
    all tokens of a mined rule are in it; of several, the most confident is named in
    mined_tokens and confidence.  Null urls and urls without ``://`` have an empty host
    and path and are allowed.  Every row comes back, repeated ones too; columns with the
    names of the new ones are replaced.  An empty table gives an empty result.
    """
    new = ("host", "path", "rule", "verdict", "mined_tokens", "confidence")
    own = [c for c in pages.columns if c.lower() not in new]
    read = pages.select(*own).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    # Equal urls are judged once, however many pages have them.
    urls = read.select("host", "path").distinct().withColumn("_tokens", url_tokens(F.col("host"), F.col("path")))
    index = broadcast_if_small(mined, BROADCAST_RULES)
    found = (
        urls.withColumn("key", F.explode("_tokens"))
        .join(index, "key")
        .where(F.size(F.array_except("tokens", "_tokens")) == 0)
        .groupBy(F.col("host").alias("_host"), F.col("path").alias("_path"))
        .agg(F.max(F.struct("confidence", "tokens")).alias("_best"))
    )
    action = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isin(allow), "allow")
    return (
        read.join(found, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
        .withColumn("rule", given_rule(F.col("host"), F.col("path"), [*block, *allow]))
        .withColumn("verdict", F.coalesce(action, F.when(F.col("_best").isNotNull(), "block").otherwise("allow")))
        .select(*own, "host", "path", "rule", "verdict", F.col("_best.tokens").alias("mined_tokens"), F.col("_best.confidence").alias("confidence"))
    )
