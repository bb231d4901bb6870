"""Accept or reject URLs by two character language models, in built-in expressions only.

URLs that rules decide show what accepted and rejected ones look like. A model of
each kind gives the probability of every character after up to ``ORDER`` earlier
ones; contexts that were seen too rarely fall back to shorter ones (Witten-Bell
smoothing). A URL is judged by how much likelier one model makes it than the other.

Both models are stored as one table of weights of short strings: the logarithm of
a URL's likelihood ratio is the sum of the weights of all strings in it. So scoring
is one join and one sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.session import materialize

ORDER = 4  # characters of context, at most
# Strings that make up less of the URLs than this are left to shorter contexts. At most
# 50,000 strings of each length and kind remain, so the table of weights can be broadcast.
MIN_SHARE = 1 / 50_000
_START, _END = "\u0002", "\u0003"
_WINDOW = 1000  # characters of a URL that are cut into strings together
_ALPHABET = 256  # characters assumed equally likely where nothing is known


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    rest = F.when(F.locate("://", text) > 0, F.regexp_replace(text, "(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (host and path, such as ``example.net/en/``) that fits, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    fits = []
    for rule in longest_first:
        rule_host, slash, rest = rule.partition("/")
        same_site = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(same_site & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _strings(url: Column) -> Column:
    """All strings of up to ``ORDER`` + 1 characters of a URL between its start and end marks, with repeats."""
    marked = F.concat(F.lit(_START), F.translate(F.coalesce(url, F.lit("")), _START + _END, ""), F.lit(_END))
    firsts = F.sequence(F.lit(0), F.floor((F.length(marked) - 1) / _WINDOW).cast("int"))
    windows = F.transform(firsts, lambda w: F.substring(marked, w * _WINDOW + 1, F.lit(_WINDOW + ORDER)))
    return F.flatten(F.transform(windows, _windows_strings))


def _windows_strings(window: Column) -> Column:
    """Strings that start in the first ``_WINDOW`` characters of a window; the rest is there to complete them."""
    starts = F.sequence(F.lit(1), F.least(F.length(window), F.lit(_WINDOW)))
    sizes = F.array(*[F.lit(n) for n in range(1, ORDER + 2)])
    return F.flatten(F.transform(starts, lambda i: F.transform(
        F.filter(sizes, lambda n: i + n - 1 <= F.length(window)), lambda n: F.substring(window, i, n))))


def string_weights(urls: DataFrame) -> DataFrame:
    """Weights of short strings, learned from ``urls`` (``url`` and ``accepted``): ``string``, ``weight``.

    The weights of all strings of a URL add up to the logarithm of how much
    likelier it is as an accepted than as a rejected one, but for a constant per character.
    """
    seen = urls.select("accepted", F.explode(_strings(F.col("url"))).alias("string")).groupBy("accepted", "string").agg(F.count("*").alias("n"))
    seen = materialize(seen, "url-strings")
    total = seen.where(F.length("string") == 1).where(F.col("string") != _START).groupBy("accepted").agg(F.sum("n").alias("total"))
    kept = seen.join(F.broadcast(total), "accepted").where(F.col("n") >= F.col("total") * MIN_SHARE)
    context = F.expr("left(string, length(string) - 1)")
    followers = kept.where(F.col("string") != _START).groupBy("accepted", context.alias("string")).agg(
        F.count("*").alias("kinds"), F.sum("n").alias("followed"), F.max("total").alias("total")
    )
    # Every context's own count is that of its occurrences; the empty one occurs before every character.
    contexts = followers.join(kept.select("accepted", "string", "n"), ["accepted", "string"], "left").select(
        "accepted", F.col("string").alias("context"),
        (F.coalesce("n", "total") + F.col("kinds")).alias("mass"),
        ((F.coalesce("n", "total") - F.col("followed") + F.col("kinds")) / (F.coalesce("n", "total") + F.col("kinds"))).alias("escape"),
    )
    contexts = materialize(contexts, "url-contexts")
    shares = materialize(
        kept.where(F.col("string") != _START).withColumn("context", context).join(F.broadcast(contexts), ["accepted", "context"])
        .select("accepted", "string", (F.col("n") / F.col("mass")).alias("share"), "escape"),
        "url-string-shares",
    )
    # The probability of a string's last character mixes the shares of all its endings, the shortest first.
    endings = shares.select("accepted", "string", F.explode(F.expr("transform(sequence(1, length(string)), k -> right(string, k))")).alias("ending"))
    ending = shares.select("accepted", F.col("string").alias("ending"), F.struct(F.length("string").alias("size"), "share", "escape").alias("part"))
    mixed = lambda parts: F.aggregate(parts, F.lit(1.0 / _ALPHABET), lambda p, x: x["share"] + x["escape"] * p)
    likely = endings.join(F.broadcast(ending), ["accepted", "ending"]).groupBy("accepted", "string").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    gain = F.log(mixed(F.col("parts")) / mixed(F.slice("parts", F.lit(1), F.size("parts") - 1))) - F.log(F.element_at("parts", -1)["escape"])
    weights = likely.select("accepted", "string", gain.alias("weight")).unionByName(
        # Where a context is known, its escape share applies, unless the following character is known there too.
        contexts.where("context != ''").select("accepted", F.col("context").alias("string"), F.log("escape").alias("weight"))
    )
    return weights.groupBy("string").agg(F.sum(F.when(F.col("accepted"), F.col("weight")).otherwise(-F.col("weight"))).alias("weight"))


def scored(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """``urls`` with the ``score`` of every ``url``: the logarithm of its likelihood ratio per character.

    Strings carry only hashes of their URL, so that a long URL isn't copied to each
    of them. Repeated URLs add the same to both sums and keep their score.
    """
    keys = ["_hash", "_check"]
    keyed = urls.withColumns({"_hash": F.xxhash64("url"), "_check": F.hash("url")})
    strings = keyed.select(*keys, F.explode(_strings(F.col("url"))).alias("string")).join(F.broadcast(weights), "string", "left")
    characters = F.count_if((F.length("string") == 1) & (F.col("string") != _START))
    scores = strings.groupBy(*keys).agg((F.coalesce(F.sum("weight"), F.lit(0.0)) / characters).alias("score"))
    return keyed.join(scores, keys).drop(*keys)


def best_threshold(scores: DataFrame) -> float:
    """The score that best separates rows that are ``accepted`` from the rest, both kinds weighing the same; 0 without both.

    It lies in the middle between the scores next to it.
    """
    bins = scores.groupBy(F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), F.col("score"))), 2).alias("score")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    # At most 4,001 bins, whatever the number of rows.
    table = sorted(tuple(r) for r in bins.collect())
    accepted, rejected = sum(r[1] for r in table), sum(r[2] for r in table)
    if not accepted or not rejected:
        return 0.0
    # Rejecting everything up to a bin: the share of rejected rows caught less that of accepted ones lost.
    gains, gain = [(0.0, table[0][0])], 0.0
    for i, (score, good, bad) in enumerate(table):
        gain += bad / rejected - good / accepted
        gains.append((round(gain, 12), (score + table[min(i + 1, len(table) - 1)][0]) / 2))
    return max(gains)[1]


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict on every URL: ``page_id``, ``host``, ``path``, ``rule``, ``score``, ``verdict`` (allow or block).

    ``rules`` maps a host and path, such as ``example.net/en/``, to a verdict; the
    longest rule that fits decides, and ``score`` is then 0. All other URLs are
    judged by models learned from those that rules decide: three quarters train
    the models, the rest sets the threshold. Without both accepted and rejected
    URLs to learn from, the others are allowed. Null URLs are judged like empty
    ones. Each row is judged on its own, repeated rows and rows without an id
    too. An empty table gives no rows.
    """
    host, path = host_and_path()
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url).cast("string").alias("url"))
    rows = rows.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruling = lambda rule: F.coalesce(*[F.when(rule == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    known = rows.where("rule is not null").select("url", (ruling(F.col("rule")) == "allow").alias("accepted"))
    calibrates = F.crc32("url") % 4 == 0
    weights = materialize(string_weights(known.where(~calibrates)), "url-weights")
    kinds = known.where(~calibrates).agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).first()
    threshold = best_threshold(scored(known.where(calibrates), weights)) if all(kinds) else float("-inf")
    ruled = rows.where("rule is not null").select("*", F.lit(0.0).alias("score"), ruling(F.col("rule")).alias("verdict"))
    by_model = F.when(F.col("score") > threshold, "allow").otherwise("block")
    judged = scored(rows.where("rule is null"), weights).withColumn("verdict", by_model)
    return ruled.unionByName(judged).select("page_id", "host", "path", "rule", "score", "verdict")
