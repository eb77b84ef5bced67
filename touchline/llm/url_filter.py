"""URL filter: rules where they apply, else the ratio of two character language models.

One model describes accepted URLs, one rejected URLs; both are learned from the URLs that rules decide. They
are Markov models of variable order: the chance of a character after the last four is smoothed with that after
the last three, and so on. A URL is judged by the mean difference of its log-likelihoods per character, against
the threshold that best separates the URLs with known verdicts that the models didn't learn from.

The models are tables of exact counts that grow with the input and stay on the cluster. URLs are dealt into small
blocks; a block asks for the value of each run of characters once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.components import stored
from touchline.llm.words import text_bytes

ORDER = 4
#: How strongly a shorter context counts, in characters seen.
SMOOTHING = 2.0
#: One in so many URLs with a known verdict sets the threshold instead of teaching the models.
HELD_OUT = 5
#: Bytes of URLs in a block.
BLOCK = 2_000_000
_BINS, _RANGE = 2000, 5.0


def _runs(urls: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: its URL, and the byte after the ORDER bytes before it as one number, the byte itself lowest."""
    data, offsets = text_bytes(urls)
    owner = np.repeat(np.arange(len(urls)), np.diff(offsets))
    place = np.arange(len(data)) - offsets[:-1][owner]
    run = np.zeros(len(data), np.int64)
    for k in range(ORDER + 1):
        run |= np.where(place >= k, np.roll(data, k), 0).astype(np.int64) << 8 * k
    return owner, run


def _count(block: pa.Table) -> pa.Table:
    """The different runs of a block, and how often rejected and accepted URLs that teach hold them."""
    owner, run = _runs(block["url"])
    kinds, at = np.unique(run, return_inverse=True)
    teaches = block["teaches"].to_numpy()[owner]
    sums = [np.bincount(at[teaches == kind], minlength=len(kinds)) for kind in (0, 1)]
    return pa.table([pa.repeat(block["block"][0], len(kinds)), pa.array(kinds), *map(pa.array, sums)], ["block", "run", "n0", "n1"])


def _score(block: pa.Table, values: pa.Table) -> pa.Table:
    """Each URL of a block with the mean value of its runs."""
    owner, run = _runs(block["url"])
    values = values.sort_by("run")
    value = values["value"].to_numpy()[np.searchsorted(values["run"].to_numpy(), run)]
    score = np.bincount(owner, value, len(block)) / np.maximum(1, np.bincount(owner, minlength=len(block)))
    return block.select(["url", "accepted", "teaches"]).append_column("score", pa.array(score))


def run_values(counts: DataFrame) -> DataFrame:
    """The log ratio of the chances of each run's last byte, accepted to rejected, from counts of runs (run, n0, n1).

    From the empty context to the longest, a chance is the share of the byte after that context, smoothed with the
    chance after the context without its first byte. A context is followed by 256 different bytes at most.
    """
    lower = None
    for k in range(ORDER + 1):
        level = counts.groupBy(F.col("run").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        context = Window.partitionBy(F.shiftright("key", 8))
        level = level.withColumns({f"all{c}": F.sum(f"n{c}").over(context) for c in (0, 1)})
        if lower is None:
            level = level.withColumns({f"lower{c}": F.lit(1 / 256) for c in (0, 1)})
        else:
            level = level.withColumn("rest", F.col("key").bitwiseAND((1 << 8 * k) - 1)).join(lower, "rest")
        chances = [((F.col(f"n{c}") + SMOOTHING * F.col(f"lower{c}")) / (F.col(f"all{c}") + SMOOTHING)).alias(f"lower{c}") for c in (0, 1)]
        lower = level.select(F.col("key").alias("rest"), *chances)
    return lower.select(F.col("rest").alias("run"), F.log(F.col("lower1") / F.col("lower0")).alias("value"))


def score_urls(urls: DataFrame) -> DataFrame:
    """Score each different URL of ``urls`` (``url``, ``accepted``: boolean or null) that isn't null or empty.

    Returns ``url``, ``accepted``, ``teaches`` (1 or 0 if the model of accepted or rejected URLs learned from it, else -1)
    and ``score``: higher is likelier accepted. Repeated URLs count once.
    """
    known = urls.where("url <> ''").groupBy("url").agg(F.max("accepted").alias("accepted"))
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    teaches = F.when(F.col("accepted").isNull() | held, -1).otherwise(F.col("accepted").cast("int"))
    known = stored(known.withColumn("teaches", teaches), "urls")
    blocks = (known.agg(F.sum(F.octet_length("url").cast("long"))).first()[0] or 0) // BLOCK + 1
    dealt = known.withColumn("block", F.pmod(F.xxhash64("url", F.lit(1)), F.lit(blocks)))
    counts = stored(dealt.groupBy("block").applyInArrow(_count, "block long, run long, n0 long, n1 long"), "url-runs")
    totals = stored(counts.groupBy("run").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "url-run-totals")
    values = counts.select("block", "run").join(run_values(totals), "run")
    scored = dealt.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(_score, "url string, accepted boolean, teaches int, score double")
    return stored(scored, "url-scores")


def best_threshold(scored: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs among those held out, each class weighing the same.

    0 if one of the classes is missing there.
    """
    place = F.floor((F.col("score") + _RANGE) / (2 * _RANGE) * _BINS)
    held = scored.where("accepted is not null and teaches = -1")
    bins = np.zeros((2, _BINS))
    for accepted, at, n in held.groupBy("accepted", F.greatest(F.lit(0), F.least(F.lit(_BINS - 1), place))).count().collect():
        bins[int(accepted), at] = n
    if not bins.any(axis=1).all():
        return 0.0
    share = np.cumsum(bins, axis=1) / bins.sum(axis=1, keepdims=True)
    right = share[0] - share[1]
    best = np.flatnonzero(right >= right.max() - 1e-9)
    return float((best.mean() + 1) / _BINS * 2 * _RANGE - _RANGE)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z folded) and path of a URL; both empty for a null or one without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: dict[str, str], url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` to each row.

    ``rules`` maps a host and path beginning, like ``example.net/en/``, to its verdict. A rule holds for its host
    and all subdomains; the longest that fits decides. Other URLs are judged by the language models, learned from
    those that rules decide; a URL without a character to judge scores 0. The five columns replace any of the same names.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "score")
    host, path = url_parts(F.col(url_column))
    parts = pages.withColumns({"host": host, "path": path})
    rule = F.lit(None).cast("string")
    for own in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = own.partition("/")
        fits = ((F.col("host") == rule_host) | F.col("host").endswith("." + rule_host)) & F.col("path").startswith(slash + rule_path)
        rule = F.when(fits, own).otherwise(rule)
    ruled = parts.withColumn("rule", rule)
    known = F.when(F.col("rule").isin([r for r, verdict in rules.items() if verdict == "allow"]), True).when(F.col("rule").isNotNull(), False)
    ruled = ruled.withColumn("known", known)
    scored = score_urls(ruled.select(F.col(url_column).alias("url"), F.col("known").alias("accepted")))
    threshold = best_threshold(scored)
    judged = ruled.join(scored.select(F.col("url").alias("scored_url"), "score"), F.col(url_column) == F.col("scored_url"), "left").fillna(0.0, ["score"])
    allowed = F.coalesce("known", F.col("score") >= threshold)
    return judged.withColumn("verdict", F.when(allowed, "allow").otherwise("block")).drop("known", "scored_url")
