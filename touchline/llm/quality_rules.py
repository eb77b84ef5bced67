"""Quality rules as a short-circuit cascade of column expressions.

A document fails if any rule rejects it, so rules that reject much for little work should run first. Each
rule's cost and the share it rejects are measured on a sample; the rules are then chained in order of rejection
per cost, and Spark evaluates a rule only for documents that passed those before it. The order changes the
work, never the verdict.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import column
from touchline.llm.components import stored

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
#: Conditions that reject a document, over the columns of ``measures`` and the text.
RULES = {
    "symbols": "100 * n_symbols > 8 * word_chars",
    "repeated_lines": "n_dup_lines > 3 and 100 * n_dup_lines > 50 * size(split(text, '\n'))",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "shouting": r"100 * length(regexp_replace(text, '[^A-Z]', '')) > 40 * word_chars",
    "exclamations": r"100 * regexp_count(text, '!!') > 30 * n_words",
}
#: Documents (on average) on which costs and rejections are measured.
SAMPLE = 2000
#: The least seconds over the sample that count as a rule's cost; less can't be told from Spark's own work.
LEAST = 0.05
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add word and repetition counts of each whole text; a null text counts as empty.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters of ``#*$%&|<>``); ``n_dup_lines``
    (lines with a word that equal an earlier line); ``n_repeat_words`` (words in a window of three words that
    stands in the text twice or more). They replace columns of the same names.
    """
    names = MEASURES
    docs = docs.drop(*names)
    row, text = F.struct(*map(column, docs.columns)).alias("row"), F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(row, text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"), lines.alias("lines"))

    def window(at: Column) -> Column:
        return F.xxhash64(F.get("words", at), F.get("words", at + 1), F.get("words", at + 2))

    starts = F.when(F.size("words") > 2, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, window).alias("windows"),
    )
    # Only texts in which some window repeats have their windows sorted.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.array_sort(F.transform("windows", lambda w, at: F.struct(w.alias("w"), at.alias("at"))))
    kept = ["row", *names[:4]]
    placed = counted.select(*kept, F.when(repeats, placed).alias("placed"))

    def repeated(one: Column, at: Column) -> Column:
        before = F.when(at > 0, F.get("placed", at - 1)["w"])
        return F.coalesce(before == one["w"], F.lit(False)) | F.coalesce(F.get("placed", at + 1)["w"] == one["w"], F.lit(False))

    starts = F.array_sort(F.transform(F.filter("placed", repeated), lambda one: one["at"])).alias("starts")
    found = placed.select(*kept, starts)
    # A window adds the words up to the next repeated window, three at most.
    own = F.transform("starts", lambda start, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - start, F.lit(3))))
    total = F.aggregate(own, F.lit(0), lambda sum_, n: sum_ + n)
    return found.select("row.*", *names[:4], F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def _seconds(rows: DataFrame, condition: str) -> float:
    """How long a condition takes over all rows, without the first run, which compiles it."""
    job, times = rows.agg(F.count_if(F.expr(condition))), []
    for _ in range(3):
        began = time.perf_counter()
        job.first()
        times.append(time.perf_counter() - began)
    return min(times[1:])


def order_rules(docs: DataFrame, rules: dict[str, str], sample: int = SAMPLE) -> list[str]:
    """Rule names by rejections per second on a sample of ``docs`` (with a column ``text``), best first.

    A rule's cost is its time beyond that of an empty rule, in steps of a factor of two, so that small differences
    between runs don't change the order. Rules of equal worth are ordered by name.
    """
    count = docs.count()
    if not count:
        return sorted(rules)
    some = stored(measures(docs.sample(min(1.0, sample / count), seed=1)), "rule-sample")
    rejected = some.agg(*[F.count_if(F.expr(rule)) for rule in rules.values()]).first() if rules else []
    empty = _seconds(some, "n_words < 0")
    worth = {}
    for (name, rule), n in zip(rules.items(), rejected, strict=True):
        cost = max(LEAST, _seconds(some, rule) - empty)
        worth[name] = (n + 0.5) / 2 ** round(math.log2(cost / LEAST))
    return sorted(rules, key=lambda name: (-worth[name], name))


def apply_rules(docs: DataFrame, first: str = "false", rules: dict[str, str] | None = None, text_column: str = "text") -> DataFrame:
    """Add ``measures`` and ``failed_rule``, the first rule of the cascade that rejects the document, or null.

    ``first`` is a condition that rejects before all rules (as ``first``); ``rules`` maps names to conditions over
    the measures and ``text`` (``RULES`` if not given), which stands for ``text_column``. A condition that is null
    doesn't reject. The new columns replace any of the same names; repeated rows are judged alike and all stay.
    """
    rules = RULES if rules is None else rules
    docs = docs.drop(*MEASURES, "failed_rule")
    texts = docs.select(F.struct(*map(column, docs.columns)).alias("whole"), column(text_column).alias("text"))
    cascade = F.when(F.expr(first), "first")
    for name in order_rules(texts.select("text"), rules):
        cascade = cascade.when(F.expr(rules[name]), name)
    return measures(texts).withColumn("failed_rule", cascade).select("whole.*", *MEASURES, "failed_rule")
