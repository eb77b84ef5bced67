import random
import re

from touchline.llm.quality_rules import RULES, apply_rules, measures, order_rules


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_measures_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x " * 50, "a\n\na\n a\na", "é|日 <b>\x0b#\x85 z", "a b c\r\na b c"]
    texts += [rng.choice([" ", "\n", "  "]).join(rng.choices(["a", "b", "ß", "d%", "longer"], k=rng.randint(0, 40))) for _ in range(200)]
    rows = [(k, text, k) for k, text in enumerate(texts)]
    found = measures(spark.createDataFrame(rows, "doc_id long, text string, n_words long")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected(row.text), repr(row.text)


def test_verdict_does_not_depend_on_the_order(spark):
    texts = ["plain words stand here", "LOUD WORDS!! ALL!! THE!! WAY!!", "a%%% b*** c$$$", "q\n" * 12, None, "i a o"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first = {r.doc_id: r.failed_rule is None for r in apply_rules(docs).collect()}
    back = {r.doc_id: r.failed_rule is None for r in apply_rules(docs, rules=dict(reversed(RULES.items()))).collect()}
    assert first == back == {0: True, 1: False, 2: False, 3: False, 4: True, 5: False}
    assert {r.failed_rule for r in apply_rules(docs, "n_words < 100").collect()} == {"first"}


def test_rules_that_reject_more_come_first(spark):
    table = spark.createDataFrame([(k, "a b c") for k in range(300)], "doc_id long, text string")
    assert order_rules(table, {"never": "n_words > 5", "always": "n_words = 3"}) == ["always", "never"]
    assert apply_rules(table.limit(0)).count() == 0


def test_cheaper_rules_come_first(spark):
    table = spark.createDataFrame([(k, "some words that stand here " * 800) for k in range(1000)], "doc_id long, text string")
    slow = "length(regexp_replace(text, '[aeiou]', '')) > 3"
    assert order_rules(table, {"a slow rule": slow, "quick": "n_words > 3"}) == ["quick", "a slow rule"]
    assert order_rules(table, {"b": "n_words > 3", "a": "n_words > 2"}) == ["a", "b"]


def test_other_text_columns_and_odd_names(spark):
    rows = [("plain words stand here", "LOUD WORDS ALL THE WAY", 1)]
    table = spark.createDataFrame(rows, "text string, body string, `a.b` int")
    for name, failed in (("text", None), ("body", "shouting")):
        found = apply_rules(table, text_column=name).first()
        assert (found.text, found.body, found["a.b"], found.failed_rule) == (*rows[0], failed)
