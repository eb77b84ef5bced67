import random
import re

import pytest

from touchline.llm.substring_dedup import levels, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(rows, window):
    """Every window compared with all earlier ones."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        out[doc] = (len(words), [w for i, w in enumerate(words) if i not in gone])
    return out


def test_levels_double_up_to_the_window():
    assert levels(20, 5) == [5, 10, 20]
    assert levels(7, 2) == [2, 4, 7]


@pytest.mark.parametrize("window,first", [(20, 5), (6, 6), (7, 2)])
def test_matches_a_search_of_all_windows(spark, window, first):
    rng = random.Random(window)
    words = [f"w{i}é" for i in range(60)] + ["a", "averyverylongword"]
    passages = [" ".join(rng.choices(words, k=rng.randint(window - 2, 3 * window))) for _ in range(8)]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "same " * 90), (5, "same " * 30)]
    for doc in range(6, 150):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages))
        rows.append((doc, rng.choice(["\n", " ", "  "]).join(parts)))
    rows += [(doc + 1000, text) for doc, text in rows[60:70]]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window, first).collect()
    expected = kept_words(rows, window)
    assert len(found) == len(rows)
    for r in found:
        n, kept = expected[r.doc_id]
        assert (r.n_words, r.n_removed, WORD.findall(r.text or "")) == (n, n - len(kept), kept)
        assert (r.text is None) == (r.doc_id == 1)


def test_untouched_text_and_other_columns_stay(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(2, f" x\n{passage}  y ", "b", 7), (1, f"{passage}\n\nend", None, 8), (3, "a  b\n", "g", None), (None, passage, "n", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string, n_removed int")
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert found[1].text == f"{passage}\n\nend" and found[1].n_removed == 0
    assert found[2].text == " x\ny " and found[2].n_removed == 25 and found[2].group == "b"
    assert found[3].text == "a  b\n"
    assert found[None].text == ""


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
