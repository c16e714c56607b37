"""The positional index against a direct search of every window."""

from __future__ import annotations

import random
import re

import pytest

from cadenza.llm import decontaminate
from cadenza.llm.decontaminate import contamination, drop_contaminated, find_passages

BENCHMARK = "item_id long, text string, score int"


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def search(rows, items, window):
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1)) if own and item is not None else ():
            windows.setdefault(tuple(own[i : i + window]), set()).add(str(item))
    found = []
    for doc, text in rows:
        own, hit, named = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if items_there := windows.get(tuple(own[i : i + n])):
                    named |= items_there
                    hit |= set(range(i, i + n))
        found.append((doc, len(own), len(hit), sorted(named)))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def case(odd_rows):
    draw = random.Random(11)
    letters = [draw.choice("abcdé") for _ in range(4000)]
    items = [(i, " ".join(letters[k : k + n])) for i, (k, n) in enumerate([(0, 12), (50, 6), (300, 30), (55, 2), (900, 1)])]
    items += [(7, None), (8, " .. "), (9, "One"), (None, "a b"), (2, items[2][1]), (10, "ÜNÏ-x"), (11, "tail")]
    texts = [" ".join(letters[k : k + draw.randrange(60)]).upper() for k in range(0, 4000, 97)]
    rows = odd_rows + list(enumerate(texts, 100)) + [(990, items[2][1].replace(" ", ", ")), (991, "a " * 300)]
    return rows, items


@pytest.mark.parametrize("block, candidates", [(200_000, 2_000_000), (9, 50)])
def test_finds_every_window(spark, documents, case, monkeypatch, block, candidates):
    rows, items = case
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    monkeypatch.setattr(decontaminate, "CANDIDATES", candidates)
    benchmark = spark.createDataFrame([(*item, 1) for item in items], BENCHMARK)
    found = contamination(documents(rows).repartition(2), benchmark, window=10).collect()
    assert sorted([tuple(r) for r in found], key=str) == search(rows, items, 10)


def test_proximity_allows_words_near_their_places(spark, documents):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta", 0)], BENCHMARK)
    rows = [(1, "x alpha beta gamma delta y"), (2, "alpha new beta gamma delta"), (3, "alpha x x x x beta gamma delta")]
    exact = find_passages(documents(rows), benchmark, window=4)[1]
    near = find_passages(documents(rows), benchmark, window=4, slop=1)[1]
    assert {r.doc_id for r in exact.collect()} == {1}
    assert {r.doc_id for r in near.collect()} == {1, 2}


def test_clean_documents_stay_whole(spark, documents, odd_rows):
    benchmark = spark.createDataFrame([(1, "two spaces and", 0), (2, "", 0)], BENCHMARK)
    table = documents(odd_rows)
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in table.collect() if "Two" not in (r.text or ""))


def test_empty_tables(spark, documents, odd_rows):
    nothing = spark.createDataFrame([], BENCHMARK)
    assert drop_contaminated(documents(odd_rows), nothing).count() == len(odd_rows)
    assert {r.n_hit for r in contamination(documents(odd_rows), nothing).collect()} == {0}
    assert contamination(documents([]), nothing).count() == 0
