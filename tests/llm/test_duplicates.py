"""Exact and near de-duplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import Row

from cadenza.llm.components import connected_components
from cadenza.llm.exact_dedup import drop_copies, find_copies
from cadenza.llm.near_dedup import drop_near_copies, find_near_copies, near_pairs, simhash


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("fan_in", [2, 64])
def test_equal_texts_keep_the_smallest_id(documents, odd_rows, fan_in):
    found = find_copies(documents(odd_rows).repartition(5), fan_in).collect()
    groups = {}
    for i, t in odd_rows:
        groups.setdefault(normal(t), []).append(i)
    want = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, first, len(ids), digest) for i in ids]
    assert sorted(map(str, [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found])) == sorted(map(str, want))
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_copies_keeps_whole_rows(documents, odd_rows):
    table = documents(odd_rows)
    kept = drop_copies(table)
    assert kept.columns == table.columns
    rows = kept.collect()
    assert sorted(normal(r.text) for r in rows) == sorted({normal(t) for _, t in odd_rows})
    assert all(r.row == f"row {r.doc_id}" and r.score == 0.5 and r.kept == 3 for r in rows)


def slow_simhash(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_rows):
    for _, text in odd_rows:
        assert simhash(text or "") & (1 << 64) - 1 == slow_simhash(text)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_near_pairs_misses_none(spark, max_bits):
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(20)]
    prints = {0, (1 << 64) - 1} | set(centres)
    for centre in centres[:6]:  # dense clouds around some fingerprints
        prints |= {centre ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(60)}
    # A full list: all values of one byte.
    prints |= {centres[7] & ~0xFF | low for low in range(256)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    found = near_pairs(spark.createDataFrame([(p,) for p in signed], "print long"), max_bits).collect()
    assert {(r.a, r.b) for r in found} == want and len(found) == len(want)


def test_components_of_chains_and_stars(spark):
    order = list(range(100))
    random.Random(3).shuffle(order)
    links = list(zip(order, order[1:], strict=False)) + [(200, n) for n in range(201, 240)] + [(300, 300), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {n: 0 for n in range(100)} | {n: 200 for n in range(200, 240)}
    assert {r.node: r.root for r in found} == want and len(found) == len(want)


def test_near_copies_share_a_component(documents, odd_rows):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [*(r for r in odd_rows if r[1] != odd_rows[8][1]), (2, long), (40, long + " end"), (41, long.upper()), (42, long.replace("word7 ", "other "))]
    found = find_near_copies(documents(rows)).collect()
    assert len(found) == len(rows)
    component = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert component[40] == component[41] == component[42] == component[2] == 2
    assert component[7] == component[8] == component[9] == 7
    assert component[3] == component[5] == 3
    kept = drop_near_copies(documents(rows)).collect()
    assert isinstance(kept[0], Row) and len(kept) == len({r.component_id for r in found})
    assert {r.doc_id for r in kept} == set(component.values())


def test_empty_tables(documents):
    assert drop_copies(documents([])).count() == 0
    assert drop_near_copies(documents([])).count() == 0
    assert find_copies(documents([])).count() == 0
