"""Each job on training text as a whole, against plain Python on a small stored table with odd rows."""

from __future__ import annotations

import os
import re
import tempfile
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cadenza.llm.decontaminate import benchmark_contamination
from cadenza.llm.encoding import default_tokenizer
from cadenza.llm.exact_dedup import document_copies
from cadenza.llm.near_dedup import near_copies
from cadenza.llm.packing import packed_documents
from cadenza.llm.token_store import stored_token_checksums


@pytest.fixture(scope="module")
def stored(spark, documents, odd_rows):
    """A data folder, its documents by id, and its benchmark items.  All texts are made up for the test."""
    texts = [text for _, text in odd_rows]
    texts += ["spring water carries branches past the garden where two small children count boats until the evening"]
    texts += [" ".join(f"word{i % 7}" for i in range(n)) for n in (1, 2, 3, 4, 40, 40)] + ["a b c", "A  B\tC", "x <|endoftext|> y"]
    rows = dict(enumerate(texts, 40))
    items = {3: "spring the water carries branches past the garden where two children count boats until the evening", 5: "One", 12: texts[0]}
    folder = tempfile.mkdtemp(prefix="jobs-on-text-")
    documents(list(rows.items())).repartition(12).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, items


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_exact_copies(spark, stored):
    folder, rows, _ = stored
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in rows.items()}
    size, first = Counter(plain.values()), {text: i for i, text in sorted(plain.items(), reverse=True)}
    found = by_id(document_copies(spark, folder))
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in found.items()} == {
        i: (first[text], size[text], first[text] == i, sha256(text.encode()).hexdigest()) for i, text in plain.items()
    }


def test_benchmark_passages(spark, stored):
    folder, rows, items = stored

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    found = by_id(benchmark_contamination(spark, folder))
    assert found.keys() == rows.keys()
    for i, text in rows.items():
        own, hit, named = words(text), set(), set()
        for item, passage in items.items():
            wanted = words(passage)
            n = min(10, len(wanted))
            windows = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)}
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    named.add(str(item))
                    hit |= set(range(k, k + n))
        digest = sha256(",".join(sorted(named)).encode()).hexdigest()
        got = found[i]
        assert (got.n_words, got.n_hit, got.n_items, got.items_sha256, got.contaminated) == (
            len(own), len(hit), len(named), digest, bool(hit)
        )
        assert named <= set(got.near_items)
    # One word was put in and one left out, so that no ten words in a row agree with item 3.
    moved = next(i for i, text in rows.items() if text and text.startswith("spring water"))
    assert "3" in found[moved].near_items


def test_near_copies(spark, stored):
    folder, rows, _ = stored
    prints = {}
    for i, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = by_id(near_copies(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{prints[i]:016x}", component[i]) for i in prints
    }


@pytest.fixture(scope="module")
def ids(stored):
    """Ids of each document by a plain call of the tokenizers library, closed by id 0."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for i, text in stored[1].items()}


def test_stored_tokens(spark, stored, ids):
    found = by_id(stored_token_checksums(spark, stored[0]))
    start = 0
    for i in sorted(ids):
        got = found[i]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids[i]), zlib.crc32(ids[i].tobytes()))
        start += len(ids[i])


def test_packed_pieces(spark, stored, ids):
    pieces = packed_documents(spark, stored[0]).collect()
    for i, own in ids.items():
        parts = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert sum(p.length for p in parts) == len(own) == parts[0].doc_tokens
        assert all(p.ids_crc32 == zlib.crc32(own[p.start : p.start + p.length].tobytes()) for p in parts)
    for sequence in {p.sequence_id for p in pieces}:
        parts = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert sum(p.length for p in parts) <= 1024
