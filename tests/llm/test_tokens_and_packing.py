"""Encoding, the token store and packing against the tokenizer itself."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cadenza.llm.encoding import TextEncoder, default_tokenizer, slices, tokenizer_json, worker_encoder
from cadenza.llm.packing import assign, cost, pack_documents, pieces_of
from cadenza.llm.token_store import checksums, read_token_store, write_token_store


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_json(), memo_words=50)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab é 　\n\t\x1c\x0b.,'s1<|>", max_size=30)), max_size=6))
def test_encoding_by_words_equals_encoding_whole_texts(encoder, plain, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    ends = np.cumsum(lengths)
    assert [ids[e - n : e].tolist() for e, n in zip(ends, lengths, strict=True)] == [plain(t) for t in texts]


def test_first_words_stay_known(plain):
    own = TextEncoder(tokenizer_json(), memo_words=4)
    for texts in (["x the of and"], [" ".join(f"x{i}" for i in range(20))], ["y of the end"], ["z and of"]):
        assert own.encode(pa.array(texts))[0].tolist() == plain(texts[0])
        assert own.words.to_pylist()[:4] == ["", "x", "the", "of"]


def test_a_word_is_encoded_once_whatever_follows_it():
    own = TextEncoder(tokenizer_json())
    own.encode(pa.array(["of day, day. day! day's day\n", "of day"]))
    assert own.words.to_pylist() == ["", "of", "day", ",", ".", "!", "'s"]


# Pieces that meet where texts may or may not split; made up for this test.
JOINTS = ["a", "Be", "é", "ж", "字", "。", "😀", "7", "²", "'", "'s", "'ll", "’", ".", "--", " ", " ", "\n", "\r\n", "\t", "\x0b"]
JOINTS += ["\x85", "\xa0", "\u2003", "\u200b", "\u3000", "\u0301", "<|endoftext|>", "long" * 40]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(JOINTS), max_size=12).map("".join), max_size=5), st.integers(0, 2))
def test_encoding_by_pieces_equals_encoding_whole_texts(encoder, plain, texts, skipped):
    ids, lengths = encoder.encode(pa.array(texts, pa.string())[skipped:])
    ends = np.cumsum(lengths)
    assert [ids[e - n : e].tolist() for e, n in zip(ends, lengths, strict=True)] == [plain(t) for t in texts[skipped:]]


def test_vocabularies_with_other_splits_encode_whole_texts():
    path = os.path.join(os.path.dirname(default_tokenizer()), "word_bpe_49k.json")
    texts = ["Two  words, it's\n done", "", "two"]
    ids, lengths = TextEncoder(tokenizer_json(path)).encode(pa.array(texts))
    own = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(own, []) and lengths.tolist() == [len(o) for o in own]


def test_tasks_of_one_worker_share_an_encoder():
    assert worker_encoder(tokenizer_json()) is worker_encoder(tokenizer_json())


def test_slices_cover_all_rows_in_order():
    texts = ["a" * n for n in (5, 0, 30, 1, 1, 1, 50, 2)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = [b["text"].to_pylist() for b in slices(iter([batch]), "text", max_bytes=10, max_rows=2)]
    assert sum(parts, []) == texts
    assert all(len(p) <= 2 and (len(p) == 1 or sum(map(len, p)) <= 10) for p in parts)


def test_store_reads_back_every_document(spark, documents, odd_rows, plain, scratch_dir):
    path = f"{scratch_dir}/store"
    write_token_store(documents(odd_rows).repartition(3), path)
    stored = read_token_store(spark, path)
    rows = sorted(stored.collect(), key=lambda r: r.start)
    assert sorted(map(str, [(r.doc_id, r.tokens) for r in rows])) == sorted(
        map(str, [(i, plain(t) + [0]) for i, t in odd_rows])
    )
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0] + [len(r.tokens) for r in rows[:-1]]).tolist()
    crcs = {r.start: r.ids_crc32 for r in checksums(stored).collect()}
    assert crcs == {r.start: zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in rows}


def test_store_reads_metadata_without_tokens(spark, documents, odd_rows, scratch_dir):
    path = f"{scratch_dir}/store"
    write_token_store(documents(odd_rows), path)
    plan = read_token_store(spark, path).select("doc_id", "n_tokens").where("doc_id = 5")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in text and "EqualTo(doc_id,5)" in text


def test_empty_tables(spark, documents, scratch_dir):
    write_token_store(documents([]), f"{scratch_dir}/store")
    assert read_token_store(spark, f"{scratch_dir}/store").count() == 0
    assert pack_documents(documents([])).count() == 0


def test_packed_pieces_tile_documents_and_sequences(documents, odd_rows, plain):
    pieces = pack_documents(documents(odd_rows).where("doc_id is not null and doc_id <> 10"), max_tokens=64).collect()
    texts = {i: plain(t) + [0] for i, t in odd_rows if i not in (None, 10)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.tokens == texts[p.doc_id][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(p.tokens, "<u4").tobytes()) and p.doc_tokens == len(texts[p.doc_id])
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert {i: sum(n for _, n in own) for i, own in by_doc.items()} == {i: len(t) for i, t in texts.items()}
    for own in [*by_doc.values(), *by_sequence.values()]:
        end = 0
        for start, length in sorted(own):
            assert start == end
            end += length
    assert max(sum(n for _, n in own) for own in by_sequence.values()) <= 64


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 200), max_size=60))
def test_packing_wastes_less_than_one_sequence(lengths):
    pieces = pieces_of(np.array(lengths, np.int64), capacity=64)
    assert pieces[:, 2].sum() == sum(lengths)
    assert len(set(pieces[:, 3].tolist())) == -(-sum(lengths) // 64)


def test_costs_are_balanced():
    lengths = np.array([60, 50, 40, 30, 20, 20, 10, 10, 8, 8])
    loads = defaultdict(float)
    for _, _, length, sequence, _ in assign(lengths, 128, attention=0.01):
        loads[sequence] += cost(length, 0.01)
    assert len(loads) == 2 and max(loads.values()) < 1.15 * min(loads.values())
