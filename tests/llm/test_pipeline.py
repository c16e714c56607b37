"""The whole pipeline on a small data folder."""

from __future__ import annotations

import corpus_pipeline
from cadenza.llm.common import documents_of


def test_stages_narrow_the_corpus(spark, small_dir):
    docs = documents_of(spark, small_dir)
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.schema == docs.schema
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert ids <= {r.doc_id for r in docs.select("doc_id").collect()}
        docs = docs.where(docs.doc_id.isin(ids))
        sizes.append(len(ids))
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]
    packed = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids
