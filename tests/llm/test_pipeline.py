import corpus_pipeline
from medallion.llm.staging import staged

from .rows import documents, odd_rows


def test_stages_keep_the_columns_of_documents(spark):
    docs = documents(spark, odd_rows())
    for given in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            given = staged(stage(spark, given, ""), name.replace(" ", "-"))
            assert given.columns == docs.columns
    assert given.count() == 0


def test_run_packs_each_kept_document_whole(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    held = {}
    for p in pieces:
        held[p.doc_id] = held.get(p.doc_id, 0) + len(p.ids) // 4
    assert held and all(held[p.doc_id] % p.doc_tokens == 0 for p in pieces)
