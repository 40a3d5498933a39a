import os

import corpus_pipeline
from rows import SCHEMA, documents, pairs, sentences

from revlens.llm.common import stored

SCHEMA_COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    clean = [sentences(i, 15) for i in range(20)]
    near = clean[0].replace("the", "teh", 1)
    shared = sentences(99, 8)
    docs = documents(spark, [*clean, clean[1], near, sentences(30, 10) + shared, sentences(31, 10) + shared, clean[2].upper()])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.columns == SCHEMA_COLUMNS
    left = dict(pairs(docs))
    assert {100, *range(102, 120), 121, 122, 123} - {100, 121} <= set(left)
    assert len({100, 121} & set(left)) == 1 and len({101, 120} & set(left)) == 1 and 124 not in left
    assert left[122].endswith(shared) and shared not in left[123]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in pieces.collect()} == set(left)

def test_run_packs_the_documents_of_a_folder(spark, workdir):
    documents(spark, [sentences(i, 15) for i in range(5)]).write.parquet(os.path.join(workdir, "documents.parquet"))
    found = corpus_pipeline.run(spark, workdir)
    assert {100, 101, 102, 103, 104} <= {r.doc_id for r in found.collect()}
