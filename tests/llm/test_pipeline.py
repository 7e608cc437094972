import os
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from supplyplan.llm.queries import tokenizer_file
from supplyplan.session import ensure_checkpoint_dir
from tests.llm.rows import documents


def test_stages_keep_columns_and_pass_documents_on(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    docs = documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs.write.mode("overwrite").parquet(str(tmp_path / stage.__name__))
        result = stage(spark, spark.read.parquet(str(tmp_path / stage.__name__)), tables)
        assert result.columns == docs.columns
        docs = result
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() > 0


def test_pipeline_packs_a_corpus_and_keeps_its_last_table_only(spark, data_dir):
    shared = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    tables = lambda: {found.parent for found in shared.rglob("_SUCCESS")}
    before = tables()
    pieces = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert pieces.count() == pieces.select("sequence_id", "offset").distinct().count() > 50
    assert pieces.count() == pieces.select("doc_id", "copy_id", "start").distinct().count()
    assert [table.name for table in tables() - before] == ["packing"]


def test_packed_corpus_holds_the_tokens_of_every_document(spark, data_dir):
    docs = documents(spark).filter("doc_id is not null").dropDuplicates(["doc_id"])
    tokenizer, pieces = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), defaultdict(dict)
    for row in corpus_pipeline.packed(spark, docs, data_dir).collect():
        pieces[row.doc_id][row.start] = bytes(row.ids)
    for row in docs.collect():
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(pieces[row.doc_id].items())), "<u4")
        assert ids.tolist() == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
