"""Test each stage of the corpus pipeline with synthetic documents designed to exercise it."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from revtrail.llm.execution import materialize
from revtrail.llm.queries import PACKING_VOCABULARY
from revtrail.llm.tokens import TOKEN_ID, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows, with_clashing_columns
from tests.support import get_sample_folder

SCALE = "sf0.01"


def test_each_stage_processes_previous_stage_output(spark):
    toxic_by_id = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", SCALE)
    }
    sample = read_sample_rows("documents", SCALE)
    clean_texts = [
        row["text"]
        for row in sample
        if toxic_by_id.get(row["doc_id"]) == 0 and row["lang"] == "en"
    ]
    words_a, words_b = (
        random.Random(seed).sample(" ".join(clean_texts).split(), 200)
        for seed in (1, 2)
    )
    synthetic = {
        -9: " ".join(words_a),
        -8: " ".join([*words_a, "the"]),
        -7: " ".join([*words_b, *words_a[:60]]),
        -6: " ".join(words_a[100:160]),
        -5: "12345 67890",
        -4: None,
    }
    rows = [
        {"doc_id": key, "text": text, "n_chars": len(text or "")}
        for key, text in synthetic.items()
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist([*sample, *rows, rows[0]]))
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("score", "kept", "n_words", "n_removed")}
    )

    outputs, expected_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, get_sample_folder(SCALE)))
        assert docs.dtypes == expected_dtypes
        outputs.append({row.doc_id: row for row in docs.collect()})
    assert [sorted(key for key in output if key < 0) for output in outputs] == [
        [-9, -8, -7, -6],
        [-9, -8, -7, -6],
        [-9, -7, -6],
        [-9, -7],
    ]
    assert len(outputs[0]) == len(sample) + 4
    assert Counter(toxic_by_id[key] for key in outputs[1] if key in toxic_by_id) == {
        0: Counter(toxic_by_id.values())[0]
    }
    assert outputs[3][-9] == outputs[0][-9]
    assert (outputs[3][-7].text.split(), outputs[3][-7].n_chars) == (
        words_b,
        len(outputs[3][-7].text),
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, get_sample_folder(SCALE))
    assert Counter(
        row.doc_id for row in pieces.where("start = 0").collect()
    ) == Counter(list(outputs[3]))


def test_handles_edge_case_rows_end_to_end(spark, tmp_path):
    labels = read_sample_rows("labels", SCALE)
    sample = read_sample_rows("documents", SCALE)
    non_toxic_ids = {row["doc_id"] for row in labels if row["toxic"] == 0}
    words = " ".join(
        row["text"]
        for row in sample
        if row["doc_id"] in non_toxic_ids and row["lang"] == "en"
    ).split()
    common_words = [word for word, _ in Counter(words).most_common(60)]
    long_text, dup_text, null_id_text = (
        " ".join(random.Random(k).choices(common_words, k=k)) for k in (300_000, 80, 81)
    )
    polish_text = "Pogoda była piękna i dzieci przez cały dzień bawiły się ze swoim psem, dopóki matka ich nie zawołała."
    synthetic = [
        (-1, long_text),
        (-2, dup_text),
        (-3, dup_text),
        (-3, dup_text),
        (None, null_id_text),
        (None, null_id_text),
        (-4, polish_text),
    ]
    synthetic += [(-5, text) for text in (*EDGE_CASE_TEXTS[:3], EDGE_CASE_TEXTS[-1])]
    rows = [*sample, *({"doc_id": doc_id, "text": text} for doc_id, text in synthetic)]
    for name, table in (("documents", rows), ("labels", [*labels, {}])):
        pq.write_table(pa.Table.from_pylist(table), tmp_path / f"{name}.parquet")

    pieces = (
        corpus_pipeline.run(spark, str(tmp_path))
        .where("doc_id < 0 OR doc_id IS NULL")
        .orderBy("start")
        .collect()
    )
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, TOKEN_ID).tolist()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_VOCABULARY)))
    assert {key: tokenizer.decode(ids[:-1]) for key, ids in tokens_by_doc.items()} == {
        -1: long_text,
        -3: dup_text,
        None: null_id_text,
    }


def test_interrupted_run_resumes_and_default_run_deletes_intermediate_files(
    spark, tmp_path, monkeypatch
):
    input_counts, files = [], []

    def halve_rows(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        halved_df = materialize(docs.limit(input_counts[-1] // 2))
        files.extend(docs.inputFiles() + halved_df.inputFiles())
        return halved_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, halve_rows) for name in "abc"]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, get_sample_folder(), tmp_path)
    assert (
        corpus_pipeline.run(spark, get_sample_folder(), tmp_path).count(),
        input_counts,
    ) == (25, [200, 100, 100, 50])
    assert corpus_pipeline.run(spark, get_sample_folder()).count() == 25
    assert all(
        Path(file.removeprefix("file:")).exists() != ("/staged/" in file)
        for file in files
    )


def test_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        schema = pq.read_schema(f"{get_sample_folder()}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
