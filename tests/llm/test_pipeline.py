"""Tests for the corpus pipeline stages. The insults and email address are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tillflow.llm import queries
from tillflow.scratch import materialize

TABLES = ("documents", "labels", "benchmark", "embeddings")
QUERIES = [
    queries.simhash_groups,
    queries.personal_data_spans,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.nearest_vectors,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.document_shards,
    queries.benchmark_overlap,
    corpus_pipeline.run,
]


@pytest.fixture
def planted_dir(tmp_path) -> str:
    texts = {
        n: corpus.generate_text(n, 80) + " snarkface grubwit" * (n % 4 == 0)
        for n in range(200)
    }
    labels = {"doc_id": list(texts), "toxic": [int(n % 4 == 0) for n in texts]}
    question = corpus.generate_text(500, 12)
    long_text = corpus.generate_text(501, 3_000)
    texts |= {
        201: texts[1].replace(" ", "\n"),
        202: long_text,
        203: f"{long_text} ka",
        205: f"{corpus.generate_text(205, 40)} {question}",
        206: f"{corpus.generate_text(206, 40)} jo@example.org",
        207: None,
    }
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": [None if n % 2 else "xx" for n in texts],
            "n_chars": [text and len(text) for text in texts.values()],
        },
        "labels": labels,
        "benchmark": {"item_id": [1], "text": [question]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    docs, dropped_ids = spark.read.parquet(f"{planted_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, planted_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            row.doc_id for row in docs.join(output_df, "doc_id", "left_anti").collect()
        }
        docs = output_df
    assert dropped_ids == {
        "toxicity": set(range(0, 200, 4)),
        "near_duplicates": {201, 203},
        "decontamination": {205},
        "personal_data": set(),
    }
    redacted = docs.where("doc_id = 206").first()
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, planted_dir)
        .where("start = 0")
        .collect()
    )
    assert sorted(row.doc_id for row in pieces) == sorted(
        row.doc_id for row in docs.collect()
    )


def test_queries_return_no_rows_on_empty_tables(spark, sample_dir, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(max_workers=5) as pool:
        results = pool.map(
            lambda query: query(spark, str(tmp_path)).collect(), reversed(QUERIES)
        )
    assert list(results) == [[]] * len(QUERIES)
