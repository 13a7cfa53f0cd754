"""Tests that each corpus pipeline stage drops only the expected documents."""

import pytest

import corpus_pipeline
from reviewloom.sources.literals import literal_table
from reviewloom.sources.scratch import materialize
from tests.compare import records
from tests.llm.corpus import documents, random_text, with_clashing_columns

METADATA_SCHEMA = "lang string, source string, n_chars bigint"
ALPHABETS = {"early": "abcdefghijklm", "late": "nopqrstuvwxyz"}


def text(seed, num_words=200, lang="early"):
    return random_text(seed, num_words, ALPHABETS[lang])


def write_benchmark(spark, data_dir, items):
    benchmark = literal_table(spark, enumerate(items), "item_id bigint, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, text(n, lang=lang), lang) for n, lang in enumerate(list(ALPHABETS) * 20)
    ]
    edge_case_rows = [
        (100, None, None),
        (101, "12345 !!", "early"),
        (102, "ωψξ ζδλ", None),
        (200, text(0), "early"),
        clean_rows[1],
        (201, f"{text(2)}\n{text('own line')}", None),
        (300, f"{text(4)} {text('tail', 10)}", "early"),
        (400, f"{text('before')} {text('item', 30)} {text('after')}", "early"),
        (None, text("no id", 30_000), "early"),
    ]
    rows = [
        (*row, None if row[0] == 7 else "web", None)
        for row in clean_rows + edge_case_rows
    ]
    write_benchmark(spark, tmp_path, [text("item", 30)])
    docs = with_clashing_columns(documents(spark, rows, METADATA_SCHEMA))
    columns = docs.columns
    remaining_ids = [row[0] for row in rows]

    *filter_stages, (_, mix_stage) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, ([100, 101, 102], [200, 1], [300], [400]), strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.columns == columns
        assert sorted((row["doc_id"] for row in records(docs)), key=str) == sorted(
            remaining_ids, key=str
        )

    filtered_rows = records(docs)
    mixed_rows = records(mix_stage(spark, docs, str(tmp_path)))
    assert [row["text"] for row in filtered_rows if row["doc_id"] == 201] == [
        text("own line")
    ]
    assert all(
        row["n_chars"] == len(row["text"]) and row["key"] == "extra"
        for row in mixed_rows
    )
    assert sorted(row["copy"] for row in mixed_rows if row["doc_id"] == 7) == [1, 2, 3]
    assert len(mixed_rows) == pytest.approx(len(filtered_rows) + 2, abs=1)


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, [], METADATA_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, [])
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert mixed.isEmpty()
