"""Tests for the corpus pipeline, using documents constructed to exercise each stage."""

from __future__ import annotations

import corpus_pipeline
from crashlake.llm.__main__ import main
from crashlake.session import materialize, create_small_dataframe
from tests.llm.corpus import changed, documents, random_text

ALPHABETS = {"north": "aeklmnst", "south": "oubdgrzñ"}


def write_inputs(spark, data_dir, doc_rows, benchmark_rows):
    documents(spark, doc_rows, "lang", "source").write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_small_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    languages = enumerate([*ALPHABETS] * 20)
    clean_rows = [
        (i, random_text(i, 200, ALPHABETS[lang]), lang, f"s{i % 3}")
        for i, lang in languages
    ]
    item = random_text(500, 30, ALPHABETS["north"])
    edge_case_rows = [
        clean_rows[0],
        (None, random_text(501, 50, ALPHABETS["south"]), None, None),
    ]
    edge_case_rows.append((50, random_text(502, 50_000, "aekl"), None, "s0"))
    expected_drops = {
        "language_id": [(101, None), (102, ""), (103, "12345 ???")],
        "exact_dedup": [
            (104, clean_rows[2][1]),
            (105, clean_rows[4][1].replace(" ", "", 50)),
        ],
        "jaccard_join": [
            (106, changed(clean_rows[6][1], 90)),
            (107, clean_rows[8][1].upper()),
        ],
        "decontamination": [
            (
                108,
                f"{random_text(503, 90, ALPHABETS['north'])} {changed(item, 8, 16, 24)}",
            )
        ],
    }
    rows = [
        *clean_rows,
        *edge_case_rows,
        *((*row, "north", "s1") for stage in expected_drops.values() for row in stage),
    ]
    data_dir = write_inputs(spark, tmp_path, rows, [(1, item)])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs_df.columns
    expected_ids = {row[0] for row in rows}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_ids -= {doc_id for doc_id, _ in expected_drops[name]}
        assert docs_df.columns == columns
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == expected_ids
    assert docs_df.count() == len(expected_ids)

    chunks = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert sum(len(chunk.text.split()) for chunk in chunks) == 40 * 200 + 50 + 50_000
    assert sum(chunk.n_words for chunk in chunks if chunk.source is None) == 3 * 50
    assert {chunk.doc_id for chunk in chunks} <= expected_ids


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).isEmpty()


def test_job_runs_from_command_line(spark, tmp_path):
    data_dir = write_inputs(
        spark, tmp_path, [(1, "a b", None, None), (2, "ab", None, None)], []
    )
    main(["exact_duplicate_groups", data_dir, "--save", str(tmp_path / "result")])
    assert {
        row.keep_id for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {1}
