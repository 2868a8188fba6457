"""End-to-end tests for the corpus pipeline, using synthetic tables with a test case for every stage."""

import pytest

import corpus_pipeline
from furrow.llm.rows import read_table, store
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    generate_prose,
    collect_rows,
    sort_rows,
    generate_words,
)

BENCHMARK_TEXT = generate_prose(900, 27)
CONFLICTING_COLUMNS = "key string, score string, spans string, size string, copy string"


def write_tables(table, folder, docs, labels):
    table(
        f"{DOCUMENTS_SCHEMA}, {CONFLICTING_COLUMNS}",
        docs,
        folder=folder / "documents.parquet",
    )
    table(
        "doc_id long, quality int, toxic int", labels, folder=folder / "labels.parquet"
    )
    table(
        "item_id long, text string",
        [(1, BENCHMARK_TEXT)],
        folder=folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, table, tmp_path_factory):
    """Run the pipeline and return the input rows followed by the output rows of each stage."""
    texts = [
        (
            generate_prose(seed, 40 + seed)
            if seed % 4
            else "!! ".join(generate_words(seed, 60)).upper()
        )
        for seed in range(120)
    ]
    docs = [
        make_document(seed, text, [None, "web", "news"][seed % 3])
        for seed, text in enumerate(texts)
    ]
    stage_cases = {
        200: texts[1],
        201: texts[101] + " Lo.",
        202: f"{generate_prose(300)} {BENCHMARK_TEXT}",
        203: f"{generate_prose(301)} kim@example.org {generate_prose(302)}",
    }
    edge_cases = {
        204: None,
        205: "",
        206: generate_prose(303, 20_000),
        None: generate_prose(304),
    }
    docs += [make_document(*case) for case in (stage_cases | edge_cases).items()] + [
        docs[2]
    ]
    labels = [(seed, int(seed % 4 > 0), 0) for seed in range(100)] + [
        (doc_id, 1, 0) for doc_id in range(200, 207)
    ]
    folder = write_tables(
        table,
        tmp_path_factory.mktemp("corpus"),
        [(*row, *"abcde") for row in docs],
        labels,
    )
    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], folder)))
    return [collect_rows(df) for df in stage_dfs]


def get_doc_ids(rows):
    return {row["doc_id"] for row in rows}


def test_each_filter_drops_only_expected_documents(stages):
    assert get_doc_ids(stages[0]) - get_doc_ids(stages[1]) - {204, 205, 206} == set(
        range(0, 120, 4)
    )
    assert get_doc_ids(stages[1]) - get_doc_ids(stages[2]) == {200, 201}
    assert len(stages[2]) == len(get_doc_ids(stages[2]))
    assert get_doc_ids(stages[2]) - get_doc_ids(stages[3]) == {202}
    assert all(row in stages[0] for row in stages[3])


def test_masking_changes_only_pii(stages):
    masked = f"{generate_prose(301)} [EMAIL] {generate_prose(302)}"
    expected = [
        row | {"text": masked, "n_chars": len(masked)} if row["doc_id"] == 203 else row
        for row in stages[3]
    ]
    assert sort_rows(stages[4]) == sort_rows(expected)


def test_mix_upsamples_rows_from_previous_stage(stages):
    assert {row["copy"] for row in stages[5]} == {0, 1}
    assert all(row | {"copy": "e"} in stages[4] for row in stages[5])
    assert all(list(rows[0]) == list(stages[0][0]) for rows in stages)


def test_empty_input_returns_no_rows(spark, table, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(table, tmp_path, [], [])).collect()
        == []
    )
