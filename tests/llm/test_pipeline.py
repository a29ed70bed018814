"""End-to-end pipeline tests on a corpus with known documents for each filter stage to remove."""

from collections import Counter

import pytest

import corpus_pipeline
from eventlake.llm.token_files import TokenFiles
from eventlake.sources.scratch import materialize
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    make_table,
    with_clashing_columns,
)

# Nonsense words stand in for toxic terms.
TOXIC = {n: f"{random_text(n, 60)} zug gak" for n in range(100, 130)}
CLEAN = {n: random_text(n, 120) for n in range(200, 400)}
DUPLICATES = {400: CLEAN[200], 401: replace_random_words(CLEAN[201], 1, 1)}
QUESTION = random_text(500, 20)
CONTAMINATED = {500: f"{random_text(501, 100)} {QUESTION}"}


def write_corpus(spark, corpus_dir: str, rows: list[tuple]) -> None:
    labels = [(n, int(n in TOXIC)) for n in [*range(100, 120), *range(200, 350)]]
    tables = {
        "documents": with_clashing_columns(documents(spark, rows)),
        "labels": make_table(spark, labels, doc_id="int64", toxic="int32"),
        "benchmark": make_table(spark, [(1, QUESTION)], item_id="int64", text="string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def stage_results(shared_session, tmp_path_factory) -> dict:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = TOXIC | CLEAN | DUPLICATES | CONTAMINATED
    write_corpus(shared_session, corpus_dir, [*texts.items(), *EDGE_CASE_ROWS])
    docs = shared_session.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(shared_session, docs, corpus_dir))
    return results


@pytest.mark.parametrize(
    "before, stage, removed",
    [
        ("input", "toxicity", TOXIC),
        ("toxicity", "near_duplicates", [*DUPLICATES, 6]),
        ("near_duplicates", "decontamination", CONTAMINATED),
    ],
)
def test_filter_stage_removes_only_expected_documents(
    stage_results, before, stage, removed
):
    input_rows, output_rows = (
        Counter(stage_results[name].collect()) for name in (before, stage)
    )
    assert sorted(
        row.doc_id for row in (input_rows - output_rows).elements()
    ) == sorted(removed)
    assert not output_rows - input_rows


def test_token_files_preserve_mix_order(spark, stage_results):
    mixed = stage_results["mixing"]
    assert mixed.columns == stage_results["input"].columns
    assert set(mixed.collect()) < set(stage_results["decontamination"].collect())
    files = sorted(mixed.inputFiles())
    order = [row.doc_id for file in files for row in spark.read.parquet(file).collect()]
    assert [
        row.doc_id for row in stage_results["token_files"].orderBy("start").collect()
    ] == order


def test_order_is_unchanged_when_mix_is_not_materialized(spark, stage_results):
    mixed = corpus_pipeline.mix(spark, stage_results["decontamination"], "")
    assert_same_table(
        corpus_pipeline.write_tokens(spark, mixed, ""), stage_results["token_files"]
    )


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/out").collect()
        == []
    )
    assert TokenFiles(spark, f"{tmp_path}/out").read().collect() == []
