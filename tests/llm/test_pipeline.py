from collections import Counter

import pytest

import corpus_pipeline
from tapelens.llm.corpus import read_documents
from tapelens.llm.queries import quality_model
from tapelens.session import stored
from tests.llm.corpora import assert_columns_untouched, make_corpus, make_edge_case_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return quality_model(spark, sample_dir)


@pytest.fixture
def stage_results(spark, sample_dir, model, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "quality_model", lambda *_: model)

    def run_stages(df):
        stages = corpus_pipeline.STAGES
        return [
            df := stored(stage(spark, df, sample_dir), name) for name, stage in stages
        ]

    return run_stages


def test_each_stage_affects_only_its_target_documents(
    spark, sample_dir, model, stage_results
):
    sample_df = read_documents(spark, sample_dir).filter("NOT text RLIKE '[0-9@]'")
    good_rows = (
        sample_df.filter(model.score("text") > 0.9)
        .orderBy("n_chars")
        .select("text")
        .collect()
    )
    long_text = good_rows[-1].text
    medium_text = good_rows[len(good_rows) // 2].text
    short_text = good_rows[len(good_rows) // 3].text
    # The corrupted text and the email address are synthetic.
    texts = [
        long_text,
        long_text.replace(" ", "$$$ "),
        long_text.replace(" ", "  "),
        f"{long_text} more",
    ]
    texts += [f"{medium_text} ann@mail.example", short_text]
    *cleaned_dfs, packed_df = stage_results(make_corpus(spark, list(enumerate(texts))))
    docs_by_stage = [dict(df.collect()) for df in cleaned_dfs]
    assert list(map(sorted, docs_by_stage)) == [
        [0, 2, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
    ]
    assert docs_by_stage[-1] == {
        0: long_text,
        4: f"{medium_text} [EMAIL]",
        5: short_text,
    }
    assert {row.doc_id for row in packed_df.collect()} == {0, 4, 5}


def test_all_stages_handle_edge_case_rows_and_clashing_columns(
    spark, stage_results, library_ids
):
    docs_df = make_corpus(spark, make_edge_case_rows(), clashing=True)
    *cleaned_dfs, packed_df = stage_results(docs_df)
    for cleaned_df in cleaned_dfs:
        assert_columns_untouched(cleaned_df, docs_df)
    expected, actual = Counter(), Counter()
    for row in cleaned_dfs[-1].collect():
        expected[row.doc_id] += len(library_ids(row.text))
    for row in packed_df.collect():
        actual[row.doc_id] += row.length
    assert actual == expected


def test_empty_input_tables_produce_no_sequences(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == []
    assert {"doc_id", "piece", "ids", "sequence_id", "offset"} < set(packed_df.columns)
