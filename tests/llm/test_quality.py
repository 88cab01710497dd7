import tracemalloc
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapelens.llm import quality, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_corpus,
    make_edge_case_rows,
    generate_prose,
)

FAST_TRAINING = quality.TrainingConfig(buckets=1 << 12, min_steps=1500)
LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Return synthetic prose that is deliberately corrupted."""
    return generate_prose(seed).upper().replace(" ", "$$ ")


def make_training_data(spark, count=60):
    rows = [
        (n, generate_prose(n) if n % 2 else generate_corrupted_text(n))
        for n in range(count)
    ]
    return make_corpus(spark, rows), spark.createDataFrame(
        [(n, n % 2) for n in range(count)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return quality.train(*make_training_data(spark), FAST_TRAINING)


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = sorted(queries.quality_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    predicted = {row.doc_id: row.predicted for row in rows if row.held_out}
    held_out = [label for label in labels if label["doc_id"] in predicted]
    confusion = Counter(
        (label["quality"], predicted[label["doc_id"]]) for label in held_out
    )
    assert (
        confusion[1, 1] >= 30 * confusion[1, 0]
        and confusion[0, 0] >= 4 * confusion[0, 1]
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == rows


def test_score_matches_softmax_of_mean_training_embedding(spark, model):
    texts = pa.array(
        [
            text.encode()
            for text in [
                *EDGE_CASE_TEXTS,
                generate_prose(99),
                generate_corrupted_text(99),
            ]
        ]
    )
    expected = []
    for bag in quality._build_feature_bags(
        FAST_TRAINING.buckets, FAST_TRAINING.gram_sizes, texts
    ).to_pylist():
        exp_logits = np.exp(
            model.output @ (bag["shares"] @ model.vectors[bag["buckets"]])
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    docs_df = make_corpus(spark, list(enumerate(texts.cast(pa.string()).to_pylist())))
    scores = [
        score
        for _, score in sorted(docs_df.select("doc_id", model.score("text")).collect())
    ]
    assert scores == pytest.approx(expected, abs=1e-5)
    assert scores[-2] > 0.9 > 0.1 > scores[-1]


def plain_bag(text: str) -> dict[int, float]:
    """Return the relative feature frequency per hash bucket (non-vectorized reference)."""

    def mix(value: int) -> int:
        value = value * 0x9E3779B97F4A7C15 % 2**64
        return value ^ value >> 32

    hashes, prev_hash = [], 0
    for word in (f" {word.decode()} " for word in text.encode().split()):
        word_hash = (
            sum(mix(mix(ord(char) | pos << 32)) for pos, char in enumerate(word[:-1]))
            % 2**64
        )
        hashes += [word_hash, mix(word_hash - prev_hash)]
        for size in FAST_TRAINING.gram_sizes:
            ngrams = (
                word[start : start + size] for start in range(len(word) - size + 1)
            )
            hashes += [
                reduce(lambda acc, char: mix(acc + ord(char)), ngram, 0)
                for ngram in ngrams
            ]
        prev_hash = word_hash
    counts = Counter(
        [
            0,
            *(
                ((value >> 32) * (FAST_TRAINING.buckets - 1) >> 32) + 1
                for value in hashes
            ),
        ]
    )
    return {bucket: count / counts.total() for bucket, count in counts.items()}


@pytest.mark.parametrize("window", [3, 1 << 18])
def test_features_match_reference_for_any_window_size(monkeypatch, window):
    monkeypatch.setattr(quality, "_WINDOW_CHARACTERS", window)
    texts = [*EDGE_CASE_TEXTS, generate_prose(99)]
    text_bytes = pa.array([text.encode() for text in texts])
    log_odds = np.sin(np.arange(FAST_TRAINING.buckets))
    bags = quality._build_feature_bags(
        FAST_TRAINING.buckets, FAST_TRAINING.gram_sizes, text_bytes
    ).to_pylist()
    scores = quality._score_texts(
        log_odds, FAST_TRAINING.gram_sizes, text_bytes
    ).to_pylist()
    for expected_bag, bag, score in zip(
        map(plain_bag, texts), bags, scores, strict=True
    ):
        assert dict(zip(bag["buckets"], bag["shares"])) == pytest.approx(expected_bag)
        mean_log_odds = sum(
            weight * log_odds[bucket] for bucket, weight in expected_bag.items()
        )
        assert score == pytest.approx(1 / (1 + np.exp(-mean_log_odds)))


@pytest.mark.parametrize("blank", [" ", "x"])
def test_peak_memory_is_bounded_for_10mb_text(blank):
    text = pa.array([f"kalomi{blank}".encode() * 1_500_000])
    tracemalloc.start()
    quality._build_feature_bags(FAST_TRAINING.buckets, FAST_TRAINING.gram_sizes, text)
    quality._score_texts(
        np.zeros(FAST_TRAINING.buckets), FAST_TRAINING.gram_sizes, text
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20 * text.nbytes


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class(spark, label):
    docs_df, labels_df = make_training_data(spark)
    single_class_model = quality.train(
        docs_df, labels_df.filter(f"quality = {label}"), FAST_TRAINING
    )
    assert {
        round(score)
        for [score] in docs_df.select(single_class_model.score("text")).collect()
    } == {label}


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (50, generate_prose(7, 400) + " " + generate_corrupted_text(8) * 60),
    ]
    docs_df = make_corpus(spark, rows, clashing=True)
    scored_rows = docs_df.select("text", model.score("text")).collect()
    score_by_text = dict(scored_rows)
    assert (
        len(set(scored_rows)) == len(score_by_text)
        and score_by_text[None] == score_by_text[""]
    )
    assert score_by_text[rows[-1][1]] < 0.3
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        row for row in rows if score_by_text[row[1]] >= 0.3
    )
    assert_columns_untouched(filtered_df, docs_df)


def test_training_ignores_invalid_and_duplicate_labels(spark, model):
    docs_df, labels_df = make_training_data(spark)
    docs_df = docs_df.union(
        make_corpus(spark, [(None, "a"), (70, "b"), (71, "c"), (72, "d")])
    )
    bad_labels = [(None, 1), (70, None), (71, 5), (72, 0), (72, 1), (999, 1), (1, 1)]
    retrained_model = quality.train(
        docs_df,
        labels_df.union(spark.createDataFrame(bad_labels, LABELS_SCHEMA)),
        FAST_TRAINING,
    )
    assert np.array_equal(retrained_model.vectors, model.vectors)


@pytest.mark.parametrize(
    ("bound", "most"), [({"max_documents": 7}, 7), ({"max_features": 2000}, 9)]
)
def test_training_sample_respects_size_limits(spark, bound, most):
    assert (
        0
        < quality.training_sample(
            *make_training_data(spark), quality.TrainingConfig(**bound)
        ).count()
        <= most
    )


def test_scores_stay_finite_with_conflicting_labels(spark):
    docs_df = make_corpus(spark, [(n, None) for n in range(60)])
    trained_model = quality.train(docs_df, make_training_data(spark)[1], FAST_TRAINING)
    assert 0 <= docs_df.select(trained_model.score("text")).first()[0] <= 1


def test_empty_training_set_yields_neutral_score(spark):
    untrained_model = quality.train(
        make_corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA), FAST_TRAINING
    )
    assert make_corpus(spark, [(1, "text")]).select(
        untrained_model.score("text")
    ).collect() == [(0.5,)]
    assert (
        quality.filter_by_quality(make_corpus(spark, []), untrained_model).collect()
        == []
    )
