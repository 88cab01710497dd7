import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tapelens.llm import anchors, batches, bwt, passages, queries
from tapelens.session import default_settings
from tests.llm.corpora import (
    make_corpus,
    nulls_last,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
)


def brute_force_dedup(rows, width):
    """Return each row's removed spans and remaining bytes, scanning distinct rows in id order."""
    seen, results = set(), {}
    for doc_id, text in sorted(dict.fromkeys(rows), key=lambda row: nulls_last(row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            window_hash = hash(data[start : start + width])
            if window_hash in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(window_hash)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        remaining = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )
        results[doc_id, text] = (doc_id, len(data), spans, remaining)
    return [results[row] for row in rows]


def assert_matches_brute_force(docs, rows, config):
    actual = passages.remove_repeated_passages(docs, config).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup(rows, config.width), key=repr
    )


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize("whole", [1, 2, bwt._WHOLE_PASSES])
def test_bwt_merge_matches_naive_suffix_order_and_lcp(monkeypatch, whole, seed):
    monkeypatch.setattr(bwt, "_WHOLE_PASSES", whole)
    rng = random.Random(seed)
    shards = [
        [
            bytes(rng.choices(b"\0ab", k=rng.randint(0, 14))) * rng.randint(1, 3)
            for _ in range(5)
        ]
        for _ in range(1 + seed % 4)
    ]
    strings = [string for shard in shards for string in shard]
    depth = rng.choice([1, 2, 5, 50])
    merged = bwt.merge(
        [bwt.transform(*batches.flat(pa.array(shard))) for shard in shards], depth
    )
    positions = list(zip(*merged.locate(np.array([len(string) for string in strings]))))
    assert sorted(positions) == [
        (index, offset)
        for index, s in enumerate(strings)
        for offset in range(len(s) + 1)
    ]
    suffixes = [strings[index][offset:][:depth] for index, offset in positions]
    assert suffixes == sorted(suffixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert merged.common_prefix.tolist() == expected_lcp


def test_equal_windows_have_equal_anchors_at_any_offset(monkeypatch):
    monkeypatch.setattr(anchors, "_BLOCK", 64)
    texts = [
        (generate_prose(n, n) + generate_prose(0, 20) + "xy" * 10 * n).encode()
        for n in range(12)
    ]
    runs = anchors.find_runs(pa.array([b"short", *texts]), 30, 9)
    anchor_by_window = {}
    assert runs.windows.max() <= 60
    for text_index, text in enumerate(texts, 1):
        text_mask = runs.text == text_index
        single_text_runs = anchors.find_runs(pa.array([text]), 30, 9)
        assert runs.start[text_mask].tolist() == single_text_runs.start.tolist()
        window_anchors = np.repeat(runs.anchor[text_mask], runs.windows[text_mask])
        assert len(window_anchors) == len(text) - 29
        for start, anchor in enumerate(window_anchors):
            assert (
                anchor_by_window.setdefault(text[start : start + 30], anchor) == anchor
            )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force_dedup(
            load_sample_rows(sample_dir), 100
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_edge_cases_and_repeats_at_length_threshold(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    rows = [
        *make_edge_case_rows(),
        (20, f"<{passage}>"),
        (21, f"[{passage[:99]}]"),
        (22, passage),
    ]
    rows += [
        (23, passage[:50]),
        (24, passage[50:]),
        (25, "é" * 5000),
        (26, "z" * 100),
        (27, "y" * 101),
    ]
    assert_matches_brute_force(
        make_corpus(spark, rows, clashing=True), rows, passages.PassageDedupConfig()
    )


@pytest.mark.parametrize("width", [12, 40])
def test_small_buckets_and_skewed_anchors_do_not_affect_result(spark, width):
    rng = random.Random(width)
    phrase = generate_prose(0, 20)[: width - 3]
    rows = [
        (
            n,
            phrase.join(
                "".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(3)
            ),
        )
        for n in rng.sample(range(-100, 100), 150)
    ]
    config = passages.PassageDedupConfig(
        width, bucket_bytes=4000, shards=3, crowd=3, block_bytes=3000
    )
    assert_matches_brute_force(make_corpus(spark, rows), rows, config)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_removes_nothing_when_texts_are_shorter_than_window(spark, rows):
    assert_matches_brute_force(
        make_corpus(spark, rows), rows, passages.PassageDedupConfig()
    )


def test_blocks_can_span_arrow_batches_and_split_duplicate_rows(spark):
    rows = [
        (n % 25, generate_prose(n % 25, 40) + generate_prose(n % 5, 60))
        for n in range(60)
    ] + [(None, None)] * 90
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert_matches_brute_force(
            make_corpus(spark, rows),
            rows,
            passages.PassageDedupConfig(block_bytes=2500),
        )


def test_bucket_uses_all_shards_regardless_of_id_distribution(spark):
    strings = [(64 * n, 0, 0, 7, generate_prose(n, 30).encode()) for n in range(60)]
    config = passages.PassageDedupConfig()
    shards = passages._build_shard_bwts(
        spark.createDataFrame(strings, passages._STRINGS_SCHEMA), config
    )
    assert shards.groupBy("bucket").count().collect() == [(0, config.shards)]


def test_joining_spans_does_not_shuffle_texts(spark, capsys):
    docs = make_corpus(spark, [(n, generate_prose(0, 50)) for n in range(3)])
    passages.remove_repeated_passages(docs).explain()
    plan = capsys.readouterr().out
    plan_above_scan = plan[: plan.index("Bucketed: true")]
    assert "text#" in plan_above_scan and "Exchange" not in plan_above_scan
