"""All addresses, numbers and keys in these tests are synthetic."""

import random
import re
import time
from collections import Counter, defaultdict
from hashlib import sha256
from math import prod

import pytest
from pyspark.sql import functions as F

from tapelens.llm import pii, queries
from tapelens.llm.mentions import find_mentions
from tests.llm.corpora import (
    assert_columns_untouched,
    make_corpus,
    make_edge_case_rows,
    load_sample_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def count_discovered_spans(spark, texts, **options):
    rows = pii.find_personal_data(
        make_corpus(spark, list(enumerate(texts))), **options
    ).collect()
    return Counter(
        (texts[row.doc_id][span.start : span.end], span.resembles)
        for row in rows
        for span in row.spans
        if span.kind == pii.DISCOVERED_KIND
    )


def test_rule_based_detection_matches_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a_@@..-+ (0é",
        "1.",
        "255",
        "256",
        "b.c",
        "+1 ",
        "555",
        "4111 1111 1111 1111",
        "0000",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 16)))
        rule_spans = {mention[:3] for mention in find_mentions(text) if mention.kind}
        assert rule_spans == set(reference_spans(text))
        seen_kinds |= {kind for kind, _, _ in rule_spans}
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    suffixes = {
        "a": " @",
        "1": ".1.1.1",
        "2": ".",
        "(": " 1",
        "a.": " 1",
        "token=": "1",
        "eyJ": "1",
    }
    for text in (
        "+1" + " " * 200_000,
        *(unit * 200_000 + suffix for unit, suffix in suffixes.items()),
    ):
        assert not any(mention.kind for mention in find_mentions(text))
    assert time.process_time() - start_time < 10


def test_sample_data_yields_only_rule_based_spans_and_secrets(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    secret_count = 0
    rows = sorted(queries.personal_data(spark, data_dir).collect())
    for row, (doc_id, text) in zip(
        rows, sorted(load_sample_rows(data_dir)), strict=True
    ):
        spans = reference_spans(text) if re.search("[0-9@]", text) else []
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        assert row[:-2] == (doc_id, *counts, sha256(serialized.encode()).hexdigest())
        assert re.sub(r"secret:\d+:\d+,?", "", row.spans).rstrip(",") == serialized
        for match in re.finditer('token = "([0-9a-f]{40})"', text):
            assert f"secret:{match.start(1)}:{match.end(1)}" in row.spans
            secret_count += 1
    assert secret_count > 100


def reference_bootstrap(texts, config=pii.BootstrapConfig()):
    """Bootstrap in pure Python and return the confidence of each seed or discovered instance."""
    mentions = [mention for text in texts for mention in find_mentions(text)]
    word_counts = Counter(
        re.findall(r"[a-z]+|[0:=#]", re.sub(r"\d+", "0", " ".join(texts).lower()))
    )
    graph = defaultdict(set)
    instances = {mention.instance for mention in mentions}
    for mention in mentions:
        for pattern in mention.patterns:
            graph[pattern].add(mention.instance)
    known = {mention.instance: 1.0 for mention in mentions if mention.kind}
    while True:
        discovered = {}
        for pattern, members in graph.items():
            base_rate = prod(
                word_counts[word] / word_counts.total()
                for word in pattern.split()
                if word != "_"
            )
            confidence = sum(known.get(member, 0) for member in members) / (
                len(members) + config.doubt
            )
            meets_min_lift = (
                len(members) / len(instances) >= config.min_lift * base_rate
            )
            if meets_min_lift and confidence >= config.min_confidence:
                discovered |= {
                    member: max(confidence, discovered.get(member, 0))
                    for member in members - known.keys()
                }
        if not discovered:
            return known
        known |= discovered


def test_bootstrap_matches_reference_on_long_pattern_chain(spark):
    texts = []
    for step, context in enumerate(
        ["ab cd", "ef gh", "ij kl", "mn op", "qr st", "uv wx"]
    ):
        values = [f"10.0.{step}.{n}" for n in range(10)] + [f"id{step}"]
        values.append(f"id{step - 1}" if step else "10.9.9.9")
        texts += [f"{context} {value}" for value in values]
    expected = reference_bootstrap(texts)
    assert 0.75 < expected["id5"] < expected["id0"] < 1
    rows = pii.find_personal_data(make_corpus(spark, list(enumerate(texts)))).collect()
    actual = {
        texts[doc_id][s.start : s.end]: s.confidence
        for doc_id, spans in rows
        for s in spans
    }
    assert actual == pytest.approx(expected)


def test_learned_secret_context_detects_keys_of_any_format_and_length(spark):
    unseen_keys = ["x7", "k" * 300 + "9." + "k" * 300]
    seed_keys = [sha256(bytes([n])).hexdigest() for n in range(20)]
    texts = [f'token = "{key}"' for key in seed_keys] + [
        f"token = <{key}>" for key in unseen_keys
    ]
    assert count_discovered_spans(spark, texts) == Counter(
        (key, "secret") for key in unseen_keys
    )


def test_min_lift_rejects_common_word_patterns(spark):
    texts = [f"of 10.0.0.{n}" for n in range(30)] + [
        "of 1234567",
        "one of two and three " * 50,
    ]
    assert not count_discovered_spans(spark, texts)
    assert count_discovered_spans(spark, texts, rules=pii.BootstrapConfig(min_lift=0))


def test_intermediate_tables_contain_no_plaintext_pii(spark, monkeypatch):
    captured_dfs, original_stored = [], pii.stored
    monkeypatch.setattr(
        pii,
        "stored",
        lambda *args: captured_dfs.append(original_stored(*args)) or captured_dfs[-1],
    )
    pii.find_personal_data(
        make_corpus(spark, [(1, "ann@mail.example paid 4111 1111 1111 1111")])
    )
    assert captured_dfs and not re.search(
        "ann@|4111", str([df.collect() for df in captured_dfs])
    )


def test_confidence_propagates_from_seeds_through_patterns_to_unseen_identifiers(spark):
    local_numbers = [f"(030) 555 01{n:02d}" for n in range(8)]
    seeds = [f"+49 30 555 0{n:03d}" for n in range(200, 260)]
    texts = [f"Call me at {number}" for number in [*seeds, *local_numbers]]
    texts += [f"Fax: {number}" for number in [*seeds[:8], *local_numbers, "555-0999"]]
    texts += [
        "It was 555-0999 all along",
        "Call me at home",
        "Published 2024-01-31, build 8f3a2c1",
    ]
    first_iteration = Counter({(number, "phone"): 2 for number in local_numbers})
    assert (
        count_discovered_spans(spark, texts, rules=pii.BootstrapConfig(iterations=1))
        == first_iteration
    )
    assert count_discovered_spans(spark, texts) == first_iteration + Counter(
        {("555-0999", "phone"): 2}
    )


def test_duplicate_seeds_and_ambiguous_contexts_discover_no_spans(spark):
    texts = ["write to one@example.com"] * 50 + ["write to ABC-12345"]
    texts += [
        f"see {value}" for n in range(20) for value in (f"10.0.0.{n}", f"figure-{n}")
    ]
    assert not count_discovered_spans(spark, texts)


def test_context_shared_by_multiple_pii_kinds_is_accepted(spark):
    values = [f"user{n}@example.com" for n in range(7)] + [
        f"+1 555 010 000{n}" for n in range(5)
    ]
    texts = [f"Contact: {value}" for value in [*values, "chat-user77"]]
    assert count_discovered_spans(spark, texts) == Counter([("chat-user77", "email")])


def test_user_supplied_seeds_bootstrap_custom_pii_kind(spark):
    numbers = [f"KD-{n:05d}" for n in range(14)]
    seeds_df = spark.createDataFrame(
        [(n, "customer") for n in numbers[:13]], "instance string, kind string"
    )
    actual = count_discovered_spans(
        spark, [f"customer no. {number}." for number in numbers], seeds=seeds_df
    )
    assert actual == Counter((number, "customer") for number in numbers)


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    redacted = {
        "😀 a@b.example é 10.0.0.1.": "😀 [EMAIL] é [IP].",
        "10.0.0.1@mail.example!": "[EMAIL]!",
        "+0000 0000 0000 or 4111-1111-1111-1111": "[PHONE] or [CARD]",
    }
    rows = make_edge_case_rows() + [
        (doc_id, text) for text in redacted for doc_id in (3, 3, None)
    ]
    docs_df = make_corpus(spark, rows, clashing=True).withColumn("n_chars", F.lit(-1))
    detections = pii.find_personal_data(docs_df).collect()
    assert Counter(
        (row.doc_id, *(span[:3] for span in row.spans)) for row in detections
    ) == Counter((doc_id, *reference_spans(text)) for doc_id, text in rows)
    result_df = pii.redact_personal_data(docs_df, length_col="n_chars")
    assert Counter(
        map(tuple, result_df.select("doc_id", "text", "n_chars").collect())
    ) == Counter(
        (
            (doc_id, redacted[text], len(redacted[text]))
            if text in redacted
            else (doc_id, text, -1)
        )
        for doc_id, text in rows
    )
    assert_columns_untouched(result_df, docs_df)


def test_empty_input_returns_no_pii(spark):
    assert pii.find_personal_data(make_corpus(spark, [])).collect() == []
