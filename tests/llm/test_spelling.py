import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from tapelens.llm.spelling import (
    PartEnum,
    candidate_pairs,
    group_variants,
    single_edit_pairs,
    compute_signatures,
    word_occurrences,
)
from tests.llm.corpora import make_corpus, make_edge_case_rows, has_python_udf
from tests.llm.plain_spelling import (
    generate_single_edits,
    reference_variants,
    reference_words,
)


def make_words_df(spark, words):
    return make_corpus(spark, list(enumerate(words))).selectExpr("text AS word")


def random_words(seed: int, count: int, alphabet: str) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(count)}
    )


def collect_variants(occurrences_df, **options) -> list[tuple]:
    return sorted(map(tuple, group_variants(occurrences_df, **options).collect()))


def test_edge_case_variants_match_brute_force(spark):
    rows = [*make_edge_case_rows(), *[(7, "ÉCOLE École école Straße a×b÷c KALOMI")] * 3]
    occurrences_df = word_occurrences(make_corpus(spark, rows, clashing=True))
    expected = reference_variants(
        word for _, text in rows for word in reference_words(text)
    )
    assert {"École", "école", "a×b÷c"} <= {row[0] for row in expected}
    assert collect_variants(occurrences_df) == expected
    assert not has_python_udf(
        single_edit_pairs(occurrences_df.select("word").distinct())
    )


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(1, 3, block_words=2), PartEnum(2, 3), PartEnum(3, 1)],
)
def test_every_scheme_finds_each_single_edit_pair_once(spark, scheme):
    words = random_words(1, 1500, "abcé😀")
    vocabulary = set(words)
    expected = {
        tuple(sorted((word, neighbor), key=lambda w: (len(w), w)))
        for word in words
        for neighbor in generate_single_edits(word, set("abcé😀")) & vocabulary
    }
    actual = single_edit_pairs(make_words_df(spark, words), scheme).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("scheme", [PartEnum(), PartEnum(1, 6), PartEnum(2, 4)])
def test_signatures_match_within_multiset_distance_two_and_prune_distant_pairs(
    spark, scheme
):
    signature_rows = compute_signatures(
        make_words_df(spark, random_words(2, 300, "abcdefgh")), scheme
    ).collect()
    confusion = Counter()
    for (a, a_signatures), (b, b_signatures) in combinations(signature_rows, 2):
        distance = ((Counter(a) - Counter(b)) + (Counter(b) - Counter(a))).total()
        confusion[distance <= 2, bool(set(a_signatures) & set(b_signatures))] += 1
    assert confusion[True, True] and not confusion[True, False]
    assert confusion[False, False] > confusion[False, True] / 2


def test_candidate_pairs_exclude_most_anagram_pairs(spark):
    anagrams = list(map("".join, permutations("abcdefg")))
    assert (
        candidate_pairs(make_words_df(spark, anagrams)).count()
        < len(anagrams) ** 2 / 50
    )


def test_canonical_forms_break_ties_by_code_point_and_resolve_to_root(spark):
    chain = {"a" * (5 + step): 3 << step for step in range(9)}
    ties = {"housa": 3, "housé": 6, "housz": 6, "mousz": 11, "short": 2, "tiny": 9}
    words = [*Counter(chain | ties).elements(), None]
    variants = collect_variants(
        make_words_df(spark, words).selectExpr("word AS n"), word_col="n"
    )
    assert variants == reference_variants(words[:-1])
    assert ("aaaaa", "aaaaaa", "a" * 13, 3, 1, 6) in variants
    assert ("housa", "housz", "housz", 3, 2, 6) in variants


def test_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 3000
    words = [long_word] * 6 + [long_word[:-1]] * 3 + [long_word[:-2] + "ba"] * 3
    row_by_word = {row[0]: row for row in collect_variants(make_words_df(spark, words))}
    assert row_by_word[long_word[:-1]][1:] == (long_word, long_word, 3, 2, 6)
    assert row_by_word[long_word][4] == 1


def test_empty_input_returns_no_variants(spark):
    variants_df = group_variants(word_occurrences(make_corpus(spark, [])))
    assert variants_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert variants_df.isEmpty()


def test_rejects_scheme_that_would_miss_pairs():
    with pytest.raises(ValueError, match="more parts"):
        PartEnum(groups=1, parts=2)


def test_word_joins_are_not_broadcast_even_for_small_inputs(spark, monkeypatch):
    joins = []

    def record_joins(df) -> None:
        plan = df._jdf.queryExecution().executedPlan().toString()
        joins.extend(line for line in plan.splitlines() if "Join " in line)

    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: record_joins(df) or original_write(df)),
    )
    record_joins(group_variants(make_words_df(spark, ["house"] * 6 + ["mouse"] * 3)))
    word_joins = [
        join
        for join in joins
        if any(key in join for key in ("a_block", "word", "root"))
    ]
    assert len(word_joins) >= 5 and not [
        join for join in word_joins if "Broadcast" in join
    ]
