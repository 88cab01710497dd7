import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tapelens.llm import queries, simhash
from tapelens.llm.components import connected_components, build_star_forest
from tests.llm.corpora import (
    assert_columns_untouched,
    make_corpus,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def all_pairs_roots(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_roots(fingerprints, edges)


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = all_pairs_roots({fp for _, fp in doc_fingerprints})
    cluster_ids = {
        roots[fp]: doc_id
        for doc_id, fp in sorted(r for r in doc_fingerprints if r[0] is not None)[::-1]
    }
    return Counter(
        (doc_id, fp, cluster_ids.get(roots[fp])) for doc_id, fp in doc_fingerprints
    )


def test_sample_data_clusters_match_brute_force(spark, sample_dir):
    rows = queries.simhash_near_dedup(spark, sample_dir).collect()
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows)
    actual = Counter(
        (doc_id, int(fp, 16), cluster_id) for doc_id, fp, cluster_id in rows
    )
    assert actual == brute_force_clusters(load_sample_rows(sample_dir))


def test_edge_case_clusters_match_brute_force(spark):
    rows = simhash.near_duplicates(
        make_corpus(spark, make_edge_case_rows(), clashing=True)
    ).collect()
    assert Counter(
        (doc_id, fp % 2**64, cluster_id) for doc_id, fp, cluster_id in rows
    ) == brute_force_clusters(make_edge_case_rows())


@pytest.mark.parametrize(
    ("segments", "distance", "block_size"), [(3, 4, 8), (2, 5, 512), (5, 2, 3)]
)
def test_edges_preserve_connectivity_for_any_index_config(
    spark, segments, distance, block_size
):
    rng = random.Random(segments)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(14) << 50 for _ in range(150)]
    signed_fps = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in signed_fps], "fingerprint long"
    )
    config = simhash.SimHashConfig(
        max_distance=distance, segments=segments, block_size=block_size
    )
    edges = simhash.find_similarity_edges(fingerprints_df, config).collect()
    assert reference_roots(signed_fps, edges) == all_pairs_roots(signed_fps, distance)
    assert len(edges) < 4 * len(signed_fps)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [*make_edge_case_rows(), (7, generate_prose(6, 30_000) + " changed")]
    docs_df = make_corpus(spark, rows, clashing=True)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    # doc_id 3 has two unrelated texts, so it is the cluster ID of two components.
    expected = Counter(
        [*{cluster_id for _, _, cluster_id in brute_force_clusters(rows)}, 3]
    )
    assert Counter(row.doc_id for row in deduped_df.collect()) == expected
    assert_columns_untouched(deduped_df, docs_df)


def test_empty_input_returns_no_components(spark):
    assert simhash.near_duplicates(make_corpus(spark, [])).collect() == []


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(0).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = dict.fromkeys(range(-39, 40), -40) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
    assert roots == dict(zip(*build_star_forest(*np.array(edges).T))) == expected


def test_candidate_block_pairs_scale_near_linearly_for_unrelated_fingerprints(spark):
    small_pair_count, large_pair_count = (
        simhash.candidate_block_pairs(
            spark.range(num_rows).selectExpr("xxhash64(id) AS fingerprint")
        ).count()
        for num_rows in (50_000, 200_000)
    )
    assert large_pair_count < 5 * small_pair_count < 50_000
