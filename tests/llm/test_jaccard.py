import random
from collections import Counter
from itertools import combinations

from gridflow.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from gridflow.llm.minhash import Banding, hash_ngram_set
from tests.llm.corpus import (
    documents,
    mutate_text,
    preserves_extra_columns,
    make_random_text,
    split_words,
)


def brute_force_similar_pairs(rows: list[tuple]) -> dict[tuple[int, int], float]:
    ngram_sets = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, text in sorted(rows, key=lambda row: row[0])
        if (words := split_words(text))
    }
    return {
        (left, right): similarity
        for (left, a), (right, b) in combinations(ngram_sets.items(), 2)
        if not a.isdisjoint(b) and (similarity := len(a & b) / len(a | b)) >= 0.8
    }


def brute_force_clusters(rows: list[tuple]) -> list[tuple[int, int, int]]:
    edges = brute_force_similar_pairs(rows)
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for left, right in edges:
        merged_cluster = clusters[left] | clusters[right]
        clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return sorted(
        (doc_id, min(members), degrees[doc_id]) for doc_id, members in clusters.items()
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with a revision chain, many near and exact duplicates, and edge cases."""
    rng = random.Random(9)
    texts = [make_random_text(rng, 100)]
    for _ in range(25):
        texts.append(mutate_text(rng, texts[-1], 2))
    base_text = make_random_text(rng, 120)
    long_text = make_random_text(rng, 30_000)
    texts += [mutate_text(rng, base_text, rng.randrange(4)) for _ in range(60)] + [
        texts[5]
    ] * 50
    texts += [make_random_text(rng, 40) for _ in range(20)] + [
        long_text,
        mutate_text(rng, long_text, 300),
    ]
    texts += [
        "a b c d e f g h i",
        "a b c d e f g h",
        "a b",
        " a\nb ",
        "a c",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_lsh_banding_achieves_expected_recall():
    assert Banding.for_recall(0.8, 0.99999).recall(0.8) >= 0.99999
    rng = random.Random(10)
    banding = Banding.for_recall(0.8, 0.9, max_hashes=40)
    match_count = 0
    for _ in range(2_000):
        words = make_random_text(rng, 54).encode().split()
        a, b = (
            banding.band_hashes(hash_ngram_set(b" ".join(tokens), 5))
            for tokens in (words[5:], words[:-5])
        )
        match_count += (a == b).any()
    assert abs(match_count / 2_000 - banding.recall(0.8)) < 0.025


def test_clusters_and_degrees_match_brute_force_with_small_blocks(spark):
    rows = make_near_duplicate_corpus()

    clusters = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_texts=6)
    )

    assert sorted(clusters.collect()) == brute_force_clusters(rows)


def test_similar_pairs_link_canonical_docs_to_each_other_and_their_duplicates(spark):
    rows = make_near_duplicate_corpus()
    edges = brute_force_similar_pairs(rows)
    canonical_ids = {b: a for a, b in sorted(edges, reverse=True) if edges[a, b] == 1}

    pairs = find_similar_pairs(documents(spark, rows)).collect()

    assert sorted(pairs) == sorted(
        (left, right, similarity)
        for (left, right), similarity in edges.items()
        if left not in canonical_ids and canonical_ids.get(right, left) == left
    )


def test_removes_duplicates_and_keeps_all_null_text_rows(spark):
    rng = random.Random(11)
    a, b, c = (make_random_text(rng, 100) for _ in range(3))
    rows = [
        (4, a),
        (4, a),
        (None, mutate_text(rng, a, 1)),
        (4, b),
        (None, c),
        (7, None),
        (7, None),
    ]

    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()

    assert Counter(row[:2] for row in deduplicated_rows) == Counter(rows[:1] + rows[3:])
    assert preserves_extra_columns(deduplicated_rows)


def test_empty_corpus_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
