from collections import defaultdict
from itertools import combinations

import pytest

from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicate,
    sort_rows,
    generate_text,
    split_words,
)
from tracklake.llm import jaccard_join, queries
from tracklake.llm.banding import Buckets, SimilaritySettings


def ngrams(text, n=5):
    words = split_words((text or "").lower())
    starts = range(max(len(words) - n + 1, bool(words)))
    return frozenset(tuple(words[start : start + n]) for start in starts)


def brute_force_similar_pairs(texts: dict, threshold=0.8) -> dict:
    shingles = {doc_id: ngrams(text) for doc_id, text in texts.items()}
    similarities = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
        if min(len(shingles[a]), len(shingles[b]))
        > 0.7 * max(len(shingles[a]), len(shingles[b]))
        and not shingles[a].isdisjoint(shingles[b])
    }
    return {
        pair: jaccard for pair, jaccard in similarities.items() if jaccard >= threshold
    }


def expected_classes(texts: dict) -> list[tuple]:
    link_counts, classes = defaultdict(int), {doc_id: {doc_id} for doc_id in texts}
    for a, b in brute_force_similar_pairs(texts):
        link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
        classes |= dict.fromkeys(merged := classes[a] | classes[b], merged)
    return [
        (doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in sorted(texts)
    ]


@pytest.fixture(scope="module")
def crowded():
    """Build a corpus that produces skewed LSH buckets.

    A third of the texts are near duplicates, a third are exact duplicates of one of those, and a
    few form a chain of successive edits.
    """
    texts = [
        make_near_duplicate(generate_text(0, 150), seed, seed % 4) for seed in range(90)
    ]
    texts += (
        [texts[5]] * 90
        + [generate_text(seed, 60) for seed in range(1, 80)]
        + [generate_text(99, 150)]
    )
    for step in range(10):
        texts.append(make_near_duplicate(texts[-1], step, 2))
    return {(i * 37) % 1009: text for i, text in enumerate(texts)}


def test_query_matches_brute_force(spark, data_dir, corpus):
    rows = sorted(queries.similar_documents(spark, data_dir).collect())
    assert [row[:3] for row in rows] == expected_classes(corpus)


def test_tiling_skewed_bucket_preserves_all_links(spark, crowded):
    classes_df = jaccard_join.similarity_classes(
        make_documents_df(spark, crowded.items()), SimilaritySettings(block_sets=16)
    )
    assert [row[:3] for row in sorted(classes_df.collect())] == expected_classes(
        crowded
    )


def test_equivalent_sets_are_compared_once_and_keep_link_counts(
    spark, crowded, monkeypatch
):
    def fill_template(template_seed, page_no, n_words):
        unique_words = (f"{template_seed}-{page_no}-{i}" for i in range(n_words))
        return " ".join([generate_text(template_seed, 104), *unique_words])

    # Template 1 pages are similar to each other, template 2 pages only to the unfilled template,
    # and template 3 and 4 pages to no other text.
    template_specs = [(1, 3), (2, 20), (3, 20), (4, 40)]
    pages = [
        fill_template(1000 + template, n, n_words)
        for template, n_words in template_specs
        for n in [*range(40), 0]
    ]
    texts = crowded | dict(enumerate([*pages, generate_text(1002, 104)], start=3000))
    original_tiles = Buckets.tiles
    compared_counts = []

    def spy_on_tiles(buckets, *args):
        compared_counts.append(buckets.sets.where("doc_id >= 3000").count())
        return original_tiles(buckets, *args)

    monkeypatch.setattr(Buckets, "tiles", spy_on_tiles)
    settings = SimilaritySettings(block_sets=16, crowd_blocks=1)
    classes_df = jaccard_join.similarity_classes(
        make_documents_df(spark, texts.items()), settings
    )
    assert [row[:3] for row in sorted(classes_df.collect())] == expected_classes(texts)
    assert compared_counts == [4]


def test_skipping_connected_pairs_preserves_classes(spark, crowded):
    # Pairs that share buckets with the large cluster but are similar only to each other.
    isolated_pairs = [
        make_near_duplicate(generate_text(0, 150), seed // 2, 6) + f" end{seed}"
        for seed in range(200, 260)
    ]
    texts = crowded | dict(enumerate(isolated_pairs, start=3000))
    docs = make_documents_df(spark, texts.items())
    settings = SimilaritySettings(block_sets=4, crowd_blocks=2)
    classes = jaccard_join.similarity_classes(
        docs, settings, count_links=False
    ).collect()
    assert [row[:2] for row in sorted(classes)] == [
        row[:2] for row in expected_classes(texts)
    ]


def test_pairs_are_unique_and_threshold_is_inclusive(spark, crowded):
    texts = {
        min(i for i in crowded if crowded[i] == text): text
        for text in set(crowded.values())
    }
    texts |= {2000: "a b c d e f g h", 2001: "A b c d e f g h i", 2002: "a b c d e f g"}
    pairs_df = jaccard_join.find_similar_pairs(
        make_documents_df(spark, texts.items()), SimilaritySettings(block_sets=16)
    )
    expected = sorted(
        (*pair, jaccard) for pair, jaccard in brute_force_similar_pairs(texts).items()
    )
    assert sorted(pairs_df.collect()) == expected and expected[-1] == (2000, 2001, 0.8)


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.99)]
)
def test_banding_meets_recall_with_max_rows_per_band(threshold, recall):
    bands, rows = SimilaritySettings(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 200 and 1 - (1 - threshold**rows) ** bands >= recall
    assert 1 - (1 - threshold ** (rows + 1)) ** (200 // (rows + 1)) < recall


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilaritySettings(threshold=0.1, max_hashes=5).banding()


def test_drops_only_duplicate_with_different_id_from_edge_case_rows(odd):
    deduped_df = jaccard_join.drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    assert sort_rows(deduped_df.collect()) == sort_rows(
        row for row in odd.collect() if row.doc_id != 7
    )


def test_empty_input_returns_no_classes(empty):
    assert jaccard_join.similarity_classes(empty).collect() == []
