import random
from itertools import combinations

import pytest

from stridelake.llm.forest import LSHForest
from stridelake.llm.near_duplicates import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_documents,
    words_of,
)
from tests.support import NO_BROADCAST, NO_FORCED_SKEW_JOIN, assert_same_rows, settings


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def reference_links(rows) -> list[tuple[int, int, float]]:
    shingles = {
        doc_id: set(zip(*(words_of(text)[n:] for n in range(5))))
        for doc_id, text in sorted(rows)
    }
    scored_pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingles.items(), 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def reference_clusters(rows) -> list[tuple[int, int, int]]:
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    degrees = {doc_id: 0 for doc_id, _ in rows}
    for a, b, _ in reference_links(rows):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if clusters[a] is not clusters[b]:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id, _ in rows]


def test_pairs_and_clusters_match_brute_force(spark):
    chain_words = generate_text(2, 400).split()
    rows = [(n, edited(generate_text(1, 120), n, 1 + n % 3)) for n in range(150)]
    rows += [(300 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(30)]
    rows += [
        (400 + n, f"{generate_text(3, 60)} {generate_text(400 + n, 5 + n % 20)}")
        for n in range(80)
    ]
    duplicates = [(500 + n, rows[n % 2][1]) for n in range(130)]
    docs = documents(spark, rows + duplicates)
    with settings(spark, NO_BROADCAST | NO_FORCED_SKEW_JOIN):
        join = JaccardJoin.of(docs, LSHForest(max_sorted=60), block_weight=40_000)
        assert_same_rows(join.pairs(), reference_links(rows))
        assert_same_rows(
            join.classes().drop("text_id"), reference_clusters(rows + duplicates)
        )
        assert (
            join.tiles.groupBy("low", "high").count().groupBy().max("count").first()[0]
            < 110
        )


def test_clusters_many_near_duplicates_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    rows = [
        (n, edited(generate_text(1, 120), n, 1 if n % 20 else 3)) for n in range(600)
    ]
    join = JaccardJoin.of(documents(spark, rows), block_weight=22_000)
    tile_row_counts = []
    original_links = JaccardJoin._links

    def links_spy(self, tiles):
        tile_row_counts.append(tiles.count())
        return original_links(self, tiles)

    monkeypatch.setattr(JaccardJoin, "_links", links_spy)
    expected = [
        (doc_id, False)
        for doc_id, cluster_id, _ in reference_clusters(rows)
        if doc_id != cluster_id
    ]
    assert_same_rows(join.surplus(max_blocks=4).select("doc.id", "stays"), expected)
    # An all-pairs comparison would replicate each text to 31 blocks.
    assert sum(tile_row_counts) < 31 * len(rows) / 2


def test_includes_pairs_at_threshold_and_excludes_pairs_below(spark):
    # The shorter text shares 80 or 79 of the longer text's 100 shingles.
    word_lists = [generate_text(n, 104).split() for n in range(600)]
    rows = [(2 * n, " ".join(words)) for n, words in enumerate(word_lists)]
    rows += [
        (2 * n + 1, " ".join(words[: 84 - n % 2])) for n, words in enumerate(word_lists)
    ]
    pairs_df = JaccardJoin.of(documents(spark, rows)).pairs()
    assert_same_rows(pairs_df, [(2 * n, 2 * n + 1, 0.8) for n in range(0, 600, 2)])


def test_uses_large_lsh_nodes_only_when_required_for_recall(spark):
    def get_max_node_size(num_skewed_trees: int) -> int:
        prefixes = [
            [t if t < num_skewed_trees else 100 * n + t for t in range(40)]
            for n in range(1, 41)
        ]
        rows = [(n, labels, [n // 2] * 40) for n, labels in enumerate(prefixes)]
        signatures_df = spark.createDataFrame(
            rows, "doc long, stems array<long>, twigs array<long>"
        )
        return max(
            row["count"]
            for row in LSHForest()
            .nodes(signatures_df)
            .groupBy("node")
            .count()
            .collect()
        )

    assert (get_max_node_size(1), get_max_node_size(2)) == (2, 40)


def test_higher_recall_requires_shorter_prefixes():
    assert (
        LSHForest(recall=0.9).safe_depth
        > LSHForest().safe_depth
        > LSHForest(threshold=0.5).safe_depth
    )
    with pytest.raises(ValueError, match="more trees"):
        LSHForest(threshold=0.1, trees=4)


def test_edge_case_rows(spark):
    short_rows = [(1, "a b"), (2, " a\nb"), (3, "b a"), (None, "a b"), (4, "")]
    docs = documents(spark, EDGE_CASE_ROWS + short_rows)
    join = JaccardJoin.of(docs)
    edge_case_clusters = [
        (doc_id, doc_id, int(doc_id == 9006), doc_id) for doc_id, _ in EDGE_CASE_ROWS
    ]
    short_text_clusters = [
        (1, 1, 2, 1),
        (2, 1, 2, 1),
        (3, 3, 0, 3),
        (None, 1, 2, 1),
        (4, 4, 0, 4),
    ]
    assert_same_rows(join.classes(), edge_case_clusters + short_text_clusters)
    expected = {*EDGE_CASE_ROWS, (1, "a b"), (3, "b a"), (4, "")}
    assert_same_rows(collect_documents(drop_near_duplicates(docs)), expected)


def test_empty_table(spark):
    assert collect_documents(drop_near_duplicates(documents(spark, []))) == []
