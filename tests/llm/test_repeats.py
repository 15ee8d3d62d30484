import random

import pytest

from stridelake.llm.repeats import remove_repeats, find_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_documents,
    words_of,
)
from tests.support import NO_BROADCAST, NO_FORCED_SKEW_JOIN, assert_same_rows, settings


def reference_deduplicate_spans(rows, min_words: int) -> list[tuple[int, str]]:
    """Remove words covered by a previously seen sliding window, using a brute-force scan."""
    seen, deduplicated = set(), []
    for doc_id, text in sorted(rows):
        words, duplicate_indices = words_of(text), set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                duplicate_indices.update(range(start, start + min_words))
            seen.add(window)
        deduplicated.append(
            (
                doc_id,
                " ".join(w for i, w in enumerate(words) if i not in duplicate_indices),
            )
        )
    return deduplicated


@pytest.mark.parametrize(
    "min_words, seed_words, shard_rows",
    [(12, 3, 1000), (12, 3, 2), (12, 12, 5), (2, 1, 4)],
)
def test_matches_brute_force_with_overlapping_repeats(
    spark, min_words, seed_words, shard_rows
):
    rng = random.Random(shard_rows)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(40)]
    docs = documents(spark, rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        deduplicated_df = remove_repeats(
            docs, find_repeats(docs, min_words, seed_words, shard_rows)
        )
        assert_same_rows(
            collect_documents(deduplicated_df),
            reference_deduplicate_spans(rows, min_words),
        )


def test_keeps_one_occurrence_of_frequently_repeated_passage(spark):
    passages = {
        0: generate_text(-1000, 50),
        1: generate_text(-2000, 49),
        2: "la " * 30 + "la",
    }
    rows = [
        (n, f"{generate_text(n, n % 40)} <{n} {passages[n % 3]} {n}>".strip())
        for n in range(900)
    ]
    rows.append((900, " ".join(["la"] * 300)))
    docs = documents(spark, rows)
    with settings(spark, NO_BROADCAST | NO_FORCED_SKEW_JOIN):
        deduplicated = collect_documents(
            remove_repeats(docs, find_repeats(docs, shard_rows=32))
        )
    assert_same_rows(deduplicated, reference_deduplicate_spans(rows, 50))
    assert [
        sum(passages[key] in text for _, text in deduplicated) for key in (0, 1)
    ] == [1, 300]


def test_ignores_whitespace_within_repeats_and_preserves_surrounding_whitespace(spark):
    passage = generate_text(1, 60)
    spaced = passage.replace(" ", " \n")
    docs = documents(
        spark, [(1, passage), (2, f" é\t\t{spaced}  z\n"), (3, f"a\n{passage}\n")]
    )
    deduplicated_df = remove_repeats(docs, find_repeats(docs), spans_as="cut").select(
        "text", "cut"
    )
    assert_same_rows(
        deduplicated_df, [(passage, []), (" é\t\tz\n", [(1, 61)]), ("a", [(1, 61)])]
    )


def test_edge_case_rows(spark):
    passage = generate_text(1, 50)
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (None, passage), (7, passage), (8, passage), (8, passage)],
    )
    expected = [*EDGE_CASE_ROWS, (None, ""), (7, passage), (8, ""), (8, "")]
    assert_same_rows(
        collect_documents(remove_repeats(docs, find_repeats(docs, shard_rows=1))),
        expected,
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert collect_documents(remove_repeats(docs, find_repeats(docs))) == []
