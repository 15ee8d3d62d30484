import pytest

from stridelake.llm.folding import normalize_words
from stridelake.llm.toxicity import (
    Lexicon,
    Matcher,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, collect_documents
from tests.support import assert_same_rows, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The insults and their obfuscated variants below are synthetic test data.
MATCHER = Matcher(
    Lexicon({"loser": 1.0, "trash": 0.5, "go away": 2.0}, ["trash can", "the trash"])
)


@pytest.mark.parametrize(
    "disguised",
    [
        "LOSER!!",
        "l0$3r",
        "1oser",
        "lоsеr",
        "ｌｏｓｅｒ",
        "𝐥𝐨𝐬𝐞𝐫",
        "lo​ser",
        "loser$$$",
        "*loser* 42",
    ],
)
def test_normalizes_obfuscated_terms(disguised):
    assert MATCHER.score(disguised) == MATCHER.score("loser") > 0


def test_normalization_ignores_numbers():
    assert normalize_words("455 or $5 at 7:30") == normalize_words("or at")


def test_matches_whole_words_outside_exception_phrases():
    assert MATCHER.score("closer, losers: a Trash  can and the trash") == 0
    assert MATCHER.score("trash can trash") == MATCHER.score("a b trash") > 0
    assert MATCHER.score("go\naway") == MATCHER.score("loser loser")
    assert Matcher(Lexicon({}, [])).score("loser") == 0


def test_score_decreases_with_length_and_stays_below_one():
    scores = [
        MATCHER.score(f"loser {generate_text(1, num_words)}")
        for num_words in (0, 100, 10_000)
    ]
    assert 1 > MATCHER.score("loser " * 10_000) > scores[0] > scores[1] > scores[2] > 0


def test_learned_lexicon_generalizes_to_unlabeled_documents(spark):
    def make_text(n: int) -> str:
        return generate_text(n, 150) + (
            f" zork{'abc'[n % 3]}, grümp." if n % 8 == 0 else ""
        )

    rows = [(n, make_text(n)) for n in range(800)]
    duplicates = [(1000 + n, f"{make_text(0)} bystander") for n in range(30)] + [
        (1000, make_text(0))
    ] * 9
    docs = documents(spark, rows + duplicates + EDGE_CASE_ROWS)
    label_rows = [(n, int(n % 8 == 0)) for n in range(500)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    lexicon = learn_lexicon(
        docs, make_df(spark, [*label_rows, (0, 0), (None, 1), (1, None)], LABELS_SCHEMA)
    )
    assert "bystander" not in lexicon.weights
    clean_rows = [(n, text) for n, text in rows if n % 8]
    assert_same_rows(
        collect_documents(drop_toxic(docs, lexicon)), clean_rows + EDGE_CASE_ROWS
    )


def test_edge_case_rows_score_zero(spark):
    assert_same_rows(
        score_toxicity(documents(spark, EDGE_CASE_ROWS)),
        [(doc_id, 0.0) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert learn_lexicon(docs, make_df(spark, [], LABELS_SCHEMA)) == Lexicon()
    assert collect_documents(drop_toxic(docs)) == []
