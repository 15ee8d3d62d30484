from collections import Counter
from itertools import product

import numpy as np
import pytest

from stridelake.llm.crf import ChainField
from stridelake.llm.line_quality import (
    DEFAULT_LINE_MODEL,
    fit_line_model,
    classify_lines,
    extract_line_features,
    strip_boilerplate,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_documents,
    words_of,
)
from tests.support import assert_same_rows, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
FOOTER = generate_text(1, 14) + "."


def generate_paragraphs(seed: int) -> str:
    return "\n".join(
        generate_text(100 * seed + n, num_words) + "."
        for n, num_words in enumerate((40, 12, 30, 14))
    )


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        base_failed,
    )


def path_score(crf: ChainField, features: np.ndarray, labels) -> float:
    labels = np.array(labels, int)
    return (
        features @ crf.weights @ labels + crf.transitions[labels[:-1], labels[1:]].sum()
    )


@pytest.mark.parametrize("length", range(1, 9))
def test_viterbi_finds_highest_scoring_path(length):
    rng = np.random.default_rng(length)
    crf = ChainField(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(length, 3))
    best_path = max(
        product((False, True), repeat=length),
        key=lambda y: path_score(crf, features, y),
    )
    assert crf.viterbi(features) == list(best_path)


def test_fit_recovers_true_crf_parameters():
    rng = np.random.default_rng(0)
    true_crf = ChainField(np.array([1.5, -0.8]), np.array([[0.7, -0.7], [-0.7, 0.7]]))
    sequences = []
    for length in rng.integers(1, 5, 2000):
        features = rng.normal(size=(length, 2))
        paths = list(product((0, 1), repeat=length))
        potentials = np.exp([path_score(true_crf, features, path) for path in paths])
        sequences.append((features, rng.choice(paths, p=potentials / potentials.sum())))
    fitted_crf = ChainField(np.zeros(2), np.zeros((2, 2))).fit(sequences)
    assert fitted_crf.weights == pytest.approx(true_crf.weights, abs=0.15)
    centered_transitions = fitted_crf.transitions - fitted_crf.transitions.mean()
    assert centered_transitions == pytest.approx(true_crf.transitions, abs=0.15)


def test_counts_match_reference_implementation(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a a"),
        (2, "a b c\n \n \na b c\r\na b c\n<#> é|"),
        (3, f"{generate_text(3, 25)} {generate_text(4, 50)} {generate_text(3, 25)}"),
        (4, f"{generate_text(3, 26)} {generate_text(4, 50)} {generate_text(3, 26)}"),
    ]
    predictions = classify_lines(
        extract_line_features(documents(spark, rows)), DEFAULT_LINE_MODEL
    ).collect()
    assert_same_rows(
        [row[:7] for row in predictions],
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )
    assert not any(row.kept for row in predictions if row.base_failed)


def test_removes_boilerplate_and_low_quality_documents_from_unlabeled_data(spark):
    def make_text(doc_id: int) -> str:
        if doc_id % 5 == 0:
            return generate_paragraphs(doc_id).replace(" ", " | ")
        return generate_paragraphs(doc_id) + f"\n{FOOTER}" * (doc_id % 3 == 0)

    duplicates = [(doc_id, generate_paragraphs(500)) for doc_id in range(500, 530)]
    docs = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1, 121)] + duplicates
    )
    label_rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(1, 61)]
    labels_df = make_df(
        spark, [*label_rows, (5, 1), (None, 0), (61, None)], LABELS_SCHEMA
    )
    features_df = extract_line_features(docs)
    predictions_df = classify_lines(features_df, fit_line_model(features_df, labels_df))
    clean_rows = [
        (doc_id, generate_paragraphs(doc_id)) for doc_id in range(1, 121) if doc_id % 5
    ]
    assert_same_rows(
        collect_documents(strip_boilerplate(docs, predictions_df)),
        clean_rows + duplicates,
    )


def test_keeps_content_between_boilerplate_when_low_quality_documents_have_clean_lines(
    spark,
):
    def make_text(n: int) -> str:
        if n % 2:
            return generate_paragraphs(n)
        boilerplate_line = (
            FOOTER if n % 10 == 0 else generate_text(-n, 20).replace(" ", " | ")
        )
        return f"{boilerplate_line}\n{generate_text(1000 + n, 70)}.\n{boilerplate_line}"

    features_df = extract_line_features(
        documents(spark, [(n, make_text(n)) for n in range(2, 102)])
    )
    labels_df = make_df(
        spark, [(n, int(n % 10 == 0 or n % 2)) for n in range(2, 102)], LABELS_SCHEMA
    )
    predictions_df = classify_lines(
        features_df, fit_line_model(features_df, labels_df)
    ).filter("doc_id % 10 = 0")
    assert [row.boilerplate for row in predictions_df.collect()] == [
        [True, False, True]
    ] * 10


def test_menu_is_boilerplate_regardless_of_word_length(spark):
    words = [f"{word:x<30}" for word in generate_text(1, 60).split()]
    docs = documents(spark, [(1, " | ".join(words) + "."), (2, " ".join(words) + ".")])
    predictions_df = classify_lines(extract_line_features(docs), DEFAULT_LINE_MODEL)
    assert_same_rows(
        predictions_df.select("doc_id", "boilerplate"), [(1, [True]), (2, [False])]
    )


def test_empty_tables(spark):
    features_df = extract_line_features(documents(spark, []))
    assert (
        fit_line_model(features_df, make_df(spark, [], LABELS_SCHEMA))
        is DEFAULT_LINE_MODEL
    )
    assert classify_lines(features_df, DEFAULT_LINE_MODEL).collect() == []
