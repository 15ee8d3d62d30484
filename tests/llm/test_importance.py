import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.llm.importance import fit_log_ratios, kth_largest, resample
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, make_df


def ids(spark, values):
    return make_df(spark, [(value,) for value in values], "doc_id bigint")


def test_samples_documents_similar_to_target(spark):
    rows = [
        (n, generate_text(n, 200).replace(" ", " " if n % 4 else "!! "))
        for n in range(200)
    ]
    docs = documents(spark, rows)
    log_ratios = fit_log_ratios(
        docs, ids(spark, [None, 1, *(n for n in range(80) if n % 4)])
    )
    sampled = resample(docs, log_ratios, 0.75)
    assert {row.doc_id for row in sampled.filter("kept").collect()} == {
        n for n in range(200) if n % 4
    }
    assert_same_rows(resample(docs.repartition(3), log_ratios, 0.75), sampled)


def test_sampling_probability_is_proportional_to_weight(spark):
    # Two words produce three n-grams, giving four times the weight of a single word.
    text = F.when(F.col("id") % 2 == 0, "a").otherwise("a b").alias("text")
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), text)
    sampled = resample(docs, np.full(16, np.log(2)), 0.02).filter("kept").collect()
    assert len(sampled) == 2000
    assert np.mean([row.doc_id % 2 for row in sampled]) == pytest.approx(0.8, abs=0.03)


@pytest.mark.parametrize("k", [1, 700, 3000, 6000])
def test_kth_largest_is_exact_with_ties(spark, k):
    values = [0.5] * 2000 + np.random.default_rng(0).random(4000).tolist()
    df = make_df(spark, [(value,) for value in values], "value double")
    assert kth_largest(df, "value", k, max_sorted=3) == sorted(values)[-k]


def test_edge_case_rows_have_uniform_weights_with_empty_target(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    log_ratios = fit_log_ratios(docs, ids(spark, []))
    sampled = resample(docs, log_ratios, 1.0).drop("sample_key")
    assert_same_rows(sampled, [(doc_id, 0.0, True) for doc_id, _ in EDGE_CASE_ROWS])
    assert resample(docs, log_ratios, 0.0).filter("kept").isEmpty()


def test_empty_table(spark):
    docs = documents(spark, [])
    assert resample(docs, fit_log_ratios(docs, ids(spark, [1])), 0.5).collect() == []
