"""Numerical and held-out accuracy tests for the toxicity chain and factorisation machine."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playworth.llm.features import CsrMatrix, TokenisedWords
from playworth.llm.quality import (
    FactorisationMachine,
    QualityModel,
    drop_low_quality,
    fit_factorisation_machine,
    score_quality,
    train_quality_model,
)
from playworth.llm.queries import (
    read_corpus_table,
    is_held_out,
    build_quality_model,
    quality_scores,
)
from playworth.llm.toxicity import (
    ToxicityChain,
    drop_toxic,
    fit_chain,
    score_toxicity,
    train_toxicity,
)
from playworth.llm.training import sample_labelled_docs
from tests.helpers import get_executed_plan, make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    return read_corpus_table(spark, sample_dir), read_corpus_table(
        spark, sample_dir, "labels"
    )


@pytest.fixture(scope="module")
def chain(labelled):
    docs, labels = labelled
    return train_toxicity(docs, labels.where(~is_held_out()))


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return build_quality_model(spark, sample_dir)


def test_word_counts_ignore_case_and_surrounding_text():
    texts = pa.array(
        ["Élan, élan ÉLAN extraordinarily", "", "extraordinarily", "élan!"]
    )
    counts = TokenisedWords(texts).counts(bits=20)
    both_words, empty, long_word, short_word = counts.to_arrow()["columns"].tolist()
    assert empty == [] and sorted(long_word + short_word) == both_words
    assert dict(zip(both_words, counts.values, strict=False)) == {
        short_word[0]: 3,
        long_word[0]: 1,
    }


def test_sample_is_bounded_balanced_and_weighted(spark):
    docs = make_documents_df(
        spark, [(doc_id, "text") for doc_id in [*range(400), 0, None]]
    )
    label_rows = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(500)]
    label_rows += [(0, 0), (None, 1), (1, None), (2, 7)]
    sample = sample_labelled_docs(
        docs, make_df(spark, label_rows, doc_id="bigint", bad="int"), "bad", 60
    )
    labels = np.array([row.label for row in sample.rows.collect()])
    assert Counter(labels) == {True: 30, False: 30}
    assert np.average(labels, weights=sample.weights(labels)) == pytest.approx(0.1)


def test_toxicity_has_high_recall_and_low_false_positive_rate(labelled, chain):
    docs, labels = labelled
    ground_truth = labels.where(is_held_out()).select(
        "doc_id", F.col("toxic").alias("truth")
    )
    confusion = Counter(
        collect_sorted(
            score_toxicity(docs, chain).join(ground_truth, "doc_id"), "truth", "toxic"
        )
    )
    assert confusion[1, True] >= 0.8 * (confusion[1, True] + confusion[1, False]) > 0
    assert confusion[0, True] <= 0.02 * confusion[0, False]


def test_labelled_categories_are_chained_in_order(spark):
    # The abusive words are made up for the test.
    label_rows = [
        (doc_id, int(doc_id % 5 == 0), int(doc_id % 7 == 0)) for doc_id in range(420)
    ]
    texts = [
        (doc_id, generate_text(doc_id, 30) + " grubnik" * a + " smashyou" * b)
        for doc_id, a, b in label_rows
    ]
    labels = make_df(spark, label_rows, doc_id="bigint", insult="int", threat="int")
    labels = labels.withColumn("toxic", F.greatest("insult", "threat")).where(
        "doc_id < 300"
    )
    docs = make_documents_df(spark, texts)
    category_chain = train_toxicity(docs, labels, categories=["threat", "insult"])
    assert list(category_chain.links) == ["threat", "insult", "toxic"]
    assert (category_chain.links["toxic"].weights[-2:] > 0).all()
    for doc_id, _, toxic, scores in score_toxicity(docs, category_chain).collect():
        insult, threat = label_rows[doc_id][1:]
        assert (scores.insult > 0.5, scores.threat > 0.5) == (insult, threat)
        assert toxic == (insult or threat)


def test_overfitted_classifier_does_not_leak_labels_to_next_in_chain():
    rng = np.random.default_rng(0)
    noise = CsrMatrix.dense(np.sort(rng.integers(0, 20_000, (600, 60))), 1.0)
    target = rng.random(600) < 0.1
    first, second = fit_chain(noise, np.c_[target, target], np.ones(600))
    assert ((first.probabilities(noise) > 0.5) == target)[target].mean() > 0.4
    assert second.weights[-1] < 1


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(9, 5))
    values = rng.normal(size=(20, 9)).astype("f4")
    weights = parameters[:, 0]
    factors = parameters[:, 1:]
    pairwise_sum = sum(
        factors[i] @ factors[j] * values[:, i] * values[:, j]
        for i, j in combinations(range(9), 2)
    )
    margins = FactorisationMachine(0.5, parameters).margins(
        CsrMatrix.dense(np.arange(9), values)
    )
    assert margins == pytest.approx(0.5 + values @ weights + pairwise_sum, abs=1e-4)


def test_factorisation_machine_learns_xor():
    bits = np.random.default_rng(0).integers(0, 2, (400, 2))
    features = CsrMatrix.dense(bits + [0, 2], 1.0)
    labels = bits[:, 0] != bits[:, 1]
    fm = fit_factorisation_machine(features, labels, np.ones(400), features=4, rank=4)
    assert ((fm.margins(features) > 0) == labels).all()


def test_quality_model_is_accurate_on_held_out_labels_without_leakage(
    spark, labelled, model, tmp_path
):
    docs, labels = labelled
    scores = score_quality(docs, model)
    is_correct = ((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int")
    assert (
        scores.join(labels.where(is_held_out()), "doc_id")
        .agg(F.avg(is_correct))
        .first()[0]
        >= 0.97
    )

    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(
        quality_scores(spark, str(tmp_path)), "doc_id", "score"
    ) == collect_sorted(scores)


def test_metadata_columns_are_used_as_features(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id // 2, 40),
            [None, "vetted"][doc_id % 2],
            doc_id % 2,
        )
        for doc_id in range(200)
    ]
    docs = make_df(
        spark, rows, doc_id="bigint", text="string", origin="string", quality="int"
    )
    metadata_model = train_quality_model(
        docs, docs.where("doc_id < 120"), metadata=["origin"]
    )
    assert (
        collect_sorted(drop_low_quality(docs, metadata_model), "origin")
        == [("vetted",)] * 100
    )


def test_edge_case_rows_are_scored_and_filtered_without_shuffle(spark, chain, model):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (30, generate_text(1, 500_000))])
    for scores_df, filtered_df, passes_filter in [
        (
            score_toxicity(docs, chain),
            drop_toxic(docs, chain),
            lambda score: score < 0.5,
        ),
        (
            score_quality(docs, model),
            drop_low_quality(docs, model),
            lambda score: score >= 0.5,
        ),
    ]:
        scored_rows = collect_sorted(scores_df, "doc_id", "score")
        assert len(scored_rows) == len(EDGE_CASE_ROWS) + 1 and all(
            0 <= score <= 1 for _, score in scored_rows
        )
        assert dict(scored_rows)[0] == dict(scored_rows)[1]
        assert (
            filtered_df.columns == docs.columns
            and "Exchange" not in get_executed_plan(filtered_df)
        )
        assert collect_sorted(filtered_df, "doc_id") == [
            (doc_id,) for doc_id, score in scored_rows if passes_filter(score)
        ]


def test_save_load_round_trip_preserves_scores(spark, labelled, chain, model, tmp_path):
    docs, path = labelled[0], f"{tmp_path}/model.json"
    for model_cls, fitted, score_fn in [
        (ToxicityChain, chain, score_toxicity),
        (QualityModel, model, score_quality),
    ]:
        fitted.save(spark, path)
        assert collect_sorted(
            score_fn(docs, model_cls.load(spark, path))
        ) == collect_sorted(score_fn(docs, fitted))


def test_no_rows_are_dropped_when_labels_are_empty(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    labels = make_df(spark, [], doc_id="bigint", mark="int")
    assert drop_toxic(docs, train_toxicity(docs, labels, "mark")).count() == len(
        EDGE_CASE_ROWS
    )
    assert drop_low_quality(
        docs, train_quality_model(docs, labels, "mark")
    ).count() == len(EDGE_CASE_ROWS)
