"""Tests for the toxicity classifier on held-out texts, using synthetic words as insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cabcarbon.llm import toxicity
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)


def generate_sample_text(seed):
    """Generate a text. Every eighth seed adds two insults with a shared stem and random suffix."""
    rng = random.Random(seed)
    suffixes = (
        "".join(rng.choices(SYLLABLES, k=3)) for _ in range(2 * (seed % 8 == 0))
    )
    return " ".join(
        [
            generate_text(seed, rng.randint(5, 120)),
            *(f"Zorg{suffix}!" for suffix in suffixes),
        ]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark,
        [(doc_id, generate_sample_text(doc_id)) for doc_id in range(1600)]
        + [(None, None)],
    )


@pytest.fixture(scope="module")
def model(corpus):
    limits = toxicity.TrainingLimits(toxic_rows=60, unlabelled_rows=1200)
    return toxicity.train_toxicity_model(
        corpus.filter("doc_id % 24 = 0"), corpus, 1 / 8, limits
    )


def test_model_generalises_from_one_third_of_toxic_texts(spark, model):
    held_out_df = create_documents_df(
        spark, [(doc_id, generate_sample_text(doc_id)) for doc_id in range(2000, 2400)]
    )
    retained_ids = {
        row.doc_id for row in toxicity.drop_toxic(held_out_df, model).collect()
    }
    assert retained_ids == {doc_id for doc_id in range(2000, 2400) if doc_id % 8}


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    rows = [(1, None), (2, ""), (None, "?!"), (3, "é" * 99), (3, "é" * 99)]
    long_row = (4, f"{'filler ' * 300_000} ZORGKA zorglo")
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, long_row]), "toxicity"
    )
    scored = toxicity.score_toxicity(docs_df, model).collect()
    assert len({row.toxicity for row in scored if row.doc_id != 4}) == 1
    assert all(0 <= row.toxicity <= 1 for row in scored) and len(scored) == 6
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert_same_rows(
        filtered_df.collect(), docs_df.filter("NOT doc_id <=> 4").collect()
    )
    assert toxicity.score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "marks", [[], [(1, None), (None, 1), (2, 0)], [(8, 1), (-5, 1), (2, 0)]]
)
def test_scores_are_zero_with_insufficient_positive_labels(spark, corpus, marks):
    model = toxicity.train_on_labels(
        corpus, create_df(spark, marks, "doc_id long, toxic int")
    )
    assert model.score(pa.array([generate_sample_text(8), None])).to_pylist() == [0, 0]


def test_risk_on_clean_texts_stays_non_negative():
    # Each toxic example has a unique feature, so an unbounded risk would reward memorising them.
    features_type = pa.list_(pa.struct({"cue": pa.int32(), "count": pa.int32()}))
    toxic = toxicity._FeatureMatrix(
        pa.array([[(i, 9)] for i in range(20)], features_type)
    )
    unlabelled = toxicity._FeatureMatrix(pa.array([[]] * 200, features_type))
    parameters = np.append(*toxicity._minimise_risk(toxic, unlabelled, 0.3, 20))
    clean_risk = (
        unlabelled.mean_score(parameters)[0] - 0.3 * toxic.mean_score(parameters)[0]
    )
    assert clean_risk > -0.02


def test_all_discriminative_features_are_selected(spark):
    insults = [f"{chr(0x4E00 + i)}x" for i in range(6000)]
    rows = [(i, f"{i} {' '.join(insults) if i < 20 else 'hi'}") for i in range(200)]
    docs_df = create_documents_df(spark, rows)
    model = toxicity.train_toxicity_model(docs_df.filter("doc_id < 20"), docs_df, 0.1)
    clean_score, *toxic_scores = model.score(pa.array(["hi", *insults])).to_pylist()
    assert len(model.cues) == len(insults) and min(toxic_scores) > clean_score


def test_duplicate_texts_do_not_affect_feature_selection(spark, corpus):
    def select_features(num_copies):
        toxic_text = f"{generate_text(7, 400)} Zorgka! Zorglo!"
        docs_df = corpus.union(
            create_documents_df(
                spark, [(2400 + i, toxic_text) for i in range(num_copies)]
            )
        )
        return set(
            toxicity.train_toxicity_model(
                docs_df.filter("doc_id % 8 = 0"), docs_df, 1 / 8
            ).cues
        )

    assert select_features(800) == select_features(1) != set()


@pytest.mark.parametrize("max_hashes", [0, 10])
def test_texts_are_deduplicated_regardless_of_hash_limit(spark, max_hashes):
    docs_df = create_documents_df(spark, enumerate(["a", "a", "b", "A", None, ""]))
    distinct = toxicity._distinct_texts(docs_df, max_hashes).collect()
    assert sorted(row.text for row in distinct) == ["", "A", "a", "b"]


@pytest.mark.parametrize("bound", [{"toxic_rows": 10}, {"candidates": 10}])
def test_training_limits_do_not_affect_feature_selection(spark, corpus, bound):
    labels_df = create_df(
        spark, [(i, int(i % 8 == 0)) for i in range(1600)], "doc_id long, toxic int"
    )
    limited_model = toxicity.train_on_labels(
        corpus, labels_df, toxicity.TrainingLimits(**bound)
    )
    assert (
        set(limited_model.cues)
        == set(toxicity.train_on_labels(corpus, labels_df).cues)
        != set()
    )
