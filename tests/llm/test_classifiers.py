"""Test the quality and toxicity classifiers on held-out data, and their learners in isolation."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clickstat.llm import toxicity
from clickstat.llm.additive_model import BoostingSettings, fit_additive_model
from clickstat.llm.arrays import RaggedArray
from clickstat.llm.labels import sample_labelled_docs
from clickstat.llm.quality import fit_quality, score_quality, text_statistics
from clickstat.llm.toxicity import FtrlSettings, fit_toxicity, score_toxicity
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    TOXIC_WORDS,
    make_edge_case_texts,
    insert_toxic_words,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
CLASSIFIERS = {
    "quality": (fit_quality, score_quality),
    "toxic": (fit_toxicity, score_toxicity),
}


def labelled_corpus():
    """Yield (document, labels) pairs; every fourth text is low quality and every fifth is toxic."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:40] * 12,
    ]
    for n in range(600):
        text = generate_text(30 + n % 90, n)
        text = text if n % 4 else corruptions[n % 3](text)
        yield (n, text if n % 5 else insert_toxic_words(text, n)), (
            n,
            int(n % 4 > 0),
            int(n % 5 == 0),
        )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_held_out_and_edge_case_texts(documents, table, name):
    fit, score = CLASSIFIERS[name]
    rows, labels = zip(*labelled_corpus())
    edge_cases = list(enumerate(make_edge_case_texts(), 600))
    docs_df = documents([*rows, *edge_cases, rows[7], (None, "no id")]).withColumn(
        "score", lit("replaced")
    )
    labels_df = table(
        [*labels[:400], labels[1], (600, None, None), (None, 1, 1), (9999, 1, 1)],
        LABEL_SCHEMA,
    )
    scored_df = score(docs_df, fit(docs_df, labels_df))
    assert scored_df.columns == docs_df.columns

    scored_rows = collect_tuples(scored_df.select("doc_id", "score"))
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert scores[600] == scores[601] and scores[603] == scores[612]
    label_index = 1 + list(CLASSIFIERS).index(name)
    assert (
        np.mean(
            [(scores[label[0]] >= 0.5) == label[label_index] for label in labels[400:]]
        )
        >= 0.97
    )

    rescored_df = score(docs_df, fit(docs_df.repartition(5), labels_df.repartition(3)))
    assert dict(collect_tuples(rescored_df.select("doc_id", "score"))) == pytest.approx(
        scores
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_empty_training_set_gives_neutral_scores(documents, table, name):
    fit, score = CLASSIFIERS[name]
    model = fit(documents([]), table([], LABEL_SCHEMA))
    scored_df = score(documents([(1, "any text"), (2, None)]), model)
    assert collect_tuples(scored_df.select("score")) == [(0.5,), (0.5,)]
    assert collect_tuples(score(documents([]), model)) == []


def test_shard_averaged_model_is_sparse_and_detects_toxic_word_in_long_text(
    documents, table
):
    rows, labels = zip(*labelled_corpus())
    settings = FtrlSettings(shard_bytes=200_000)
    model = fit_toxicity(
        documents(rows), table(labels, LABEL_SCHEMA), settings=settings
    )
    assert len(model.slots) < 300
    clean_text = "Nothing but harmless words. " * 5000
    texts = RaggedArray.from_arrow(
        pa.array([clean_text, f"{clean_text} {TOXIC_WORDS[0].upper()}!"])
    )
    assert (model.probabilities(texts) >= 0.5).tolist() == [False, True]


def test_sample_respects_limit_and_ignores_unmatched_labels(documents, table):
    docs_df = documents([(n, "text") for n in range(50)])
    labels = [(n, 1, 0) for n in range(500)]
    assert (
        sample_labelled_docs(
            docs_df, table(labels, LABEL_SCHEMA), "toxic", 20, "doc_id", "text"
        ).count()
        == 20
    )


def test_ftrl_step_matches_expected_weights():
    optimizer = toxicity.FtrlOptimizer(FtrlSettings(alpha=2, beta=1, l1=0.2, l2=0.25))
    optimizer.learn(np.array([3, toxicity.WORD_SLOTS, toxicity.BIAS_SLOT], np.int32), 1)
    slots, weights = optimizer.terms()
    assert slots.tolist() == [3, toxicity.BIAS_SLOT]
    assert weights == pytest.approx(np.array([0.5 - 0.2, 0.5]) / ((1 + 0.5) / 2 + 0.25))


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def accuracy(model):
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    main_effects_model, pairwise_model = (
        fit_additive_model(
            features[:3000], labels[:3000], BoostingSettings(pairs=num_pairs)
        )
        for num_pairs in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables and accuracy(
        main_effects_model
    ) < 0.6 < 0.93 < accuracy(pairwise_model)


def test_text_statistics_match_expected_values():
    stats = text_statistics(
        RaggedArray.from_arrow(pa.array(["Go go go!\nGo go go!", None, "aabb"]))
    )
    assert not any(values[1] for values in stats.values())
    assert math.isclose(stats["byte_entropy"][2], 1)
    expected = {
        "words": 6,
        "upper_case": 2 / 19,
        "repeated_words": 0.5,
        "repeated_lines": 0.5,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)
