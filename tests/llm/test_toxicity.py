"""The toxic terms in these tests are made-up nonsense words."""

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gridledger.llm import queries, toxicity
from gridledger.llm.words import TokenizedTexts
from tests.llm.corpus import documents, random_text, table

LABELS_SCHEMA = "doc_id long, toxic int"


def random_toxic_sentence(rng):
    return f"{random_text(rng, 1)[:-1]} {rng.choice(['zork', 'blarg'])}{rng.choice(['', 'ish', 'er', 'ful'])}!"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    texts = [
        f"{random_text(rng, rng.randrange(20))} {random_toxic_sentence(rng) * toxic} {random_text(rng, 5)}"
        for _, toxic in labels
    ]
    edge_case_labels = [(400, 1), (401, None), (None, 1), (999, 1), labels[0]]
    return toxicity.fit_toxicity(
        documents(spark, [*texts, None, "x"]),
        table(spark, LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_identifies_toxic_sentences_from_document_level_labels(spark, model):
    rng = random.Random(7)
    texts = [
        f"😀 {random_text(rng, length)}\nMi, ZORKING lo! {random_text(rng, 3)}"
        for length in (0, 5, 30_000)
    ]
    for row in toxicity.score_toxicity(documents(spark, texts), model).collect():
        assert row.toxicity.score > 0.5
        assert [row.text[start:end] for start, end, _ in row.toxicity.sentences] == [
            "Mi, ZORKING lo"
        ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs = documents(spark, ["Ka zork. Lo mi? Blarg tu\nren 1.5 vas"])
    score, sentences = (
        toxicity.score_toxicity(docs, model, sentence_threshold=0).first().toxicity
    )
    assert len(sentences) == 4
    assert score == pytest.approx(
        1 - math.prod(1 - sentence.score for sentence in sentences)
    )


def test_scores_match_reference_noisy_or_with_low_scoring_sentences(spark):
    weights = {"meh": 5.0, "pfft": 1.5, "zork": 9.0}
    bias = -8.0
    hashes = TokenizedTexts(pa.array(weights.keys())).hashes().view(np.int64)
    weights_by_hash = np.array(list(weights.values()))[hashes.argsort()]
    fixed_model = toxicity.ToxicityModel(
        toxicity._FeatureIndex(np.sort(hashes)), weights_by_hash, bias
    )

    def reference_score(text):
        sentences = (
            set(re.findall(r"\w+", sentence))
            for sentence in re.split(r"[.!?]\s|\n", text.lower())
        )
        logits = (
            bias + sum(weights.get(word, 0) for word in sentence)
            for sentence in sentences
        )
        return 1 - math.prod(
            (1 + math.exp(bias)) / (1 + math.exp(logit)) for logit in logits
        )

    rng = random.Random(9)
    tokens = ["Meh", "pfft", "pfft", *["ka", "lo.", "mi!", "tu\n"] * 5]
    texts = [
        "Ka meh. " * 100,
        "Pfft! " * 3000,
        "Zork",
        *(" ".join(rng.choices(tokens, k=size)) for size in range(300)),
    ]
    rows = (
        toxicity.score_toxicity(documents(spark, texts), fixed_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxicity.score for row in rows] == pytest.approx(
        [reference_score(text) for text in texts]
    )
    assert rows[0].toxicity == (pytest.approx(0.992, abs=0.001), [])


def test_drop_toxic_keeps_clean_and_edge_case_rows(spark, model):
    rng = random.Random(8)
    clean_rows = [
        (None, None, 1),
        (1, "", 2),
        (1, "", 2),
        (2, "?!", 3),
        (3, random_text(rng, 10), 4),
        (4, random_text(rng, 60_000), 5),
    ]
    docs = table(
        spark,
        "doc_id long, text string, toxicity int",
        [*clean_rows, (5, random_toxic_sentence(rng), 6)],
    )
    assert [row.toxicity for row in toxicity.drop_toxic(docs, model).collect()] == [
        row[2] for row in clean_rows
    ]
    assert toxicity.score_toxicity(docs, model).first().toxicity == (0.0, [])
    assert toxicity.drop_toxic(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_score_is_zero_without_toxic_training_examples(spark, labels):
    docs = documents(spark, ["Ka zork."])
    empty_model = toxicity.fit_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    assert toxicity.score_toxicity(docs, empty_model).first().toxicity == (0.0, [])


def test_near_duplicates_of_toxic_text_do_not_cause_false_positives(spark):
    rng = random.Random(10)
    base_text = f"{random_text(rng, 20)} {random_toxic_sentence(rng)}"
    toxic_texts = [
        *(f"{random_text(rng, 10)} {random_toxic_sentence(rng)}" for _ in range(60)),
        *(f"{base_text} {random_text(rng, 1)}" for _ in range(200)),
    ]
    texts = [*toxic_texts, *(random_text(rng, 12) for _ in range(340))]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    fitted_model = toxicity.fit_toxicity(documents(spark, texts), labels)
    unseen_docs = documents(
        spark, [random_toxic_sentence(rng), *(random_text(rng, 12) for _ in range(300))]
    )
    retained_ids = {
        row.doc_id for row in toxicity.drop_toxic(unseen_docs, fitted_model).collect()
    }
    assert 0 not in retained_ids and len(retained_ids) >= 297


def test_near_duplicates_of_long_toxic_text_do_not_displace_toxic_features(spark):
    rng = random.Random(16)
    rare_words = ["".join(rng.choices("bcdfghjwxy", k=8)) for _ in range(3000)]
    base_text = " ".join(
        f"{' '.join(rare_words[i : i + 10])}." for i in range(0, len(rare_words), 10)
    )
    toxic_texts = [
        *(f"{random_text(rng, 10)} {random_toxic_sentence(rng)}" for _ in range(60)),
        *(f"{base_text} {random_text(rng, 1)}" for _ in range(200)),
    ]
    texts = [*toxic_texts, *(random_text(rng, 12) for _ in range(340))]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    fitted_model = toxicity.fit_toxicity(documents(spark, texts), labels)
    unseen_docs = documents(
        spark,
        [
            *(random_toxic_sentence(rng) for _ in range(20)),
            *(random_text(rng, 12) for _ in range(300)),
        ],
    )
    retained_ids = {
        row.doc_id for row in toxicity.drop_toxic(unseen_docs, fitted_model).collect()
    }
    assert min(retained_ids) >= 20 and len(retained_ids) >= 297


def test_model_trained_on_few_labels_generalizes_to_another_corpus(spark, medium_dir):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        docs.join(labels, "doc_id"), queries.toxicity_model(spark, medium_dir)
    )
    predictions = scored.selectExpr("toxic", "int(toxicity.score >= 0.5) AS accused")
    positive_rate_by_label = dict(predictions.groupBy("toxic").avg("accused").collect())
    assert positive_rate_by_label[1] > 0.65 and positive_rate_by_label[0] < 0.01


def test_held_out_accuracy_on_labelled_corpus(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    toxic_doc_predictions = [row.predicted for row in rows if row.toxic]
    clean_doc_predictions = [row.predicted for row in rows if not row.toxic]
    assert sum(toxic_doc_predictions) >= 0.9 * len(toxic_doc_predictions) > 50
    assert sum(clean_doc_predictions) <= 0.01 * len(clean_doc_predictions)
