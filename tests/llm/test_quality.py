"""All text and junk spans in these tests are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridledger.llm import quality, queries
from gridledger.llm.attention import GatedAttention
from gridledger.llm.passages import NUM_FEATURES, Passages
from tests.llm.corpus import documents, random_text, table, words

LABELS_SCHEMA = "doc_id long, quality int"


def generate_pages(seed, count):
    """Yield (text, junk span) pairs of multi-passage texts. Every second text contains one junk span."""
    rng = random.Random(seed)
    for i in range(count):
        prefix = random_text(rng, rng.randint(1, 60))
        suffix = random_text(rng, rng.randint(1, 60))
        junk = "$$ ".join(words(rng, 40)).upper() if i % 2 else ""
        yield f"{prefix} {junk} {suffix}", range(len(prefix), len(prefix) + len(junk))


@pytest.fixture(scope="module")
def training(spark):
    texts, junk_spans = zip(*generate_pages(1, 300))
    return documents(spark, texts), table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(not span)) for doc_id, span in enumerate(junk_spans)],
    )


@pytest.fixture(scope="module")
def model(training):
    return quality.fit_quality(*training)


def scored(docs, model):
    return [
        row.quality
        for row in quality.score_quality(docs, model).orderBy("doc_id").collect()
    ]


def test_forward_pass_matches_per_bag_reference():
    rng = np.random.default_rng(0)
    network = GatedAttention(inputs=2, hidden=3, gates=2)
    bag_sizes = np.array([1, 4, 2])
    weights = rng.normal(size=31)
    instances = rng.normal(size=(7, 2))
    encoder, v, u, w, classifier = np.split(weights, [9, 17, 25, 27])
    expected = []
    for bag in np.split(instances, np.cumsum(bag_sizes)[:-1]):
        encoded = [
            np.append(np.tanh([*row, 1] @ encoder.reshape(3, 3)), 1) for row in bag
        ]
        raw_attention = [
            math.exp(
                w @ (np.tanh(h @ v.reshape(4, 2)) / (1 + np.exp(-h @ u.reshape(4, 2))))
            )
            for h in encoded
        ]
        expected.append(
            1
            / (
                1
                + math.exp(
                    -np.average(encoded, axis=0, weights=raw_attention) @ classifier
                )
            )
        )
    assert network.judge(weights, instances, bag_sizes).chances == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = GatedAttention(inputs=4, hidden=5, gates=3)
    bag_sizes = np.array([3, 1, 6])
    weights = rng.normal(size=len(network.initial_weights(0)))
    instances = rng.normal(size=(10, 4))
    labels = np.array([1, 0, 0.5])

    def compute_loss(params):
        probs = network.judge(params, instances, bag_sizes).chances
        return -np.mean(labels * np.log(probs) + (1 - labels) * np.log(1 - probs))

    expected = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, instances, bag_sizes, labels) == pytest.approx(
        expected, abs=1e-7
    )


def test_passage_features_are_independent_of_batching():
    texts = [
        "",
        "ka lo mi ren " * 90,
        "ka lo mi ren",
        "…",
        random_text(random.Random(2), 40),
        "",
        "字" * 1025,
    ]
    batch = Passages(pa.array(texts), 512)
    assert batch.sizes.tolist() == [
        max(math.ceil(len(text) / 512), 1) for text in texts
    ]
    assert batch.features().shape == (batch.sizes.sum(), NUM_FEATURES)
    assert (
        batch.features()
        == np.vstack([Passages(pa.array([text]), 512).features() for text in texts])
    ).all()


def test_junk_span_in_unseen_text_lowers_score_and_gets_most_attention(spark, model):
    texts, junk_spans = zip(*generate_pages(3, 100))
    for result, span in zip(scored(documents(spark, texts), model), junk_spans):
        assert (result.score < 0.3) == bool(span)
        if span:
            assert (
                sum(
                    p.attention
                    for p in result.passages
                    if p.end > span[0] and p.start < span[-1]
                )
                > 0.8
            )


def test_detects_junk_at_end_of_long_text(spark, model):
    text = f"{random_text(random.Random(4), 20_000)} {'KALO$$ ' * 150}"
    (result,) = scored(documents(spark, [text]), model)
    assert [p.start for p in result.passages] + [len(text)] == [0] + [
        p.end for p in result.passages
    ]
    assert sum(p.attention for p in result.passages) == pytest.approx(1)
    assert max(result.passages, key=lambda p: p.attention).end > text.index("KALO$$")


def test_null_empty_and_duplicate_texts_score_consistently_regardless_of_other_columns(
    spark, model
):
    rows = [
        (0, None, 1),
        (1, "", 0),
        (2, "Ka lo.", 1),
        (2, "Ka lo.", 0),
        (None, "Ka lo.", None),
    ]
    null_id, null_text, empty, *duplicates = scored(
        table(spark, "doc_id long, text string, quality int", rows), model
    )
    assert (
        0 <= empty.score <= 1
        and null_text.score == pytest.approx(empty.score)
        and empty.passages == [(0, 0, 1)]
    )
    assert [result.score for result in duplicates] == [pytest.approx(null_id.score)] * 2
    assert scored(documents(spark, []), model) == []


def test_shard_averaging_is_independent_of_input_partitioning(
    spark, training, monkeypatch
):
    monkeypatch.setattr(quality, "_BAGS_PER_SHARD", 100)
    docs, labels = training
    invalid_labels = table(spark, LABELS_SCHEMA, [(None, 0), (0, None), (9999, 0)])
    baseline_model = quality.fit_quality(docs, labels)
    repartitioned_model = quality.fit_quality(
        docs.union(docs).repartition(7), labels.union(invalid_labels).repartition(3)
    )
    assert repartitioned_model.weights == pytest.approx(baseline_model.weights)
    texts, junk_spans = zip(*generate_pages(5, 40))
    assert [
        result.score < 0.3 for result in scored(documents(spark, texts), baseline_model)
    ] == [bool(span) for span in junk_spans]


def test_scores_are_one_half_without_labels(spark):
    docs = documents(spark, ["Ka lo.", None])
    assert [
        result.score
        for result in scored(
            docs, quality.fit_quality(docs, table(spark, LABELS_SCHEMA, []))
        )
    ] == [0.5, 0.5]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out)}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    rows, flipped_rows = (
        sorted(queries.quality_scores(spark, data_dir).collect())
        for data_dir in (medium_dir, str(tmp_path))
    )
    assert (
        rows == flipped_rows
        and len(rows) == pq.read_metadata(f"{medium_dir}/documents.parquet").num_rows
    )
    assert {row.doc_id for row in rows if row.held_out} & labels.keys() == held_out
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.85
