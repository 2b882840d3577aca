import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gridledger.llm import contamination, queries
from tests.llm.corpus import documents, random_text, table, words

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text):
    tokens = re.findall(r"\w+", (text or "").lower())
    return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_contaminated_pairs_match_brute_force(spark, threshold):
    rng = random.Random(10)
    instruction = words(rng, 12)
    items = [words(rng, size) for size in (5, 6, 9, 14, 20, 21, 37, 70, 300)]
    items += [instruction + words(rng, 10) for _ in range(5)]
    texts = [
        None,
        "",
        " ".join(instruction),
        f"{random_text(rng, 20_000)} {', '.join(items[3]).upper()}",
    ]
    for item in items * 12:
        edit_index = rng.randrange(len(item))
        edited = list(item)
        edited[edit_index] = rng.choice(
            [item[edit_index], "edit", f"{item[edit_index]} {random_text(rng, 50)}"]
        )
        texts.append(
            f"{random_text(rng, 5)} {' '.join(edited[rng.choice([0, 0, 2, len(item) // 5]) :])}\n{random_text(rng, 5)}"
        )
    item_texts = [" ".join(item) for item in items] + [
        " ".join(items[3]),
        None,
        "",
        "too short",
    ]

    item_shingles = [
        (item_id, shingles(text))
        for item_id, text in enumerate(item_texts)
        if shingles(text)
    ]
    expected = [
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in enumerate(map(shingles, texts))
        for item_id, item in item_shingles
        if len(item & doc) / len(item) >= threshold
    ]
    benchmark_df = table(spark, ITEMS_SCHEMA, enumerate(item_texts))
    matches_df = contamination.find_contamination(
        documents(spark, texts), benchmark_df, threshold=threshold
    )
    assert sorted(matches_df.collect()) == expected
    assert any(row[-1] == 0.8 for row in expected) and any(
        row[0] == 3 for row in expected
    )


def test_item_shorter_than_shingle_matches_only_when_quoted_in_full(spark):
    items = [
        "Shidar",
        "ka lo",
        "mi ren tu",
        "who won the cup",
        "name the six made up rivers",
        "?!",
        None,
    ]
    texts = [
        "SHIDAR",
        "Po ka, lo! Mi ren tu ne qu.",
        f"Who won the cup? {items[4]}",
        "lo ka",
        "lo who won the",
        "?!",
    ]
    docs_df = documents(spark, texts)
    benchmark_df = table(spark, ITEMS_SCHEMA, enumerate(items))
    matches_df = contamination.find_contamination(docs_df, benchmark_df).select(
        "doc_id", "item_id", "item_shingles"
    )
    assert sorted(matches_df.collect()) == [
        (0, 0, 1),
        (1, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
        (2, 4, 2),
    ]
    assert {
        row.doc_id
        for row in contamination.drop_contaminated(docs_df, benchmark_df).collect()
    } == {3, 4, 5}


def test_drops_only_contaminated_rows(spark):
    item = "what is the tallest made up mountain"
    clean_rows = [
        (1, None, 0),
        (2, "", 0),
        *[(3, "what is the tallest", 1)] * 2,
        (None, "made up", 2),
    ]
    contaminated_rows = [
        (3, item, 0),
        (None, f"Q: {item}?", 0),
        (4, item, 0),
        (4, item, 0),
    ]
    docs_df = table(
        spark, "doc_id long, text string, doc_key int", clean_rows + contaminated_rows
    )
    benchmark_df = table(spark, ITEMS_SCHEMA, [(None, item), (None, item)])
    assert Counter(
        contamination.drop_contaminated(docs_df, benchmark_df).collect()
    ) == Counter(clean_rows)
    assert (
        contamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count()
        == docs_df.count()
    )
    assert (
        contamination.find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    )


def test_document_containing_entire_benchmark_matches_every_item(spark):
    rng = random.Random(12)
    texts = [" ".join(words(rng, 30)) for _ in range(5000)]
    benchmark_df = table(spark, "item_id long, text string", enumerate(texts))
    matches_df = contamination.find_contamination(
        documents(spark, ["\n".join(texts), texts[7]]), benchmark_df
    )
    pairs = sorted(matches_df.select("doc_id", "item_id", "containment").collect())
    assert pairs == [*((0, item_id, 1.0) for item_id in range(len(texts))), (1, 7, 1.0)]


def test_benchmark_leaks_query_and_hit_counts_match_brute_force(spark, small_dir):
    doc_shingles, item_shingles = (
        {
            row[id_col]: shingles(row["text"])
            for row in pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        }
        for name, id_col in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = sorted(
        (doc_id, item_id)
        for doc_id, doc in doc_shingles.items()
        for item_id, item in item_shingles.items()
        if len(item & doc) / len(item) >= 0.8
    )
    leaks_df = queries.benchmark_leaks(spark, small_dir)
    assert sorted(row[:2] for row in leaks_df.collect()) == expected != []
    assert dict(contamination.count_hits_per_item(leaks_df).collect()) == Counter(
        item_id for _, item_id in expected
    )
