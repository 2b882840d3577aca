import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from gridledger.llm import golay, queries, simhash
from tests.llm.corpus import documents, table, words


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 3])
        for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_segment_has_one_or_six_nearby_codewords():
    codewords = golay.find_nearby_codewords(
        np.random.default_rng(0).integers(2**23, size=20_000, dtype=np.uint64)
    )
    assert {len(set(row)) for row in codewords.tolist()} == {1, 6}
    assert len(np.unique(codewords)) == 4096


def test_fingerprints_within_hamming_distance_two_share_a_key():
    flip_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in (1, 2)
            for bits in combinations(range(64), n)
        ],
        np.uint64,
    )
    for fingerprint in np.random.default_rng(1).integers(
        2**64, size=(100, 1), dtype=np.uint64
    ):
        assert (
            np.isin(
                golay.fuzzy_keys(fingerprint ^ flip_masks),
                golay.fuzzy_keys(fingerprint),
            )
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("max_distance, crowd", [(2, 1000), (2, 8), (1, 1)])
def test_links_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, crowd
):
    rng = random.Random(4)
    fingerprints = [0, -1, rng.getrandbits(63)]
    for _ in range(400):
        fingerprint = rng.choice(fingerprints)
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            fingerprint ^= -(2**63) if bit == 63 else 1 << bit
        fingerprints.append(fingerprint)
    fingerprints = sorted(set(fingerprints))
    edges = simhash.links(
        table(spark, "fingerprint long", zip(fingerprints)), max_distance, crowd
    ).collect()
    all_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(a, b) <= max_distance
    ]
    assert all(distance(a, b) <= max_distance for a, b in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, all_edges)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0btwo",
        "ONE two",
        "É b c",
        "é b c",
        "a\xa0b c d",
    ]
    texts.append(" ".join(words(rng, 70_000)))
    for _ in range(6):
        tokens = words(rng, 600)
        for _ in range(8):
            tokens[rng.randrange(600)] = "edit"
            texts += [" ".join(tokens)] * rng.randint(1, 2)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    components = reference_connected_components(fingerprints, edges)
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert sorted((row.doc_id, row.component_id) for row in rows) == sorted(
        components.items()
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *[(1, "a b c", 1, 2)] * 2,
        (2, "A B C", 0, 0),
        (3, None, 0, 0),
        (4, "", 0, 0),
        (None, "x", 0, 0),
    ]
    docs = table(spark, "doc_id long, text string, place int, fingerprint int", rows)
    assert simhash.drop_near_duplicates(docs).orderBy("doc_id").collect() == [
        rows[5],
        rows[0],
        rows[3],
    ]
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_deduplication_keeps_distinct_texts_with_duplicate_or_null_ids(
    spark, configure, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    rows = [
        (1, "a"),
        (1, "z"),
        (2, "a"),
        (None, "p"),
        (None, "q"),
        (None, "q"),
        (None, "Q"),
        (None, "Z"),
        (3, "z"),
    ]
    docs = table(spark, "doc_id long, text string, digest int, one_stays int", rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = sorted((row.text.lower(), row.doc_id) for row in deduplicated.collect())
    assert actual == [("a", 1), ("p", None), ("q", None), ("z", 1)]


def test_query_matches_brute_force(spark, small_dir):
    input_rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: plain_fingerprint(row["text"]) for row in input_rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    components = reference_connected_components(fingerprints, edges)
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert sorted(queries.near_duplicates(spark, small_dir).collect()) == expected


def test_rejects_max_distance_beyond_fuzzy_key_guarantee(spark):
    with pytest.raises(ValueError):
        simhash.links(table(spark, "fingerprint long", []), max_distance=3)
