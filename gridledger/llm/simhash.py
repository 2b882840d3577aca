"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy hashing to generate candidates.

Only distinct fingerprints are searched, so any number of exact duplicates collapses to a single node.
A text that is null or has no words gets fingerprint zero and is matched like any other. Texts are hashed in full.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridledger.graphs.components import with_component_roots
from gridledger.llm import golay
from gridledger.llm.frames import null_to_empty, unique_column_name
from gridledger.operators.joins import attach
from gridledger.session import add_library_to_worker_path
from gridledger.sources.scratch import leaving_only_the_result, materialize

_SEED = 42
_SHINGLES_PER_BATCH = 65_536


@leaving_only_the_result
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of `docs` (doc_id, text).

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest ID in the
    connected component. Duplicate rows are preserved. Rows with a null ID are linked too, but `component_id` is
    null only if every ID in the component is null.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    clustered = _cluster_fingerprints(
        fingerprinted, max_distance, F.min("doc_id").alias("first_id")
    )
    component_ids = clustered.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups = attach(clustered, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return attach(fingerprinted, groups, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ID, with nulls last.

    Rows are keyed on both ID and text, so different texts that share an ID (including null) are separate
    documents. Ties on ID are broken by text digest. Exact duplicates are reduced to one row.

    The keys to drop are computed without the text column and materialized, so no text is shuffled if there are few.
    """
    digest_col = unique_column_name(docs, "digest")
    keyed = docs.withColumn(digest_col, _text_digest())
    join_keys = ["doc_id", digest_col]
    duplicates = _find_duplicates_to_drop(
        docs, shingle_words, max_distance
    ).withColumnRenamed("digest", digest_col)
    deduplicated = attach(keyed, duplicates, join_keys, "left_anti")
    if not (canonical_duplicates := duplicates.filter("one_stays")).isEmpty():
        deduplicated = deduplicated.union(
            attach(keyed, canonical_duplicates, join_keys, "left_semi").dropDuplicates(
                join_keys
            )
        )
    return deduplicated.drop(digest_col)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_words` is one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def links(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int = 64
) -> DataFrame:
    """Return edges (a, b) with the same connected components as linking all distinct `fingerprints` within `max_distance` bits.

    Fingerprints are self-joined on their fuzzy keys and verified. Keys with more than `skew_threshold` members skip
    the self-join; their members are linked through Hamming midpoints, which is exact and linear in the member count.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")

    @F.arrow_udf("array<long>")
    def fuzzy_keys(values: pa.Array) -> pa.Array:
        keys = golay.fuzzy_keys(values.to_numpy())
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )

    keyed = fingerprints.withColumn(
        "key", F.explode_outer(F.array_distinct(fuzzy_keys("fingerprint")))
    )
    shared_keys = (
        keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    )
    bucket_members = materialize(attach(keyed, shared_keys, ["key"]))
    small_buckets = bucket_members.filter(F.col("members") <= skew_threshold)
    candidates = small_buckets.selectExpr("key", "fingerprint AS a").join(
        small_buckets.selectExpr("key", "fingerprint AS b"), "key"
    )
    verified = candidates.filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance}"
    ).select("a", "b")
    hot_key_fingerprints = (
        bucket_members.filter(F.col("members") > skew_threshold)
        .select("fingerprint")
        .distinct()
    )
    return verified.union(_links_through_midpoints(hot_key_fingerprints, max_distance))


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    add_library_to_worker_path(docs.sparkSession)
    return materialize(
        docs.select(
            "doc_id",
            fingerprint(null_to_empty("text"), shingle_words).alias("fingerprint"),
            *extra_cols,
        )
    )


def _cluster_fingerprints(
    fingerprinted: DataFrame, max_distance: int, agg_expr: Column
) -> DataFrame:
    """Aggregate rows by fingerprint with `agg_expr` and add the `root` of each fingerprint's connected component."""
    nodes = materialize(fingerprinted.groupBy("fingerprint").agg(agg_expr))
    return materialize(
        with_component_roots(
            nodes, "fingerprint", links(nodes.select("fingerprint"), max_distance)
        )
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


@leaving_only_the_result
def _find_duplicates_to_drop(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the (doc_id, digest) keys whose rows should be dropped. If `one_stays` is true, one row is retained."""
    fingerprinted = _fingerprint_documents(
        docs, shingle_words, _text_digest().alias("digest")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    clustered = _cluster_fingerprints(
        fingerprinted, max_distance, F.min(sort_key).alias("claim")
    )
    canonical_keys = (
        clustered.groupBy("root")
        .agg(F.min("claim").alias("claim"))
        .select("root", "claim.doc_id", "claim.digest")
    )
    key_counts = attach(
        fingerprinted.groupBy("doc_id", "digest").count(),
        canonical_keys,
        ["doc_id", "digest"],
        "left",
    )
    return key_counts.filter("root IS NULL OR count > 1").selectExpr(
        "doc_id", "digest", "root IS NOT NULL AS one_stays"
    )


def _links_through_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link the fingerprints in each radius-1 Hamming ball (at most 65) to the one closest to its centre."""
    flip_masks = (
        "array_append(transform(sequence(0, 63), place -> shiftleft(1L, place)), 0L)"
    )
    neighbours = fingerprints.selectExpr(
        "fingerprint", f"explode({flip_masks}) AS flip"
    )
    hamming_balls = neighbours.groupBy(F.expr("fingerprint ^ flip")).agg(
        F.expr("min_by(fingerprint, struct(flip <> 0, fingerprint)) AS a"),
        F.collect_list("fingerprint").alias("star"),
    )
    return hamming_balls.selectExpr(
        "a",
        f"explode(filter(star, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance})) AS b",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
