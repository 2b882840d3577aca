"""Find benchmark items inside documents by size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero even if the document quotes the
whole item. So only the items are sketched, each by its k smallest shingle hashes, and a sketch is compared
with all shingles of a document (containment MinHash; Koslicki and Zabeti, 2019). As in LSH Ensemble
(Zhu et al., 2016), items are partitioned by size, and a partition's upper size bound sets its parameters:
k exceeds the number of shingles a contained item can be missing, so there are no false negatives. Candidates
are then verified by exact token comparison.

Matching ignores case and punctuation, and texts are never truncated. An item shorter than a shingle is treated
as a single shingle. Null texts and texts without tokens never match. Duplicate rows count once, and a null id is
treated as a regular id.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.frames import null_to_empty, unique_column_name
from gridledger.llm.words import (
    TokenizedTexts,
    to_list_array,
    iter_chunk_slices,
    mix64,
    tokenize,
)
from gridledger.operators.joins import attach
from gridledger.session import add_library_to_worker_path
from gridledger.sources.scratch import leaving_only_the_result, materialize

# Sketch hashes in addition to those allowed to be missing. A candidate must match at least this many.
_EXTRA_SKETCH_HASHES = 4
# The Bloom filter takes 16 MB. Each hash selects one 64-bit word, and three bits in it using these shifts.
_BLOOM_FILTER_WORDS = 2**21
_BIT_SHIFTS = (24, 30, 36)
_ROLLING_HASH_MULTIPLIER = 0xD1342543DE82EF95
# A document is tokenized once per batch of candidates. Batches are capped because it may quote a whole benchmark.
_ITEMS_PER_BATCH = 512


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the pairs of `docs` (doc_id, text) and `benchmark` (item_id, text) with `containment` >= `threshold`.

    Containment is the fraction of an item's distinct word shingles in the document: `shared_shingles / item_shingles`.
    """
    return _find_contained_pairs(docs, benchmark, shingle_words, threshold).drop(
        "doc_key"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the rows of `docs` whose text contains no benchmark item.

    An item that is a common word or phrase drops every row containing it. Use `count_hits_per_item` to find such items.
    """
    join_key = unique_column_name(docs, "doc_key")
    pairs = _find_contained_pairs(docs, benchmark, shingle_words, threshold)
    contaminated_keys = materialize(
        pairs.select(F.col("doc_key").alias(join_key)).distinct()
    )
    return attach(
        docs.withColumn(join_key, _text_digest()),
        contaminated_keys,
        [join_key],
        "left_anti",
    ).drop(join_key)


def count_hits_per_item(matches: DataFrame) -> DataFrame:
    """Count the `documents` that contain each item in the output of `find_contamination`."""
    return matches.groupBy("item_id").agg(F.count("*").alias("documents"))


@leaving_only_the_result
def _find_contained_pairs(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    add_library_to_worker_path(docs.sparkSession)
    items = benchmark.select(
        "item_id",
        _text_digest().alias("item_key"),
        null_to_empty("text").alias("item_text"),
    ).distinct()
    sketches = materialize(
        _build_sketches(items.drop("item_id").distinct(), shingle_words, threshold)
    )
    candidate_docs = materialize(
        _prefilter_documents(docs, sketches, shingle_words).withColumn(
            "doc_key", _text_digest()
        )
    )

    hits = attach(
        candidate_docs.select("doc_key", F.explode("hashes").alias("hash")).distinct(),
        sketches,
        ["hash"],
    )
    candidate_pairs = (
        hits.groupBy("doc_key", "item_key", "needed").count().filter("count >= needed")
    )
    texts = candidate_docs.select("doc_key", "text").dropDuplicates(["doc_key"])
    candidate_batches = attach(
        _batch_candidates(attach(candidate_pairs, items, ["item_key"])),
        texts,
        ["doc_key"],
    )
    verified_pairs = _verify_containment(candidate_batches, shingle_words, threshold)
    return attach(
        candidate_docs.select("doc_id", "doc_key").distinct(),
        verified_pairs,
        ["doc_key"],
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _build_sketches(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return one row per hash in each item's sketch, with the number of matches `needed` to become a candidate.

    Shingles shared by several items, such as a common instruction, are ranked last regardless of their hash.
    Otherwise every document with that phrase would join to all of those items.
    """

    @F.arrow_udf("width long, hashes array<long>")
    def hash_shingles_udf(texts: pa.Array) -> pa.Array:
        chunks = (texts[row_slice] for row_slice in iter_chunk_slices(texts))
        return pa.concat_arrays(
            [_hash_item_shingles(chunk, shingle_words) for chunk in chunks]
        )

    hashed = items.select(
        "item_key", hash_shingles_udf("item_text").alias("item")
    ).select("item_key", "item.width", F.array_distinct("item.hashes").alias("hashes"))
    shingles = materialize(
        hashed.selectExpr(
            "item_key", "width", "size(hashes) AS size", "explode(hashes) AS hash"
        )
    )
    hash_frequencies = shingles.groupBy("hash").agg(F.count("*").alias("items"))
    rank = F.row_number().over(Window.partitionBy("item_key").orderBy("items", "hash"))
    size_upper_bound = F.pow(2, F.ceil(F.log2("size")))
    sketch_size = F.least(
        F.ceil((1 - threshold) * size_upper_bound) + _EXTRA_SKETCH_HASHES, F.col("size")
    )
    max_missing = F.floor((1 - threshold) * F.col("size") + 1e-6)
    return (
        attach(shingles, hash_frequencies, ["hash"])
        .withColumn("rank", rank)
        .filter(F.col("rank") <= sketch_size)
        .select(
            "hash", "item_key", "width", (sketch_size - max_missing).alias("needed")
        )
    )


def _prefilter_documents(
    docs: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the documents that may share hashes with a sketch, along with those hashes.

    A fixed-size Bloom filter keeps nearly all of the corpus out of the shuffle. An oversized benchmark
    sends more false positives to the join but does not affect the result.
    """
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    bloom_words = sketches.groupBy(
        F.col("hash").bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    ).agg(F.expr(f"bit_or({bit_mask})"))
    bloom_bc = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in bloom_words.toArrow().columns]
    )
    widths = [row.width for row in sketches.select("width").distinct().collect()] or [
        shingle_words
    ]

    def apply_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
        bloom.put(*bloom_bc.value)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"])
        ):
            hashes, text_idx = _hash_shingles(TokenizedTexts(chunk["text"]), widths)
            for shift in _BIT_SHIFTS:
                passed = np.flatnonzero(
                    bloom.take(hashes & (_BLOOM_FILTER_WORDS - 1))
                    >> (hashes >> shift & 63)
                    & 1
                )
                hashes = hashes[passed]
                text_idx = text_idx[passed]
            if len(hashes):
                yield chunk.append_column(
                    "hashes", to_list_array(hashes, text_idx, len(chunk))
                ).take(np.unique(text_idx))

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        apply_bloom_filter, f"{texts.schema.toDDL()}, hashes array<long>"
    )


def _batch_candidates(candidates: DataFrame) -> DataFrame:
    """Group each document's candidate `items` into batches of at most `_ITEMS_PER_BATCH`."""
    row_number = F.row_number().over(
        Window.partitionBy("doc_key").orderBy("item_key", "item_id")
    )
    batched = candidates.withColumn("reading", F.ceil(row_number / _ITEMS_PER_BATCH))
    return batched.groupBy("doc_key", "reading").agg(
        F.collect_list(F.struct("item_id", "item_text")).alias("items")
    )


def _verify_containment(
    candidate_batches: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    def iter_shingles(tokens: list[str], width: int) -> Iterator[tuple[str, ...]]:
        return zip(*(tokens[offset:] for offset in range(width)))

    def count_shared_shingles(
        text: bytes, item_texts: list[bytes]
    ) -> list[tuple[int, int]]:
        doc_tokens, *item_tokens = (
            tokenize(raw_text.decode(errors="replace"))
            for raw_text in (text, *item_texts)
        )
        widths = [min(len(tokens), shingle_words) for tokens in item_tokens]
        item_shingles = [
            set(iter_shingles(tokens, width))
            for tokens, width in zip(item_tokens, widths)
        ]
        all_item_shingles = set().union(*item_shingles)
        matched = set().union(
            *(
                all_item_shingles.intersection(iter_shingles(doc_tokens, width))
                for width in set(widths)
            )
        )
        return [(len(shingles & matched), len(shingles)) for shingles in item_shingles]

    @F.arrow_udf("array<struct<shared_shingles long, item_shingles long>>")
    def count_shared_shingles_udf(texts: pa.Array, item_texts: pa.Array) -> pa.Array:
        counts = [
            count_shared_shingles(text.as_py(), items.as_py())
            for text, items in zip(texts, item_texts)
        ]
        return pa.array(
            counts,
            pa.list_(
                pa.struct({"shared_shingles": pa.int64(), "item_shingles": pa.int64()})
            ),
        )

    counts = count_shared_shingles_udf(
        F.col("text").cast("binary"), F.col("items.item_text").cast("array<binary>")
    )
    return (
        candidate_batches.select("doc_key", "items.item_id", counts.alias("counts"))
        .select("doc_key", F.inline(F.arrays_zip("item_id", "counts")))
        .selectExpr(
            "doc_key",
            "item_id",
            "counts.*",
            "counts.shared_shingles / counts.item_shingles AS containment",
        )
        .filter(F.col("containment") >= threshold)
    )


def _hash_item_shingles(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    """Return each text's shingle `width` in words and its shingle `hashes`."""
    tokens = TokenizedTexts(texts)
    widths = np.bincount(tokens.text_of, minlength=len(texts)).clip(1, shingle_words)
    hashes, text_idx = _hash_shingles(tokens, np.unique(widths).tolist(), only=widths)
    return pa.StructArray.from_arrays(
        [widths, to_list_array(hashes, text_idx, len(texts))], ["width", "hashes"]
    )


def _hash_shingles(
    tokens: TokenizedTexts, widths: Sequence[int], only: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle of the given `widths`, sorted by text index.

    `only`, if given, specifies the single width to keep for each text.
    """
    token_hashes, results = tokens.hashes(), []
    for width in widths:
        count = max(len(token_hashes) - width + 1, 0)
        hashes = token_hashes[:count]
        text_idx = tokens.text_of[:count]
        for offset in range(1, width):
            hashes = (
                hashes * _ROLLING_HASH_MULTIPLIER
                + token_hashes[offset : offset + count]
            )
        valid_mask = text_idx == tokens.text_of[width - 1 : width - 1 + count]
        if only is not None:
            valid_mask &= only[text_idx] == width
        results.append((mix64(hashes[valid_mask]).view(np.int64), text_idx[valid_mask]))
    hashes, text_idx = map(np.concatenate, zip(*results))
    sort_order = np.argsort(text_idx, kind="stable")
    return hashes[sort_order], text_idx[sort_order]
