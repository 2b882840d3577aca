"""Corpus queries that run each operator with its production settings over the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import (
    contamination,
    packing,
    pii,
    quality,
    secrets,
    simhash,
    spans,
    top_k,
    toxicity,
    whitening,
)
from gridledger.llm.frames import read_table
from gridledger.llm.tokens import Vocabulary
from gridledger.sources.scratch import materialize

# Hold out 20% of the documents from training for model evaluation.
_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return secret counts and spans per document. Set `ledger_dir` to skip already scanned texts in later runs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secrets.scan_history(docs, ledger_dir, output="found")
    return _build_span_report(scanned, [rule.kind for rule in secrets.BASE_RULES])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email and IP addresses, card and phone numbers, and other likely PII."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    scanned = pii.find_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    reported_spans = F.filter(
        "pii", lambda span: span.kind.isin(base_kinds) | (span.score >= 0.5)
    )
    return _build_span_report(
        scanned.withColumn("found", reported_spans),
        base_kinds,
        F.col("found.score").alias("scores"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {_HOLDOUT_PREDICATE}")
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "toxicity.score",
        "int(toxicity.score >= 0.5) AS predicted",
        "toxicity.sentences AS offending_sentences",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    vectors = materialize(top_k.quantize(read_table(spark, data_dir, "embeddings")))
    return top_k.search(
        materialize(top_k.build_index(vectors)),
        vectors.filter("vec_id % 100 = 0"),
        k=10,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination, returning one row per matching (document, benchmark item) pair."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return contamination.find_contamination(
        docs, benchmark, shingle_words=5, threshold=0.8
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token ID checksum."""
    chunks = packing.pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary(), window=1024
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize valid embeddings to units of 1/256 and whiten them with four components fitted on the distinct vectors."""
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        whitening.is_valid_vector("embedding")
    )
    quantized = valid_embeddings.selectExpr(
        "vec_id",
        "transform(embedding, entry -> floor(256 * double(entry))) AS embedding",
    )
    train_df = materialize(quantized.select("embedding").distinct())
    model = whitening.fit_whitening(train_df, components=4)
    whitened = whitening.whiten(quantized, model).withColumn(
        "deviation", whitening.exact_squared_deviation(train_df, model.count)
    )
    by_component = whitened.select(
        "vec_id", "deviation", F.posexplode_outer("whitened")
    ).dropna(subset="pos")
    return by_component.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained), "pos").alias("explained"),
        F.lit(whitening.identity_error(train_df, model)).alias("identity_error"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its highest-attention passage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {_HOLDOUT_PREDICATE}")
    )
    attention = "quality.passages.attention"
    return quality.score_quality(docs, model).selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "quality.score",
        "int(quality.score >= 0.3) AS predicted",
        f"quality.passages[int(array_position({attention}, array_max({attention}))) - 1] AS key_passage",
    )


def _build_span_report(
    docs: DataFrame, base_kinds: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Summarize the `found` column with a count per base kind, a hash of those spans, and the full span list."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    return docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(spans.format_spans(filter_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(F.col("found")).alias("spans"),
        *extra_cols,
    )
