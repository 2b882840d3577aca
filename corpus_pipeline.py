"""Pipeline that converts raw documents into packed training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory
containing the labelled documents and the benchmark. Every stage except the last preserves the input columns.
All stages accept an empty table, and none truncates text. Null text is treated as empty: it passes the filters,
all such rows are duplicates of each other, and the row left after deduplication is packed as a single EOS token.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import contamination, packing, secrets, simhash, toxicity
from gridledger.llm.frames import read_table, unique_column_name
from gridledger.llm.queries import toxicity_model
from gridledger.llm.tokens import Vocabulary
from gridledger.session import build_session
from gridledger.sources.scratch import leaving_only_the_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity probability above 0.5, using a model trained on the labels in `sf_dir`."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Different texts with the same id or a null id are treated as separate documents.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least 80% of a benchmark item's five-word shingles.

    An item under five words is a single shingle, so an item that is a common word drops every row containing it.
    Use `contamination.count_hits_per_item` to check a benchmark for such items.
    """
    return contamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. If `n_chars` exists, update it where the text length changes."""
    if "n_chars" not in docs.columns:
        return secrets.redact_secrets(docs)
    original_length_col = unique_column_name(docs, "chars_before")
    redacted = secrets.redact_secrets(
        docs.withColumn(original_length_col, F.length("text"))
    )
    n_chars = F.when(
        F.length("text") != F.col(original_length_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_length_col)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, windows_per_round: int = 1
) -> DataFrame:
    """Split documents into chunks and pack them into 1,024-token windows, preserving the corpus's source mix."""
    chunks = packing.pack_documents(
        docs, Vocabulary(), window=1024, windows_per_round=windows_per_round
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Run the stages in order on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next is written.
    """

    @leaving_only_the_result
    def run_stages(num_stages: int) -> DataFrame:
        docs = (
            run_stages(num_stages - 1)
            if num_stages > 1
            else read_table(spark, sf_dir, "documents")
        )
        _, stage = stages[num_stages - 1]
        return stage(spark, docs, sf_dir)

    return run_stages(len(stages))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training tokens."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for one Parquet row per window")
    parser.add_argument(
        "--windows-per-round",
        type=int,
        default=1,
        help="hold the mix over this many windows, for longer pieces",
    )
    options = parser.parse_args()
    stages = [
        *STAGES[:-1],
        ("packing", partial(pack, windows_per_round=options.windows_per_round)),
    ]
    packing.assemble_sequences(
        run(build_session(), options.tables, stages)
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
