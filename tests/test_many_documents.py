"""Tests for many small documents, where per-file overhead dominates. All documents are synthetic."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridledger.sources.json_documents import encode_json_string, encode_json_value
from gridledger.sources.json_splits import read_in_pieces
from gridledger.sources.ordered_files import ordered_file_writer, write_ordered_files
from tests.plans import spy_on_parquet_writes
from tests.rows import values


def make_lines(spark, text_expr="if(id % 50 = 1, '', 'línea ' || id)"):
    ids_df = spark.range(500, numPartitions=3)
    return ids_df.selectExpr(
        "nullif(id % 7 - 2, 3) AS key", "-id AS place", f"{text_expr} AS text"
    )


def read_part_files(output_dir):
    return sorted(
        (file.parent.name, file.read_bytes()) for file in output_dir.glob("*/part-*")
    )


def test_small_documents_are_packed_into_few_read_tasks(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.files.minPartitionNum": "2"})
    for doc_id in range(320):
        (tmp_path / f"{doc_id}.json").write_text(f'{{\n  "id": {doc_id}\n}}')
    partition_counts = []
    spy_on_parquet_writes(
        monkeypatch,
        lambda df: "bytes" in df.columns
        and partition_counts.append(df.rdd.getNumPartitions()),
    )
    assert values(read_in_pieces(spark, str(tmp_path), "id int"), "piece.id") == list(
        range(320)
    )
    assert max(partition_counts) <= 3


@pytest.mark.usefixtures("many_partitions")
def test_direct_write_matches_text_writer_and_rejects_existing_directory(
    spark, tmp_path
):
    direct_dir = tmp_path / "a 100% new" / "direct"
    ordered_file_writer(make_lines(spark), "key", ["place"]).text(
        f"{tmp_path}/committed"
    )
    write_ordered_files(make_lines(spark), "key", ["place"], str(direct_dir))
    with pytest.raises(AnalysisException, match="already exists"):
        write_ordered_files(
            make_lines(spark, "'other'"), "key", ["place"], str(direct_dir)
        )
    assert (
        read_part_files(direct_dir) == read_part_files(tmp_path / "committed")
        and len(read_part_files(direct_dir)) == 7
    )
    assert list(direct_dir.parent.iterdir()) == [direct_dir]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = make_lines(spark, "if(id = 400, raise_error('no such line'), 'line')")
    with pytest.raises(Exception, match="no such line"):
        write_ordered_files(failing_df, "key", ["place"], f"{tmp_path}/out")
    assert list(tmp_path.iterdir()) == []


def test_string_encoding_matches_json_writer(spark):
    texts = [None, "", "字🏈", *(f"a{chr(code_point)}" for code_point in range(256))]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    encoded_rows = df.select(
        encode_json_string(F.col("text")), encode_json_value(F.col("text"))
    ).collect()
    assert [actual for actual, _ in encoded_rows] == [
        expected for _, expected in encoded_rows
    ]
