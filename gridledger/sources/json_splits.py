"""Read JSON documents of any size and formatting in parallel.

A task that starts in the middle of a document knows neither its nesting depth nor whether it is inside a string.
It therefore parses each chunk speculatively, once as if starting outside a string and once as if inside. Running
aggregates over these small summaries then resolve each chunk's quote state, depth and open top-level member, which
determine where its first item ends. The document is split there, and brackets are added to turn each piece into a
small document with the same schema, which Spark's own parser reads and validates.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from gridledger.operators.sequences import (
    LastNonNull,
    RunningSum,
    with_running_aggregates,
)
from gridledger.session import add_library_to_worker_path, clone_session
from gridledger.sources.scratch import leaving_only_the_result, materialize

# Spark reads Parquet in batches of thousands of rows, so a row must stay well below a megabyte.
CHUNK_BYTES = 2**15
# With its default file open cost of 4 MB, Spark would start a task for every 32 documents, however small.
_OPEN_COST_BYTES = 2**15
_LISTING_TASKS_PER_CORE = 4

_PARSE_RESULT_SCHEMA = """struct<
    depth_change long,
    commas array<struct<depth long, at int>>,
    left_open array<struct<depth long, opening string>>>"""
_CHUNK_SCHEMA = f"""
    file_id long, split long, chunk long, bytes binary, quotes long, ends_value boolean, readings array<{_PARSE_RESULT_SCHEMA}>"""
_CHUNK_ORDER = ["split", "chunk"]
_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_DEPTH_DELTA_BY_BYTE = np.zeros(256, np.int8)
_DEPTH_DELTA_BY_BYTE[list(b"[{")], _DEPTH_DELTA_BY_BYTE[list(b"]}")] = 1, -1
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'[{]},"'))


@leaving_only_the_result
def read_in_pieces(
    spark: SparkSession, path: str, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the files under `path`, each a single UTF-8 JSON object, as rows of (file_id, piece_no, piece).

    A `piece` has the given `schema` and holds about `chunk_bytes` of its document, or more if a single item is larger.
    Top-level arrays are split across pieces in order, and each top-level scalar appears in exactly one piece.
    `file_id` is a hash of the file's path, size and modification time. An empty file yields no rows; any other file
    that is not a single valid object raises an error.
    """
    chunks = materialize(
        _read_chunks(_create_small_files_session(spark), path, chunk_bytes),
        reader=spark,
    )
    segments = chunks.join(
        _find_split_points(chunks.drop("bytes")), ["file_id", *_CHUNK_ORDER]
    ).selectExpr(
        "file_id",
        *_CHUNK_ORDER,
        """stack(2, cuts_before, if(at IS NULL, bytes, substr(bytes, 1, at) || binary(closing)),
                    cuts_before + 1, binary(reopening) || substr(bytes, at + 2)) AS (piece_no, bytes)""",
    )
    sorted_segments = F.sort_array(
        F.collect_list(
            F.struct(*_CHUNK_ORDER, F.col("bytes").cast("string").alias("text"))
        )
    )
    segments_by_piece = segments.where("piece_no > 0 AND bytes IS NOT NULL").groupBy(
        "file_id", "piece_no"
    )
    # Spark stops parsing after the first value, so wrap the text in an array to detect trailing content.
    wrapped_json = F.concat(
        F.lit("["), F.array_join(sorted_segments["text"], ""), F.lit("]")
    )
    parsed = segments_by_piece.agg(
        F.from_json(
            wrapped_json, ArrayType(StructType.fromDDL(schema)), {"mode": "FAILFAST"}
        ).alias("found")
    )
    single_object_expr = "if(size(found) = 1 AND found[0] IS NOT NULL, found[0], raise_error('a file is not one JSON object'))"
    return parsed.selectExpr("file_id", "piece_no", f"{single_object_expr} AS piece")


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session that lists and reads many files per task."""
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    return clone_session(spark, overrides)


def _read_chunks(spark: SparkSession, path: str, chunk_bytes: int) -> DataFrame:
    """Read the files as analyzed chunks that each start with a comma, which is synthetic for a file's first chunk.

    Spark's text reader splits the files on commas, which are frequent even in a single-line document. A comma never
    occurs inside an escape sequence or a multi-byte character, so neither is ever split.
    """
    add_library_to_worker_path(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def analyze_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for batch in batches:
            file_ids, splits = batch["file_id"].to_numpy(), batch["split"].to_numpy()
            chunk_indices = (
                np.cumsum(pc.binary_length(batch["value"]).to_numpy() + 1)
                // chunk_bytes
            )
            bounds = [
                0,
                *np.flatnonzero(
                    np.diff(file_ids) | np.diff(splits) | np.diff(chunk_indices)
                )
                + 1,
                len(batch),
            ]
            chunk_texts = pc.binary_join(
                pa.ListArray.from_arrays(bounds, batch["value"]), b","
            ).to_pylist()
            chunk_records = [
                {
                    "file_id": file_ids[row],
                    "split": splits[row],
                    "chunk": row_offset + row,
                    **_analyze_chunk(b"," + text),
                }
                for row, text in zip(bounds, chunk_texts)
            ]
            row_offset += len(batch)
            yield pa.RecordBatch.from_pylist(chunk_records, arrow_schema)

    fragments = spark.read.text(path, lineSep=",", recursiveFileLookup=True).selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file_id",
        "_metadata.file_block_start AS split",
        "binary(value) AS value",
    )
    return fragments.mapInArrow(analyze_batches, _CHUNK_SCHEMA)


def _analyze_chunk(chunk: bytes) -> dict:
    """Count the chunk's unescaped quotes and parse it twice: starting outside a string, and starting inside one."""
    masked_bytes = np.frombuffer(_ESCAPE_PATTERN.sub(b"__", chunk), np.uint8)
    token_offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[masked_bytes])
    is_quote = masked_bytes[token_offsets] == ord('"')
    quote_offsets = token_offsets[is_quote]
    quote_parity = np.cumsum(is_quote) % 2
    parse_results = [
        _parse_chunk_structure(
            chunk, token_offsets[~is_quote & (quote_parity == in_string)], quote_offsets
        )
        for in_string in (0, 1)
    ]
    return {
        "bytes": chunk,
        "quotes": len(quote_offsets),
        "ends_value": _ends_value(chunk),
        "readings": parse_results,
    }


def _ends_value(text: bytes) -> bool:
    return not text.rstrip().endswith((b"[", b"{", b","))


def _parse_chunk_structure(
    chunk: bytes, token_offsets: np.ndarray, quote_offsets: np.ndarray
) -> dict:
    """Summarize a chunk's structure, given the `token_offsets` of its brackets and commas outside strings.

    Depths are relative to the start of the chunk.
    `commas` lists the first value-separating comma of each container that was open at the start.
    `left_open` lists the unclosed brackets, each with its preceding key.
    """
    depth_deltas = _DEPTH_DELTA_BY_BYTE[np.frombuffer(chunk, np.uint8)[token_offsets]]
    depths = np.cumsum(depth_deltas)
    outer_commas = np.flatnonzero(
        (depth_deltas == 0) & (depths == np.minimum.accumulate(np.minimum(depths, 0)))
    )
    first_commas = outer_commas[np.diff(depths[outer_commas], prepend=1) != 0]
    unclosed_brackets = np.flatnonzero(
        (depth_deltas > 0) & (depths == np.minimum.accumulate(depths[::-1])[::-1])
    )

    def is_value_separator(offset: int) -> bool:
        """Check that the comma separates two values. Splitting on an invalid comma would hide it from the parser."""
        return (
            _ends_value(chunk[:offset])
            and chunk[offset + 1 :].lstrip()[:1] not in b"]},"
        )

    def get_member_prefix(offset: int) -> bytes:
        """Return the opening bracket at `offset`, prefixed with its key.

        A key that started in an earlier chunk contains a comma, so it matches no schema field and can be left empty.
        """
        key = next(
            (
                chunk[start : end + 1]
                for start, end in pairwise(
                    quote_offsets[: quote_offsets.searchsorted(offset)][-2:]
                )
            ),
            b'""',
        )
        return key + b":" + chunk[offset : offset + 1]

    return {
        "depth_change": depth_deltas.sum(),
        "commas": [
            (depths[i], token_offsets[i])
            for i in first_commas
            if is_value_separator(token_offsets[i])
        ],
        "left_open": [
            (depths[i], get_member_prefix(token_offsets[i]).decode(errors="replace"))
            for i in unclosed_brackets
        ],
    }


def _find_split_points(chunks: DataFrame) -> DataFrame:
    """Find the comma offset `at` which to split each chunk, if any, and the text to close and reopen the document."""

    def accumulate_by_file(
        df: DataFrame, **aggregates: RunningSum | LastNonNull
    ) -> DataFrame:
        return with_running_aggregates(df, ["file_id"], _CHUNK_ORDER, **aggregates)

    with_quote_state = accumulate_by_file(
        chunks,
        after_value=LastNonNull("ends_value"),
        quotes_before=RunningSum("quotes"),
    )
    resolved_chunks = with_quote_state.selectExpr(
        "file_id",
        *_CHUNK_ORDER,
        "after_value",
        "inline(array(readings[int(quotes_before % 2)]))",
    )
    is_item_separator = (
        "comma -> depth + comma.depth IN (1, 2) AND (comma.at > 0 OR after_value)"
    )
    split_points = accumulate_by_file(
        resolved_chunks, depth=RunningSum("depth_change")
    ).selectExpr(
        "file_id",
        *_CHUNK_ORDER,
        "depth",
        f"if(after_value IS NULL, struct(0L AS depth, 0 AS at), get(filter(commas, {is_item_separator}), 0)) AS cut",
        "get(filter(left_open, bracket -> depth + bracket.depth = 2), 0).opening AS opened",
    )
    depth_case_sql = "CASE depth + cut.depth"
    return accumulate_by_file(
        split_points,
        member=LastNonNull("opened"),
        cuts_before=RunningSum("int(cut IS NOT NULL)"),
    ).selectExpr(
        "file_id",
        *_CHUNK_ORDER,
        "cuts_before",
        "cut.at",
        depth_case_sql
        + " WHEN 0 THEN '' WHEN 1 THEN '}' ELSE if(endswith(member, '['), ']}', '}}') END AS closing",
        depth_case_sql
        + " WHEN 0 THEN '' WHEN 1 THEN '{' ELSE '{' || member END AS reopening",
    )
