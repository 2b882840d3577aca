"""Write JSON documents of any size line by line, so that no row holds an entire document."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from gridledger.operators.joins import attach
from gridledger.sources.ordered_files import ordered_file_writer, write_ordered_files
from gridledger.sources.scratch import materialize

_LINE_ORDER = ["array_no", "step", "place"]
_MAY_NEED_ESCAPING_PATTERN = r"[^ !#-\[\]-~]"


def encode_json_value(value: Column) -> Column:
    """Encode any value, including null, as single-line JSON."""
    return F.regexp_extract(
        F.to_json(F.array(value), {"ignoreNullFields": "false"}), r"(?s)\[(.*)\]", 1
    )


def encode_json_string(text: Column) -> Column:
    """Encode a string as JSON. Most strings only need quoting, which is much cheaper than `encode_json_value`."""
    return F.when(
        ~text.rlike(_MAY_NEED_ESCAPING_PATTERN), F.concat(F.lit('"'), text, F.lit('"'))
    ).otherwise(encode_json_value(text))


def document_writer(arrays: DataFrame, items: DataFrame, key: str) -> DataFrameWriter:
    """Return a text writer that writes one file per document, under `<key>=<value>/`.

    A document is a series of JSON arrays. `arrays` has columns (key, array_no, opening, closing), giving the text
    before and after the items. `items` has columns (key, array_no, place, json). All text, including commas, is
    generated and sorted in parallel. Only copying the sorted bytes into the file runs as one task per document.
    """
    return ordered_file_writer(
        _build_document_lines(arrays, items, key), key, _LINE_ORDER
    )


def write_partitioned_documents(
    arrays: DataFrame, items: DataFrame, key: str, folder: str
) -> None:
    """Write the same files as `document_writer` to a new `folder`. Use when the file count grows with the data."""
    write_ordered_files(
        _build_document_lines(arrays, items, key), key, _LINE_ORDER, folder
    )


def _build_document_lines(arrays: DataFrame, items: DataFrame, key: str) -> DataFrame:
    array_keys = [key, "array_no"]
    items = materialize(
        items.selectExpr(
            *array_keys, "struct(place, monotonically_increasing_id()) AS place", "json"
        )
    )
    last_positions = items.groupBy(*array_keys).agg(F.max("place").alias("last_place"))
    item_lines = attach(items, last_positions, array_keys).selectExpr(
        *array_keys,
        "1 AS step",
        "place",
        "json || if(place = last_place, '', ',') AS text"
    )
    bracket_lines = arrays.selectExpr(
        *array_keys, "stack(2, 0, opening, 2, closing) AS (step, text)"
    )
    return item_lines.unionByName(bracket_lines, allowMissingColumns=True)
