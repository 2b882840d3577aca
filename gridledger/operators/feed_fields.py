"""Profile the fields and value types in the raw feed without applying a schema.

The extract reads a fixed set of keys and treats anything else as null. This profile exposes the schema drift that
would otherwise go unnoticed: keys that were renamed or missing in some year, and numbers that became strings.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridledger.operators.joins import attach
from gridledger.session import add_library_to_worker_path
from gridledger.sources.scratch import leaving_only_the_result, materialize

ABSENT = "absent"

_FIELD_KEY = ["calendar_year", "path", "json_type"]
_FIELD_COUNTS_SCHEMA = """array<struct<
    path string, json_type string, occurrences bigint, integer_texts bigint, members map<string, bigint>>>"""
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_INTEGER_PATTERN = re.compile(r" *([+-]?)0*([0-9]{1,10}) *")


@leaving_only_the_result
def profile_fields(scoreboards: DataFrame) -> DataFrame:
    """Count occurrences, documents and integer-valued strings per calendar year, path and JSON type.

    Paths have the form `$.events[].season.year`. If an object is missing a key that another object at the same path
    has in any year, it counts as one occurrence of type `absent` for that key. Unusable responses are skipped.
    """
    field_counts = materialize(_count_fields(scoreboards))
    present_counts = field_counts.groupBy(*_FIELD_KEY).agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("documents"),
        F.sum("integer_texts").alias("integer_texts"),
    )
    object_counts = field_counts.where("json_type = 'object'")
    known_keys = object_counts.selectExpr(
        "path", "explode(map_keys(members)) AS key"
    ).distinct()
    absent_per_document = attach(object_counts, known_keys, ["path"]).selectExpr(
        "payload_id",
        "calendar_year",
        "path || '.' || key AS path",
        f"'{ABSENT}' AS json_type",
        "occurrences - nvl(members[key], 0) AS occurrences",
    )
    # Count distinct documents: keys may contain dots, so the same path can be absent under two parents.
    absent_counts = (
        absent_per_document.where("occurrences > 0")
        .groupBy(*_FIELD_KEY)
        .agg(F.sum("occurrences"), F.count_distinct("payload_id"), F.lit(0))
    )
    return present_counts.union(absent_counts)


def _count_fields(scoreboards: DataFrame) -> DataFrame:
    """Return one row of counts per document, path and JSON type. `members` maps each object key to its count."""
    add_library_to_worker_path(scoreboards.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(_FIELD_COUNTS_SCHEMA))

    @F.arrow_udf(_FIELD_COUNTS_SCHEMA)
    def count_fields_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_count_document_fields(body.as_py()) for body in bodies], arrow_type
        )

    successful_responses = scoreboards.where("http_status = 200 AND body IS NOT NULL")
    field_counts = successful_responses.select(
        "payload_id",
        "calendar_year",
        F.inline_outer(count_fields_udf(F.make_valid_utf8("body"))),
    )
    return field_counts.where("path IS NOT NULL")


def _count_document_fields(body: str) -> list[tuple]:
    occurrences = Counter()
    integer_string_counts = Counter()
    key_counts = defaultdict(Counter)
    for path, value in _iter_json_values(body):
        field = path, _JSON_TYPES[type(value)]
        occurrences[field] += 1
        if isinstance(value, dict):
            key_counts[field].update(map(_replace_lone_surrogates, value))
        elif isinstance(value, str) and (match := _INTEGER_PATTERN.fullmatch(value)):
            integer_string_counts[field] += -(2**31) <= int(match[1] + match[2]) < 2**31
    return [
        (*field, count, integer_string_counts[field], [*key_counts[field].items()])
        for field, count in occurrences.items()
    ]


def _iter_json_values(body: str) -> Iterator[tuple[str, object]]:
    """Yield every (path, value) in a JSON object, or nothing for other input. Duplicate keys keep the last value."""
    try:
        # `parse_constant=int` rejects NaN and Infinity, which are not valid JSON.
        document = json.loads(body, parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        return
    stack = [("$", document)] if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, value
        if isinstance(value, dict):
            stack += [
                (f"{path}.{_replace_lone_surrogates(key)}", member)
                for key, member in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]


def _replace_lone_surrogates(key: str) -> str:
    """Replace unpaired surrogates with `?`, since JSON can represent them but UTF-8 cannot."""
    return key if key.isascii() else key.encode(errors="replace").decode()
