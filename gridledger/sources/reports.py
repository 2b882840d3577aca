"""Read and write JSON season reports: one folder per season, containing a `report.json` with two sections.

Each section maps buckets to their lines. Every header and every result is on its own line of the file,
so a report of any size can be written as a stream and read back in parallel.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.domain import PLAYOFF_SECTION, REGULAR_SECTION
from gridledger.operators.feed import FEED_ORDER
from gridledger.operators.joins import attach
from gridledger.operators.sequences import RunningSum, with_running_aggregates
from gridledger.sources.files import Location
from gridledger.sources.json_documents import document_writer, encode_json_value
from gridledger.sources.scratch import materialize

_SECTION_INDENT, _BUCKET_INDENT, _LINE_INDENT = (" " * width for width in (2, 4, 6))


def write_reports(lines: DataFrame, folder: str) -> None:
    """Write the output of `reports.build_report_lines`, overwriting only the reports of the seasons it contains."""
    window = Window.partitionBy("season_year").orderBy("array_no")
    section = F.col("section")
    prev_section = F.lag("section").over(window)
    next_section = F.lead("section").over(window)
    is_playoff_start = (section == PLAYOFF_SECTION) & ~prev_section.eqNullSafe(section)
    opening = F.concat_ws(
        "\n",
        F.when(prev_section.isNull(), f'{{\n{_SECTION_INDENT}"{REGULAR_SECTION}": {{'),
        F.when(
            is_playoff_start,
            f'{_SECTION_INDENT}}},\n{_SECTION_INDENT}"{PLAYOFF_SECTION}": {{',
        ),
        F.format_string(f'{_BUCKET_INDENT}"%s": [', "bucket"),
    )
    suffix = F.when(next_section.isNull(), f"\n{_SECTION_INDENT}}}\n}}").when(
        next_section == section, ","
    )
    closing = F.concat_ws("", F.lit(f"{_BUCKET_INDENT}]"), suffix)

    lines = lines.withColumnRenamed("matchday", "array_no")
    buckets = lines.select("season_year", "array_no", "section", "bucket").distinct()
    items = lines.filter("line IS NOT NULL").withColumns(
        {
            "place": F.struct(*FEED_ORDER),
            "json": F.concat(F.lit(_LINE_INDENT), encode_json_value(F.col("line"))),
        }
    )
    writer = document_writer(
        buckets.withColumns({"opening": opening, "closing": closing}),
        items,
        "season_year",
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(folder)
    spark = lines.sparkSession
    for part_file in Location(spark, f"{folder}/season_year=*/part-*.txt").matches():
        Location(spark, part_file).move_to(
            Location(spark, f"{posixpath.dirname(part_file)}/report.json")
        )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read `write_reports` output as one numbered row per report line. An empty bucket gets a row with `line_no` 0."""
    is_section_header, is_bucket_header, is_line = (
        f"startswith(value, '{indent}\"')"
        for indent in (_SECTION_INDENT, _BUCKET_INDENT, _LINE_INDENT)
    )
    text = spark.read.text(folder).to(
        StructType.fromDDL("value string, season_year int")
    )
    indexed_text = text.selectExpr(
        "*",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    count_conditions = {
        "section_no": is_section_header,
        "buckets_before": is_bucket_header,
        "lines_before": is_line,
    }
    running_counts = {
        name: RunningSum(f"int({condition})")
        for name, condition in count_conditions.items()
    }
    rows = materialize(
        with_running_aggregates(
            indexed_text, ["season_year"], ["block", "place"], **running_counts
        )
    )

    buckets = rows.filter(is_bucket_header).selectExpr(
        "season_year",
        "buckets_before + 1 AS buckets_before",
        f"if(section_no = 1, '{REGULAR_SECTION}', '{PLAYOFF_SECTION}') AS section",
        """split_part(value, '"', 2) AS bucket""",
        "row_number() OVER (PARTITION BY season_year, section_no ORDER BY buckets_before) AS bucket_no",
        "lines_before AS lines_before_bucket",
    )
    lines = rows.filter(is_line)
    join_keys = ["season_year", "buckets_before"]
    header_columns = ["season_year", "section", "bucket", "bucket_no"]
    parsed_lines = attach(lines, buckets, join_keys).selectExpr(
        *header_columns,
        "lines_before - lines_before_bucket + 1 AS line_no",
        "from_json('[' || trim(TRAILING ',' FROM value) || ']', 'array<string>')[0] AS line",
    )
    empty_buckets = buckets.join(
        lines.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return parsed_lines.union(empty_buckets.selectExpr(*header_columns, "0", "NULL"))
