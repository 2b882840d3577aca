"""Test reading and writing files too large for a single task to sort or parse. All documents are synthetic."""

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F

from gridledger.domain import RECORD_VALUE_COLUMNS
from gridledger.plans.reports import write_season_reports
from gridledger.sources import ordered_files
from gridledger.sources.bundles import read_documents, write_documents
from gridledger.sources.json_splits import read_in_pieces
from gridledger.sources.ordered_files import ordered_file_writer, sorted_blocks
from tests.plans import spy_on_parquet_writes
from tests.rows import POST, event, record, make_response, values

SCHEMA = (
    "id int, names array<string>, items array<struct<label string, tags array<string>>>"
)
SPECIAL_STRINGS = [
    '"',
    "\\",
    ",",
    '",',
    '\\"',
    '\\\\",',
    "[",
    "]",
    "{",
    "}",
    '"items": [',
    "\n",
    "é",
    "字",
    "🏈",
    " ",
    ":",
]

REPORT = """\
{
  "Regular Season": {
    "2": [
      "Auks 1 - 17 Bees",
      "\\"Émus\\" 3 - 17 Bees"
    ],
    "10": [
      "Auks 2 - 17 Bees"
    ]
  },
  "Playoffs": {
    "Wild Card Round": [
    ],
    "Divisional Round": [
    ],
    "Championship Round": [
    ],
    "Super Bowl": [
      "Auks 4 - 17 Bees"
    ],
    "Pro Bowl": [
    ]
  }
}
"""


def make_skewed_lines(spark):
    """Return 30,000 unsorted lines, 28,000 of which have key 0."""
    positions = spark.range(30_000, numPartitions=5).selectExpr(
        "id * 7919 % 30000 AS place"
    )
    key_expr = (
        "CASE WHEN place % 15 > 0 THEN 0 WHEN place % 4 > 0 THEN place % 4 END AS key"
    )
    return positions.selectExpr(
        key_expr, "place", "if(place % 1000 = 1, '', 'línea ' || place) AS text"
    )


def random_edge_case_document(rng, document_id, length):
    def random_text():
        return "".join(rng.choices(SPECIAL_STRINGS, k=rng.randrange(6)))

    fields = {
        "id": document_id,
        "names": [
            rng.choice([random_text(), random_text(), None]) for _ in range(length)
        ],
        "items": [
            {
                "label": random_text(),
                "tags": [random_text() for _ in range(rng.randrange(4))],
            }
            for _ in range(length)
        ],
        "other": {
            "items": [1, 2, [3, {"names": ["not these"]}]],
            **{random_text(): [random_text()] for _ in range(length)},
        },
        "a key, with, commas, and items": [{"label": "not this"}] * length,
    }
    return dict(rng.sample(list(fields.items()), len(fields)))


def reassemble_documents(chunks):
    documents = {}
    for file_id, _, chunk in sorted(chunks.collect()):
        merged = documents.setdefault(file_id, {"names": [], "items": []})
        for name, value in chunk.asDict(recursive=True).items():
            if value is not None:
                merged[name] = merged[name] + value if name in merged else value
    return sorted(documents.values(), key=lambda document: document["id"])


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_is_sorted_in_parallel_into_few_blocks(spark):
    blocks = sorted_blocks(
        make_skewed_lines(spark), "key", ["place"], block_bytes=10_000
    )
    hot_key_blocks = (
        blocks.withColumn("task", F.spark_partition_id()).filter("key = 0").collect()
    )
    assert len({block.task for block in hot_key_blocks}) >= 11
    assert (
        len(hot_key_blocks) < 60
        and max(len(block.text.encode()) for block in hot_key_blocks) < 10_020
    )


@pytest.mark.usefixtures("many_partitions")
def test_ordered_files_match_reference_sort(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "333"})
    lines = make_skewed_lines(spark)
    ordered_file_writer(lines, "key", ["place"]).text(f"{tmp_path}/out")
    expected = {}
    for _, key, text in values(lines, "place", "key", "text"):
        expected.setdefault(
            f"key={'__HIVE_DEFAULT_PARTITION__' if key is None else key}", []
        ).append(f"{text}\n")
    actual = sorted(
        (file.parent.name, file.read_text("utf-8"))
        for file in tmp_path.glob("out/*/part-*")
    )
    assert actual == sorted((name, "".join(texts)) for name, texts in expected.items())


@pytest.mark.usefixtures("many_partitions")
def test_report_is_byte_identical_with_tiny_sort_partitions(make_tables, tmp_path):
    responses = [
        make_response(
            1,
            2021,
            event(week=2, home='"Émus"', home_score=3),
            event(slug=POST, week=4, home_score=4),
        ),
        make_response(
            2, 2020, event(week=2, home_score=1), event(week=10, home_score=2)
        ),
    ]
    write_season_reports(
        make_tables(scoreboards=responses).read("scoreboards"), str(tmp_path), [2020]
    )
    assert (
        tmp_path / "season_year=2020" / "report.json"
    ).read_bytes() == REPORT.encode()


@pytest.mark.usefixtures("many_partitions")
def test_skewed_season_is_sorted_in_parallel(make_tables, monkeypatch, tmp_path):
    season_partitions = []

    def sorted_blocks_spy(*args):
        blocks = sorted_blocks(*args)
        season_partitions.extend(values(blocks, "season_year", "spark_partition_id()"))
        return blocks

    monkeypatch.setattr(ordered_files, "sorted_blocks", sorted_blocks_spy)
    responses = [
        make_response(1, 2020, *(event(home_score=score) for score in range(3000))),
        make_response(2, 2022, event(2022)),
    ]
    write_season_reports(
        make_tables(scoreboards=responses).read("scoreboards"),
        str(tmp_path),
        [2020, 2022],
    )
    assert [
        partition_id for year, partition_id in season_partitions if year == 2020
    ] == list(range(13))
    report = json.loads((tmp_path / "season_year=2020" / "report.json").read_text())
    assert report["Regular Season"] == {
        "1": [f"Auks {score} - 17 Bees" for score in range(3000)]
    }


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("split_bytes", "chunk_bytes"), [(997, 23), (4001, 150), (10**6, 10**6)]
)
def test_chunks_reassemble_into_original_documents_across_formats(
    spark, configure, tmp_path, split_bytes, chunk_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(split_bytes)
    documents = [
        random_edge_case_document(rng, i, length)
        for i, length in enumerate([70, 70, 70, 70, 1, 0])
    ]
    formats = [
        (
            "one_line.json",
            lambda document: json.dumps(document, separators=(",", ":")).encode(),
        ),
        (
            "indented.json",
            lambda document: json.dumps(
                document, indent=4, ensure_ascii=False
            ).encode(),
        ),
        (
            "marked.json",
            lambda document: json.dumps(
                document, separators=("\r\n\t, ", " :\n")
            ).encode("utf-8-sig"),
        ),
        (
            "zipped.json.gz",
            lambda document: gzip.compress(
                json.dumps(document, ensure_ascii=False).encode()
            ),
        ),
    ]
    for i, document in enumerate(documents):
        name, encode = formats[i % len(formats)]
        (tmp_path / f"{i}_{name}").write_bytes(encode(document))
    chunks = read_in_pieces(spark, str(tmp_path), SCHEMA, chunk_bytes)
    assert reassemble_documents(chunks) == [
        {name: doc[name] for name in ("id", "names", "items")} for doc in documents
    ]
    assert max(values(chunks, "nvl(array_size(piece.items), 0)")) <= max(
        chunk_bytes // 10, 15
    )


# Intentionally malformed documents.
@pytest.mark.parametrize(
    "broken",
    [
        '{"names": [$, $',
        '{"names": [$, $]',
        '{"names": [$, "unclosed, $]}',
        '{"names": [$,]}',
        '{"names": [$]}{"names": [$]}',
        '{"names": [$]}, {"names": [$]}',
        '{"names": [$], "items": [$]}',
    ],
)
def test_chunked_read_raises_on_malformed_document(spark, tmp_path, broken):
    (tmp_path / "broken.json").write_text(
        broken.replace("$", ", ".join(['"name"'] * 20))
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|not one JSON object"):
        read_in_pieces(spark, str(tmp_path), SCHEMA, chunk_bytes=30)


@pytest.mark.usefixtures("many_partitions")
def test_skewed_bundle_is_read_in_parallel(
    spark, configure, make_tables, monkeypatch, tmp_path
):
    games = [
        record(i, bundle_id=max(i % 8 - 5, 0), home=f'"{i}, Auks"')
        for i in range(16_000)
    ]
    team_rows = [{"bundle_id": 0, "team_name": f"Team, {i}"} for i in range(9_000)]
    bundles = make_tables(bundle_games=games, bundle_teams=team_rows).bundles()
    write_documents(bundles, f"{tmp_path}/documents")
    max_partition_share = {}

    def record_partition_skew(df):
        for column in {"bytes", "piece"} & set(df.columns):
            counts = values(df.groupBy(F.spark_partition_id()).count(), "count")
            max_partition_share[column] = max(counts) / sum(counts)

    spy_on_parquet_writes(monkeypatch, record_partition_skew)
    configure({"spark.sql.files.maxPartitionBytes": "300k"})
    reloaded = read_documents(spark, f"{tmp_path}/documents")
    assert max_partition_share["bytes"] < 0.2 and max_partition_share["piece"] < 0.2
    position_expr = "row_number() OVER (PARTITION BY bundle_id ORDER BY record_id) - 1"
    expected = values(
        bundles.games,
        "bundle_id",
        position_expr,
        *RECORD_VALUE_COLUMNS,
        "if(bundle_id = 0, 9000, 0)",
        "0",
    )
    count_columns = ["listed_teams", "listed_seasons"]
    assert (
        values(
            reloaded.games,
            "bundle_id",
            "record_id",
            *RECORD_VALUE_COLUMNS,
            *count_columns,
        )
        == expected
    )
    assert values(reloaded.teams) == values(bundles.teams)
