"""A Bloom filter of the stored games, persisted as a table so that it need not fit on a single machine.

Each game hashes to one block (a row of 64-bit words) and sets one bit in each word. Building
the filter is an aggregation and probing it is a join. It uses under two bytes per game, has no
false negatives, and has a false positive rate of about 0.3%.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.domain import SCORELINE_COLUMNS, SEASON_KEY, StarSchema
from gridledger.operators.bundles import parse_records
from gridledger.operators.enrich import enriched_games, scored

_FINGERPRINT_COLUMNS = [*SEASON_KEY, "home_team", "away_team", *SCORELINE_COLUMNS]
_WORD_INDICES = range(8)
_GAMES_PER_BLOCK = 40
# At this load factor, the false positive rate reaches 1%.
_MAX_GAMES_PER_BLOCK = 50


def build_bloom_filter(star: StarSchema) -> DataFrame:
    """Build a Bloom filter of the fully scored games. Every row stores the total block count in `blocks`."""
    return _merge_blocks(
        _compute_filter_bits(star, star.games.count() // _GAMES_PER_BLOCK + 1)
    )


def extend_bloom_filter(
    bloom_filter: DataFrame, star: StarSchema, added: DataFrame
) -> DataFrame:
    """Insert the `added` games, which `star` must already contain. Rebuild the filter if it would exceed capacity."""
    num_blocks = bloom_filter.select(F.max("blocks")).first()[0]
    if not num_blocks or star.games.count() > num_blocks * _MAX_GAMES_PER_BLOCK:
        return build_bloom_filter(star)
    return _merge_blocks(
        bloom_filter.unionByName(
            _compute_filter_bits(replace(star, games=added), num_blocks)
        )
    )


def probe_bloom_filter(records: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag whether each bundle game may already be stored, using only the Bloom filter."""
    num_blocks = bloom_filter.select(F.max("blocks")).scalar()
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in _FINGERPRINT_COLUMNS
    )
    all_bits_set = " AND ".join(
        f"(word_{i} & {_bit_mask_sql(i)}) <> 0" for i in _WORD_INDICES
    )
    return (
        _with_hashes(parse_records(records), num_blocks)
        .selectExpr(
            "record_id", "bundle_id", "block", "bits", f"{is_complete} AS complete"
        )
        .join(bloom_filter, "block", "left")
        .selectExpr(
            "record_id",
            "bundle_id",
            f"nvl(complete AND {all_bits_set}, false) AS maybe_stored",
        )
    )


def _compute_filter_bits(star: StarSchema, num_blocks: int) -> DataFrame:
    games = _with_hashes(scored(enriched_games(star)), F.lit(num_blocks))
    return games.selectExpr(
        "block",
        f"{num_blocks}L AS blocks",
        *(f"{_bit_mask_sql(i)} AS word_{i}" for i in _WORD_INDICES),
    )


def _merge_blocks(filter_bits: DataFrame) -> DataFrame:
    return filter_bits.groupBy("block", "blocks").agg(
        *(F.bit_or(f"word_{i}").alias(f"word_{i}") for i in _WORD_INDICES)
    )


def _with_hashes(games: DataFrame, num_blocks: Column) -> DataFrame:
    fingerprint = F.xxhash64(*_FINGERPRINT_COLUMNS)
    return games.withColumns(
        {"block": F.pmod(fingerprint, num_blocks), "bits": F.xxhash64(fingerprint)}
    )


def _bit_mask_sql(word_index: int) -> str:
    """Return SQL for a word's single-bit mask. Each word uses a different six bits of the hash."""
    return f"shiftleft(1L, int(shiftrightunsigned(bits, {6 * word_index}) & 63))"
