"""Correct, delete, deduplicate and compact stored rows. Each job commits atomically, so a failure changes no tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.domain import TEAM_ID_COLUMNS
from gridledger.operators import consolidation, constraints, corrections
from gridledger.operators.audit import find_duplicate_games
from gridledger.operators.joins import build_key_filter
from gridledger.operators.sequences import build_range_filter
from gridledger.plans.summaries import remove_from_summaries, update_summaries
from gridledger.sources.scratch import materialize, scratch_scope
from gridledger.sources.store import Store


@scratch_scope()
def merge_staged_games(staged: DataFrame, store_folder: str) -> None:
    """Upsert corrections and late-arriving games, keeping the latest valid edit of each game.

    This run's changes are stored in `game_changes`, and its invalid rows with their violations
    in `quarantined_edits`. If nothing changes, the games are not rewritten.
    """
    store = Store(staged.sparkSession, store_folder)
    star = store.star()
    validated = materialize(corrections.validate_staged_games(staged, star))
    store.replace(
        game_changes=corrections.game_changes(
            validated.filter("size(violations) = 0"), star.games
        ),
        quarantined_edits=validated.filter("size(violations) > 0"),
    )
    write_game_changes(store, store.read("game_changes"))
    store.commit()


def write_game_changes(store: Store, changes: DataFrame) -> None:
    """Apply materialized `game_changes`, rewriting only the season partitions with a changed game. The caller commits."""
    if changes.isEmpty():
        return
    edited_ids = changes.filter("before IS NOT NULL").select("game_id")
    id_range_filter = build_range_filter(edited_ids, "game_id")
    games_to_rewrite = store.take_out_games(
        lambda games: games.filter(id_range_filter).join(
            edited_ids, "game_id", "left_semi"
        )
    )
    store.append(games=corrections.apply_changes(games_to_rewrite, changes))
    update_summaries(
        store, added=changes.select("after.*"), removed=changes.select("before.*")
    )


def remove_teams_and_seasons(removals: DataFrame, store_folder: str) -> None:
    """Delete the requested teams and seasons, cascade to their games, and verify that no game is orphaned.

    Deleting a season drops its partitions without opening any other season's files. Deleting a team rewrites only
    the season partitions that contain its games.
    """
    store = Store(removals.sparkSession, store_folder)
    star = store.star()
    season_ids = [
        row.season_id
        for row in star.seasons.join(removals, "season_id", "left_semi").collect()
    ]
    in_removed_season = F.col("season_id").isin(season_ids).eqNullSafe(True)
    filter_by_removed_teams = build_key_filter(
        TEAM_ID_COLUMNS, removals.select("team_id")
    )

    def find_orphans(games: DataFrame) -> DataFrame:
        """Return the games that reference a deleted season or team.

        Separate filters prune partitions by season and row groups by team. A combined filter would prune neither.
        """
        return games.filter(in_removed_season).union(
            filter_by_removed_teams(games.filter(~in_removed_season))
        )

    dropped_season_games = store.take_out_seasons(season_ids)
    games_to_rewrite = store.take_out_games(find_orphans)
    remaining = corrections.cascade_delete(
        replace(star, games=games_to_rewrite), removals
    )
    if not games_to_rewrite.isEmpty():
        store.append(games=remaining.games)
    store.replace(teams=remaining.teams, seasons=remaining.seasons)
    if orphan := find_orphans(store.read("games")).first():
        raise constraints.IntegrityError(
            f"a game still refers to a deleted row: {orphan.asDict()}"
        )
    remove_from_summaries(
        store, dropped_season_games.union(find_orphans(games_to_rewrite))
    )
    store.commit()


def delete_seasons_before(
    spark: SparkSession, store_folder: str, first_kept_year: int
) -> None:
    """Delete all seasons before `first_kept_year`, along with their games."""
    expired_seasons = (
        Store(spark, store_folder)
        .read("seasons")
        .filter(F.col("season_year") < first_kept_year)
    )
    remove_teams_and_seasons(
        expired_seasons.selectExpr("season_id", "bigint(NULL) AS team_id"), store_folder
    )


@scratch_scope()
def consolidate_store(spark: SparkSession, store_folder: str) -> None:
    """Merge teams whose names differ only in formatting, then deduplicate games.

    This run's `merged_teams` and `merged_games` list every removed row with the id that replaces it. Only season
    partitions with a remapped or removed game are rewritten, so an already clean store keeps all its game files.
    """
    store = Store(spark, store_folder)
    star = store.star()
    store.replace(merged_teams=consolidation.find_team_merges(star.teams, star.games))
    merges = store.read("merged_teams")
    store.replace(
        teams=star.teams.join(merges, "team_id", "left_anti"),
        merged_games=find_duplicate_games(
            consolidation.apply_team_merges(star.games, merges)
        ),
    )
    duplicates = store.read("merged_games")
    games_to_rewrite = store.take_out_games(
        partial(consolidation.affected_games, merges=merges, surplus=duplicates)
    )
    if not games_to_rewrite.isEmpty():
        store.append(
            games=consolidation.apply_team_merges(games_to_rewrite, merges).join(
                duplicates, "game_id", "left_anti"
            )
        )
        remove_from_summaries(
            store, games_to_rewrite.join(duplicates, "game_id", "left_semi")
        )
    fk_constraints = constraints.Constraints(
        foreign_keys=constraints.GAME_CONSTRAINTS.foreign_keys
    )
    constraints.verify_store(store.star(), {"games": fk_constraints})
    store.commit()


def compact_store(spark: SparkSession, store_folder: str) -> None:
    """Compact each table that loads have split into several parts into one part of well-sized files.

    For games, only seasons fragmented across several folders are rewritten, so the cost scales with recent loads rather
    than the full history. Adopted games are all rewritten once, which converts them to the store's native layout.
    """
    store = Store(spark, store_folder)
    fragmented_tables = [
        table
        for table in store.tables()
        if table != "games" and len(store.parts(table)) > 1
    ]
    store.replace(
        **{table: store.read(table).hint("rebalance") for table in fragmented_tables}
    )
    if (
        store.has("games")
        and not (fragmented_games := store.take_out_scattered_games()).isEmpty()
    ):
        store.append(games=fragmented_games)
    store.commit()
