"""Test the setup cost of Elo ratings, incurred before the first season is processed."""

from itertools import combinations

from gridledger.graphs.elo import elo_ratings
from tests.plans import spy_on_parquet_writes
from tests.rows import game, seasons, teams, values
from tests.test_graphs import reference_elo


def test_each_matchup_is_written_only_once(make_tables, monkeypatch):
    matchups = list(combinations(range(1, 31), 2))
    games = [
        game(1000 * year + i, *matchup[:: 1 if i % 2 else -1], (i % 5, year % 3), year)
        for year in (2020, 2021)
        for i, matchup in enumerate(matchups)
    ]
    tables = make_tables(
        games=games, teams=teams(*map(str, range(30))), seasons=seasons(2020, 2021)
    )
    written_row_counts = []
    spy_on_parquet_writes(monkeypatch, lambda df: written_row_counts.append(df.count()))
    assert values(elo_ratings(tables.star(), tables.aliases())) == reference_elo(tables)
    assert [count for count in written_row_counts if count > 2 * 30] == [len(games)]
