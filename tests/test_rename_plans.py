"""Check that alias suggestion does not collect team names or opponents to the driver."""

import re

from gridledger.models.renames import suggest_aliases
from tests.plans import spy_on_parquet_writes, initial_plan
from tests.rows import game, seasons, teams, values


def test_only_seasons_eras_and_slice_totals_are_broadcast(make_tables, monkeypatch):
    eras = [(1, 2019), (2, 2020)]
    tables = make_tables(
        games=[
            game(10 * home + away, home, away, year=year)
            for home, year in eras
            for away in (3, 4, 5)
        ],
        teams=teams("Old Auks", "New Auks", "Bees", "Crows", "Dingos"),
        seasons=seasons(2019, 2020),
    )
    plans = []
    spy_on_parquet_writes(monkeypatch, lambda df: plans.append(initial_plan(df)))
    suggestions_df = suggest_aliases(tables.star(), tables.aliases())
    join_keys = re.findall(
        r"BroadcastHashJoin \[(.*?)\]",
        "\n".join([*plans, initial_plan(suggestions_df)]),
    )
    assert [
        key
        for key in join_keys
        if not re.fullmatch(r"(season|team)_id#\w+|.*_slice#.*", key)
    ] == []
    assert values(suggestions_df, "old_name", "new_name", "kind") == [
        ("Old Auks", "New Auks", "rename")
    ]
