"""Typo detection must not choose broadcast joins based on the compressed size of the source team names."""

from gridledger.operators.spellings import find_single_edit_pairs
from tests.plans import final_plan
from tests.rows import teams, values


def test_names_and_blocking_keys_are_not_broadcast(make_tables):
    pairs_df = find_single_edit_pairs(
        make_tables(teams=teams("Auks", "auk", "Bees", "Beds", "Crows")).read("teams")
    )
    assert "Broadcast" not in final_plan(pairs_df)
    assert values(pairs_df) == [(1, 2, "Auks", "auk"), (3, 4, "Bees", "Beds")]
