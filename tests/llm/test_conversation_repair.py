"""Tests for conversation repair. All conversations are synthetic."""

import random
from dataclasses import asdict
from itertools import pairwise, product

import pytest

from gridledger.llm import auction
from gridledger.llm.auction import Arc
from gridledger.llm.conversation_repair import (
    EditCosts,
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from tests.llm import plain_repair
from tests.llm.corpus import table

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, position string, edit int"
)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, *turn, "clash", 1)
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    return table(spark, TURNS_SCHEMA, random.Random(0).sample(rows, len(rows)))


def reports(spark, conversations, **options):
    rows = build_repair_report(
        plan_repairs(make_turns_df(spark, conversations), **options)
    ).collect()
    assert len(rows) == len(conversations)
    return {row.conv_id: row[1:] for row in rows}


def random_malformed_conversation(rng, num_turns):
    roles = (
        ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "User", "agent", "", None]
    )
    texts = [None, "", " \t\r\n", "Yes.", "Yes", "Quoi ?\n", "\xa0", "好。"]
    return [
        (
            rng.choice([turn, turn, turn, 2 * turn, None]),
            rng.choice(roles),
            (
                rng.choice(texts)
                if rng.random() < 0.3
                else f"Line {rng.random()}{rng.choice('.!?,')}"
            ),
        )
        for turn in range(num_turns)
    ]


def random_lattice(rng, depth):
    def random_arc():
        return Arc(rng.randrange(3), rng.randrange(3), rng.randrange(4))

    return [[random_arc() for _ in range(rng.randint(2, 6))] for _ in range(depth)]


def brute_force_shortest_path(layers, origin, destination):
    paths = []
    for arc_indices in product(*(range(len(layer)) for layer in layers)):
        arcs = [
            Arc(origin, origin, 0),
            *(layer[index] for layer, index in zip(layers, arc_indices)),
        ]
        if arcs[-1].head == destination and all(
            a.head == b.tail for a, b in pairwise(arcs)
        ):
            paths.append((sum(arc.cost for arc in arcs), list(arc_indices)))
    return min(paths, default=(None, None))


@pytest.mark.parametrize("depth", range(6))
def test_auction_finds_lexicographically_first_shortest_path(depth):
    rng = random.Random(depth)
    for layers in (random_lattice(rng, depth) for _ in range(60)):
        origin = rng.randrange(3)
        destination = rng.randrange(3)
        _, expected = brute_force_shortest_path(layers, origin, destination)
        assert auction.find_shortest_path(layers, origin, destination) == expected


def test_collapse_layers_returns_shortest_paths_in_lexicographic_order():
    rng = random.Random(7)
    for layers in (random_lattice(rng, 3) for _ in range(40)):
        shortest = {
            endpoints: brute_force_shortest_path(layers, *endpoints)
            for endpoints in product(range(3), repeat=2)
        }
        expected = sorted(
            (path, Arc(*endpoints, cost))
            for endpoints, (cost, path) in shortest.items()
            if path
        )
        assert auction.collapse_layers(layers) == [arc for _, arc in expected]


def test_repairs_match_hand_computed_cases(spark):
    question = ("user", "Why?")
    answer = ("assistant", "Because.")
    system_prompt = ("system", "Be brief.")
    cases = [
        ([system_prompt, question, answer], 0, "KKK"),
        ([question], 2, "KI"),
        ([answer], 2, "IK"),
        ([system_prompt], 3, "D"),
        ([("user", "Why")], 3, "D"),
        ([question, question, answer], 3, "KDK"),
        ([question, ("user", "Because.")], 2, "KR"),
        ([question, ("assistant", " ")], 5, "KDI"),
        ([answer, question], 4, "IKKI"),
        ([question, ("assistant", "Becau")], 1, "KK"),
    ]
    conversations = {
        conv_id: [(turn, *message) for turn, message in enumerate(case[0])]
        for conv_id, case in enumerate(cases)
    }
    actual = reports(spark, conversations)
    assert [actual[conv_id][5:7] for conv_id in conversations] == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize(
    ("stretch", "costs"),
    [
        (32, EditCosts()),
        (3, EditCosts()),
        (5, EditCosts(rerole=5, delete=9, insert=1, truncated=0)),
    ],
)
def test_repairs_match_reference_for_any_segment_size(
    spark, many_partitions, stretch, costs
):
    rng = random.Random(11)
    conversations = {
        conv_id: random_malformed_conversation(rng, rng.randint(1, 9))
        for conv_id in [None, *range(300)]
    }
    conversations[-1] = random_malformed_conversation(rng, 130)
    conversations[-2] = [(0, "user", "Again.")] * 40 + [
        (7, "assistant", "long " * 200_000)
    ]
    expected = {
        conv_id: plain_repair.report(turns, **asdict(costs))
        for conv_id, turns in conversations.items()
    }
    assert reports(spark, conversations, stretch=stretch, costs=costs) == expected


def test_report_is_independent_of_chunk_size(spark, many_partitions):
    rng = random.Random(13)
    conversations = {
        conv_id: random_malformed_conversation(rng, rng.randint(1, 30))
        for conv_id in [None, *range(60)]
    }
    conversations[-1] = [(3 * turn, "user", " ") for turn in range(9)]
    expected = {
        conv_id: plain_repair.report(turns) for conv_id, turns in conversations.items()
    }
    edits_df = plan_repairs(make_turns_df(spark, conversations))
    for chunk_size in (1, 7, 10_000):
        assert {
            row.conv_id: row[1:]
            for row in build_repair_report(edits_df, chunk_size).collect()
        } == expected


def test_repaired_turns_are_renumbered(spark):
    rng = random.Random(12)
    conversations = {
        conv_id: random_malformed_conversation(rng, 7) for conv_id in range(30)
    }
    expected = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(
            plain_repair.repair(plain_repair.sort_turns(turns))[2]
        )
    ]
    assert (
        sorted(
            apply_repairs(plan_repairs(make_turns_df(spark, conversations))).collect()
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert reports(spark, {}) == {}


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
