"""Small synthetic tables for fuzz testing, with edge cases that still conform to the schemas.

They contain hot keys, nulls, boundary values, ties on every sort key, unusual Unicode, and deliberately
malformed JSON. Values are sampled from short lists, so that rare combinations occur often.
"""

import json
import random
from datetime import datetime, timezone

from gridledger.domain import ROUNDS
from tests import rows
from tests.rows import POST, REGULAR, at

LARGEST, SMALLEST = 2**31 - 1, -(2**31)
NAMES = [
    *(
        "Auks",
        "auks",
        "Auks ",
        "Auk",
        "Aukks",
        "Akus",
        "St. Bees",
        "St Bees",
        "St Bees",
        "Café",
        "Café",
    ),
    *(
        "\U0001f3c8 Crows",
        "Ｃrows",
        "Crows",
        "\U0001f3c8Crows",
        'The "Dabs", \\ Inc.\n',
        "",
        ".",
        "x",
        "None",
    ),
    *(f"Club {number}" for number in range(12)),
]
YEARS = [1946, 1999, 2000, 2007, 2008, 2009, 2019, 2020, 2022, 2023, 2024]
SCORES = [0, 3, 7, 10, 17, 20, 21] * 6 + [
    None,
    None,
    -1,
    100,
    101,
    470,
    LARGEST,
    SMALLEST,
]
WEEKS = [1, 2, 3, 4, 5, 10] * 3 + [None, None, 0, -1, LARGEST]
INVALID_INTEGER_STRINGS = [
    "",
    "PPD",
    "24.0",
    "1e1",
    "2 4",
    "\t7",
    "7\n",
    "٧",
    "+",
    "2147483648",
]
NONCANONICAL_INTEGER_STRINGS = [" 24", "007", "+3 ", "-0", "-2147483648"]
DATES = [
    None,
    at(),
    at(23 * 60 + 59),
    *(datetime(year, 12, 31, 23, 30, tzinfo=timezone.utc) for year in (1946, 1969)),
]
MALFORMED_BODIES = [
    *(None, "", " ", "null", "[]", "[{}]", "7", '"text"', "<html>", "{'events': []}"),
    *("{} {}", "{},{}", '{"events": []} trailing', '{"events": [{"id": 1}', "{}]}"),
]


def generate_fuzz_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    games = _generate_games(rng)
    chained_aliases = {f"Club {number}": f"Club {number + 1}" for number in range(6)}
    cyclic_aliases = {"Club 8": "Club 9", "Club 9": "Club 10", "Club 10": "Club 9"}
    other_aliases = {
        "auks": "Auks",
        "Auk": "Auks",
        "x": "x",
        "St Bees": "Elsewhere",
        "Nowhere": "Crows",
    }
    return {
        "games": games,
        "teams": rows.teams(*NAMES),
        "seasons": rows.seasons(*YEARS, 1950),
        "team_aliases": rows.aliases(chained_aliases | cyclic_aliases | other_aliases),
        "scoreboards": _generate_scoreboards(rng),
        **_generate_bundles(rng, games),
        "staged_games": _generate_staged_games(rng, games),
        "removals": [
            {"removal_id": removal_id, "team_id": team_id, "season_id": season_id}
            for removal_id, (team_id, season_id) in enumerate(
                [(2, None), (2, None), (999, 999), (None, None), (7, 2000)]
            )
        ],
        "score_polls": _generate_polls(rng),
        "score_lookups": _generate_lookups(rng),
        **_generate_dump(rng, games),
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_games(rng: random.Random) -> list[dict]:
    def generate_game(game_id: int) -> dict:
        if rng.random() < 1 / 3:
            return rows.game(game_id, home=1, away=14)
        return rows.game(
            game_id,
            home=rng.randint(1, len(NAMES) - 2),
            away=rng.randint(1, len(NAMES) - 2),
            score=rng.choices(SCORES, k=2),
            season_id=rows.season_id(rng.choice(YEARS), rng.choice([REGULAR, POST])),
            week_number=rng.choice(WEEKS),
            game_date=rng.choice(DATES),
            round_name=_maybe_edge_case(rng, "Regular Season", *ROUNDS, share=0.6),
        )

    return [
        generate_game(game_id)
        for game_id in [*rng.sample(range(-50, 5000), 900), 2**40]
    ]


def _generate_scoreboards(rng: random.Random) -> list[dict]:
    headlines = [
        "SUPER BOWL",
        "a Conference Championship",
        "conference championship, then Super Bowl",
        "Super  Bowl",
    ]
    notes = [
        f"{note_type}:{headline}"
        for note_type in ("event", "event", "Event")
        for headline in headlines
    ] + ["event"]

    def generate_event(year: int) -> dict | None:
        event = rows.event(
            _maybe_edge_case(
                rng,
                year - rng.randint(0, 1),
                None,
                "x",
                f" {year}",
                year + 1,
                year - 2,
                SMALLEST,
                share=0.2,
            ),
            _maybe_edge_case(
                rng, rng.choice([REGULAR, POST]), None, "preseason", "post-season "
            ),
            _maybe_edge_case(rng, rng.choice(WEEKS), "TBD", "4", " 05", 4.5),
            _maybe_edge_case(rng, rng.choice(NAMES), None, "Auks", "Auks", share=0.4),
            *(
                _maybe_edge_case(
                    rng,
                    rng.choice([17, "17", "20"]),
                    None,
                    *INVALID_INTEGER_STRINGS,
                    *NONCANONICAL_INTEGER_STRINGS,
                )
                for _ in range(2)
            ),
            _maybe_edge_case(rng, rng.choice(NAMES), None, "Crows", "Crows", share=0.4),
            *rng.choices(notes, k=rng.choice([0, 0, 1, 3])),
        )
        event["id"] = _maybe_edge_case(rng, rng.randint(1, 200), None, "7", "")
        competitors = event["competitions"][0]["competitors"]
        competitors[:] = _maybe_edge_case(
            rng, competitors, [], competitors[:1], [None, *competitors]
        )
        event["competitions"] = _maybe_edge_case(
            rng, event["competitions"], None, [], [{}, *event["competitions"]]
        )
        return _maybe_edge_case(rng, event, None, {}, share=0.03)

    years = [1945, 1946, 2000, 2008, 2009, 2010, 2020, 2020, 2022, 2024, 2025, 2030]
    responses = [
        rows.make_response(
            0,
            year,
            *(generate_event(year) for _ in range(rng.randint(0, 25))),
            http_status=_maybe_edge_case(rng, 200, 503),
        )
        for year in years * 5
    ]
    responses += [
        rows.make_response(0, rng.choice([1999, 2023]), body=body)
        for body in MALFORMED_BODIES
    ]
    responses += [
        rows.make_response(0, 2007, body="\n{}\n"),
        rows.make_response(0, 2021, body='{"events": null}'),
    ]
    responses.append(
        rows.make_response(
            0, 2020, body=json.dumps({"events": [rows.event(away="Crows")]}, indent=2)
        )
    )
    rng.shuffle(responses)
    return [
        row
        | {
            "payload_id": payload_id,
            "fetched_at": at(days=rng.choice([0, 0, 0, 14, 15])),
        }
        for payload_id, row in enumerate(responses)
    ]


def _generate_bundles(rng: random.Random, games: list[dict]) -> dict[str, list[dict]]:
    team_names = [*NAMES[:16], "Newts", "Owls", "owls"]
    invalid_dates = ["2021-02-30", "2020-01-05 ", "20-01-05", "2020-01-05T10:00", ""]

    def generate_season() -> dict:
        return {
            "season_year": _maybe_edge_case(
                rng,
                rng.choice(["2020", " 2020", "2025", "02025", "-5"]),
                None,
                "x",
                share=0.03,
            ),
            "season_type": _maybe_edge_case(
                rng, rng.choice([REGULAR, POST]), None, "preseason", share=0.03
            ),
        }

    def generate_record(record_id: int) -> dict:
        if rng.random() < 1 / 3:
            return rows.record(record_id, bundle_id=100, away="Crows")
        return rows.record(
            record_id,
            rng.randint(-2, 45),
            *(
                _maybe_edge_case(rng, rng.choice(team_names), None, share=0.03)
                for _ in range(2)
            ),
            **generate_season(),
            home_score=_maybe_edge_case(
                rng,
                rng.choice(["20", None, *NONCANONICAL_INTEGER_STRINGS]),
                *INVALID_INTEGER_STRINGS,
                share=0.04,
            ),
            week_number=_maybe_edge_case(
                rng,
                rng.choice(["1", "01", "0", "12", None, "Unknown Week"]),
                "TBD",
                share=0.02,
            ),
            round_type=_maybe_edge_case(
                rng, rng.choice(ROUNDS), None, "Conference Championship", share=0.03
            ),
            game_date=_maybe_edge_case(
                rng,
                rng.choice([None, "2020-1-5", "1500-02-28"]),
                *invalid_dates,
                share=0.03,
            ),
        )

    return {
        "bundle_games": [
            generate_record(record_id)
            for record_id in rng.sample(range(2000), len(games) // 2)
        ],
        "bundle_teams": [
            {
                "bundle_id": rng.randint(0, 50),
                "team_name": _maybe_edge_case(
                    rng, rng.choice(team_names[-5:]), None, share=0.02
                ),
            }
            for _ in range(200)
        ],
        "bundle_seasons": [
            {"bundle_id": rng.randint(0, 52), **generate_season()} for _ in range(150)
        ],
    }


def _generate_staged_games(rng: random.Random, games: list[dict]) -> list[dict]:
    overrides = [
        *(
            {},
            {},
            {"home_score": None},
            {"home_score": 55},
            {"away_score": 3},
            {"game_date": None},
        ),
        *(
            {"game_id": None},
            {"game_id": 9000},
            {"game_id": 9001},
            {"season_id": None},
            {"season_id": 1},
        ),
        *(
            {"home_team_id": 999, "away_team_id": None},
            {"round_name": "super bowl"},
            {"round_name": None},
        ),
    ]
    return [
        rng.choice(games[:70])
        | rng.choice(overrides)
        | {"stage_id": stage_id, "changed_at": at(rng.randint(0, 2))}
        for stage_id in range(200)
    ]


def _generate_polls(rng: random.Random) -> list[dict]:
    def generate_poll(poll_id: int) -> dict:
        minute = 30 * rng.randint(0, 14) + rng.choice([0, 0, 1e-6])
        poll = rows.poll(
            poll_id,
            minute,
            [
                _maybe_edge_case(
                    rng,
                    rng.choice([*SCORES, 2, 2, 2]),
                    *INVALID_INTEGER_STRINGS,
                    *NONCANONICAL_INTEGER_STRINGS,
                )
                for _ in range(2)
            ],
            _maybe_edge_case(rng, rng.randint(2, 60), 1, share=1 / 3),
            *(_maybe_edge_case(rng, rng.choice(NAMES), None) for _ in range(2)),
            arrived_at=at(minute + rng.choice([0, 1, 1.001, 5000])),
            season_year=_maybe_edge_case(rng, 2025, None, 2024),
            season_type=_maybe_edge_case(rng, REGULAR, None, POST, "preseason"),
            completed=rng.choice([True, True, False, False, None]),
        )
        competitors = poll["competitors"]
        return poll | {
            "competitors": _maybe_edge_case(
                rng,
                competitors,
                None,
                [],
                competitors[:1],
                [None, *competitors],
                competitors * 2,
            )
        }

    polls = [generate_poll(poll_id) for poll_id in range(500)]
    return polls + rng.choices(polls, k=40)


def _generate_lookups(rng: random.Random) -> list[dict]:
    scores = [*range(25), 0, 0, 17, 20, 60, 300, 2**30, LARGEST]
    lookups = [
        {
            "lookup_id": lookup_id,
            "asked_at": at(rng.choice([0, 29, 31, 59.9999, 60, 600])),
            "home_score": rng.choice(scores),
            "away_score": rng.choice(scores),
        }
        for lookup_id in range(1000)
    ]
    return lookups + rng.choices(lookups, k=40)


def _generate_dump(rng: random.Random, games: list[dict]) -> dict[str, list[dict]]:
    def inject_faults(valid_rows: list[dict], *faults: dict) -> list[dict]:
        mutated_rows = [
            row | {key: rng.choice(valid_rows).get(key)}
            for row in valid_rows[::4]
            for key in rng.sample(list(row), 1)
        ]
        rows_with_nulls = [
            row | {rng.choice(list(row)): None} for row in valid_rows[::5]
        ]
        all_rows = (
            valid_rows
            + valid_rows[::7]
            + mutated_rows
            + rows_with_nulls
            + [rng.choice(valid_rows) | fault for fault in faults]
        )
        return [
            row | {"row_id": row_id}
            for row_id, row in enumerate(rng.sample(all_rows, len(all_rows)))
        ]

    return {
        "dump_games": inject_faults(
            games[:300],
            {"round_name": "Playoffs"},
            {"season_id": 1},
            {"away_team_id": 999},
        ),
        "dump_teams": inject_faults(rows.teams(*NAMES)),
        "dump_seasons": inject_faults(
            rows.seasons(*YEARS), {"season_type": "preseason"}
        ),
    }
