"""Tests for license detection. All repositories and copyright holders are fictional."""

import math
import random
import re
import textwrap
from collections import Counter
from importlib.resources import files as package_files

import pytest

from gridledger.llm import licenses
from gridledger.llm.license_templates import DEFAULT_TEMPLATES, ALL_RIGHTS_RESERVED
from tests.llm.corpus import random_text, table

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

FILES_SCHEMA = "doc_id long, repo string, path string, text string, license string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def run_license_scan(spark, files, **options):
    rows = [(doc_id, *file, "clash") for doc_id, file in enumerate(files)]
    return (
        licenses.scan_licenses(table(spark, FILES_SCHEMA, rows), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_notices_regardless_of_position_and_formatting(spark):
    rng = random.Random(14)
    cases = {
        f"{random_text(rng, 20_000)} {MIT} {random_text(rng, 5)}": "MIT",
        f"Copyright 2020 Ka Lomi. All rights reserved.\n{APACHE}": "Apache-2.0",
        "Copyright (c) 2020 Ka Lomi and the Shidar authors. All rights reserved.\nMIT licence": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Copyright (c) 1999 Ka Lomi and the Shidar authors.\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        "She lost her driving license on the way to the public library.": None,
        "Licensed under the Shidar Community License": licenses.UNKNOWN,
        "": None,
        None: None,
    }
    for license_id, text in dict(DEFAULT_TEMPLATES).items():
        comment = textwrap.indent(textwrap.fill(" ".join(text.split()), 70), " * ")
        cases[
            f"/* Copyright 2001 Ren Tuvas\n{comment}\n */\n{random_text(rng, 30)}"
        ] = license_id
    rows = run_license_scan(spark, [("r", "a.c", text) for text in cases])
    assert [row.license for row in rows] == list(cases.values())


def test_detects_notices_without_legal_keywords(spark):
    cases = {
        "Released under CC-BY-SA 4.0.": "CC-BY-SA-4.0",
        "Released under CC0 1.0.": "CC0-1.0",
        "Available under Creative Commons Attribution-NonCommercial 4.0 International.": "CC-BY-NC-4.0",
        "Released under BSD-3-Clause.": "BSD-3-Clause",
        "Photo: Ka Lomi, Shidar (CC-BY-ND 4.0)": "CC-BY-ND-4.0",
        "Version 2.0": None,
        "1.0": None,
        "Kaffee mit Milch.": None,
    }
    rows = run_license_scan(spark, [("r", "a.txt", text) for text in cases])
    assert [row.license for row in rows] == list(cases.values())


def test_match_requires_license_name_in_text(spark):
    unknown_notices = [
        *(
            f"// SPDX-License-Identifier: {name}"
            for name in ("SSPL-1.0", "BUSL-1.1", "Elastic-2.0", "MPL-1.1")
        ),
        "Licensed under the Eclipse Public License, Version 2.0.",
        "Released under the GNU General Public License, version 1.",
        "Photo: Ka Lomi (CC BY-NC-SA 4.0)",
    ]
    cases = {
        **dict.fromkeys(unknown_notices, (licenses.UNKNOWN, "header")),
        "Copyright 2001 Ka Lomi, Ren Tuvas and the Shidar authors, licensed under the MIT License": (
            "MIT",
            "header",
        ),
        "# This work is licensed under the GNU Lesser General\n# Public License v3.0": (
            "LGPL-3.0",
            "header",
        ),
        "Shidar 3.1 | (c) Ka Lomi | MIT License": ("MIT", "header"),
        "Kalo are by nd sttionan.": ("ISC", "inherited"),
        "We compared the MIT License with others.": ("ISC", "inherited"),
    }
    rows = run_license_scan(
        spark,
        [*(("r", "a.c", text) for text in cases), ("r", "LICENSE", "ISC License")],
    )
    assert [(row.license, row.basis) for row in rows[:-1]] == list(cases.values())


def test_prefers_grants_over_mentions_and_longer_grants_over_shorter(spark):
    header = dict(DEFAULT_TEMPLATES)["GPL-3.0"]
    cases = {
        f"{header}\nint main;\n// MIT License.": ("GPL-3.0", ["MIT"]),
        f"{MIT}\nint main;\n{header}": ("GPL-3.0", ["MIT"]),
        f"{MIT}\nint main;\nMozilla Public License, Version 2.0\nAll rights reserved.": (
            "MIT",
            ["MPL-2.0", ALL_RIGHTS_RESERVED],
        ),
        "SPDX-License-Identifier: SSPL-1.0\nint main;\n// MIT License.": (
            licenses.UNKNOWN,
            ["MIT"],
        ),
        "int main;": (None, []),
    }
    rows = run_license_scan(spark, [("r", "a.c", text) for text in cases])
    assert [(row.license, row.other_licenses) for row in rows] == list(cases.values())


def test_scan_matches_reference_on_random_directory_tree(spark):
    rng = random.Random(20)
    colors = "red green blue black white grey pink teal".split()
    names = {"A": ["red"], "B": ["green blue"], "C": ["black", "white"]}
    templates = [
        ("A", "license red red green"),
        ("B", "license green blue grey"),
        ("C", "license black white pink"),
    ]

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def tfidf_vector(text):
        doc_freq = {
            term: sum(term in count_terms(template) for _, template in templates) or 1
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / doc_freq[term]))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def detect_license(path, text):
        notice = "\n".join(
            line if line.startswith("license") else "" for line in text.split("\n")
        )
        candidates = {}
        for passage in [notice, *re.split("\n\n+", notice), *notice.split("\n")]:
            weights = tfidf_vector(passage)
            matches = [
                (
                    -round(
                        sum(
                            weight * weights.get(term, 0)
                            for term, weight in tfidf_vector(template).items()
                        ),
                        6,
                    ),
                    license_id,
                )
                for license_id, template in templates
                if any(name in " ".join(passage.split()) for name in names[license_id])
            ]
            min_similarity = (
                0.9 if path.endswith("LICENSE") and passage != notice else 0.5
            )
            if matches and -(best := min(matches))[0] >= min_similarity:
                overlap = len(
                    count_terms(passage).keys() & count_terms(dict(templates)[best[1]])
                )
                candidates[best[1]] = tuple(
                    map(min, candidates.get(best[1], (0, 0)), (-overlap, best[0]))
                )
        fallback = licenses.UNKNOWN if path.endswith("LICENSE") else None
        return min(sorted(candidates), key=candidates.get, default=fallback)

    def random_line():
        return rng.choice(
            [
                f"license {' '.join(rng.choices(colors, k=3))}",
                rng.choice(templates)[1],
                random_text(rng, 2),
            ]
        )

    paths = {
        f"{''.join(rng.choices(['x/', 'y/', 'xy/'], k=rng.randrange(5)))}{rng.choice('abcd')}"
        for _ in range(400)
    }
    files = {
        path.replace("d", "LICENSE"): "\n".join(
            random_line() for _ in range(rng.randrange(4))
        )
        for path in sorted(paths)
    }
    detected = {path: detect_license(path, text) for path, text in files.items()}
    ancestors = {
        path: [
            other
            for other in detected
            if path.startswith(other.removesuffix("LICENSE"))
        ]
        for path in detected
    }
    expected = [
        detected[path]
        or detected[
            max(ancestors[path], key=lambda p: (detected[p] is not None, len(p)))
        ]
        for path in detected
    ]
    rows = run_license_scan(
        spark,
        [("r", *file) for file in files.items()],
        templates=templates,
        names=names,
    )
    assert [row.license for row in rows] == expected


def test_matches_custom_templates_with_arbitrary_wording(spark):
    templates = [("A", "Frei nutzbar nach den Shidar Regeln"), ("B", "Lomiware")]
    texts = [
        f"{random_text(random.Random(17), 50)} Nutzbar nach den Shidar Regeln.",
        "Ka Tuvas: Lomiware",
        "Nach Hause.",
    ]
    rows = run_license_scan(
        spark, [("r", "a.txt", text) for text in texts], templates=templates
    )
    assert [row.license for row in rows] == ["A", "B", None]


def test_detects_full_license_texts_regardless_of_line_wrapping(spark):
    cases = {}
    for license_id in (
        "Apache-2.0",
        "MPL-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "CC0-1.0",
    ):
        text = (
            package_files("gridledger.llm") / "license_texts" / f"{license_id}.txt"
        ).read_text(encoding="utf-8")
        cases[text] = cases[
            f"Copyright 2001 Ren Tuvas\n\n{textwrap.fill(' '.join(text.split()), 55)}"
        ] = license_id
    # A fictional license that only mentions a known one.
    clauses = " ".join(
        f"You may distribute {random_text(random.Random(seed), 1)}"
        for seed in range(60)
    )
    cases[
        f"Shidar Community License\n{clauses} It complements the GNU General Public License."
    ] = licenses.UNKNOWN
    cases[
        f"Shidar Community License\n{clauses} Its manual is released under the MIT License."
    ] = licenses.UNKNOWN
    rows = run_license_scan(
        spark, [(str(repo_id), "LICENSE", text) for repo_id, text in enumerate(cases)]
    )
    assert [row.license for row in rows] == list(cases.values())


def test_long_english_body_does_not_reduce_header_similarity(spark):
    rng = random.Random(18)
    prefixes = [
        "The software reads",
        "On this condition we call",
        "Rows are distributed by",
        "It then returns",
    ]
    body = " ".join(f"{prefixes[i % 4]} {random_text(rng, 1)}" for i in range(1500))
    headers = {
        MIT: "MIT",
        APACHE: "Apache-2.0",
        f"{dict(DEFAULT_TEMPLATES)['BSD-3-Clause']}\nUsage": "BSD-3-Clause",
    }
    rows = run_license_scan(
        spark, [("r", "a.txt", f"{header}\n{body}") for header in [*headers, ""]]
    )
    assert [(row.license, row.similarity) for row in rows] == [
        *((name, 1) for name in headers.values()),
        (None, None),
    ]


def test_similarity_is_cosine_of_tfidf_vectors(spark):
    templates = {
        "A": "license red red green",
        "B": "license green blue",
        "C": "license black",
    }
    notice = "license red green green white"

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def tfidf_vector(text):
        doc_freq = {
            term: sum(term in count_terms(template) for template in templates.values())
            for term in count_terms(text)
        }
        idf = {
            term: 1 + math.log(len(templates) / max(count, 1))
            for term, count in doc_freq.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    (row,) = run_license_scan(
        spark,
        [("r", "a", notice)],
        templates=list(templates.items()),
        min_similarity=0.1,
    )
    cosine = sum(
        weight * tfidf_vector(templates["A"]).get(term, 0)
        for term, weight in tfidf_vector(notice).items()
    )
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_files_inherit_license_from_nearest_ancestor(spark):
    cases = [
        (("r", "LICENSE", MIT), ("MIT", "license_file", "LICENSE")),
        (("r", "a.c", ""), ("MIT", "inherited", "LICENSE")),
        (("r", "a.c", ""), ("MIT", "inherited", "LICENSE")),
        (("r", None, None), ("MIT", "inherited", "LICENSE")),
        (
            ("r", "lib/Licence.md", APACHE),
            ("Apache-2.0", "license_file", "lib/Licence.md"),
        ),
        (("r", "lib/x/y/z.c", "code"), ("Apache-2.0", "inherited", "lib/Licence.md")),
        (("r", "lib/own.c", MIT), ("MIT", "header", "lib/own.c")),
        (("r", "library/license.c", "code"), ("MIT", "inherited", "LICENSE")),
        (
            ("r", "odd/COPYING", "Ask first."),
            (licenses.UNKNOWN, "license_file", "odd/COPYING"),
        ),
        (("r", "odd/b.c", "code"), (licenses.UNKNOWN, "inherited", "odd/COPYING")),
        (("other", "lib/a.c", "code"), (None, None, None)),
        ((None, "LICENSE-MIT", MIT), ("MIT", "license_file", "LICENSE-MIT")),
        (
            (None, "LICENSE-APACHE", APACHE),
            ("Apache-2.0", "license_file", "LICENSE-APACHE"),
        ),
        ((None, "a.c", "code"), ("Apache-2.0", "inherited", "LICENSE-APACHE")),
    ]
    rows = run_license_scan(spark, [file for file, _ in cases])
    assert [(row.license, row.basis, row.license_path) for row in rows] == [
        expected for _, expected in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []) == []
