import random
import re

from pyspark.sql import functions as F

from gridledger.llm import spans
from tests.llm.corpus import documents, table


def test_matches_use_code_point_offsets(spark):
    rng = random.Random(1)
    texts = [
        "",
        "aa",
        *("".join(rng.choices("ab é😀﻿\n", k=rng.randrange(200))) for _ in range(100)),
    ]
    rows = (
        documents(spark, texts)
        .select("text", spans.matches(F.col("text"), "a+|😀b").alias("found"))
        .collect()
    )
    for text, actual in rows:
        assert actual == [
            (*match.span(), match[0]) for match in re.finditer("a+|😀b", text)
        ]


def test_mask_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "﻿😀12345678": ([(2, 4), (3, 7), (4, 5), (7, 8)], "﻿😀**78"),
        "a﻿b": ([(0, 1)], "*﻿b"),
        "whole": ([(0, 5)], "*"),
        "none": ([], "none"),
        None: ([], None),
    }
    df = table(
        spark,
        "text string, at array<struct<start int, end int>>",
        [(text, offsets) for text, (offsets, _) in cases.items()],
    )
    masked = df.select(
        "text", spans.mask(F.col("text"), F.col("at"), lambda _: F.lit("*"))
    )
    assert dict(masked.collect()) == {
        text: expected for text, (_, expected) in cases.items()
    }
