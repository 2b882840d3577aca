import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gridledger.llm import packing, queries
from gridledger.llm.round_robin import (
    UNITS_PER_TOKEN,
    MergeBranch,
    RoundRobin,
    allocate_quanta,
)
from gridledger.llm.tokens import Vocabulary
from tests.llm.corpus import random_text, table

DOCS_SCHEMA = "doc_id long, source string, text string, queue string"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def reference_round_robin(lengths, weights, round_tokens):
    """Return the queue index of each token in the stream, using the standard deficit round robin loop."""
    remaining = list(lengths)
    deficits = [0] * len(lengths)
    stream = []
    while any(remaining):
        for queue, quantum in enumerate(
            allocate_quanta(weights, remaining, round_tokens)
        ):
            budget, deficits[queue] = divmod(deficits[queue] + quantum, UNITS_PER_TOKEN)
            stream += [queue] * min(budget, remaining[queue])
            remaining[queue] -= min(budget, remaining[queue])
    return np.array(stream)


class ReferenceDeficitScheduler:
    """Reference scheduler that recursively splits sources into two branches, each with a quantum and deficit counter."""

    def __init__(self, lengths):
        self.sources = list(lengths)
        self.tokens = sum(lengths.values())
        if len(lengths) > 1:
            items = list(lengths.items())
            split = 2 ** (len(lengths) - 1).bit_length() // 2
            self.halves = [
                ReferenceDeficitScheduler(dict(items[:split])),
                ReferenceDeficitScheduler(dict(items[split:])),
            ]
            self.deficits = [self.tokens // 2, (self.tokens - 1) // 2]

    def take_turn(self, num_tokens):
        if len(self.sources) == 1:
            return self.sources * num_tokens
        stream = []
        for side, branch in enumerate(self.halves):
            budget, self.deficits[side] = divmod(
                self.deficits[side] + num_tokens * branch.tokens, self.tokens
            )
            stream += branch.take_turn(budget)
        return stream


def decode_token_ids(piece):
    return np.frombuffer(piece.token_ids, "<u4").tolist()


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file):
    rng = random.Random(11)
    fragments = [
        *"ab1.,'!<  \n\n\t\r\xa0\x85 　\x1cé語😀",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "",
        " ",
        random_text(rng, 6000),
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
    ]
    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    vocabulary = Vocabulary(path, end_id=7)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoded = [
        ids
        for batch in (texts[:900], texts[900:])
        for ids in vocabulary.encode(pa.array(batch)).to_pylist()
    ]
    assert [np.frombuffer(ids, vocabulary.id_type).tolist() for ids in encoded] == [
        encoding.ids + [7] for encoding in expected
    ]


@pytest.mark.parametrize("seed", range(20))
def test_closed_form_round_robin_matches_reference(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([0, 1, rng.randrange(2000)]) for _ in range(6)] + [500]
    weights = [rng.choice([0, 0.001, rng.random()]) for _ in lengths]
    round_tokens = rng.choice([1, 7, 64])
    stream = reference_round_robin(lengths, weights, round_tokens)
    scheduler = RoundRobin(lengths, weights, round_tokens)
    for queue in np.flatnonzero(lengths):
        positions = np.arange(rng.randrange(lengths[queue]), lengths[queue])
        queue_offsets, stream_offsets = scheduler.turns(
            queue, positions[0], lengths[queue]
        )
        turn = np.searchsorted(queue_offsets, positions, "right") - 1
        assert (
            stream_offsets[turn] + positions - queue_offsets[turn]
        ).tolist() == np.flatnonzero(stream == queue)[positions].tolist()


@pytest.mark.parametrize(
    "options", [{}, {"windows_per_round": 5, "shares": {"a": 0.1, "gone": 0.2}}]
)
def test_packs_each_token_exactly_once_and_fills_windows(
    spark, many_partitions, vocabulary, plain_ids, options
):
    rng = random.Random(12)
    texts = [
        None,
        "",
        random_text(rng, 3000),
        *(random_text(rng, rng.randrange(8)) for _ in range(200)),
    ]
    rows = [
        (doc_id or None, rng.choice([*"abcddd", None]), text)
        for doc_id, text in enumerate(texts)
    ]
    pieces = packing.pack_documents(
        table(spark, DOCS_SCHEMA, rows), vocabulary, window=64, **options
    ).collect()

    ids_by_doc = defaultdict(list)
    window_sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(ids_by_doc[piece.doc_id])
            and piece.length == len(decode_token_ids(piece)) > 0
        )
        ids_by_doc[piece.doc_id] += decode_token_ids(piece)
    assert ids_by_doc == {doc_id: plain_ids(text) for doc_id, _, text in rows}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == window_sizes[
            piece.sequence_id
        ] and piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        window_sizes[piece.sequence_id] += piece.length
    assert {window_sizes[i] for i in range(len(window_sizes) - 1)} == {
        64
    } and 0 < window_sizes[len(window_sizes) - 1] <= 64


def test_windows_preserve_source_mix_regardless_of_partitioning(
    spark, configure, vocabulary
):
    rng = random.Random(13)
    shares = {"a": 0.7, "b": 0.295, "c": 0.005}
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [(doc_id, "aaabbc"[doc_id % 6], random_text(rng, 10)) for doc_id in range(300)],
    )
    pieces = sorted(
        packing.pack_documents(docs_df, vocabulary, window=100, shares=shares).collect()
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        sorted(
            packing.pack_documents(
                docs_df.repartition(5), vocabulary, window=100, shares=shares
            ).collect()
        )
        == pieces
    )

    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id, piece.source] += piece.length
    for source, share in shares.items():
        tokens_per_window = [
            token_counts[sequence_id, source] for sequence_id in range(200)
        ]
        assert max(abs(count - 100 * share) for count in tokens_per_window) <= 2
        assert abs(sum(tokens_per_window) - 200 * 100 * share) <= 2


def test_windows_preserve_source_mix_with_many_sources(
    spark, configure, vocabulary, plain_ids
):
    rng = random.Random(15)
    rows = [
        (doc_id, f"s{doc_id // 2}" if doc_id > 1 else None, random_text(rng, 4))
        for doc_id in range(400)
    ]
    rows += [(400, "one long text", random_text(rng, 600)), (401, "one token", "")]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    pieces = sorted(packing.pack_documents(docs_df, vocabulary).collect())
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        sorted(packing.pack_documents(docs_df.repartition(5), vocabulary).collect())
        == pieces
    )

    total = sum(piece.length for piece in pieces)
    ids_by_doc = defaultdict(list)
    positions_by_source = defaultdict(list)
    for piece in pieces:
        ids_by_doc[piece.doc_id] += decode_token_ids(piece)
        positions_by_source[piece.source] += [
            piece.sequence_id * 1024 + piece.offset + i for i in range(piece.length)
        ]
    assert ids_by_doc == {doc_id: plain_ids(text) for doc_id, _, text in rows}
    assert sorted(np.concatenate(list(positions_by_source.values()))) == list(
        range(total)
    )
    for positions in positions_by_source.values():
        tokens_per_window = np.bincount(
            np.array(positions) // 1024, minlength=total // 1024
        )[: total // 1024]
        quantum = 1024 * len(positions) / total
        errors = tokens_per_window - quantum
        assert positions == sorted(positions)
        # Allow one quantum plus rounding error, since a window boundary may fall on either side of a source's turn.
        assert max(abs(errors).max(), abs(errors.cumsum()).max()) <= quantum + 2


@pytest.mark.parametrize("sources", [3, 64, 65, 200])
def test_packing_matches_reference_for_any_source_count(
    spark, many_partitions, vocabulary, plain_ids, sources
):
    rng = random.Random(sources)
    rows = [
        (doc_id, f"s{doc_id % sources:03}", random_text(rng, rng.randrange(6)))
        for doc_id in range(400)
    ]
    queues = defaultdict(list)
    for _, source, text in rows:
        queues[source] += plain_ids(text)
    scheduler = ReferenceDeficitScheduler(
        {source: len(ids) for source, ids in queues.items()}
    )
    turns = (
        scheduler.take_turn(min(256, remaining))
        for remaining in range(scheduler.tokens, 0, -256)
    )
    expected = [[queues[source].pop(0) for source in turn] for turn in turns]
    windows_df = packing.assemble_sequences(
        packing.pack_documents(table(spark, DOCS_SCHEMA, rows), vocabulary, window=256),
        window=256,
    )
    assert [
        row.input_ids[: row.n_tokens] for row in sorted(windows_df.collect())
    ] == expected


def test_packed_pieces_query_returns_checksum_per_piece(spark, small_dir, plain_ids):
    ids_by_doc = {
        row["doc_id"]: plain_ids(row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    token_counts = Counter()
    for piece in sorted(queries.packed_pieces(spark, small_dir).collect()):
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece[1:5] == (
            token_counts[piece.doc_id],
            len(token_ids),
            zlib.crc32(token_ids),
            len(ids_by_doc[piece.doc_id]),
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


@pytest.mark.parametrize(
    "own, total", [(1, 2), (3, 10), (7, 10**13), (3 * 10**12 + 1, 10**13 + 7)]
)
def test_merge_branches_cover_merged_stream_exactly(own, total):
    branches = [MergeBranch(own, total, False), MergeBranch(total - own, total, True)]
    merged_counts = np.arange(101) * total // 100
    assert (
        sum(branch.sent(merged_counts) for branch in branches) == merged_counts
    ).all()
    for branch in branches:
        positions = np.arange(100) * branch.own // 100
        merged_positions = branch.places_in_both(positions)
        assert (branch.sent(merged_positions) == positions).all() and (
            branch.sent(merged_positions + 1) == positions + 1
        ).all()


@pytest.mark.parametrize("count, last_size", [(0, None), (11, 8), (12, 4)])
def test_packs_duplicate_rows_and_pads_last_window(spark, vocabulary, count, last_size):
    pieces_df = packing.pack_documents(
        table(spark, DOCS_SCHEMA, [(1, "a", "", "clash")] * count), vocabulary, window=8
    )
    windows = [
        row.input_ids
        for row in packing.assemble_sequences(pieces_df, window=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    ]
    assert windows == (
        [[0] * 8, ([0] * (count - 8) + [9] * 8)[:last_size]] if count else []
    )
