"""Repair conversations with minimum-cost edits so each is an optional system turn followed by user-assistant pairs.

A conversation is modelled as a lattice with a layer per turn and a node per state of that grammar, and `auction` finds
the shortest path through it. No task processes more than a segment of a long conversation: segments are recursively
collapsed into single layers, and their boundary states are propagated back down. This does not affect the edits.

Turns are ordered by number, nulls first, with ties broken by role, text prefix and text digest. Only a role's first
letter matters, so a null, empty or unknown role must be changed or deleted. A null text is blank, and a repeated row
is a duplicate. Rows with a null `conv_id` form one conversation. Texts of any length are compared in full, and other
columns are ignored.
"""

import hashlib
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridledger.llm.auction import Arc, Layer, find_shortest_path, collapse_layers
from gridledger.llm.frames import null_to_empty
from gridledger.operators.joins import attach
from gridledger.operators.sequences import number_rows
from gridledger.session import add_library_to_worker_path, get_shuffle_partitions
from gridledger.sources.scratch import leaving_only_the_result, materialize

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
FAULTS = ("blank", "duplicate", "truncated")

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _END = range(5)
# The grammar as a state machine: state -> {allowed role initial: next state}.
_TRANSITIONS = {
    _START: {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    _AFTER_SYSTEM: {"u": _AFTER_USER},
    _AFTER_USER: {"a": _AFTER_ASSISTANT},
    _AFTER_ASSISTANT: {"u": _AFTER_USER},
}
_MISSING_AT_END = {
    _START: (),
    _AFTER_SYSTEM: ("user", "assistant"),
    _AFTER_USER: ("assistant",),
    _AFTER_ASSISTANT: (),
}
_LEGAL_PAIRS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_REPORT_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
_REMEMBERED_STRETCHES = 2**14
_REPORTS_PER_BATCH = 4096


@dataclass(frozen=True)
class EditCosts:
    """Integer cost of each edit. `truncated` is a penalty added for a truncated turn that is not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "an edit must cost at least 1, and a truncated turn at least 0"
            )


class _Edit(NamedTuple):
    edit: str
    new_role: str | None
    cost: int


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch: int = 32
) -> DataFrame:
    """Return the edits that repair `turns` (conv_id, turn, role, text), one per row, sequenced by (position, step).

    `edit` is K (keep), R (rerole), D (delete) or I (insert). `role` and `text` are the values after the edit. An
    inserted turn has empty text and null `turn`, `given_role` and `fault`. Cost ties go to the lexicographically
    smallest sequence of edit codes. Each shortest-path search covers a segment of at most `stretch` layers.

    A turn's `fault` is the first that applies: blank, duplicate (same role and text as an earlier turn) or truncated
    (no closing . ! or ?). Blank and duplicate turns are always deleted.
    """
    if stretch < 2:
        raise ValueError("stretch must be at least 2")
    add_library_to_worker_path(turns.sparkSession)
    normalized = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("given_role"),
        null_to_empty("text").alias("text"),
    )
    # Sort keys are sampled to the driver, so keep them short. The last lets duplicate rows be split across partitions.
    tiebreakers = {
        "opening": F.substring("text", 1, 32),
        "digest": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    numbered = number_rows(
        normalized.withColumns(tiebreakers),
        ["conv_id", "turn", "given_role", *tiebreakers],
        "position",
    )
    default_edits = (
        f"array(struct('{KEEP}' AS edit, string(NULL) AS new_role, 0L AS cost))"
    )
    steps = numbered.join(
        _find_changed_turns(numbered, costs, stretch), "position", "left"
    ).selectExpr("*", f"posexplode(nvl(edits, {default_edits})) AS (step, planned)")
    override_if_inserted = (
        f"if(planned.edit = '{INSERT}', {{1}}, {{0}}) AS {{0}}".format
    )
    return steps.selectExpr(
        "conv_id",
        "position",
        "step",
        "planned.edit",
        "planned.cost",
        *(
            override_if_inserted(name, "NULL")
            for name in ("turn", "given_role", "fault")
        ),
        "nvl(planned.new_role, given_role) AS role",
        override_if_inserted("text", "''"),
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Apply the edits from `plan_repairs`, returning conv_id, turn (consecutive from 0), role and text."""
    retained = edits.where(F.col("edit") != DELETE).select(
        "conv_id", "position", "step", "role", "text"
    )
    numbered = number_rows(retained, ["position", "step"], "number")
    offsets = numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    return attach(numbered, offsets, ["conv_id"]).selectExpr(
        "conv_id", "number - first AS turn", "role", "text"
    )


def build_repair_report(edits: DataFrame, turns_per_chunk: int = 128) -> DataFrame:
    """Summarize the faults and edits from `plan_repairs`, with one row per conversation.

    `gaps` counts missing turn numbers, and `illegal` counts invalid role transitions between adjacent turns. `audit`
    concatenates the edit codes, and `repaired_sha256` is the digest of the repaired `role:text` lines.

    A long conversation is sorted and aggregated in parallel, in chunks of at most `turns_per_chunk`, which does not
    affect the result. The digest must be computed sequentially, so the partial reports then stream through one task.
    """
    if turns_per_chunk < 1:
        raise ValueError("turns_per_piece must be at least 1")
    add_library_to_worker_path(edits.sparkSession)
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(_REPORT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def merge_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        reports = (
            {"conv_id": conv_id, **_merge_partial_reports(partials)}
            for conv_id, partials in conversations
        )
        while report_batch := list(islice(reports, _REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(report_batch, arrow_schema)

    sorted_partials = (
        _build_partial_reports(edits, turns_per_chunk)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return sorted_partials.mapInArrow(merge_reports, schema)


@leaving_only_the_result
def _find_changed_turns(
    numbered: DataFrame, costs: EditCosts, stretch: int
) -> DataFrame:
    """Return the position, fault and edits of every turn that has a fault or needs an edit."""
    classified = materialize(_detect_faults(numbered))

    @F.arrow_udf("array<struct<edit string, new_role string, cost long>>")
    def get_edits_udf(kinds: pa.Array, choices: pa.Array) -> pa.Array:
        scripts = [
            _build_edit_arcs(kind, costs)[1][choice]
            for kind, choice in zip(kinds.to_pylist(), choices.to_pylist())
        ]
        return pa.array(
            scripts,
            pa.list_(
                pa.struct(zip(_Edit._fields, (pa.string(), pa.string(), pa.int64())))
            ),
        )

    chosen_arcs = _choose_arcs(
        classified, lambda kind: _build_edit_arcs(kind, costs)[0], stretch
    )
    changed = classified.join(chosen_arcs, ["first", "depth"]).where(
        "cost > 0 OR fault IS NOT NULL"
    )
    return changed.select(
        "position", "fault", get_edits_udf("layer", "choice").alias("edits")
    )


def _detect_faults(numbered: DataFrame) -> DataFrame:
    """Return each turn's fault and its lattice `layer`, encoded as three characters: role, fault and last-turn flag.

    The output keys each conversation by the position of its `first` turn and omits the text.
    """
    content = F.concat(F.sha2("given_role", 256), "text")
    turns = materialize(
        numbered.select(
            "conv_id",
            "position",
            F.expr("rpad(regexp_extract(given_role, '^[sua]', 0), 1, '-') AS initial"),
            F.unhex(F.sha2(content, 256)).alias("content"),
            F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)).alias("ending"),
        )
    )
    spans = turns.groupBy("conv_id").agg(
        F.min("position").alias("first"), F.count("*").alias("layers")
    )
    first_seen = turns.groupBy("conv_id", "content").agg(
        F.min("position").alias("earliest"), F.count("*").alias("uses")
    )
    enriched = attach(
        attach(turns, first_seen.where("uses > 1"), ["conv_id", "content"], "left"),
        spans,
        ["conv_id"],
    )
    fault = """CASE WHEN ending = '' THEN 'blank'
                    WHEN position > earliest THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    layer = "initial || nvl(left(fault, 1), '-') || if(depth = layers - 1, 'l', '-') AS layer"
    with_faults = enriched.selectExpr("*", "position - first AS depth", fault)
    return with_faults.selectExpr(
        "position", "fault", "first", "depth", "layers", layer
    )


@cache
def _build_edit_arcs(
    kind: str, costs: EditCosts
) -> tuple[Layer, list[tuple[_Edit, ...]]]:
    """Return the arcs for a turn of this kind and each arc's edit script, sorted lexicographically by edit codes.

    Two consecutive inserts return to an equivalent state, so they can be optimal only at the end of a conversation.
    """
    initial, fault, last_flag = kind
    penalty = costs.truncated if fault == "t" else 0

    def get_expected_transition(state: int) -> tuple[str, int]:
        return (
            ("assistant", _AFTER_ASSISTANT)
            if state == _AFTER_USER
            else ("user", _AFTER_USER)
        )

    def iter_allowed_edits(state: int) -> Iterator[tuple[_Edit, int]]:
        yield _Edit(DELETE, None, costs.delete), state
        if fault not in "bd":
            role, next_state = get_expected_transition(state)
            yield _Edit(REROLE, role, costs.rerole + penalty), next_state
            if initial in _TRANSITIONS[state]:
                yield _Edit(KEEP, None, penalty), _TRANSITIONS[state][initial]

    options = []
    for tail in _TRANSITIONS:
        role, state_after_insert = get_expected_transition(tail)
        for prefix, state in (
            ((), tail),
            ((_Edit(INSERT, role, costs.insert),), state_after_insert),
        ):
            for edit, head in iter_allowed_edits(state):
                missing_roles = _MISSING_AT_END[head] if last_flag == "l" else ()
                edits = (
                    *prefix,
                    edit,
                    *(
                        _Edit(INSERT, missing_role, costs.insert)
                        for missing_role in missing_roles
                    ),
                )
                options.append(
                    (
                        edits,
                        Arc(
                            tail,
                            _END if last_flag == "l" else head,
                            sum(step.cost for step in edits),
                        ),
                    )
                )
    options.sort(key=lambda option: [step.edit for step in option[0]])
    return [arc for _, arc in options], [edits for edits, _ in options]


def _choose_arcs(
    lattices: DataFrame, get_arcs: Callable[[Hashable], Layer], stretch: int
) -> DataFrame:
    """Return the shortest path's arc (`choice`, tail, head, cost) for every layer (first, depth, layers, layer)."""

    @F.arrow_udf("string")
    def collapse_segments_udf(segments: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_layer(collapse_layers([*map(get_arcs, segment)]))
                for segment in segments.to_pylist()
            ],
            pa.string(),
        )

    @F.arrow_udf("array<struct<choice long, tail long, head long, cost long>>")
    def find_paths_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(_REMEMBERED_STRETCHES)
        def find_path(spelt: tuple, tail: int, head: int) -> list[tuple]:
            layers = [*map(get_arcs, spelt)]
            return [
                (arc_idx, *layer[arc_idx])
                for layer, arc_idx in zip(
                    layers, find_shortest_path(layers, tail, head)
                )
            ]

        for segments, tails, heads in batches:
            paths = map(
                find_path,
                map(tuple, segments.to_pylist()),
                tails.to_pylist(),
                heads.to_pylist(),
            )
            yield pa.array(
                paths,
                pa.list_(
                    pa.struct((name, pa.int64()) for name in ("choice", *Arc._fields))
                ),
            )

    key_cols = ["first", "depth"]
    segment_layers = lattices.selectExpr(
        "first",
        f"depth DIV {stretch} AS depth",
        f"(layers + {stretch - 1}) DIV {stretch} AS layers",
        "struct(depth, layer) AS member",
    )
    # Segments are small but CPU-intensive, so set the partition count explicitly to stop AQE coalescing by size.
    repartitioned = segment_layers.repartition(
        get_shuffle_partitions(lattices.sparkSession), *key_cols
    )
    segments = materialize(
        repartitioned.groupBy(*key_cols, "layers").agg(
            F.expr("sort_array(collect_list(member)).layer AS run")
        )
    )
    with_boundaries = segments.where("layers = 1").selectExpr(
        *key_cols, "run", f"{_START}L AS tail", f"{_END}L AS head"
    )
    if not (partial_segments := segments.where("layers > 1")).isEmpty():
        boundaries = _choose_arcs(
            partial_segments.withColumn("layer", collapse_segments_udf("run")),
            _read,
            stretch,
        )
        with_boundaries = with_boundaries.union(
            partial_segments.join(boundaries, key_cols).select(with_boundaries.columns)
        )
    path_arcs = with_boundaries.select(
        *key_cols,
        F.posexplode_outer(find_paths_udf("run", "tail", "head")).alias("place", "arc"),
    )
    return materialize(
        path_arcs.selectExpr("first", f"depth * {stretch} + place AS depth", "arc.*")
    )


def _serialize_layer(layer: Layer) -> str:
    return ",".join(f"{tail} {head} {cost}" for tail, head, cost in layer)


def _read(spelt: str) -> Layer:
    return [Arc(*map(int, arc.split())) for arc in spelt.split(",")]


def _build_partial_reports(edits: DataFrame, chunk_size: int) -> DataFrame:
    """Build a partial report for each conversation within each chunk of `chunk_size` positions.

    A conversation that touches neither chunk boundary is complete, so it is hashed here and its text is dropped.
    """
    line = f"if(edit = '{DELETE}', NULL, role || ':' || text) AS line"
    step = f"struct(position, step, edit, rpad(given_role, 1, '-') AS initial, {line})"
    chunks = edits.withColumn(
        "piece", F.expr(f"position DIV {chunk_size}")
    ).repartition("piece")
    aggregated = chunks.groupBy("piece", "conv_id").agg(
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        F.sum("cost").alias("cost"),
        F.expr("sort_array(collect_set(bigint(turn))) AS turns"),
        F.expr(f"sort_array(collect_list({step})) AS steps"),
        F.expr(
            f"every(position % {chunk_size} BETWEEN 1 AND {chunk_size - 2}) AS whole"
        ),
    )
    initials = F.array_join("steps.initial", "")
    lines = F.array_join("steps.line", "\n")
    legal_pair_count = F.regexp_count(
        initials,
        F.lit("|".join(f"{role}(?={next_role})" for role, next_role in _LEGAL_PAIRS)),
    )
    first_turn = F.array_min("turns")
    last_turn = F.array_max("turns")
    return aggregated.select(
        "conv_id",
        "piece",
        F.zeroifnull(last_turn - first_turn + 1 - F.size("turns")).alias("gaps"),
        *FAULTS,
        (F.length(initials) - 1 - legal_pair_count).alias("illegal"),
        "cost",
        F.array_join("steps.edit", "").alias("audit"),
        first_turn.alias("first_turn"),
        last_turn.alias("last_turn"),
        F.substring(initials, 1, 1).alias("first_initial"),
        F.substring(initials, -1, 1).alias("last_initial"),
        F.when(F.col("whole"), F.sha2(lines, 256)).alias("digest"),
        F.when(~F.col("whole"), lines.cast("binary")).alias("lines"),
    )


def _merge_partial_reports(partials: Iterable[dict]) -> dict:
    """Merge one conversation's partial reports, adding the gaps and invalid role transitions at chunk boundaries."""
    counts = dict.fromkeys(("gaps", *FAULTS, "illegal", "cost"), 0)
    audits = []
    digest = hashlib.sha256()
    separator = b""
    previous = None
    for partial in partials:
        for name in counts:
            counts[name] += partial[name]
        audits.append(partial["audit"])
        if partial["lines"]:
            digest.update(separator + partial["lines"])
            separator = b"\n"
        if previous:
            counts["illegal"] += (
                previous["last_initial"] + partial["first_initial"] not in _LEGAL_PAIRS
            )
            if previous["last_turn"] is not None:
                counts["gaps"] += max(
                    partial["first_turn"] - previous["last_turn"] - 1, 0
                )
        previous = partial
    return {
        **counts,
        "audit": "".join(audits),
        "repaired_sha256": previous["digest"] or digest.hexdigest(),
    }
