"""Build chat training examples by prefix-target expansion, using only built-in Spark functions.

Each assistant turn produces one example: all earlier turns as context, followed by that reply as the only
text included in the loss. A turn is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. Within the text, every `<|`
is escaped by inserting a backslash between its characters, even if backslashes are already there, so content cannot
be mistaken for a special token and escaping is reversible. Roles are percent-encoded.

A null text or role is treated as an empty string. Turns are ordered by `turn`, nulls last, with ties broken by role
and content. Duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Text is
never truncated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm import spans
from gridledger.llm.frames import null_to_empty
from gridledger.operators.joins import attach
from gridledger.operators.sequences import RunningSum, with_running_aggregates
from gridledger.sources.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"
TURNS_PER_PART = 128
_LOSS_RANGE_COLUMNS = ("loss_start", "loss_end")
_REPLY_HEADER = f"{START}{ASSISTANT}\n"
_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
_EXAMPLE_COLUMNS = ("conv_id", "conversation_turns", "example_turns", "part", "text")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def expand_examples(
    turns: DataFrame,
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Expand `turns` (conv_id, turn, role, text) into training examples with `text`, `loss_start` and `loss_end`.

    An example is keyed by `conv_id` and `example_turns`, its turn count out of `conversation_turns`. It spans `parts`
    rows, one `part` per `turns_per_part` turns, so no task holds an entire long conversation. The loss range is empty
    in all but the last part, and `assemble_examples` concatenates them. With `keep_unanswered`, a conversation that
    does not end in an assistant turn gets a final example with an empty loss range, so the output covers all its turns.
    """
    return reduce(
        DataFrame.union, _expand_by_length(turns, keep_unanswered, turns_per_part)
    )


def assemble_examples(examples: DataFrame) -> DataFrame:
    """Concatenate the parts from `expand_examples` into one row per example. The result is independent of part size."""
    key_columns = ["conv_id", "conversation_turns", "example_turns"]
    offset_sql = "sum(if(part < parts - 1, length(text), 0))"
    loss_range_sql = (
        f"int(if(max(loss_end) > 0, {offset_sql} + max({column}), 0)) AS {column}"
        for column in _LOSS_RANGE_COLUMNS
    )
    text_sql = (
        "array_join(sort_array(collect_list(struct(part, text))).text, '') AS text"
    )
    assembled = (
        examples.filter("parts > 1")
        .groupBy(*key_columns)
        .agg(*map(F.expr, (text_sql, *loss_range_sql)))
    )
    return examples.filter("parts = 1").select(assembled.columns).union(assembled)


def expand_and_audit(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Expand `turns` as `expand_examples` does with `keep_unanswered=True`, then apply `audit_examples`.

    A short conversation's examples are already co-located, so auditing them separately avoids a second shuffle.
    """
    return reduce(
        DataFrame.union,
        map(audit_examples, _expand_by_length(turns, True, turns_per_part)),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse the formatted examples and return one row of counts and SHA-256 digests per conversation.

    Turns are parsed from the longest example, and target text is extracted from all examples in order.
    The digests cannot be computed incrementally, so one full copy of each conversation is held in a single row.
    """
    roles, texts = (
        F.regexp_extract_all("text", F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    turns = F.zip_with(
        roles,
        texts,
        lambda role, text: F.format_string(
            "%s\n%s\n", F.url_decode(role), unescape(text)
        ),
    )
    target_text = unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )

    def collect_sorted_values(column: str) -> Column:
        return F.sort_array(F.collect_list(column)).value

    is_longest = F.expr("example_turns = conversation_turns")
    has_target = F.expr("loss_end > loss_start")
    # Drop the duplicated context first so the aggregation does not have to sort it.
    parsed_parts = examples.select(
        "conv_id",
        F.when(is_longest, F.struct("part", turns.alias("value"))).alias("turns"),
        F.when(has_target, F.struct("example_turns", target_text.alias("value"))).alias(
            "trained"
        ),
        F.length("text").alias("chars"),
    )
    conversations = parsed_parts.groupBy("conv_id").agg(
        F.flatten(collect_sorted_values("turns")).alias("turns"),
        F.array_join(collect_sorted_values("trained"), "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(turns, ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def _expand_by_length(
    turns: DataFrame, keep_unanswered: bool, turns_per_part: int
) -> list[DataFrame]:
    filled_columns = (
        null_to_empty(column).alias(column) for column in ("role", "text")
    )
    cleaned = turns.select("conv_id", "turn", *filled_columns)
    turn_counts = turns.groupBy("conv_id").agg(F.count("*").alias("conversation_turns"))
    long_conversations = materialize(
        turn_counts.filter(F.col("conversation_turns") > turns_per_part)
    )
    short_examples = _expand_short_conversations(
        attach(cleaned, long_conversations, ["conv_id"], "left_anti"), keep_unanswered
    )
    long_examples = _expand_long_conversations(
        attach(cleaned, long_conversations, ["conv_id"]),
        keep_unanswered,
        turns_per_part,
    )
    num_parts = F.expr(f"(example_turns - 1) DIV {turns_per_part} + 1")
    return [
        examples.withColumn("parts", num_parts)
        for examples in (short_examples, long_examples)
    ]


def _expand_short_conversations(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Expand conversations that fit in one part. Their turns are shuffled once and never materialized."""
    grouped_turns = turns.groupBy("conv_id").agg(_collect_formatted_turns())
    parts = grouped_turns.selectExpr(
        "*", "bigint(size(turns)) AS conversation_turns", "0L AS part"
    )
    return _build_final_parts(
        _with_example_endings(parts, F.lit(0).cast("long"), keep_unanswered)
    )


def _expand_long_conversations(
    turns: DataFrame, keep_unanswered: bool, turns_per_part: int
) -> DataFrame:
    """Expand multi-part conversations, emitting each example's final part and all preceding parts."""
    # The partition id is the last sort key so that duplicate rows can be split across ranges.
    sort_keys = {
        **_sort_keys(F.col("turn"), F.col("role"), F.col("text")),
        "origin": F.spark_partition_id(),
    }
    numbered_turns = with_running_aggregates(
        turns.withColumns(sort_keys),
        ["conv_id"],
        list(sort_keys),
        turns_before=RunningSum(),
    )
    part = F.expr(f"turns_before DIV {turns_per_part} AS part")
    grouped_turns = numbered_turns.groupBy("conv_id", "conversation_turns", part).agg(
        _collect_formatted_turns()
    )
    parts = materialize(
        _with_example_endings(
            grouped_turns, F.col("part") * turns_per_part, keep_unanswered
        )
    )
    final_parts = _build_final_parts(parts)
    context_parts_sql = "explode(sequence(0L, part - 1)) AS part"
    context_keys = final_parts.filter("part > 0").selectExpr(
        "conv_id", "example_turns", context_parts_sql
    )
    context_parts = attach(
        context_keys, parts.drop("endings"), ["conv_id", "part"]
    ).selectExpr(*_EXAMPLE_COLUMNS, "0", "0")
    return final_parts.union(context_parts)


def _sort_keys(turn: Column, role: Column, text: Column) -> dict[str, Column]:
    """Return the sort keys for turns. They are kept short because range partitioning samples them."""
    text_key = F.concat(F.substring(text, 1, 32), F.md5(text))
    return {
        "unnumbered": F.isnull(turn),
        "turn": turn,
        "role": role,
        "wording": text_key,
    }


def _collect_formatted_turns() -> Column:
    """Collect a group's formatted turns in order. Sort keys and special tokens are added after the shuffle."""

    def to_sortable_struct(message: Column) -> Column:
        keys = (
            key.alias(name)
            for name, key in _sort_keys(
                message.turn, message.role, message.text
            ).items()
        )
        formatted = F.concat(
            F.lit(START),
            F.url_encode(message.role),
            F.lit("\n"),
            escape(message.text),
            F.lit(END),
        )
        return F.struct(*keys, formatted.alias("text"))

    return F.sort_array(
        F.transform(
            F.collect_list(F.struct("turn", "role", "text")), to_sortable_struct
        )
    ).text.alias("turns")


def _with_example_endings(
    parts: DataFrame, turn_offset: Column, keep_unanswered: bool
) -> DataFrame:
    """Concatenate each part's formatted `turns` into `text` and add `endings` for the examples that end in that part."""

    def build_ending(end_offset: Column, index: Column) -> Column:
        turn = F.get("turns", index)
        turn_number = turn_offset + index + 1
        is_reply = turn.startswith(_REPLY_HEADER)
        fields = {
            "example_turns": turn_number,
            "text_end": end_offset,
            "loss_start": F.when(
                is_reply, end_offset - F.length(turn) + len(_REPLY_HEADER)
            ).otherwise(0),
            "loss_end": F.when(is_reply, end_offset - len(END)).otherwise(0),
        }
        keep_final_turn = (turn_number == F.col("conversation_turns")) & F.lit(
            keep_unanswered
        )
        return F.when(
            is_reply | keep_final_turn,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    end_offsets = spans.running_totals(
        F.transform("turns", lambda turn: F.length(turn))
    )
    text = F.array_join("turns", "")
    endings = F.array_compact(F.transform(end_offsets, build_ending))
    return parts.select(
        "conv_id",
        "conversation_turns",
        "part",
        text.alias("text"),
        endings.alias("endings"),
    )


def _build_final_parts(parts: DataFrame) -> DataFrame:
    """Return one row per example: its final part, truncated at the example's end offset."""
    # A plain `inline` makes Spark add a filter that computes the endings a second time.
    endings = parts.select("*", F.inline_outer("endings")).filter(
        "text_end IS NOT NULL"
    )
    return endings.withColumn("text", F.left("text", "text_end")).select(
        *_EXAMPLE_COLUMNS, "loss_start", "loss_end"
    )
