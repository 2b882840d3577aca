"""Integrity constraints for the store. Parquet does not enforce them, so jobs validate before committing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.domain import ROUNDS, SEASON_KEY, SEASON_TYPES, StarSchema
from gridledger.operators.joins import attach
from gridledger.sources.scratch import materialize

KEPT = "kept"


class IntegrityError(Exception):
    """Raised when tables about to be committed violate the store's constraints."""


@dataclass(frozen=True)
class Constraints:
    """Constraints for a single table. `foreign_keys` maps each column to the table it references."""

    not_null: Sequence[str] = ()
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique: Sequence[Sequence[str]] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    def rules(self) -> list[tuple[str, str]]:
        """Return every (rule, column_name) pair that can be reported as a violation."""
        unique_keys = [", ".join(columns) for columns in self.unique]
        columns_by_rule = {
            "not_null": self.not_null,
            "domain": self.domains,
            "unique": unique_keys,
            "reference": self.foreign_keys,
        }
        return [
            (rule, name) for rule, names in columns_by_rule.items() for name in names
        ]


PRIMARY_KEYS = {"games": "game_id", "teams": "team_id", "seasons": "season_id"}

GAME_CONSTRAINTS = Constraints(
    not_null=("game_id", "season_id", "home_team_id", "away_team_id", "round_name"),
    domains={"round_name": ROUNDS},
    unique=(["game_id"],),
    foreign_keys={
        "season_id": "seasons",
        "home_team_id": "teams",
        "away_team_id": "teams",
    },
)
TEAM_CONSTRAINTS = Constraints(
    not_null=("team_id", "team_name"), unique=(["team_id"], ["team_name"])
)
SEASON_CONSTRAINTS = Constraints(
    not_null=("season_id", *SEASON_KEY),
    domains={"season_type": SEASON_TYPES},
    unique=(["season_id"], SEASON_KEY),
)
STORE_CONSTRAINTS = {
    "games": GAME_CONSTRAINTS,
    "teams": TEAM_CONSTRAINTS,
    "seasons": SEASON_CONSTRAINTS,
}


def with_violations(
    df: DataFrame, constraints: Constraints, star: StarSchema
) -> DataFrame:
    """Add `violations`: an array of (rule, column_name, bad_value), empty for a valid row.

    Foreign keys are looked up in `star`. As in SQL, a null can only violate `not_null`.
    """
    flagged_df = df
    violation_exprs = [
        _build_violation("not_null", [column], F.isnull(column))
        for column in constraints.not_null
    ]
    for column, allowed_values in constraints.domains.items():
        violation_exprs.append(
            _build_violation("domain", [column], ~F.col(column).isin(*allowed_values))
        )
    for columns in constraints.unique:
        flag_column = f"_repeated_{columns[0]}"
        duplicate_keys = (
            df.select(*columns).dropna().groupBy(*columns).count().filter("count > 1")
        )
        flagged_df = attach(
            flagged_df,
            duplicate_keys.selectExpr(*columns, f"true AS {flag_column}"),
            columns,
            "left",
        )
        violation_exprs.append(_build_violation("unique", columns, F.col(flag_column)))
    for column, table in constraints.foreign_keys.items():
        referenced_keys = getattr(star, table).selectExpr(
            f"{PRIMARY_KEYS[table]} AS {column}", f"true AS _has_{column}"
        )
        flagged_df = flagged_df.join(referenced_keys, column, "left")
        violation_exprs.append(
            _build_violation(
                "reference",
                [column],
                F.expr(f"{column} IS NOT NULL AND _has_{column} IS NULL"),
            )
        )
    return flagged_df.select(
        *df.columns, F.array_compact(F.array(*violation_exprs)).alias("violations")
    )


def with_validation_outcome(
    df: DataFrame, order_column: str, constraints: Constraints, star: StarSchema
) -> DataFrame:
    """Add `outcome`: the first rule that the row violates, or `KEPT` if it is valid.

    Uniqueness is checked last, among rows that pass every other rule. The first row per key by `order_column` is kept.
    """
    validated_df = with_violations(df, replace(constraints, unique=()), star)
    validated_df = materialize(
        validated_df.select(
            *df.columns, F.get("violations", 0)["rule"].alias("outcome")
        )
    )
    result_df = validated_df
    valid_df = validated_df.filter("outcome IS NULL")
    for columns in constraints.unique:
        key_stats = valid_df.groupBy(*columns).agg(
            F.min(order_column).alias("_first"), F.count("*").alias("_rows")
        )
        result_df = attach(
            result_df, key_stats.filter("_rows > 1"), columns, "left"
        ).selectExpr(
            *df.columns,
            f"nvl(outcome, if({order_column} > _first, 'unique', NULL)) AS outcome",
        )
    return result_df.fillna(KEPT, ["outcome"])


def violations(
    df: DataFrame, key_column: str, constraints: Constraints, star: StarSchema
) -> DataFrame:
    """Return one row per constraint violation in `df`, identifying the source row by `key_column`."""
    return with_violations(df, constraints, star).select(
        key_column, F.inline("violations")
    )


def find_store_violations(
    star: StarSchema, constraints: Mapping[str, Constraints] = STORE_CONSTRAINTS
) -> DataFrame:
    """Return the `violations` in the stored tables, each with its `table_name` and `row_id`."""
    table_violations = (
        violations(
            getattr(star, table), PRIMARY_KEYS[table], table_constraints, star
        ).selectExpr(
            f"'{table}' AS table_name",
            f"{PRIMARY_KEYS[table]} AS row_id",
            "rule",
            "column_name",
            "bad_value",
        )
        for table, table_constraints in constraints.items()
    )
    return reduce(DataFrame.union, table_violations)


def build_integrity_report(star: StarSchema) -> DataFrame:
    """Count the `bad_rows` that violate each store constraint, reporting 0 if there are none."""
    rule_rows = [
        f"('{table}', '{rule}', '{column}')"
        for table in STORE_CONSTRAINTS
        for rule, column in STORE_CONSTRAINTS[table].rules()
    ]
    all_rules = star.games.sparkSession.sql(f"VALUES {', '.join(rule_rows)}").toDF(
        "table_name", "rule", "column_name"
    )
    violation_counts = (
        find_store_violations(star)
        .groupBy(*all_rules.columns)
        .agg(F.count("*").alias("bad_rows"))
    )
    return all_rules.join(violation_counts, all_rules.columns, "left").fillna(0)


def verify_store(
    star: StarSchema, constraints: Mapping[str, Constraints] = STORE_CONSTRAINTS
) -> None:
    """Raise IntegrityError, with a few examples, if any row violates a constraint."""
    examples = (
        find_store_violations(star, constraints).orderBy("table_name", "row_id").take(5)
    )
    if examples:
        raise IntegrityError("; ".join(str(example.asDict()) for example in examples))


def _build_violation(rule: str, columns: Sequence[str], is_violated: Column) -> Column:
    concat_args = ", ', ', ".join(f"string({column})" for column in columns)
    return F.when(
        is_violated,
        F.expr(
            f"struct('{rule}' AS rule, '{', '.join(columns)}' AS column_name, concat({concat_args}) AS bad_value)"
        ),
    )
