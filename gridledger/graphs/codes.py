"""Encode franchise names as integers so that iterative jobs avoid shuffling strings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.enrich import map_teams_to_franchises, with_franchises
from gridledger.operators.joins import attach
from gridledger.sources.scratch import materialize


@dataclass(frozen=True)
class FranchiseCodes:
    """Lookup from team to franchise name and code. The code is the franchise's smallest team id."""

    teams: DataFrame

    @classmethod
    def of(cls, teams: DataFrame, aliases: DataFrame) -> "FranchiseCodes":
        team_franchises = map_teams_to_franchises(teams, aliases).selectExpr(
            "team_id", "franchise AS name"
        )
        codes = team_franchises.groupBy("name").agg(F.min("team_id").alias("franchise"))
        return cls(materialize(attach(team_franchises, codes, ["name"])))

    def encode(self, games: DataFrame) -> DataFrame:
        """Add the `home_franchise` and `away_franchise` codes to stored games."""
        return with_franchises(games, self.teams)

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add a `name` column by looking up the code in `franchise`."""
        return attach(
            df, self.teams.filter("team_id = franchise").drop("team_id"), ["franchise"]
        )
