"""Read and write the star schema in a relational database over JDBC.

Spark commits each partition of a JDBC write separately. To make a load atomic, executors write to
staging tables in parallel, and a single transaction then inserts the rows into the target tables, where
the database enforces the constraints. The SQL is written for PostgreSQL and Apache Derby.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridledger import schemas
from gridledger.domain import ROUNDS, SEASON_TYPES, StarSchema
from gridledger.session import run_concurrently

TRIAL_DATABASE_CONFIG_KEY = "spark.gridledger.trialDatabaseUrl"


def _format_sql_literals(values: Sequence[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


# Parent tables come first. Columns follow the order in `schemas`, starting with the primary key.
_COLUMNS = {
    "seasons": {
        "season_id": "BIGINT NOT NULL",
        "year": "INTEGER NOT NULL",
        "type": "VARCHAR(32) NOT NULL",
    },
    "teams": {"team_id": "BIGINT NOT NULL", "name": "{text} NOT NULL"},
    "games": {
        "game_id": "BIGINT NOT NULL",
        "season_id": "BIGINT NOT NULL",
        "home_team_id": "BIGINT NOT NULL",
        "away_team_id": "BIGINT NOT NULL",
        "home_score": "INTEGER",
        "away_score": "INTEGER",
        "date": "{instant}",
        "week": "INTEGER",
        "round": "VARCHAR(32) NOT NULL",
    },
}
_CONSTRAINTS = {
    "seasons": [
        'PRIMARY KEY ("season_id")',
        'UNIQUE ("year", "type")',
        f'CHECK ("type" IN ({_format_sql_literals(SEASON_TYPES)}))',
    ],
    "teams": ['PRIMARY KEY ("team_id")', "{unique_name}"],
    "games": [
        'PRIMARY KEY ("game_id")',
        f'CHECK ("round" IN ({_format_sql_literals(ROUNDS)}))',
        'FOREIGN KEY ("season_id") REFERENCES seasons ON DELETE CASCADE',
        'FOREIGN KEY ("home_team_id") REFERENCES teams ON DELETE CASCADE',
        'FOREIGN KEY ("away_team_id") REFERENCES teams ON DELETE CASCADE',
    ],
}
_DIALECTS = {
    "postgresql": {
        "text": "TEXT",
        "instant": "TIMESTAMP WITH TIME ZONE",
        "unique_name": 'UNIQUE ("name")',
    },
    # Derby ignores trailing spaces in comparisons, so enforce uniqueness on a generated column with a terminator.
    "derby": {
        "text": "VARCHAR(32000)",
        "instant": "TIMESTAMP",
        "unique_name": """exact_name GENERATED ALWAYS AS (CAST("name" || '.' AS VARCHAR(32001))) UNIQUE""",
    },
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. `properties` apply to every connection, and at most `connections` are open per table."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create_tables(self) -> None:
        """Create the three tables with their constraints. Fails if they exist."""
        self._transact(
            [self._create(table, table, _CONSTRAINTS[table]) for table in _COLUMNS]
        )

    def read_star(self) -> StarSchema:
        """Read each table, partitioned by primary key range, using the store's column names and types."""
        return StarSchema(**{table: self._read(table) for table in _COLUMNS})

    def insert(self, star: StarSchema) -> None:
        """Insert rows into all three tables in one transaction, rolling back on any constraint violation."""
        staging_tables = {
            table: f"staged_{table}_{uuid.uuid4().hex}" for table in _COLUMNS
        }
        self._transact(
            [self._create(name, table) for table, name in staging_tables.items()]
        )
        try:
            run_concurrently(
                self.spark,
                [
                    partial(self._fill, name, table, star)
                    for table, name in staging_tables.items()
                ],
            )
            # Deduplicate with DISTINCT: a task retried after its commit stages its rows twice.
            self._transact(
                [
                    f"INSERT INTO {table} ({_column_list(table)}) SELECT DISTINCT {_column_list(table)} FROM {name}"
                    for table, name in staging_tables.items()
                ]
            )
        finally:
            self._transact([f"DROP TABLE {name}" for name in staging_tables.values()])

    def _read(self, table: str) -> DataFrame:
        primary_key = next(iter(_COLUMNS[table]))
        read_jdbc = partial(
            self.spark.read.jdbc,
            self.url,
            properties={"fetchsize": "10000", **self.properties},
        )
        min_id, max_id = read_jdbc(
            f'(SELECT MIN("{primary_key}") AS low, MAX("{primary_key}") AS high FROM {table}) AS bounds'
        ).first()
        df = read_jdbc(table, primary_key, min_id or 0, max_id or 0, self.connections)
        schema = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[table])
        return df.select(*_COLUMNS[table]).toDF(*schema.names).to(schema)

    def _fill(self, staging_table: str, table: str, star: StarSchema) -> None:
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        columns = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[table]).names
        getattr(star, table).select(*columns).toDF(*_COLUMNS[table]).write.jdbc(
            self.url, staging_table, "append", options
        )

    def _create(self, name: str, table: str, constraints: Sequence[str] = ()) -> str:
        dialect = self.url.split(":")[1]
        if dialect not in _DIALECTS:
            raise ValueError(
                f"can write only to {' and '.join(_DIALECTS)}, not to {dialect}"
            )
        columns = [
            f'"{column}" {sql_type}' for column, sql_type in _COLUMNS[table].items()
        ]
        return f"CREATE TABLE {name} ({', '.join([*columns, *constraints])})".format(
            **_DIALECTS[dialect]
        )

    def _transact(self, statements: Sequence[str]) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty database for a trial sync, using the URL in `TRIAL_DATABASE_CONFIG_KEY` if set.

    Otherwise a local session gets an in-memory Derby database, visible only to its process and dropped on exit.
    """
    if url := spark.conf.get(TRIAL_DATABASE_CONFIG_KEY, None):
        yield Database(spark, url)
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {TRIAL_DATABASE_CONFIG_KEY} to an empty database that every executor can reach"
        )
    java = spark._jvm.java
    url = f"jdbc:derby:memory:trial_{uuid.uuid4().hex}"
    # Derby would otherwise leave a log file in the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def _column_list(table: str) -> str:
    return ", ".join(f'"{column}"' for column in _COLUMNS[table])
