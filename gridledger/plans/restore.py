"""Restore the store from a backup whose constraints were never enforced."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridledger.operators import constraints
from gridledger.sources.scratch import materialize, scratch_scope
from gridledger.sources.store import Store
from gridledger.sources.tables import Tables


@scratch_scope()
def restore_store(spark: SparkSession, dump_folder: str, store_folder: str) -> None:
    """Overwrite the store with the valid rows of `dump_games`, `dump_teams` and `dump_seasons`, preserving ids.

    Invalid rows go to `quarantined_<table>` with their values and the violated constraint. Games are restored last, so
    those referencing a rejected team or season are rejected too. The result is verified, then committed atomically.
    """
    dump = Tables(spark, dump_folder)
    store = Store(spark, store_folder)
    store.reset()
    is_valid = F.col("outcome") == constraints.KEPT
    for table in ("teams", "seasons", "games"):
        rows = dump.read(f"dump_{table}")
        validated = materialize(
            constraints.with_validation_outcome(
                rows, "row_id", constraints.STORE_CONSTRAINTS[table], store.star()
            )
        )
        valid_rows = validated.filter(is_valid).drop("row_id", "outcome")
        store.append(
            **{table: valid_rows, f"quarantined_{table}": validated.filter(~is_valid)}
        )
    constraints.verify_store(store.star())
    store.commit()
