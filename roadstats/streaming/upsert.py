"""Current tables kept from deliveries: the latest version of every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.operators.versions import latest_per_key
from roadstats.streaming.store import append, read_store


def merge_latest(delivery: DataFrame, path: str, key: tuple[str, ...] | list[str], order_col: str = "LOAD_TS") -> None:
    """Add a delivery to the current table at ``path``.

    Only the delivery's own latest versions are written.  Which version of a
    key is current is decided when the table is read, so deliveries may come
    in any order and be repeated.
    """
    append(latest_per_key(delivery, key, order_col), path)


def read_current(spark: SparkSession, path: str, schema, key: tuple[str, ...] | list[str], order_col: str = "LOAD_TS") -> DataFrame:
    """One row per key of all deliveries merged so far: the one with the greatest ``order_col``."""
    return latest_per_key(read_store(spark, path, schema), key, order_col)


def compact(spark: SparkSession, path: str, new_path: str, schema, key: tuple[str, ...] | list[str], order_col: str = "LOAD_TS") -> None:
    """Write the current rows to ``new_path``, without replaced versions and in fewer files.

    Worth doing when reading has become slow.  The old table stays as it is;
    later deliveries go to the new one.
    """
    append(read_current(spark, path, schema, key, order_col), new_path)


def _current_sql(name: str, key: str) -> str:
    from roadstats.sources.tables import sql_select_list
    return (f"SELECT {sql_select_list(name)} FROM {name} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY LOAD_TS DESC) = 1")


UNIT_CURRENT_UPSERT_SQL = _current_sql("crash_units", "CRASH_ID, UNIT_NBR")
PERSON_CURRENT_UPSERT_SQL = _current_sql("crash_persons", "CRASH_ID, UNIT_NBR, PRSN_NBR")
