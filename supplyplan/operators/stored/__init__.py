"""Stored Spark SQL of the jobs that the planning team keeps as SQL text.

Each ``<name>.sql`` file is one Spark SQL query. Its tables are written as
``{name}`` and bound to DataFrames; its values (plant, years, dates) are
named parameter markers such as ``:plant`` that Spark binds, so no value is
ever pasted into the text.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

from pyspark.sql import DataFrame


@cache
def query_text(name: str) -> str:
    """The text of the stored query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def run_query(name: str, params: dict, **tables: DataFrame) -> DataFrame:
    """Run the stored query ``name`` with ``params`` bound to its markers and ``tables`` as its tables."""
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(query_text(name), args=params, **tables)
