"""Helpers for inspecting query cost, to the extent it is observable on small datasets."""

import contextlib
import io

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
