"""Helpers for inspecting the shuffles in a job's physical plans."""

import io
import re
from contextlib import redirect_stdout


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_shuffle_partitionings(plan):
    """Return the partitioning of each shuffle exchange in a plan."""
    return re.findall(r"\bExchange (.*)", plan)


def record_writes(spark, monkeypatch):
    """Patch DataFrame.write and return a list that captures (columns, plan) for each write."""
    dataframe_cls, writes = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def write_spy(df):
        writes.append((df.columns, get_physical_plan(df)))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return writes
