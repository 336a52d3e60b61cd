"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from playerpulse.session import work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs no earlier step.
    """
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batch: pd.DataFrame, column: str = "text", characters: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """``batch`` in runs of rows with about ``characters`` of text each; a longer text comes alone."""
    size = batch[column].str.len().fillna(0).to_numpy().cumsum()
    for _, rows in batch.groupby((size // characters).astype("int64"), sort=False):
        yield rows
