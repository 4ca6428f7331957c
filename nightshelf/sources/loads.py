"""The result of loading a text export."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class LoadResult(NamedTuple):
    """The valid and quarantined records written by a load."""

    loaded: DataFrame
    quarantined: DataFrame
