"""Chat messages given as one row per turn, gathered into conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather_turns(messages: DataFrame, *content: str, id: str = "conv_id", turn: str = "turn", into: str = "turns") -> DataFrame:
    """One row per conversation: its id and its turns in order, each a struct of the ``content`` columns.

    Turns without a number come first. Turns with the same number are ordered by their content, so the result
    does not depend on the order of rows. Repeated rows stay repeated. A conversation is one row, so it has to fit
    in a row.
    """
    numbered = F.struct(F.col(turn).alias("turn"), F.struct(*content).alias("content"))
    return messages.groupBy(id).agg(F.transform(F.sort_array(F.collect_list(numbered)), lambda t: t["content"]).alias(into))
