"""User-defined reductions: pairs of rows combined by a function, in order, and windows handed to a function."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.operators.running import add_order_bucket, normalized_keys

ROWS_PER_PIECE = 100_000
FAN_IN = 64


def combine_by_key(rows: DataFrame, keys: list[str], order: str, values: list[str], combine: Callable[[tuple, tuple], tuple],
                   rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """Reduce the ``values`` of each key to one row by ``combine(earlier, later)``, in the order of column ``order``.

    ``combine`` gets and returns tuples of ``values`` and must be associative; it need not be
    commutative. Use it only for what no built-in aggregate expresses, as it runs in Python for each row.
    A key's rows are cut into pieces along the order, each piece is reduced on its own, and
    the results are merged in a tree, so a key with most of the rows is reduced by many tasks.
    """
    cut = add_order_bucket(rows.select(*keys, order, *values), order, rows_per_piece, out="_piece")
    cut, plain = normalized_keys(cut, keys)
    pieces = cut.agg(F.max("_piece")).first()[0] or 0
    schema = cut.select(*keys, order, *values, "_piece", *plain).schema

    def fold(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_piece", order], kind="stable")
        best = reduce(combine, frame[values].astype(object).where(frame[values].notna(), None).itertuples(index=False, name=None))
        first = frame.iloc[:1].copy()
        for name, value in zip(values, best):
            first[name] = pd.Series([value], index=first.index, dtype=frame[name].dtype if value is not None else object)
        return first[schema.names]

    reduced = cut.groupBy(*plain, "_piece").applyInPandas(fold, schema)
    while pieces:
        pieces //= FAN_IN
        reduced = (reduced.withColumn("_group", F.floor(F.col("_piece") / FAN_IN)).groupBy(*plain, "_group")
                   .applyInPandas(lambda frame: fold(frame.drop(columns="_group")), schema)
                   .withColumn("_piece", F.floor(F.col("_piece") / FAN_IN)))
    return reduced.select(*keys, *values)


def apply_in_order(rows: DataFrame, keys: list[str], order: list[str],
                   function: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Call ``function(key, pieces)`` for every group, such as a window of a sensor, with all of its rows in order.

    ``pieces`` gives the rows as frames of bounded size, so a group may be larger than memory.
    The function yields frames of ``schema``; it need not read all pieces.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One piece for each stretch of equal keys in a batch; a group may go on in the next batch.
        pieces = ((group, part) for batch in batches if len(batch) for group, part in
                  batch.groupby((batch[marks] != batch[marks].shift()).any(axis=1).cumsum(), sort=False))
        stretches = ((tuple(part[marks].iloc[0]), part.drop(columns=marks)) for _, part in pieces)
        ahead = next(stretches, None)
        while ahead is not None:
            mark, held = ahead[0], [ahead]

            def own() -> Iterator[pd.DataFrame]:
                nonlocal ahead
                while held[0] is not None and held[0][0] == mark:
                    part = held[0][1]
                    held[0] = next(stretches, None)
                    yield part

            group = own()
            first = next(group)
            yield from function(tuple(first[keys].iloc[0]), chain([first], group))
            for _ in group:
                pass
            ahead = held[0]

    marked, marks = normalized_keys(rows, keys)
    return marked.repartition(*marks).sortWithinPartitions(*marks, *order).mapInPandas(run, schema)
