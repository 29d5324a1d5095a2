"""Shuffles large numbers of small records between numbered row groups, batched into few Spark rows.

A direct all-to-all exchange needs a row count quadratic in the number of groups, eventually leaving one record
per row. Instead, each group sends at most ``fan_out`` rows per hop. Group ids are split into digits, and a record
takes one hop per digit, which swaps that digit between the record's address and its label. After the last hop, the
address has changed from the sender id to the receiver id, and the label from the receiver id to the sender id.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.arrays import (
    run_start_mask,
    from_binary_array,
    stable_argsort,
    to_binary_array,
)
from playtrail.session import shuffle_partitions

FAN_OUT = 1 << 13


def partition_round_robin(df: DataFrame, group_col: str) -> DataFrame:
    """Assign zero-based group ids to partitions round-robin. Hash partitioning so few keys would cause skew."""
    int_keyed_df = df.withColumn(group_col, F.col(group_col).cast("int"))
    return int_keyed_df.repartitionById(
        shuffle_partitions(df.sparkSession), F.col(group_col)
    )


class RecordExchange:
    """Routes records between ``group_count`` groups. ``fields`` maps each field name to its NumPy dtype."""

    def __init__(
        self,
        group_count: int,
        fields: Mapping[str, np.dtype | type],
        fan_out: int = FAN_OUT,
    ):
        hops = next(hops for hops in count(1) if fan_out**hops >= group_count)
        self._base = next(base for base in count(1) if base**hops >= group_count)
        self._units = [self._base**hop for hop in range(hops)]
        self._fields, self._label_type = fields, np.min_scalar_type(self._base**hops)
        self.schema = ", ".join(
            ["receiver long", *(f"{name} binary" for name in ("labels", *fields))]
        )

    def pack(
        self, sender: int, receivers: np.ndarray, **records: np.ndarray
    ) -> pa.Table:
        """Batch a group's outgoing records into rows. Pass them through ``forward`` before grouping by ``receiver``."""
        return self._hop(self._units[0], sender, receivers, records)

    def forward(self, packed_df: DataFrame) -> DataFrame:
        """Route packed rows through all hops after the first."""
        for place_value in self._units[1:]:
            packed_df = self._relay(place_value, packed_df)
        return packed_df

    def unpack(self, packed: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the sender id and field values of each record in the rows a group received."""
        records = {
            name: from_binary_array(packed[name], dtype)[0]
            for name, dtype in self._fields.items()
        }
        return (
            from_binary_array(packed["labels"], self._label_type)[0].astype(np.int64),
            records,
        )

    def _relay(self, place_value: int, packed_df: DataFrame) -> DataFrame:
        grouped = partition_round_robin(packed_df, "receiver").groupBy("receiver")
        return grouped.applyInArrow(
            lambda key, rows: self._hop(
                place_value, key[0].as_py(), *self.unpack(rows)
            ),
            self.schema,
        )

    def _hop(
        self,
        place_value: int,
        address: int,
        labels: np.ndarray,
        records: Mapping[str, np.ndarray],
    ) -> pa.Table:
        digits = (
            labels // place_value - labels // (place_value * self._base) * self._base
        )
        deltas = (digits - address // place_value % self._base) * place_value
        order = stable_argsort(digits)
        run_starts = np.flatnonzero(run_start_mask(digits[order]))
        columns = {"labels": (labels - deltas).astype(self._label_type)}
        columns |= {
            name: records[name].astype(dtype) for name, dtype in self._fields.items()
        }
        packed = {
            name: to_binary_array(values[order], np.append(run_starts, len(order)))
            for name, values in columns.items()
        }
        return pa.table({"receiver": address + deltas[order[run_starts]], **packed})
