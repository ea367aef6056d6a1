"""Which records a stream has passed on, as one bitmap per block of offsets.

A record is identified by topic, partition and offset.  Offsets of a partition
grow, so the ids seen form dense ranges: a block of 65,536 offsets takes one
state row of at most 8 KB, and a few bytes once all of it has been seen.  The
state of a stream that runs for years stays small, so nothing has to be
forgotten: a copy is dropped however late it comes, and no late original is lost.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets covered by one bitmap, as a power of two.
BLOCK_BITS = 16


def unseen(positions: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Rows whose position is set for the first time, in order; ``seen`` is brought up to date."""
    first = np.sort(np.unique(positions, return_index=True)[1])
    first = first[~seen[positions[first]]]
    seen[positions[first]] = True
    return first


def _pass_on_new(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one block that were not seen before."""
    size = 1 << BLOCK_BITS
    seen = np.zeros(size, bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)).astype(bool)
    for rows in chunks:
        fresh = unseen(rows["kafka_offset"].to_numpy() & (size - 1), seen)
        if len(fresh):
            yield rows.iloc[fresh].drop(columns="offset_block")
    state.update((zlib.compress(np.packbits(seen).tobytes(), 1),))


def first_deliveries(records: DataFrame) -> DataFrame:
    """Each record of a stream once, whatever micro-batch its copies arrive in.

    ``records`` need ``topic, kafka_partition, kafka_offset``, never null; other
    columns may be texts, bytes and timestamps.  Records of one block go through
    one task in chunks, so no block is ever held whole.
    """
    # Timestamps travel as numbers: pandas would read them in the session's time zone.
    times = [f.name for f in records.schema.fields if isinstance(f.dataType, T.TimestampType)]
    numbered = records.withColumns({c: F.unix_micros(c) for c in times}) if times else records
    found = (numbered.withColumn("offset_block", F.shiftright("kafka_offset", BLOCK_BITS))
             .groupBy("topic", "kafka_partition", "offset_block")
             .applyInPandasWithState(_pass_on_new, numbered.schema, "seen binary", "append", GroupStateTimeout.NoTimeout))
    return found.withColumns({c: F.timestamp_micros(c) for c in times}) if times else found


cloudpickle.register_pickle_by_value(sys.modules[__name__])
