"""Apply Python functions to a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from firmtrace.llm.corpus import null_to_empty

_CHUNK_BYTES = 1 << 20

BatchFunction = Callable[..., Sequence | pa.Array]


def map_text_batches(
    make_batch_fn: Callable[[], BatchFunction],
    result_type: str,
    text: Column | str,
    *extra_columns: Column | str,
) -> Column:
    """Compute a column with an Arrow UDF over ``text`` (null treated as empty) and any ``extra_columns``.

    Each task calls ``make_batch_fn`` once. The returned function receives one Arrow array per column, in chunks
    of about a megabyte of text, and returns one value per row. Individual texts are never split.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for chunk in _split_into_chunks(batch):
                yield pa.array(batch_fn(*chunk.flatten()), arrow_type)

    return arrow_udf(apply, spark_type)(
        struct(make_valid_utf8(null_to_empty(text)), *extra_columns)
    )


def _split_into_chunks(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    chunk_ids = (
        np.cumsum(pc.binary_length(batch.field(0)).to_numpy(), dtype=np.int64)
        // _CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch[start:end]
