"""Helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def texts(column: pa.Array) -> Iterator[bytes | None]:
    """UTF-8 bytes of each string of an Arrow column, one at a time, so that
    only one text is copied out of the batch at any moment."""
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py()
