"""Apply vectorized Arrow kernels to a column in size-bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import chunk_by_size
from tallyhouse.session import ship_library

# Bytes of text that a worker processes per batch. Worker memory usage is a small multiple of this.
BATCH_BYTES = 2 << 20

Kernel = Callable[[pa.Array], pa.Array]

# Each Python worker caches the kernel of the operator it ran most recently.
_kernel_cache: dict[str, Kernel] = {}


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def iter_bounded_slices(
    values: pa.Array, max_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a string or list array into slices of at most ``max_size`` bytes or items. Values are never split."""
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return chunk_by_size(sizes.fill_null(0).to_numpy(), max_size)


def map_batches(
    column: Column,
    make_kernel: Callable[[], Kernel],
    return_type: str,
    max_size: int = BATCH_BYTES,
) -> Column:
    """Apply a kernel, which maps an array to one of the same length, to size-bounded slices of a column.

    Each worker builds the kernel once and reuses it for later tasks on the same column, so vocabularies
    are loaded and caches warmed once per worker. A kernel's output must not depend on earlier batches.
    """
    key = new_kernel_key()

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            kernel = get_cached_kernel(key, make_kernel)
            yield from (
                kernel(batch[chunk]) for chunk in iter_bounded_slices(batch, max_size)
            )

    return apply_kernel(column)


def new_kernel_key() -> str:
    """Return a unique kernel cache key, and ship the library to the workers so they can build the kernel."""
    ship_library(SparkSession.active())
    return uuid.uuid4().hex


def get_cached_kernel(key: str, make_kernel: Callable[[], Kernel]) -> Kernel:
    """Return this worker's kernel for ``key``. On a cache miss, evict the previous kernel and build a new one."""
    if key not in _kernel_cache:
        _kernel_cache.clear()
        _kernel_cache[key] = make_kernel()
    return _kernel_cache[key]
