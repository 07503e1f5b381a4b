"""Work through Arrow batches in small parts, so that Python workers stay small.

Spark hands a worker thousands of whole texts at once. Python objects made of
all of them take several times their memory, and a worker keeps much of what it
once took for as long as it lives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

ROWS = 1000


def in_parts(function: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """``function`` for an iterator of batches, applied to at most ``ROWS`` rows at a time."""
    def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                yield function(batch.slice(a, ROWS))

    return parts
