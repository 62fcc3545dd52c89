"""Cut batches of rows into slices of bounded size, so that memory doesn't follow the length of the texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def spans(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose ``sizes`` add up to ``limit`` at most; a larger row is a range of its own."""
    start, total, end = 0, 0, 0
    for end, size in enumerate(sizes):
        if total + size > limit and end > start:
            yield start, end
            start, total = end, 0
        total += size
        end += 1
    if end > start:
        yield start, end
