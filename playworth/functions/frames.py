"""Window frames for running totals."""

from pyspark.sql import Window, WindowSpec


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over all rows in the partition before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over all rows in the partition up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the whole partition that shares its sort with the other two frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
