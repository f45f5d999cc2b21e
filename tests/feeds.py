"""Hand-made feed frames carrying a stored order, for load tests."""

from __future__ import annotations

from dexforge.sources.feeds import FEED_SCHEMAS, SRC_FILE, SRC_ROW


def feed(spark, name: str, rows, schema: str | None = None):
    """A feed frame whose stored order is the order of ``rows``."""
    schema = schema or FEED_SCHEMAS[name]
    full = f"{schema}, {SRC_FILE} string, {SRC_ROW} bigint"
    return spark.createDataFrame([(*r, "file:/feed", i) for i, r in enumerate(rows)], full)
