"""Write the application's log records to the warehouse log tables."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from logging.handlers import BufferingHandler

from kerbside.logs.routing import store_log_records
from kerbside.sources.tables import INPUT_COLUMNS, literal_df
from kerbside.warehouse.store import Warehouse


class WarehouseLogHandler(BufferingHandler):
    """Buffers log records and writes them in batches. Write failures never fail the job."""

    def __init__(self, warehouse: Warehouse, capacity: int = 1000):
        super().__init__(capacity)
        self.warehouse = warehouse
        self.setLevel(logging.INFO)

    def flush(self) -> None:
        with self.lock:
            records, self.buffer = self.buffer, []
        if not records:
            return
        try:
            columns = INPUT_COLUMNS["log_records"]
            records_df = literal_df(
                self.warehouse.spark, columns, map(self._row, records)
            )
            store_log_records(self.warehouse, records_df)
        except Exception:
            self.handleError(records[-1])

    def _row(self, record: logging.LogRecord) -> tuple:
        timestamp = datetime.fromtimestamp(record.created, timezone.utc).replace(
            tzinfo=None
        )
        metadata = (record.levelno, record.levelname, record.module, record.lineno)
        return (secrets.randbits(63), timestamp, *metadata, self.format(record), None)


@contextmanager
def stored_log(warehouse: Warehouse, name: str = "kerbside") -> Iterator[None]:
    """Store records at INFO and above from the named logger and its children within the context."""
    logger = logging.getLogger(name)
    handler = WarehouseLogHandler(warehouse)
    original_level = logger.level
    logger.setLevel(min(logger.getEffectiveLevel(), logging.INFO))
    logger.addHandler(handler)
    try:
        yield
    finally:
        logger.removeHandler(handler)
        logger.setLevel(original_level)
        handler.close()
