"""Audit log with one row for each incremental load that processed records or failed."""

import logging
import uuid
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.plans.loads.intake import ERROR, SUCCESS, LoadResult, serialize_id
from shelfmark.schemas import AUDIT_LOG_SCHEMA, LONG, TEXT, columns
from shelfmark.sources.tables import ROWS, Table

log = logging.getLogger(__name__)

# An entry is an audit row committed with its merge. A receipt records that it was written to the audit log.
AUDIT_ENTRY_SCHEMA = columns(AUDIT_LOG_SCHEMA, entry_id=TEXT, file_id=TEXT)
AUDIT_RECEIPT_SCHEMA = columns(entry_id=TEXT, file_id=TEXT, audit_id=LONG)


def build_audit_entries(
    table_name: str, results: Iterable[LoadResult], elapsed: timedelta
) -> list[dict]:
    """Build audit entries for feeds loaded together, prorating the elapsed time by record count."""
    auditable_results = [result for result in results if should_audit(result)]
    total_weight = sum(result.records_processed + 1 for result in auditable_results)
    return [
        {
            "entry_id": uuid.uuid4().hex,
            "file_id": serialize_id(result.feed.file_id),
            "table_name": table_name,
            "operation": "MERGE",
            "records_processed": result.records_processed,
            "records_inserted": result.records_inserted,
            "records_updated": result.records_updated,
            "start_time": result.feed.load_ts,
            "end_time": result.feed.load_ts
            + elapsed * ((result.records_processed + 1) / total_weight),
            "status": result.status,
            "error_message": result.error_message,
        }
        for result in auditable_results
    ]


def should_audit(result: LoadResult) -> bool:
    return result.status in (SUCCESS, ERROR)


class AuditLog:
    def __init__(self, table: Table):
        self.table = table
        # Cache the max audit ID, keyed by this instance's last commit marker, to avoid a scan on every load.
        self._greatest_at: dict[int, int] = {}

    def record(self, entries: Sequence[dict]) -> list[int]:
        """Append entries and return their audit IDs, which continue from the current maximum.

        Failures are logged rather than raised because they don't affect the outcome of the load.
        """
        try:
            return self._append(entries) if entries else []
        except Exception:
            log.exception("Cannot write to the audit log at %s", self.table.location)
            return []

    def catch_up(self, entries: DataFrame) -> None:
        """Backfill entries that are missing from the audit log after an interrupted run or a failed write."""
        missing_entries = entries.join(
            self.receipts(), "entry_id", "left_anti"
        ).orderBy("start_time", "file_id")
        self.record([row.asDict() for row in missing_entries.collect()])

    def receipts(self) -> DataFrame:
        """Return the `entry_id` and `file_id` for each `audit_id` recorded through this log."""
        return self.table.ledger(AUDIT_RECEIPT_SCHEMA)

    def _append(self, entries: Sequence[dict]) -> list[int]:
        max_id = self._greatest_at.get(self.table.marker().number)
        if max_id is None:
            max_id = self.table.read().agg(F.max("audit_id")).first()[0] or 0
        rows = [
            entry | {"audit_id": audit_id}
            for audit_id, entry in enumerate(entries, start=max_id + 1)
        ]
        self.table.publish(
            self.table.write_few(rows, AUDIT_LOG_SCHEMA, ROWS)
            | self.table.write_few(rows, AUDIT_RECEIPT_SCHEMA)
        )
        self._greatest_at = {self.table.marker().number: max_id + len(rows)}
        return [row["audit_id"] for row in rows]
