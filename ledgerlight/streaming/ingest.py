"""Mask records on ingestion, so that stored tables never contain the raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlight.analyses.customers import PROFILE_VERSION_COLUMNS
from ledgerlight.redaction.entities import Detector
from ledgerlight.redaction.records import redact_records
from ledgerlight.streaming.files import start, get_table_dir
from ledgerlight.streaming.keyed_table import KeyedTable


class MaskedTable:
    """An append-only table with one masked row for each row of a stream."""

    def __init__(
        self, records: DataFrame, job_dir: str, detector: Detector | None = None
    ) -> None:
        self._masked = redact_records(records, detector=detector)
        self._job_dir = job_dir

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query. The file sink's metadata log guarantees exactly-once output."""
        writer = self._masked.writeStream.format("parquet")
        return start(
            writer.option("path", get_table_dir(self._job_dir)), self._job_dir, every
        )

    def read(self) -> DataFrame:
        """Read the rows written so far."""
        reader = self._masked.sparkSession.read.schema(self._masked.schema)
        return reader.parquet(get_table_dir(self._job_dir))


def customer_lookup(profiles: DataFrame, job_dir: str) -> KeyedTable:
    """Build a table of each customer's latest masked profile, regardless of arrival order.

    The ``user_id`` key is left unmasked, since masking could give two customers the same key.
    """
    masked_profiles = redact_records(profiles, profiles.drop("user_id").columns)
    return KeyedTable(
        masked_profiles, job_dir, key=["user_id"], version=PROFILE_VERSION_COLUMNS
    )
