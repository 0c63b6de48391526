"""Directory layout of the data lake's layers under a single storage root."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Storage paths for one deployment.

    `table_format` is the format of the five tables that a full refresh rebuilds. State, logs and
    incrementally merged tables are always Parquet. `landing_zone` overrides the default landing zone path.
    """

    root: str
    table_format: str = "parquet"
    landing_zone: str | None = None

    @property
    def landing(self) -> str:
        return self.landing_zone or f"{self.root}/landing"

    @property
    def polls(self) -> str:
        return f"{self.root}/polls"

    @property
    def streamed_events(self) -> str:
        return f"{self.root}/streamed_events"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def rejected_replies(self) -> str:
        return f"{self.root}/quarantine/replies"

    @property
    def ingest_checkpoint(self) -> str:
        return f"{self.root}/state/checkpoint"

    @property
    def ingest_marks(self) -> str:
        return f"{self.root}/state/marks"

    def gold_table(self, name: str) -> str:
        return f"{self.gold}/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def stream_state(self, name: str) -> str:
        return f"{self.root}/state/streams/{name}"
