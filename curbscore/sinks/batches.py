"""Micro-batch replay detection for idempotent writes."""

from __future__ import annotations

from typing import NamedTuple


class UnexpectedBatchError(RuntimeError):
    """Raised when a batch is neither a successor nor a replay of a table's last batch."""


class Batch(NamedTuple):
    """A micro-batch ID. The stream ID and batch numbering persist as long as the checkpoint does."""

    stream_id: str | None
    number: int

    def replays(self, last_batch: Batch, table: str) -> bool:
        """Return whether this replays ``last_batch``; raise if it is older or from another stream."""
        if self == last_batch:
            return True
        if (
            last_batch.stream_id not in (None, self.stream_id)
            or self.number <= last_batch.number
        ):
            raise UnexpectedBatchError(
                f"{table} ends with {last_batch}, which {self} does not follow: "
                "restore the stream's checkpoint, or start it on a new output folder"
            )
        return False


NO_BATCH = Batch(None, -1)
