"""Batch identifiers used to detect duplicate writes."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BatchIdentifier:
    """Identifies an input batch, such as a micro-batch, by its ``writer`` and ``sequence`` number."""

    writer: str
    sequence: int
