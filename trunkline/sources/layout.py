"""The layout of a delimited switch record, loaded from a schema file."""

import csv
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from importlib import resources
from pathlib import Path

from trunkline.functions.fields import FIELD_TYPES

# The default field delimiter and the fields required for enrichment, in record order.
DELIMITER = ";"
ENRICHMENT_FIELDS = (
    "call_status",
    "cpn",
    "cn",
    "dn",
    "addr_nature",
    "i_tg_id",
    "i_iam_t",
    "i_acm_t",
    "r_lrn",
    "i_rel_t",
    "i_rel_cause",
    "e_tg_id",
    "e_setup_t",
    "e_acm_t",
    "e_rel_t",
    "e_rel_cause",
    "i_jip",
    "early_events",
    "call_duration_cust",
)

_TYPE_SYNONYMS = {"integer": "int", "long": "bigint"}


class LayoutError(ValueError):
    """Raised when a record layout is unreadable, invalid or missing a requested field."""


@dataclass(frozen=True)
class Field:
    """A record field definition. ``position`` is 1-based and ``default`` is an unparsed string."""

    position: int
    name: str
    type: str
    time_format: str = ""
    default: str = ""

    def __post_init__(self):
        if self.type not in FIELD_TYPES:
            raise LayoutError(f"field {self.name} has the unknown type {self.type!r}")
        if self.type == "timestamp" and not self.time_format:
            raise LayoutError(f"timestamp field {self.name} has no time format")


@dataclass(frozen=True)
class RecordLayout:
    """A record's field definitions, its delimiter and the fields selected for parsing (``kept``)."""

    fields: tuple[Field, ...]
    delimiter: str = DELIMITER
    kept: tuple[str, ...] = ENRICHMENT_FIELDS

    def __post_init__(self):
        if not self.delimiter:
            raise LayoutError("the delimiter is empty")
        for name in self.kept:
            self.field(name)

    @classmethod
    def load(
        cls,
        schema_file: str | None = None,
        delimiter: str = DELIMITER,
        kept: Sequence[str] = ENRICHMENT_FIELDS,
    ) -> "RecordLayout":
        """Load a layout from a schema file, defaulting to the bundled one. Field names are case-insensitive.

        A ``.json`` file is an array of objects with ``name``, ``type``, ``format`` and ``nullVal``.
        Any other file is CSV with the columns ``name``, ``type``, ``time_format`` and ``default``.
        """
        source = (
            Path(schema_file)
            if schema_file
            else resources.files(__package__) / "switch_record.csv"
        )
        parse_entries = (
            _parse_json_entries if source.name.endswith(".json") else _parse_csv_entries
        )
        try:
            entries = parse_entries(source.read_text(encoding="utf-8"))
        except (OSError, KeyError, ValueError) as error:
            raise LayoutError(
                f"cannot read the schema file {source}: {error}"
            ) from error
        fields = tuple(
            Field(
                position,
                name.lower(),
                _TYPE_SYNONYMS.get(dtype.lower(), dtype.lower()),
                *options,
            )
            for position, (name, dtype, *options) in enumerate(entries, start=1)
        )
        return cls(fields, delimiter, tuple(name.lower() for name in kept))

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise LayoutError(f"the schema has no field {name}")

    def kept_fields(self) -> list[Field]:
        """Return the selected fields in record order."""
        return [field for field in self.fields if field.name in self.kept]

    def keeping(self, *names: str) -> "RecordLayout":
        """Return a copy of this layout that selects only the given fields."""
        return replace(self, kept=names)


def _parse_csv_entries(text: str) -> list[tuple[str, ...]]:
    rows = csv.DictReader(
        (line for line in text.splitlines() if not line.startswith("#")), restval=""
    )
    return [
        (row["name"], row["type"], row["time_format"], row["default"]) for row in rows
    ]


def _parse_json_entries(text: str) -> list[tuple[str, ...]]:
    return [
        (
            entry["name"],
            entry["type"],
            entry.get("format") or "",
            entry.get("nullVal") or "",
        )
        for entry in json.loads(text, parse_int=str, parse_float=str)
    ]


SWITCH_RECORD = RecordLayout.load()
