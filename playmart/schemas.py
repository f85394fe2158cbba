"""Schemas for the two raw datasets: column types, string length limits and default JSON paths."""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column extracted from JSON. `max_bytes` is the maximum string length in UTF-8 bytes."""

    name: str
    type: str = "string"
    max_bytes: int | None = None
    json_key: str | None = None

    @property
    def is_text(self) -> bool:
        return self.type == "string"

    @property
    def scale(self) -> int:
        """The number of decimal places in a numeric column."""
        return int(self.type.rstrip(")").partition(",")[2] or 0)

    @property
    def default_path(self) -> str:
        return f"$['{self.json_key or self.name}']"


@dataclass(frozen=True)
class StagingSchema:
    """The ordered columns of a staging table. JSON paths map to them by position."""

    table: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def default_paths(self) -> list[str]:
        return [field.default_path for field in self.fields]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.max_bytes for field in self.fields if field.max_bytes}

    def with_widths(self, widths: Mapping[str, int]) -> "StagingSchema":
        fields = (
            replace(field, max_bytes=widths.get(field.name, field.max_bytes))
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


# Schema of an activity log record.
EVENT_SCHEMA = StagingSchema(
    "staging_events",
    (
        Field("artist"),
        Field("auth", max_bytes=50),
        Field("first_name", max_bytes=50, json_key="firstName"),
        Field("gender", max_bytes=1),
        Field("item_in_session", "int", json_key="itemInSession"),
        Field("last_name", max_bytes=50, json_key="lastName"),
        Field("length", "decimal(10,6)"),
        Field("level", max_bytes=10),
        Field("location", max_bytes=150),
        Field("method", max_bytes=7),
        Field("page", max_bytes=50),
        Field("registration", "decimal(13,0)"),
        Field("session_id", "bigint", json_key="sessionId"),
        Field("song"),
        Field("status", "smallint"),
        Field("ts", "decimal(13,0)"),
        Field("user_agent", json_key="userAgent"),
        Field("user_id", "bigint", json_key="userId"),
    ),
)

# Schema of a song catalog record.
SONG_SCHEMA = StagingSchema(
    "staging_songs",
    (
        Field("artist_id", max_bytes=18),
        Field("artist_latitude", "decimal(8,6)"),
        Field("artist_location"),
        Field("artist_longitude", "decimal(9,6)"),
        Field("artist_name"),
        Field("duration", "decimal(10,6)"),
        Field("num_songs", "smallint"),
        Field("song_id", max_bytes=18),
        Field("title"),
        Field("year", "smallint"),
    ),
)
