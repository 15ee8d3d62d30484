"""The three sources of landing data and their fixed schemas. All times are epoch milliseconds."""

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A landing column, its SQL type, and its key in the source JSON."""

    column: str
    sql_type: str
    json_key: str


@dataclass(frozen=True)
class Source:
    """A landing source. ``key`` is its entity key column and ``time`` its event-time column."""

    name: str
    key: str
    time: str
    fields: tuple[Field, ...]

    @property
    def landing_table(self) -> str:
        return f"{self.name}_landing"

    @property
    def lines_table(self) -> str:
        return f"{self.name}_lines"

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def json_keys(self) -> list[str]:
        return [field.json_key for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.sql_type}" for field in self.fields)


CUSTOMER = Source(
    name="customer",
    key="email",
    time="lastupdatedate",
    fields=(
        Field("customername", "string", "customerName"),
        Field("email", "string", "email"),
        Field("phone", "string", "phone"),
        Field("birthday", "string", "birthDay"),
        Field("serialnumber", "string", "serialNumber"),
        Field("registrationdate", "bigint", "registrationDate"),
        Field("lastupdatedate", "bigint", "lastUpdateDate"),
        Field("sharewithresearchasofdate", "bigint", "shareWithResearchAsOfDate"),
        Field("sharewithpublicasofdate", "bigint", "shareWithPublicAsOfDate"),
        Field("sharewithfriendsasofdate", "bigint", "shareWithFriendsAsOfDate"),
    ),
)

ACCELEROMETER = Source(
    name="accelerometer",
    key="user_email",
    time="timestamp_ms",
    fields=(
        Field("user_email", "string", "user"),
        Field("timestamp_ms", "bigint", "timestamp"),
        Field("x", "double", "x"),
        Field("y", "double", "y"),
        Field("z", "double", "z"),
    ),
)

STEP_TRAINER = Source(
    name="step_trainer",
    key="serialnumber",
    time="sensorreadingtime",
    fields=(
        Field("sensorreadingtime", "bigint", "sensorReadingTime"),
        Field("serialnumber", "string", "serialNumber"),
        Field("distancefromobject", "int", "distanceFromObject"),
    ),
)

SENSORS = (ACCELEROMETER, STEP_TRAINER)
SOURCES = (CUSTOMER, *SENSORS)

# Raw, unparsed input: one row per line of a source file.
LINES_SCHEMA = "file_path string, line_no bigint, landed_ms bigint, raw_line string"
