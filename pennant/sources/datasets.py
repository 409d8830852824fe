"""Definitions of the CSV source datasets: schemas, required keys and partitioning."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pennant.functions.fields import AMOUNT_TYPE

# Stored column names are the lowercased headers, except for these, which would need quoting in SQL.
_COLUMN_RENAMES = {"2B": "doubles", "3B": "triples", "date": "usage_date"}


class Field(NamedTuple):
    """A column definition: CSV header name, stored column name and Spark type."""

    header: str
    column: str
    data_type: str


@dataclass(frozen=True)
class Dataset:
    """A CSV source dataset. Records with a null in any `required` column are not loaded."""

    name: str
    fields: tuple[Field, ...]
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def table_name(self) -> str:
        """The name of the curated table."""
        return self.name.lower()

    @property
    def headers(self) -> list[str]:
        """The declared header names, in file order."""
        return [field.header for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The stored column names, in file order."""
        return [field.column for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema of the curated table as a DDL string."""
        return ", ".join(f"`{field.column}` {field.data_type}" for field in self.fields)

    @property
    def schema(self) -> StructType:
        """The schema of the curated table."""
        return StructType.fromDDL(self.ddl)

    def with_stored_names(self, df: DataFrame) -> DataFrame:
        """Rename any columns that use CSV header names, such as `2B`, to their stored names."""
        return df.withColumnsRenamed(dict(zip(self.headers, self.columns, strict=True)))


def fields_from_header(
    header: str, types: dict[str, str] | None = None, default: str = "string"
) -> tuple[Field, ...]:
    """Build field definitions from a header line. `types` overrides the default type by header name."""
    return tuple(
        Field(
            name,
            _COLUMN_RENAMES.get(name, name.lower()),
            (types or {}).get(name, default),
        )
        for name in header.split(",")
    )


SEASON_KEYS = ("playerid", "yearid", "teamid")

# The header line and column types of each dataset.
BATTING = Dataset(
    "Batting",
    fields_from_header(
        "playerID,yearID,stint,teamID,lgID,G,AB,R,H,2B,3B,HR,RBI,SB,CS,BB,SO,IBB,HBP,SH,SF,GIDP",
        dict.fromkeys(["playerID", "teamID", "lgID"], "string"),
        default="int",
    ),
    required=SEASON_KEYS,
    partition_by=("yearid",),
)
PEOPLE = Dataset(
    "People",
    fields_from_header(
        "playerID,birthYear,birthMonth,birthDay,birthCountry,birthState,birthCity,"
        "deathYear,deathMonth,deathDay,deathCountry,deathState,deathCity,"
        "nameFirst,nameLast,nameGiven,weight,height,bats,throws,debut,finalGame,retroID,bbrefID",
        dict.fromkeys(
            [
                "birthYear",
                "birthMonth",
                "birthDay",
                "deathYear",
                "deathMonth",
                "deathDay",
                "weight",
                "height",
            ],
            "int",
        ),
    ),
    required=("playerid",),
)
SALARIES = Dataset(
    "Salaries",
    fields_from_header(
        "yearID,teamID,lgID,playerID,salary", {"yearID": "int", "salary": "double"}
    ),
    required=SEASON_KEYS,
    partition_by=("yearid",),
)
SCHOOLS = Dataset(
    "Schools",
    fields_from_header("schoolID,name_full,city,state,country"),
    required=("schoolid",),
)
COLLEGE_PLAYING = Dataset(
    "CollegePlaying",
    fields_from_header("playerID,schoolID,yearID", {"yearID": "int"}),
    required=("playerid", "schoolid"),
)
BILLING = Dataset(
    "Billing",
    fields_from_header(
        "date,service,usage_type,amount,App,Env,Owner,CostCenter",
        {"date": "date", "amount": AMOUNT_TYPE},
    ),
)

# The datasets of the daily load, in processing order.
BASEBALL = (BATTING, PEOPLE, SALARIES, SCHOOLS, COLLEGE_PLAYING)

# The same datasets, keyed by the table name used in reports and the catalog.
BASEBALL_TABLES = {
    "batting": BATTING,
    "salaries": SALARIES,
    "people": PEOPLE,
    "schools": SCHOOLS,
    "college_playing": COLLEGE_PLAYING,
}


def get_baseball_dataset(name: str) -> Dataset:
    """Look up a daily load dataset by name (case-insensitive)."""
    for dataset in BASEBALL:
        if dataset.table_name == name.lower():
            return dataset
    valid_names = ", ".join(dataset.name for dataset in BASEBALL)
    raise ValueError(f"Unknown dataset {name!r}; expected one of {valid_names}.")
