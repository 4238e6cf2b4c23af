"""Jobs that transform the exports of one agency, or several similar ones, into valid canonical rows.

Each job writes CSV partitioned by state, reports rejected rows and unusable files, and returns the
rows with their lineage columns. All jobs accept these options:

- ``out_dir``: the output directory.
- ``strict``: fail without publishing if there are rejected rows or unusable files.
- ``cutoff``: the latest plausible date.
- ``files_dir``: for raw exports, a directory to read instead of the ``export_files`` table.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from backpay.agencies.catalog import extract, get_recipes, to_canonical
from backpay.errors import SettingsError
from backpay.operators.normalize import DEFAULT_CUTOFF
from backpay.plans.inputs import load_value_maps
from backpay.plans.publishing import publish_by_state
from backpay.schema import CANONICAL_COLUMNS
from backpay.sources.csv_tables import state_slug
from backpay.sources.outputs import Outputs
from backpay.sources.raw_files import STRAY, find_misplaced_files, read_raw_files
from backpay.sources.tables import read_table

OPTIONS = ("out_dir", "strict", "cutoff", "files_dir")

_PIECE_KEY = ("row_id", "piece")
_LINE_KEY = ("file_id", "row_no")


def _transform(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str],
    key: Sequence[str] = ("row_id",),
    name: str | None = None,
    *,
    out_dir: str | None = None,
    strict: bool = False,
    cutoff: datetime = DEFAULT_CUTOFF,
    files_dir: str | None = None,
) -> DataFrame:
    outputs = Outputs(
        spark, f"transform_{name or state_slug(' '.join(states))}", out_dir, strict
    )
    recipes = get_recipes(states)
    table_name = recipes[0].reader.table
    if files_dir and table_name != "export_files":
        raise SettingsError(
            f"{states[0]} is read from the {table_name} table, not from files"
        )
    if files_dir:
        exports_df = read_raw_files(spark, data_dir, files_dir, only=[*states, STRAY])
    else:
        exports_df = read_table(spark, data_dir, table_name)
    records_df, file_problems_df = extract(exports_df, recipes)
    if files_dir:
        file_problems_df = file_problems_df.union(find_misplaced_files(exports_df))
    canonical_df = to_canonical(
        records_df, recipes, lambda: load_value_maps(spark, data_dir), cutoff
    )
    return publish_by_state(outputs, canonical_df, file_problems_df).select(
        *key, *CANONICAL_COLUMNS
    )


def transform_california(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Transform California's multi-line reports into one row per case and employer."""
    return _transform(spark, data_dir, ["California"], **options)


def transform_colorado(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Transform Colorado's HTML pages of rulings into canonical rows."""
    return _transform(spark, data_dir, ["Colorado"], _LINE_KEY, **options)


def transform_illinois(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read Illinois's exports by column position, since their headers vary."""
    return _transform(spark, data_dir, ["Illinois"], **options)


def transform_indiana(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read Indiana's two layouts; a claim counts as assessed if wages were found owed."""
    return _transform(spark, data_dir, ["Indiana"], **options)


def transform_iowa_montana(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read Iowa's and Montana's exports, discarding the status of cases with a payment."""
    return _transform(spark, data_dir, ["Iowa", "Montana"], **options)


def transform_kansas(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Union Kansas's yearly sheets, deriving the status from free-text notes."""
    return _transform(spark, data_dir, ["Kansas"], **options)


def transform_kentucky(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Transform the repaired lines of Kentucky's PDF pages into canonical rows."""
    return _transform(spark, data_dir, ["Kentucky"], **options)


def transform_maine_maryland(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Transform Maine's uncompressed and Maryland's compressed CSV files into canonical rows."""
    return _transform(spark, data_dir, ["Maine", "Maryland"], _LINE_KEY, **options)


def transform_massachusetts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Explode Massachusetts citations into one row per violation, each fully paid or unpaid."""
    return _transform(spark, data_dir, ["Massachusetts"], _PIECE_KEY, **options)


def transform_michigan(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Transform the first sheet of each Michigan workbook into canonical rows."""
    return _transform(spark, data_dir, ["Michigan"], _LINE_KEY, **options)


def transform_minnesota(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Union the legacy and current sheets of each Minnesota workbook."""
    return _transform(
        spark, data_dir, ["Minnesota"], ("file_id", "sheet_no", "row_no"), **options
    )


def transform_nebraska(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read Nebraska's citations, deriving status and payment from yes/no columns."""
    return _transform(spark, data_dir, ["Nebraska"], **options)


def transform_new_hampshire(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read New Hampshire's export, building the opened date from three columns."""
    return _transform(spark, data_dir, ["New Hampshire"], **options)


def transform_new_jersey(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read New Jersey's export, deriving payments from outstanding balances."""
    return _transform(spark, data_dir, ["New Jersey"], **options)


def transform_new_york(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Explode New York cases into one row per listed claim type."""
    return _transform(spark, data_dir, ["New York"], _PIECE_KEY, **options)


def transform_ohio(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Union Ohio's claims with its folder records, which have no amounts."""
    return _transform(spark, data_dir, ["Ohio"], **options)


def transform_banner_sheets(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read the exports of the three states that have banner rows above the header."""
    states = ["Rhode Island", "Washington", "Wyoming"]
    return _transform(spark, data_dir, states, name="banner_sheets", **options)


def transform_south_carolina(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Match South Carolina's cases to their amounts by untidy case numbers."""
    return _transform(
        spark, data_dir, ["South Carolina"], ("row_id", "match_no"), **options
    )


def transform_texas(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Deduplicate awarded Texas claims, excluding withdrawn ones."""
    return _transform(spark, data_dir, ["Texas"], **options)


def transform_utah(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Combine Utah's three listings of amounts, dates and employers."""
    return _transform(spark, data_dir, ["Utah"], **options)


def transform_west_virginia(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read West Virginia's export without the empty rows that pad it."""
    return _transform(spark, data_dir, ["West Virginia"], **options)


def transform_wisconsin(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read Wisconsin's very long sheets, forward-filling vertically merged cells."""
    return _transform(spark, data_dir, ["Wisconsin"], **options)
