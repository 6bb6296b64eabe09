"""Register stored tables in the session catalog for bucketed joins and access by name.

Each requested table version is registered as a separate, immutable external table, and the public
name is a view over one of them. Switching versions is therefore a single catalog update, and
readers never see partitions from two versions. Dropping an external table deletes no files.
"""

import hashlib
import re
import threading
import uuid
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources.files import Location
from shelfcast.sources.partitioning import (
    EPOCH,
    PERIOD_COLUMN,
    UNDATED_PERIOD,
    UNPARTITIONED,
    Partitioning,
)

VERSIONS_NAMESPACE = "shelfcast_versions"
# Retain recent versions because readers may still be planning queries against them.
RETAINED_VERSIONS = 4
_CATALOG_LOCK = threading.Lock()
# The last version of each table that this process fully registered.
_registered: dict[str, str] = {}


def qualify_table_name(prefix: str | None, layer: str, table: str) -> str | None:
    """Return `<prefix><layer>.<table>`, or None if `prefix` is None. The prefix may be empty."""
    return None if prefix is None else f"{prefix}{layer}.{table}"


def create_or_replace_view(spark: SparkSession, name: str, statement: str) -> None:
    """Create or replace the view `name`, given as `namespace.table`, from a SQL statement."""
    with _CATALOG_LOCK:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")
        command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
        spark.sql(f"{command} VIEW {name} AS {statement}")


def register_version(
    spark: SparkSession,
    path: str,
    number: int,
    schema: StructType,
    layout: Partitioning | None,
    folders: Mapping[str, str],
) -> str:
    """Register the per-period `folders` under `path` as an external table and return its name."""
    path = Location(spark, path).absolute()
    base_name = f"{re.sub('[^a-z0-9]', '_', path.rpartition('/')[2].lower())[:60]}_{_digest(path)}"
    name = f"{VERSIONS_NAMESPACE}.{base_name}_{_digest(sorted(folders.items()), schema)}_{number}"
    layout_ddl = f"PARTITIONED BY ({PERIOD_COLUMN} date)" if layout else ""
    if layout and layout.bucketed_by:
        layout_ddl += f" CLUSTERED BY ({_quote_columns(layout.bucketed_by)}) INTO {layout.buckets} BUCKETS"
    locations = {
        period: _quote_literal(f"{path}/{folder}") for period, folder in folders.items()
    }
    table_location = locations.pop(UNPARTITIONED, _quote_literal(f"{path}/_no_rows"))
    partitions = [
        f"PARTITION ({PERIOD_COLUMN} = '{p}') LOCATION {location}"
        for p, location in locations.items()
    ]
    with _CATALOG_LOCK:
        if _registered.get(base_name) == name and spark.catalog.tableExists(name):
            return name
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {VERSIONS_NAMESPACE}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) "
            f"USING parquet {layout_ddl} LOCATION {table_location}"
        )
        if partitions:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
        if number > RETAINED_VERSIONS:
            for row in spark.sql(
                f"SHOW TABLES IN {VERSIONS_NAMESPACE} '{base_name}_*'"
            ).collect():
                if int(row.tableName.rpartition("_")[2]) <= number - RETAINED_VERSIONS:
                    spark.sql(
                        f"DROP TABLE IF EXISTS {VERSIONS_NAMESPACE}.{row.tableName}"
                    )
        _registered[base_name] = name
    return name


def build_version_sql(
    table: str,
    columns: Sequence[str],
    layout: Partitioning | None,
    periods: Sequence[str],
) -> str:
    """Build a query over a registered version that lets date filters prune partitions.

    The table is joined to a date-to-period lookup. Date filters are also pushed down to the lookup,
    so dynamic partition pruning scans only the matching periods.
    """
    if not (layout and periods) or UNDATED_PERIOD in periods:
        return f"SELECT {_quote_columns(columns)} FROM {table}"
    first, last = (
        (date.fromisoformat(agg(periods)) - EPOCH).days for agg in (min, max)
    )
    lookup_sql = (
        f"SELECT date_from_unix_date(int(id)) AS `{layout.column}`, "
        f"date_from_unix_date(int(id - pmod(id, {layout.span}))) AS {PERIOD_COLUMN} "
        f"FROM range({first}, {last + layout.span}, 1, 1)"
    )
    return (
        f"SELECT /*+ BROADCAST(days) */ {_quote_columns(columns)} FROM {table} "
        f"JOIN ({lookup_sql}) days USING ({PERIOD_COLUMN}, `{layout.column}`)"
    )


def write_buckets(
    rows: DataFrame, folder: str, layout: Partitioning, options: dict
) -> None:
    """Write one file per period and bucket. Spark requires a catalog table for bucketed writes."""
    spark = rows.sparkSession
    name = f"{VERSIONS_NAMESPACE}.write_{uuid.uuid4().hex}"
    with _CATALOG_LOCK:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {VERSIONS_NAMESPACE}")
    writer = rows.write.partitionBy(PERIOD_COLUMN).bucketBy(
        layout.buckets, *layout.bucketed_by
    )
    writer.saveAsTable(
        name, format="parquet", path=Location(spark, folder).absolute(), **options
    )
    spark.sql(f"DROP TABLE {name}")


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:12]


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)


def _quote_literal(value: str) -> str:
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"
