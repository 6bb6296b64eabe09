"""Shared helpers for reading and sizing document tables and materializing intermediate results."""

import io
import math
import os
import threading
import zipfile
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    getbit,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    to_json,
)

from shelfcast import session
from shelfcast.sources.files import Location

Built = TypeVar("Built")

SALT_BUCKETS = 64
# Unicode blocks of scripts that are written without spaces: Thai, Lao, Tibetan and Myanmar; Khmer;
# kana and CJK ideographs; compatibility ideographs; half-width kana; the ideographic planes.
UNSPACED_CHARACTER = (
    r"[\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]"
)
PACKAGE_ARCHIVE = "shelfcast-package.zip"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHIP_PACKAGE_LOCK = threading.Lock()


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from every row, replacing null text with the empty string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Like `select_texts`, but drop rows with a null `doc_id`, which are not part of the corpus."""
    return select_texts(documents).where(col("doc_id").isNotNull())


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the first row per `doc_id`, ordering by `text` and then the other columns, descending.

    The result is partitioned by `doc_id`, so joins on that key do not reshuffle the texts.
    """
    # Sorting on every column prevents column pruning below the shuffle, so all consumers reuse one
    # exchange. Maps and variants are not orderable, so they are compared as JSON.
    tiebreakers = [
        (
            to_json(quoted(name))
            if "map<" in dtype or "variant" in dtype
            else col(quoted(name))
        )
        for name, dtype in documents.drop("doc_id", "text").dtypes
    ]
    window = Window.partitionBy("doc_id").orderBy(desc("text"), *map(desc, tiebreakers))
    row_number_col = unique_column_name(documents, "number")
    return (
        documents.where(col("doc_id").isNotNull())
        .withColumn(row_number_col, row_number().over(window))
        .where(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def with_group_summary(
    rows: DataFrame, key: str, spread_by: str, *agg_exprs: Column, having: str = "true"
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a whole group to one task.

    Rows are salted by `spread_by`, and each group's aggregates are replicated only to the salts it
    uses. Only groups whose aggregates satisfy the SQL condition `having` are kept.
    """
    salted = _with_salt(rows, spread_by)
    salt_mask = bit_or(expr("shiftleft(1L, _salt)")).alias("_used")
    salts = F.filter(
        sequence(lit(0), lit(SALT_BUCKETS - 1)), lambda n: getbit("_used", n) == 1
    )
    summaries = salted.groupBy(key).agg(salt_mask, *agg_exprs).where(having)
    replicated = summaries.withColumn("_salt", explode(salts))
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "_used")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join potentially skewed `rows` to a lookup table with unique keys.

    Rows are salted by `spread_by`, and each lookup row is replicated only to the salts its key uses,
    so replicas never outnumber `rows`. `rows` is read twice and should be cheap to compute.
    """
    salted = _with_salt(rows, spread_by)
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn("_salt", pmod(F.hash(spread_by), lit(SALT_BUCKETS)))


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_bytes(documents: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return documents.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def parts_needed(total: float, part_size: int) -> int:
    """Return `total / part_size` rounded up, with a minimum of 1."""
    return max(1, math.ceil(total / part_size))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read the result back.

    The upstream shuffle files are not needed afterwards, so eager shuffle cleanup is enabled.
    Sessions from `build_session` always have it on; others enable it for the duration of the write.
    Only the call that enabled it restores it, so concurrent writes preserve the original setting.
    """
    conf = rows.sparkSession.conf
    if (previous_value := conf.get(SHUFFLE_CLEANUP)) == "true":
        return session.stored(rows, label)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return session.stored(rows, label)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application."""
    with _SHIP_PACKAGE_LOCK:
        if not any(
            name.endswith(PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            file = Location(spark, session.make_scratch_path(spark, "code")).child(
                PACKAGE_ARCHIVE
            )
            file.write_bytes(_zip_package())
            spark.sparkContext.addPyFile(file.uri())


def _zip_package() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()


def once_per_worker(
    spark: SparkSession, build: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return an executor-side getter that evaluates `build(*args)` once per Python worker.

    The value is cached in a broadcast variable, so a worker releases it, along with anything it has
    memoized, as soon as the worker runs a task that does not use that broadcast.
    """
    ship_package(spark)
    lazy_broadcast = spark.sparkContext.broadcast(_LazyValue(partial(build, *args)))
    return lambda: lazy_broadcast.value.built


class _LazyValue:
    def __init__(self, build: Callable[[], object]):
        self._build = build

    @cached_property
    def built(self) -> object:
        return self._build()
