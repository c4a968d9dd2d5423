"""Write many CSV logs with different columns in a single job.

Spark's CSV writer uses the same header for every file in a write, so lines are built as text
instead. Each log is a directory of part files, each with a header. Small logs have a single part.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.cells import EXTRA_CELLS_COLUMN
from demarca.operators.balance import get_shuffle_partitions, skew_join
from demarca.operators.messages import message_headers
from demarca.sources.sheets import CSV_DIALECT
from demarca.workspace import arrow_uri, scratch_table

BREAK_COLUMN = "break_column"
BREAK_MARK = "|"
CELLS_PER_PART = 5_000_000

# Match Spark's encoding of partition values in directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def log_folder(name: Column) -> Column:
    """Build a readable, filesystem-safe directory name with a hash suffix to avoid collisions."""
    sanitized = F.substring(F.regexp_replace(name, r"[^A-Za-z0-9_.-]", "-"), 1, 120)
    return F.concat(
        sanitized, F.lit("-"), F.substring(F.md5(name), 1, 16), F.lit(".csv")
    )


def csv_cells(columns: Sequence[str]) -> Column:
    """Serialize the given columns as one line of quoted CSV fields. Nulls become empty strings."""
    quoted = (_quote_sql(f"coalesce(string(`{name}`), '')") for name in columns)
    return F.expr(f"concat_ws(',', {', '.join(quoted)})")


def extra_csv_cells() -> Column:
    """Serialize a row's extra cell values as trailing CSV fields."""
    cell_sql = _quote_sql("coalesce(cell.value, '')")
    return F.expr(
        f"concat_ws('', transform({EXTRA_CELLS_COLUMN}, cell -> ',' || {cell_sql}))"
    )


def with_extra_titles(logs: DataFrame, rows: DataFrame) -> DataFrame:
    """Append the extra column titles from the release's sheet to each log's ``titles``."""
    extra_titles = rows.groupBy("release_id").agg(
        F.max(f"{EXTRA_CELLS_COLUMN}.title").alias("extra")
    )
    titles_sql = (
        "titles || transform(coalesce(extra, array()), title -> coalesce(title, ''))"
    )
    return (
        logs.join(extra_titles, "release_id", "left")
        .withColumn("titles", F.expr(titles_sql))
        .drop("extra")
    )


def _quote_sql(expr: str) -> str:
    return f"""concat('"', replace({expr}, '"', '""'), '"')"""


def write_logs(
    logs: DataFrame, lines: DataFrame, path: str, cells_per_part: int = CELLS_PER_PART
) -> DataFrame:
    """Write each log to ``<path>/log=<log>``, and return each ``log`` with its ``n_columns``.

    ``logs`` has one row per ``log`` with the ``titles`` of its fixed columns. ``lines`` has
    ``log``, the sort key ``position``, the fixed ``cells`` from ``csv_cells`` and each line's
    distinct ``messages``. The fixed columns are followed by a separator column and one column per
    message in the log, named by its MD5 hash. An empty log is written with only its header.
    """
    n_partitions = get_shuffle_partitions(logs.sparkSession)
    n_parts_sql = f"least(zeroifnull(n_rows) * n_columns DIV {cells_per_part} + 1, {n_partitions})"
    layouts = scratch_table(
        logs.join(message_headers(lines, ["log"]), "log", "left")
        .selectExpr("log", "titles", "coalesce(header, array()) AS header", "n_rows")
        .selectExpr("*", "size(titles) + 1 + size(header) AS n_columns")
        .withColumn("n_parts", F.expr(n_parts_sql))
    )
    titles_sql = f"titles || array('{BREAK_COLUMN}') || header"
    header_lines = layouts.selectExpr(
        "log",
        "explode(sequence(0, n_parts - 1)) AS part",
        f"array_join(transform({titles_sql}, title -> {_quote_sql('title')}), ',') AS line",
    )
    data_lines = skew_join(lines, layouts.drop("titles"), "log").selectExpr(
        "log",
        "pmod(xxhash64(cells), n_parts) AS part",
        f"""cells || ',"{BREAK_MARK}"' || {_message_cells_sql()} AS line""",
        "position",
    )
    # Assign a log's parts to consecutive partitions so that no file gets two headers.
    partition_id = F.expr(f"int(pmod(hash(log) + part, {n_partitions}))")
    sorted_lines = (
        data_lines.unionByName(header_lines, allowMissingColumns=True)
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("log", F.asc_nulls_first("position"))
        .select("log", "line")
    )
    if (location := arrow_uri(logs.sparkSession, path)).startswith("file:"):
        # Spark's writer receives no rows, but still rejects an existing path and writes _SUCCESS.
        sorted_lines = sorted_lines.mapInArrow(
            partial(_write_parts, location), sorted_lines.schema
        )
    sorted_lines.write.partitionBy("log").text(path)
    return layouts.select("log", "n_columns")


def _write_parts(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write this task's part file for each log directly to a mounted file system.

    On such file systems, Hadoop without its native library spawns a process for every directory,
    file and checksum, which takes far longer than the write itself. Each part is written to a
    temporary file and renamed once complete; another task attempt overwrites it.
    """
    file_system, root = fs.FileSystem.from_uri(location)
    part_name = f"part-{TaskContext.get().partitionId():05d}.txt"
    temp_name = f".{part_name}.{uuid.uuid4().hex}"
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["log"].to_pylist(), batch["line"].cast(pa.large_binary()).to_pylist()
        )
    )
    for log, lines in groupby(rows, itemgetter(0)):
        partition_value = _ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", log or _NULL_PARTITION_VALUE
        )
        log_dir = f"{root}/log={partition_value}"
        file_system.create_dir(log_dir)
        with file_system.open_output_stream(
            f"{log_dir}/{temp_name}", buffer_size=2**16
        ) as file:
            for _, line in lines:
                file.write((line or b"") + b"\n")
        file_system.move(f"{log_dir}/{temp_name}", f"{log_dir}/{part_name}")
    return iter(())


def _message_cells_sql() -> str:
    """Build SQL for a line's trailing fields: one per ``header`` column, filled from ``messages``.

    Rows are sparse: a log may have thousands of columns with only a few populated per line. The
    expression therefore iterates over the line's messages and pads the gaps with commas.
    """
    cell_sql = f"struct(array_position(header, md5(message)) AS column, {_quote_sql('message')} AS text)"
    append_sql = "done.text || repeat(',', int(cell.column - done.column)) || cell.text"
    return f"""aggregate(
        sort_array(transform(messages, message -> {cell_sql})),
        struct(0L AS column, '' AS text),
        (done, cell) -> struct(cell.column AS column, {append_sql} AS text),
        done -> done.text || repeat(',', int(size(header) - done.column)))"""


def read_logs(
    spark: SparkSession, path: str, log_dirs: Sequence[str], schema: str, n_columns: int
) -> DataFrame:
    """Read the leading columns, given by ``schema``, of the logs in ``log_dirs`` under ``path``.

    Each log must have at most ``n_columns`` columns.
    """
    if not log_dirs:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).options(**CSV_DIALECT, basePath=path)
    return reader.csv(list(log_dirs), maxColumns=n_columns + 1)
