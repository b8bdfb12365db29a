"""Required schemas and readers for the input tables in a study's data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.functions.quoting import identifier
from hearthlog.sources.files import HadoopPath, escape_glob
from hearthlog.sources.tables import Table

INPUT_COLUMNS = {
    "missions": {
        "id": "bigint",
        "campaign": "string",
        "dot_name": "string",
        "mission_name": "string",
        "creator_username": "string",
    },
    "raw_readings": {
        "mission_id": "bigint",
        "line_no": "bigint",
        "ts_text": "string",
        "value_text": "string",
        "loaded_at": "timestamp",
    },
    "device_events": {
        "mission": "bigint",
        "event_kind": "string",
        "start_time": "timestamp",
        "stop_time": "timestamp",
    },
    "form_records": {
        "file_path": "string",
        "row_no": "bigint",
        "hhid": "string",
        "study_event": "string",
    },
    "form_files": {"file_path": "string", "file_text": "string"},
    "logger_files": {"file_path": "string", "file_text": "string"},
    "id_corrections": {
        "rule_no": "bigint",
        "irc": "string",
        "dot_id": "string",
        "crf_date": "date",
        "new_dot_id": "string",
    },
    "site_clocks": {"irc": "string", "utc_offset_minutes": "int"},
}

# These inputs are maintained manually, so they are optional and may be plain CSV files.
MANUAL_INPUTS = ("id_corrections", "site_clocks")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], name: str) -> DataFrame:
    """Validate that the input `name` has all of `columns`, and return `df` unchanged."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{name} lacks the required columns: {', '.join(missing)}"
        )
    return df


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, falling back to CSV (manual inputs only) or the stored table, and validate its columns."""
    path = f"{data_dir}/{name}"
    if HadoopPath(spark, f"{path}.parquet").exists():
        # Forms gain columns over time, so merge the schemas of their files.
        df = spark.read.parquet(
            escape_glob(f"{path}.parquet"), mergeSchema=name == "form_records"
        )
    elif name in MANUAL_INPUTS and HadoopPath(spark, f"{path}.csv").exists():
        raw_df = spark.read.csv(escape_glob(f"{path}.csv"), header=True, escape='"')
        require_columns(raw_df, INPUT_COLUMNS[name], name)
        df = raw_df.select(
            *(
                F.col(column).cast(dtype)
                for column, dtype in INPUT_COLUMNS[name].items()
            )
        )
    else:
        df = Table(
            spark, path, _schema(INPUT_COLUMNS[name]) if name in MANUAL_INPUTS else None
        ).read()
    return require_columns(df, INPUT_COLUMNS[name], name)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in the directory `<name>.parquet`.

    Also accepts a single file of that name, or a stored table, in which case only the rows written so far are streamed.
    """
    path = f"{data_dir}/{name}.parquet"
    columns = INPUT_COLUMNS[name]
    table = Table(spark, f"{data_dir}/{name}")
    if HadoopPath(spark, path).exists():
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        pattern = (
            path
            if HadoopPath(spark, path).is_folder()
            else f"{escape_glob(data_dir)}/{{{name}.parquet}}"
        )
    elif table.exists():
        pattern = table.pattern()
    else:
        raise FileNotFoundError(f"there is nothing to follow at {path}")
    if name == "form_records":
        # Forms can have arbitrary additional fields, all of which are strings.
        columns = {
            **dict.fromkeys(read_input(spark, data_dir, name).columns, "string"),
            **columns,
        }
    reader = spark.readStream.schema(_schema(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default the source ignores files that are a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return reader.parquet(pattern)


def fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the paths, sizes and modification times of an input's files without opening them."""
    candidates = (f"{data_dir}/{name}{suffix}" for suffix in (".parquet", ".csv", ""))
    paths = [
        escape_glob(path) for path in candidates if HadoopPath(spark, path).exists()
    ]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.selectExpr(
        "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    ).first()[0]


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(
        f"{identifier(column)} {dtype}" for column, dtype in columns.items()
    )
