"""Read a delivery of export files from a directory tree or from a table of file paths and contents."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.sources import csv_splits, csv_text, folders
from hearthlog.sources.files import HadoopPath
from hearthlog.sources.inputs import read_input

# Files larger than this are split across tasks. The split size does not affect the parsed records.
SPLIT_BYTES = 16 * 1024 * 1024


class Delivery(ABC):
    """A set of files, each identified by a `file_path` relative to the delivery root."""

    @abstractmethod
    def paths(self) -> DataFrame:
        """Return the `file_path` of every file, including empty ones, without reading their contents."""

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return the `file_path` and CSV `header` of every non-empty file."""

    @abstractmethod
    def records(self, file_name: str | None = None) -> DataFrame:
        """Read the CSV records of all files, or only those named `file_name`. See `csv_text.records` for the schema."""

    @abstractmethod
    def records_of(self, selected_files: DataFrame) -> DataFrame:
        """Read the CSV records of `selected_files`, keeping its other columns. Each `file_path` must be unique."""


class TableDelivery(Delivery):
    """A delivery backed by a DataFrame with `file_path` and `file_text` columns."""

    def __init__(self, files: DataFrame):
        self._files = files.select("file_path", "file_text")

    def paths(self) -> DataFrame:
        return self._files.select("file_path")

    def headers(self) -> DataFrame:
        return csv_text.headers(self._files)

    def records(self, file_name: str | None = None) -> DataFrame:
        return csv_text.records(self._files.filter(_matches_file_name(file_name)))

    def records_of(self, selected_files: DataFrame) -> DataFrame:
        return csv_text.records(self._files.join(selected_files, "file_path"))


class FolderDelivery(Delivery):
    """A directory tree of UTF-8 files with any names. Executors list the files and open only those requested."""

    def __init__(self, spark: SparkSession, root: str):
        if not HadoopPath(spark, root).is_folder():
            raise FileNotFoundError(f"there is no folder of export files at {root}")
        self._spark = spark
        self._root = HadoopPath(spark, root).absolute()

    def paths(self) -> DataFrame:
        return self._listing.select("file_path")

    def headers(self) -> DataFrame:
        texts = folders.read_texts(
            self.paths(),
            self._root,
            lambda stream, _: csv_splits.read_header_bytes(stream),
        )
        return csv_text.headers(texts)

    def records(self, file_name: str | None = None) -> DataFrame:
        return self._records(self._listing.filter(_matches_file_name(file_name)))

    def records_of(self, selected_files: DataFrame) -> DataFrame:
        return self._records(self._listing.join(selected_files, "file_path"))

    def _records(self, files: DataFrame) -> DataFrame:
        is_large = F.col("length") > SPLIT_BYTES
        texts = folders.read_texts(
            files.filter(~is_large).drop("length"),
            self._root,
            lambda stream, _: stream.read(),
        )
        small_file_records = csv_text.records(texts, deal_out=False)
        if self._listing.filter(is_large).isEmpty():
            return small_file_records
        splits = csv_splits.plan_file_splits(
            files.filter(is_large), self._root, SPLIT_BYTES
        )
        texts = folders.read_texts(splits, self._root, csv_splits.read_piece).drop(
            "length", "stop"
        )
        return small_file_records.unionByName(csv_text.parse_split_records(texts))

    @cached_property
    def _listing(self) -> DataFrame:
        return folders.list_files(self._spark, self._root)


def _matches_file_name(file_name: str | None) -> Column:
    return (
        F.lit(True)
        if file_name is None
        else F.substring_index("file_path", "/", -1) == file_name
    )


def open_delivery(spark: SparkSession, data_dir: str, name: str) -> Delivery:
    """Open the table `<name>.parquet` in `data_dir`, falling back to the files under the subdirectory `<name>`."""
    if HadoopPath(spark, f"{data_dir}/{name}.parquet").exists():
        return TableDelivery(read_input(spark, data_dir, name))
    return FolderDelivery(spark, f"{data_dir}/{name}")
