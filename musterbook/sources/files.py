"""File system helpers for operations that Spark's readers and writers lack, on any Hadoop-compatible storage."""

from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(content.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of one data file that Spark would read, if any, without listing the whole directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return f"{directory}/{name}"
    return None


def files_within_limits(
    spark: SparkSession, file_uris: Iterable[str], max_bytes: int, max_rows: int
) -> bool:
    """Return whether all files are Parquet and their totals are within both limits, stopping at the first violation.

    Row counts are read from the footers, because duplicate rows compress too well for size alone to be reliable.
    """
    resolved_paths = []
    for uri in file_uris:
        fs, hadoop_path = resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
        max_bytes -= fs.getFileStatus(hadoop_path).getLen()
        if max_bytes < 0 or not uri.endswith(".parquet"):
            return False
        resolved_paths.append((fs, hadoop_path))
    for fs, hadoop_path in resolved_paths:
        with _open_parquet_reader(spark, fs, hadoop_path) as reader:
            max_rows -= reader.getRecordCount()
        if max_rows < 0:
            return False
    return True


def read_column_range(spark: SparkSession, path: str, column: str) -> range | None:
    """Return an integer column's inclusive min-to-max range from Parquet footer statistics, or None if unavailable."""
    with _open_parquet_reader(spark, *resolve_hadoop_path(spark, path)) as reader:
        row_groups, bounds = reader.getRowGroups(), []
        for row_group in map(row_groups.get, range(row_groups.size())):
            chunks = (
                chunk
                for chunk in row_group.getColumns()
                if chunk.getPath().toDotString() == column
            )
            statistics = next((chunk.getStatistics() for chunk in chunks), None)
            if statistics is None or not statistics.hasNonNullValue():
                return None
            bounds += [statistics.genericGetMin(), statistics.genericGetMax()]
    return (
        range(min(bounds), max(bounds) + 1)
        if bounds and isinstance(bounds[0], int)
        else None
    )


def column_names(spark: SparkSession, file_uri: str) -> set[str]:
    """Return the lowercase column names of a Parquet file."""
    with _open_parquet_reader(
        spark, *resolve_hadoop_path(spark, spark._jvm.java.net.URI(file_uri))
    ) as reader:
        return {
            field.getName().lower()
            for field in reader.getFileMetaData().getSchema().getFields()
        }


def make_temporary_folder(spark: SparkSession, directory: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if fs.exists(hadoop_path):
        raise FileExistsError(directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def resolve_hadoop_path(spark: SparkSession, path):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _open_parquet_reader(spark: SparkSession, fs, hadoop_path) -> closing:
    return closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            fs.getConf(), hadoop_path
        )
    )
