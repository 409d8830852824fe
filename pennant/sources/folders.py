"""Directory operations on any file system that Spark supports: local, HDFS or an object store."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(directory: str, *segments: str) -> str:
    """Join path segments onto a directory, with or without a trailing slash."""
    return "/".join([directory.rstrip("/"), *segments])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path as readers and writers do. A catalog would resolve a relative path against its warehouse."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Move a directory. The target must not exist, but its parent must."""
    fs, hadoop_path = _resolve(spark, source_dir)
    if not fs.rename(hadoop_path, _resolve(spark, target_dir)[1]):
        raise OSError(f"Could not move {source_dir} to {target_dir}.")


def move_files(
    spark: SparkSession, source_dir: str, pattern: str, target_dir: str
) -> None:
    """Move the files that match a glob, preserving their relative paths. The target files must not exist."""
    fs, source = _resolve(spark, source_dir)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    target = _resolve(spark, target_dir)[1]
    for status in (
        fs.globStatus(path_cls(escape_glob(source.toString()), pattern)) or ()
    ):
        source_file = status.getPath()
        target_file = path_cls(
            target,
            "/".join(source_file.toString().split("/")[-1 - pattern.count("/") :]),
        )
        if not (
            fs.mkdirs(target_file.getParent()) and fs.rename(source_file, target_file)
        ):
            raise OSError(f"Could not move {source_file.toString()} to {target_dir}.")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_first_lines(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Read only the first line of each text file, decompressing it if needed."""
    hadoop = spark._jvm.org.apache.hadoop
    java_io = spark._jvm.java.io
    path_cls = hadoop.fs.Path
    buffered_reader = java_io.BufferedReader
    stream_reader = java_io.InputStreamReader
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_first_line(file: str) -> str:
        hadoop_path = path_cls(file)
        codec = codec_factory.getCodec(hadoop_path)
        stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
        with closing(
            buffered_reader(
                stream_reader(
                    codec.createInputStream(stream) if codec else stream, "UTF-8"
                )
            )
        ) as reader:
            return (reader.readLine() or "").removeprefix("\ufeff")

    # Object stores have high latency but handle many concurrent requests.
    with ThreadPoolExecutor(min(1 + len(files) // 16, 64)) as pool:
        return list(pool.map(read_first_line, files))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step is complete."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def list_folder(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names that match a glob, or an empty list if the directory does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


class OwnedFolder:
    """A uniquely named staging directory that this run owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join_path(parent, f"staged-{uuid4().hex}")
        self._file_system, self._location = _resolve(spark, self.path)

    def remove_marker(self, name: str) -> None:
        """Delete a marker file that this run wrote to the directory."""
        self._file_system.delete(self._location.suffix(f"/{name}"), False)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
