"""Read all text files under a path, including hidden ones.

Spark skips files and directories whose names start with ``_`` or ``.``, with no option to disable this,
but exports can have such names. Those files are mounted under non-hidden names in a Hadoop ViewFs
configured only through the reader's options, so executors read them in place like any other file.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

# Marker and metadata files written by output committers, checksum file systems and desktop operating systems.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.spark-staging-.*|\..*\.crc|\.DS_Store|\._.*"
)
_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
}


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a file, directory or glob as ``file_name``, ``split_start`` and ``line_text``.

    Line order is preserved within each file split. An unreadable file fails the job, regardless of the
    session configuration.
    """

    def read_lines(
        paths: list[str], file_name_sql: str, options: dict[str, str]
    ) -> DataFrame:
        text_df = spark.read.options(**_READ_OPTIONS, **options).text(paths)
        return text_df.selectExpr(
            f"{file_name_sql} AS file_name",
            "_metadata.file_block_start AS split_start",
            "value AS line_text",
        )

    visible_df = read_lines([path], "_metadata.file_path", {})
    mount_table = f"v{uuid.uuid4().hex}"
    # Name each link after its hex-encoded target URI, keeping the extension so the compression codec is detected.
    links = {
        uri.encode().hex() + PurePosixPath(uri).suffix: uri
        for uri in _find_hidden_files(spark, path)
    }
    if not links:
        return visible_df
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": uri
        for name, uri in links.items()
    }
    target_uri_sql = "string(unhex(split_part(_metadata.file_name, '.', 1)))"
    return visible_df.union(
        read_lines(
            [f"viewfs://{mount_table}/{name}" for name in links], target_uri_sql, mounts
        )
    )


def _find_hidden_files(spark: SparkSession, path: str) -> set[str]:
    """Return the URIs of the data files Spark would skip. Globbing avoids fetching all other names from the JVM."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    fs = hadoop_path(path).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    level_glob = fs.makeQualified(hadoop_path(path)).toString()
    base_depth = level_glob.count("/")

    def glob_status(pattern: str) -> list:
        return fs.globStatus(hadoop_path(pattern)) or []

    def walk_data_files(entries: Iterable) -> Iterator[str]:
        for entry in entries:
            name = entry.getPath().toString()
            if not any(
                map(_MARKER_FILE_PATTERN.fullmatch, name.split("/")[base_depth:])
            ):
                yield from (
                    [name]
                    if entry.isFile()
                    else walk_data_files(fs.listStatus(entry.getPath()))
                )

    # The path itself can match hidden files, unless its last component starts with a letter or digit.
    direct_matches = (
        [] if level_glob.rpartition("/")[2][:1].isalnum() else glob_status(level_glob)
    )
    hidden = [
        entry
        for entry in direct_matches
        if entry.getPath().getName()[0] in "_." and entry.isFile()
    ]
    while len(glob_status(f"{level_glob}/*")):
        hidden += glob_status(f"{level_glob}/[_.]*")
        level_glob += "/*"
    return {hadoop_path(name).toUri().toString() for name in walk_data_files(hidden)}
