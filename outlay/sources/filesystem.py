"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob, or ``[]`` if the folder is missing."""
    file_system, path = _resolve_path(spark, folder)
    try:
        statuses = file_system.listStatus(path, _hadoop(spark).fs.GlobFilter(pattern))
    except Py4JJavaError:
        if file_system.exists(path):
            raise
        return []
    return sorted(status.getPath().getName() for status in statuses)


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the absolute, percent-encoded URI of a folder."""
    file_system, path = _resolve_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def file_size(spark: SparkSession, location: str) -> int:
    """Return the size of a file in bytes, or 0 for a folder or a missing file."""
    file_system, path = _resolve_path(spark, location)
    return file_system.getFileStatus(path).getLen() if file_system.isFile(path) else 0


def read_first_bytes(spark: SparkSession, location: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file; return empty bytes if it is missing."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.exists(path):
        return b""
    if file_system.getFileStatus(path).isDirectory():
        raise IsADirectoryError(f"{location} is a folder")
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readNBytes(size))


def create_file(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create a small file and its parent folders; fail if the file already exists."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.create(path, False)) as output:
        output.write(content)


def delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a scratch folder that this application has just created for deletion on exit."""
    file_system, path = _resolve_path(spark, folder)
    file_system.deleteOnExit(path)


def claim_folder(spark: SparkSession, folder: str, owner: str) -> bool:
    """Atomically create ``folder`` with an empty ``owner`` marker file, unless already claimed.

    The folder is staged at a temporary path and renamed, so only the first of two concurrent claims
    succeeds. Return whether ``owner`` holds the claim.
    """
    file_system, path = _resolve_path(spark, folder)
    staging_path = _temp_sibling_path(spark, path)
    create_file(spark, f"{staging_path.toString()}/{owner}")
    file_system.rename(staging_path, path)
    return file_system.exists(_hadoop(spark).fs.Path(path, owner))


def concatenate_files(
    spark: SparkSession, prefix: bytes, part_paths: Sequence[str], location: str
) -> None:
    """Write ``prefix`` followed by the contents of ``part_paths`` to the file at ``location``.

    The file is staged at a temporary path and renamed, so readers never see a partial write.
    """
    hadoop = _hadoop(spark)
    file_system, path = _resolve_path(spark, location)
    staging_path = _temp_sibling_path(spark, path)
    try:
        with closing(file_system.create(staging_path, False)) as output:
            output.write(prefix)
            for part_file_system, part_path in (
                _resolve_path(spark, part_path) for part_path in part_paths
            ):
                with closing(part_file_system.open(part_path)) as stream:
                    hadoop.io.IOUtils.copyBytes(stream, output, _COPY_BUFFER_BYTES)
        _rename_with_overwrite(spark, file_system, staging_path, path)
    except BaseException:
        file_system.delete(staging_path, False)
        raise


def _rename_with_overwrite(spark: SparkSession, file_system, source, target) -> None:
    # A plain rename overwrites a local file. Other file systems need the explicit OVERWRITE option.
    if not file_system.rename(source, target):
        fs_package = _hadoop(spark).fs
        rename_options = spark.sparkContext._gateway.new_array(
            fs_package.Options.Rename, 1
        )
        rename_options[0] = fs_package.Options.Rename.OVERWRITE
        file_context = fs_package.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(source, target, rename_options)


def _hadoop(spark: SparkSession):
    return spark._jvm.org.apache.hadoop


def _temp_sibling_path(spark: SparkSession, path):
    return _hadoop(spark).fs.Path(path.getParent(), f"_unfinished-{uuid.uuid4().hex}")


def _resolve_path(spark: SparkSession, location: str):
    path = _hadoop(spark).fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    # The default local file system writes checksum sidecar files and fails on names with colons.
    is_local = file_system.getUri().getScheme() == "file"
    return file_system.getRawFileSystem() if is_local else file_system, path
