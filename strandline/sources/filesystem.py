"""File system operations not covered by the DataFrame API.

The driver uses the cluster's Hadoop file systems. Python tasks cannot access those and use
PyArrow file systems instead, so they must be given fully qualified paths.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.fs
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and host, so that it resolves identically on every node.

    Only Hadoop understands ViewFS mount tables, so a `viewfs:` path is resolved to its underlying path.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path).toString()
    if not qualified_path.startswith("viewfs:") or hadoop_path.isRoot():
        return qualified_path
    if fs.exists(hadoop_path):
        return fs.resolvePath(hadoop_path).toString()
    return posixpath.join(
        qualify_path(spark, hadoop_path.getParent().toString()), hadoop_path.getName()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise a FileExistsError if `path` exists. Jobs never overwrite existing data."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory that must not exist yet, and return its qualified path."""
    require_path_absent(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename `source` to `destination`, which must not exist."""
    require_path_absent(spark, destination)
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"Could not rename {source} to {destination}")


def supports_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system of `path` supports native file concatenation."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concat(spark: SparkSession, path: str, part_paths: Sequence[str]) -> None:
    """Natively concatenate the non-empty files in `part_paths` into the new file `path` in the same directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    source_paths = spark.sparkContext._gateway.new_array(
        _get_hadoop_class(spark, "fs.Path"), len(part_paths)
    )
    for i, part_path in enumerate(part_paths):
        source_paths[i] = _get_hadoop_class(spark, "fs.Path")(part_path)
    # Some file systems append to the destination and others overwrite it. An empty destination works for both.
    fs.create(hadoop_path, False).close()
    fs.concat(hadoop_path, source_paths)


@contextmanager
def temp_sibling_path(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique hidden path next to `path`, and delete anything left there on exit."""
    temp_path = _new_temp_path(path)
    try:
        yield temp_path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        fs.delete(hadoop_path, True)


def atomic_write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """If `path` does not exist, create it atomically by calling `write_fn` on a temporary path and renaming it."""
    if not exists(spark, path):
        with temp_sibling_path(spark, path) as temp_path:
            write_fn(temp_path)
            rename(spark, temp_path, path)


def save_or_validate_settings(spark: SparkSession, run_dir: str, settings: Any) -> None:
    """Save a run's settings in `run_dir`, or validate that they match the settings already saved there."""
    path = f"{run_dir}/settings.json"
    if not exists(spark, path):
        write_json(spark, path, settings)
    elif read_json(spark, path) != settings:
        raise ValueError(f"{run_dir} was started with other input or other settings")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small JSON file that must not exist yet."""
    with temp_sibling_path(spark, path) as temp_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def mounted_path(path: str) -> str | None:
    """Convert a qualified `file:` path to a local OS path. Return None for any other scheme."""
    return (
        "/" + path.removeprefix("file:").lstrip("/")
        if path.startswith("file:")
        else None
    )


def list_unknown_files(
    spark: SparkSession, path: str, is_known: Callable[[str], bool]
) -> Iterator[str]:
    """Recursively yield the files at or under `path`, skipping files and directories that match `is_known`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    # Fetch all of the directory's paths in one Py4J call, and make per-entry calls only for unknown paths.
    hadoop_paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(hadoop_paths)
        .mkString("\0")
    )
    for i, child_path in enumerate(joined_paths.split("\0") if joined_paths else ()):
        if not is_known(child_path):
            yield from (
                list_unknown_files(spark, child_path, is_known)
                if statuses[i].isDirectory()
                else [child_path]
            )


def open_in_task(path: str) -> pa.NativeFile:
    """Open a qualified path for reading, without decompressing it."""
    fs, arrow_path = _resolve_arrow_path(path)
    return fs.open_input_file(arrow_path)


def exists_in_task(path: str) -> bool:
    """Return whether a file or directory exists at a qualified path."""
    fs, arrow_path = _resolve_arrow_path(path)
    return fs.get_file_info(arrow_path).type != pyarrow.fs.FileType.NotFound


def list_names_in_task(directory: str) -> list[str]:
    """Return the names of the entries in a directory, given its qualified path."""
    fs, arrow_path = _resolve_arrow_path(directory)
    return [
        entry.base_name
        for entry in fs.get_file_info(pyarrow.fs.FileSelector(arrow_path))
    ]


def open_output_stream_in_task(path: str) -> pa.NativeFile:
    """Create a file at a qualified path. Readers can see in-progress writes if the file system allows it."""
    fs, arrow_path = _resolve_arrow_path(path)
    return fs.open_output_stream(arrow_path, compression=None)


@contextmanager
def atomic_create_in_task(path: str) -> Iterator[pa.NativeFile]:
    """Atomically write a file at a qualified path. Failed or retried tasks never leave a partial file there."""
    fs, arrow_path = _resolve_arrow_path(path)
    temp_path = _new_temp_path(arrow_path)
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, arrow_path)


def _new_temp_path(path: str) -> str:
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f".draft-{uuid.uuid4().hex}"
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if local_path := mounted_path(path):
        return pyarrow.fs.LocalFileSystem(), local_path
    scheme, _, host_and_path = path.partition("://")
    host, _, relative_path = host_and_path.partition("/")
    fs, root = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return fs, f"{root.rstrip('/')}/{relative_path}"
