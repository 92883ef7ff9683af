"""List and move files on any Hadoop file system. Spark tasks read and write the contents."""

import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from urllib.parse import quote

from pyspark.sql import SparkSession

# Run moves concurrently, since each is a remote call (and a copy on object stores).
_MOVE_THREADS = 16
_MOVES_PER_TASK = 32

_TEMP_PREFIX = "_temporary-"

# Hadoop URI schemes that Arrow supports, mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, ignoring any trailing slash."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip files with this name."""
    name = path.rpartition("/")[2]
    has_hidden_prefix = name.startswith(".") or name.startswith("_") and "=" not in name
    return has_hidden_prefix or name.endswith("._COPYING_")


def matching(spark: SparkSession, glob: str) -> tuple[bool, list[str]]:
    """Return whether a glob matches any path Spark would read, and the hidden files it matches."""
    statuses = _glob(spark, glob)
    paths = _extract_paths(spark, statuses)
    hidden = [
        path for i, path in enumerate(paths) if is_hidden(path) and statuses[i].isFile()
    ]
    return not all(map(is_hidden, paths)), hidden


def list_matching_paths(spark: SparkSession, glob: str) -> list[str]:
    """List all paths matching a glob, including hidden and empty files."""
    return _extract_paths(spark, _glob(spark, glob))


def get_matching_versions(
    spark: SparkSession, glob: str
) -> dict[str, tuple[int, int] | dict]:
    """Map matched files to (size, modification time) and matched folders to ``Folder.versions``."""
    statuses = _glob(spark, glob)
    return {
        path: (
            Folder(spark, path).versions()
            if status.isDirectory()
            else _get_file_version(status)
        )
        for path, status in zip(_extract_paths(spark, statuses), statuses or ())
    }


def _get_file_version(status) -> tuple[int, int]:
    return status.getLen(), status.getModificationTime()


def _glob(spark: SparkSession, glob: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(glob)
    return path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).globStatus(path)


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    if not statuses:
        return []
    # Fetch the paths from the JVM as a single string, since a layer can have a million shards.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return listing.split("\0") if listing else []


class Folder:
    """A directory that may not exist yet. Names are relative paths and may contain slashes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        fs = self._new_path(self.path).getFileSystem(self._conf)
        self.file_system = fs.getUri().toString()
        self._local = self.file_system.startswith("file:")
        # Use the raw local file system so that moves and writes leave no checksum files.
        self._system = fs.getRawFileSystem() if self._local else fs

    def __truediv__(self, name: str) -> str:
        return join(self.path, name)

    def _at(self, name: str):
        return self._new_path(self / name)

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI."""
        return self._system.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether this folder, or the given path within it, exists."""
        return self._system.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries in this folder or a subfolder."""
        if not self.exists(subfolder):
            return []
        paths = _extract_paths(self.spark, self._system.listStatus(self._at(subfolder)))
        names = (path.rpartition("/")[2] for path in paths)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def versions(self) -> dict[str, tuple[int, int]]:
        """Return the size and modification time of each entry in this folder, keyed by name."""
        statuses = self._system.listStatus(self._at("")) if self.exists() else ()
        return {
            status.getPath().getName(): _get_file_version(status) for status in statuses
        }

    def matching(self, glob: str) -> list[str]:
        """List the relative paths matching a glob under this folder, including hidden ones."""
        paths = list_matching_paths(self.spark, join(escape_glob(self.path), glob))
        return ["/".join(path.split("/")[-glob.count("/") - 1 :]) for path in paths]

    def abandoned_parts(self) -> list[str]:
        """Recursively list the part files that killed jobs left in ``temporary`` subfolders."""
        glob, part_files = f"{_TEMP_PREFIX}*", []
        while self.matching(glob):
            part_files += self.matching(f"{glob}/part-*")
            glob += "/*"
        return part_files

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._at(name), False).close()

    def move(self, targets: Mapping[str, str], source: "Folder | None" = None) -> None:
        """Move each file to its target name with a single rename, overwriting any existing file.

        Files are moved from this folder, or from a ``source`` on the same ``file_system``.
        """
        for parent in {name.rpartition("/")[0] for name in targets.values()}:
            self._system.mkdirs(self._at(parent))
        source_paths = [(source or self) / name for name in targets]
        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            list(pool.map(self._move, source_paths, targets.values()))

    def move_in_tasks(self, targets: Mapping[str, str], source: "Folder") -> None:
        """Move files from ``source`` like ``move``, distributing the work across executors.

        Tasks have no Hadoop client, so they use Arrow's. Files they cannot move because of an
        unsupported scheme, a missing library or missing credentials fall back to ``move``.
        """
        source_uri = source._arrow_uri()
        target_uri = self._arrow_uri()

        # Must not reference this package, which may not be installed on the executors.
        def move_partition(moves: Iterator[tuple[str, str]]) -> None:
            with suppress(ImportError, OSError, ValueError):
                from pyarrow.fs import FileSystem

                (fs, src_dir), (_, dst_dir) = map(
                    FileSystem.from_uri, (source_uri, target_uri)
                )
                for name, target_name in moves:
                    fs.move(f"{src_dir}/{name}", f"{dst_dir}/{target_name}")

        if source_uri and targets:
            self._system.mkdirs(self._at(""))
            num_tasks = -(-len(targets) // _MOVES_PER_TASK)
            self.spark.sparkContext.parallelize(
                list(targets.items()), num_tasks
            ).foreachPartition(move_partition)
        globs = {re.sub("[^/]+", "*", name) for name in targets}
        remaining = (
            name for glob in globs for name in source.matching(glob) if name in targets
        )
        self.move({name: targets[name] for name in remaining}, source)

    def _arrow_uri(self) -> str | None:
        scheme, _, rest = self.uri.partition(":")
        return (
            f"{_ARROW_SCHEMES[scheme]}:{quote(rest, '/:')}"
            if scheme in _ARROW_SCHEMES
            else None
        )

    def _move(self, path: str, target_name: str) -> None:
        source = self._new_path(path)
        target = self._at(target_name)
        if not self._local and self._system.exists(target):
            rename_enum = getattr(self._hadoop, "Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._conf
            )
            context.rename(source, target, options)
        elif not self._system.rename(source, target):
            raise OSError(f"could not move {path} to {self / target_name}")

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a hidden subfolder, yield its name and delete it recursively on exit."""
        name = f"{_TEMP_PREFIX}{uuid.uuid4().hex}"
        self._system.mkdirs(self._at(name))
        try:
            yield name
        finally:
            self._system.delete(self._at(name), True)

    def until_exit(self) -> str:
        """Create a subfolder that is deleted when the application exits, and return its name."""
        name = f"intermediate-{uuid.uuid4().hex}"
        self._system.mkdirs(self._at(name))
        self._at(name).getFileSystem(self._conf).deleteOnExit(self._at(name))
        return name
