"""File system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark import SparkContext

_COPY_BUFFER_BYTES = 1 << 20


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, context: SparkContext, path: str):
        self._context = context
        self._hadoop = context._jvm.org.apache.hadoop
        self._settings = context._jsc.hadoopConfiguration()
        raw_path = self._hadoop.fs.Path(str(path))
        self._fs = raw_path.getFileSystem(self._settings)
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "HadoopPath":
        return HadoopPath(self._context, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return this directory's non-hidden entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_temporary_folder(self) -> None:
        """Create this directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete this path recursively. Use only on uniquely named paths created by this run."""
        self._fs.delete(self._path, True)

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(
        self, chunks: Iterable["str | bytes | HadoopPath"], *, replace: bool = False
    ) -> None:
        """Write and commit one file from strings, bytes and files, using a fixed copy buffer."""
        with self.staged(replace_file=replace) as staging_path:
            with closing(self._fs.create(staging_path._path, False)) as target:
                for chunk in chunks:
                    if not isinstance(chunk, HadoopPath):
                        target.write(
                            bytearray(
                                chunk.encode() if isinstance(chunk, str) else chunk
                            )
                        )
                        continue
                    with closing(chunk._fs.open(chunk._path)) as source:
                        self._hadoop.io.IOUtils.copyBytes(
                            source, target, _COPY_BUFFER_BYTES
                        )

    def can_concatenate(self) -> bool:
        """Check whether the file system has native concat, as HDFS does by relinking blocks."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concatenate(
        self, parts: Sequence["HadoopPath"], *, replace: bool = False
    ) -> None:
        """Merge ``parts`` into one file at this path using native concat, which consumes them.

        The parts must be files written by this run to one dedicated directory on this file system.
        """
        non_empty_parts = [part for part in parts if part.size()]
        staging_path = parts[0].hidden_sibling()
        self._fs.create(staging_path._path, False).close()
        if non_empty_parts:
            sources = self._context._gateway.new_array(
                self._hadoop.fs.Path, len(non_empty_parts)
            )
            sources[:] = [part._path for part in non_empty_parts]
            self._fs.concat(staging_path._path, sources)
        self.require_free(replace_file=replace)
        self._take_over(staging_path, replace)

    def hidden_sibling(self) -> "HadoopPath":
        """Return a unique hidden path in the same directory, which readers ignore."""
        name = f"_draft-{uuid.uuid4().hex}"
        return HadoopPath(self._context, self._path.getParent().toString()) / name

    def require_free(self, *, replace_file: bool = False) -> None:
        """Raise if this path exists, unless it is a file and ``replace_file`` is set."""
        if self.exists() and (self.is_folder() or not replace_file):
            raise FileExistsError(f"{self} already exists")

    @contextmanager
    def staged(self, *, replace_file: bool = False) -> Iterator["HadoopPath"]:
        """Yield a hidden staging path to write to, and rename it to this path on success.

        Readers never see partial output, and an interrupted job can be safely rerun.
        """
        self.require_free(replace_file=replace_file)
        staging_path = self.hidden_sibling()
        try:
            yield staging_path
            self._take_over(staging_path, replace_file)
        finally:
            staging_path.remove()

    def _take_over(self, staging_path: "HadoopPath", replace_file: bool) -> None:
        rename = self._hadoop.fs.Options.Rename
        options = self._context._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE if replace_file else rename.NONE
        file_ctx = self._hadoop.fs.FileContext.getFileContext(
            self._path.toUri(), self._settings
        )
        file_ctx.rename(staging_path._path, self._path, options)
