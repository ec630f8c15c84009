"""File utilities for any file system accessible to the Spark session."""

import codecs
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing

from pyspark.sql import SparkSession

_BLOCK_BYTES = 64 * 1024


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Hadoop FileSystem wrapper for markers, headers, listings and copies. Never loads table data into Python."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the path in the URI format that Spark uses for `_metadata.file_path`."""
        return self._path(self.absolute(path)).toUri().toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, folder: str) -> list[str]:
        fs, hadoop_path = self._locate(folder)
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def first_part(self, path: str) -> str | None:
        """Return the file itself or a folder's first data file, or None if Spark would read no data."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        status = fs.getFileStatus(hadoop_path)
        if status.isFile():
            is_hidden = hadoop_path.getName().startswith(("_", "."))
            return path if status.getLen() and not is_hidden else None
        entries = fs.globStatus(self._path(f"{escape_glob_path(path)}/[^_.]*"))
        part_files = (entry for entry in entries if entry.isFile() and entry.getLen())
        return next((entry.getPath().toString() for entry in part_files), None)

    def read(self, path: str) -> bytes:
        return b"".join(self._blocks(path))

    def read_text_blocks(self, path: str) -> Iterator[str]:
        """Lazily decode a file in blocks so that callers can stop early. Strips the byte order mark."""
        return codecs.iterdecode(self._blocks(path), "utf-8-sig", errors="replace")

    def _blocks(self, path: str) -> Iterator[bytes]:
        """Yield a file's bytes in blocks, decompressing based on the file extension."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as raw_stream:
            codec = self._codec(hadoop_path)
            with closing(
                codec.createInputStream(raw_stream) if codec else raw_stream
            ) as stream:
                while (
                    len(block := bytes(stream.readNBytes(_BLOCK_BYTES))) == _BLOCK_BYTES
                ):
                    yield block
                yield block

    def _codec(self, hadoop_path):
        if hadoop_path.getName().rpartition(".")[2] in ("json", "csv", "txt"):
            return None
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        )
        return codec_factory.getCodec(hadoop_path)

    def write(self, path: str, content: str | bytes) -> None:
        """Write a new file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def concatenate(
        self, byte_counts: Mapping[str, int], target: str, before: str, after: str
    ) -> None:
        """Stream `before`, the first `byte_counts[path]` bytes of each file in order, and `after` to a new file."""
        fs, hadoop_path = self._locate(target)
        copy = self._jvm.org.apache.commons.io.IOUtils.copyLarge
        with closing(fs.create(hadoop_path, False)) as output_stream:
            output_stream.write(before.encode())
            for path, byte_count in byte_counts.items():
                source_fs, source_path = self._locate(path)
                with closing(source_fs.open(source_path)) as input_stream:
                    copy(input_stream, output_stream, 0, byte_count)
            output_stream.write(after.encode())

    def write_atomically(self, path: str, text: str) -> None:
        """Write a new file atomically, so that readers never see partial content."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write(temp_path, text)
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Cannot rename {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Atomically overwrite the target file with a copy of the source file."""
        temp_path = f"{target}.{uuid.uuid4().hex}.draft"
        copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(*self._locate(source), *self._locate(temp_path), False, False, self._conf)
        self._rename_over(temp_path, target)

    def _rename_over(self, source: str, target: str) -> None:
        hadoop, (fs, hadoop_path) = self._jvm.org.apache.hadoop.fs, self._locate(target)
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        context.rename(self._path(source), hadoop_path, options)

    def make_folder(self, path: str) -> str:
        """Create a folder, failing if the path already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        return path

    def make_temporary(self, parent: str, name: str) -> str:
        """Create a temporary folder that is deleted when the application exits."""
        path = self.make_folder(f"{parent.rstrip('/')}/{name}")
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)
        return path

    def free_temporary(self, path: str) -> None:
        """Immediately delete a folder created by `make_temporary`. No-op for any other path."""
        fs, hadoop_path = self._locate(path)
        if fs.cancelDeleteOnExit(hadoop_path):
            fs.delete(hadoop_path, True)
