"""Writing sitemap files from executors.

Spark's own writers name files ``part-...`` and cannot close a file at a
byte limit, so the sitemap files are streamed by ``mapInArrow`` tasks. Each
file's rows arrive together and in order (hash-partitioned by file, sorted
within the partition). A task writes a file to a name unique to its attempt
in a staging folder, then renames it to its final name, so a retried or
speculative task can never leave a partial file under a sitemap name, and a
rerun over the same data gives the same bytes: gzip streams carry no time
and no file name. Only one row per written file comes back.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from ..functions.xml import EMPTY_URLSET, INDEX_CLOSE, INDEX_HEADER, URLSET_CLOSE, URLSET_HEADER

WRITTEN_SCHEMA = T.StructType(
    [
        T.StructField("section_no", T.IntegerType()),
        T.StructField("file_no", T.IntegerType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("n_urls", T.LongType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("gz_bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("xml_sha256", T.StringType()),
    ]
)

# Envelope of each kind of file: header, footer, and the whole text of a
# file without entries.
ENVELOPES = {
    "urlset": (URLSET_HEADER, URLSET_CLOSE, EMPTY_URLSET),
    "index": (INDEX_HEADER, INDEX_CLOSE, INDEX_HEADER.rstrip("\n") + INDEX_CLOSE),
}


def filesystem_of(uri: str):
    """The pyarrow file system and path of a folder URI. Schemes pyarrow does
    not know are opened through fsspec when it is installed."""
    from pyarrow import fs as pafs

    try:
        return pafs.FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, ValueError):
        try:
            import fsspec
        except ImportError:
            raise
        protocol, _, path = uri.partition("://")
        handler = pafs.FSSpecHandler(fsspec.filesystem(protocol))
        return pafs.PyFileSystem(handler), path


def join_path(root: str, rel: str) -> str:
    return posixpath.join(root.rstrip("/"), rel) if rel else root


class _HashingOutput:
    """File-like object that writes through to a stream, counting and hashing."""

    def __init__(self, stream):
        self.stream = stream
        self.sha = hashlib.sha256()
        self.size = 0

    def write(self, data: bytes) -> int:
        self.stream.write(data)
        self.sha.update(data)
        self.size += len(data)
        return len(data)

    def flush(self) -> None:
        pass


class _OpenFile:
    def __init__(self, fs, staging_fs, staging_path, final_path, use_gzip, header):
        self.fs = fs
        self.staging_fs = staging_fs
        self.staging_path = staging_path
        self.final_path = final_path
        self.stream = staging_fs.open_output_stream(staging_path)
        self.out = _HashingOutput(self.stream)
        self.gz = (
            gzip.GzipFile(filename="", mode="wb", compresslevel=9, fileobj=self.out, mtime=0) if use_gzip else None
        )
        self.xml_sha = hashlib.sha256() if use_gzip else self.out.sha
        self.n_urls = 0
        self.n_bytes = 0
        self.header = header.encode("utf-8")

    def write(self, data: bytes) -> None:
        (self.gz or self.out).write(data)
        if self.gz is not None:
            self.xml_sha.update(data)
        self.n_bytes += len(data)

    def close(self, footer: str, empty: str):
        if self.n_urls == 0:
            self.write(empty.encode("utf-8"))
        else:
            self.write(footer.encode("utf-8"))
        if self.gz is not None:
            self.gz.close()
        self.stream.close()
        parent = posixpath.dirname(self.final_path)
        if parent:
            self.fs.create_dir(parent, recursive=True)
        try:
            if self.staging_fs.type_name != self.fs.type_name:
                raise OSError("staged on another file system")
            self.fs.move(self.staging_path, self.final_path)
        except OSError:
            # Another mount or file system: copy beside the final name, so
            # that the last step is a rename here, too.
            from pyarrow import fs as pafs

            near = f"{self.final_path}.{posixpath.basename(self.staging_path)}"
            pafs.copy_files(self.staging_path, near, source_filesystem=self.staging_fs, destination_filesystem=self.fs)
            self.fs.move(near, self.final_path)
            self.staging_fs.delete_file(self.staging_path)
        return self.out.size, self.out.sha.hexdigest(), self.xml_sha.hexdigest()


def _writer(out_dir: str, staging_dir: str, kind: str):
    header, footer, empty = ENVELOPES[kind]

    def write_partition(batches):
        from pyspark import TaskContext

        fs, root = filesystem_of(out_dir)
        staging_fs, staging_root = filesystem_of(staging_dir)
        attempt = TaskContext.get().taskAttemptId()
        staging_fs.create_dir(staging_root, recursive=True)
        current_key = None
        current: _OpenFile | None = None
        done = {k: [] for k in WRITTEN_SCHEMA.names}

        def finish(key, f: _OpenFile, rel_path):
            size, digest, xml_digest = f.close(footer, empty)
            done["section_no"].append(key[0])
            done["file_no"].append(key[1])
            done["file_path"].append(rel_path)
            done["n_urls"].append(f.n_urls)
            done["n_bytes"].append(f.n_bytes)
            done["gz_bytes"].append(size if f.gz is not None else None)
            done["sha256"].append(digest)
            done["xml_sha256"].append(xml_digest)

        rel_path = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            sec = batch.column("section_no").to_numpy(zero_copy_only=False)
            fno = batch.column("file_no").to_numpy(zero_copy_only=False)
            paths, gz = batch.column("file_path"), batch.column("gzip")
            xml = batch.column("xml")
            valid = xml.is_valid().to_numpy(zero_copy_only=False)
            # The UTF-8 bytes of consecutive rows lie back to back in the
            # string array's data buffer, so a run of rows is one slice.
            width = np.int64 if pa.types.is_large_string(xml.type) else np.int32
            offsets = np.frombuffer(xml.buffers()[1], dtype=width)[xml.offset : xml.offset + n + 1]
            data = xml.buffers()[2]
            view = memoryview(data) if data is not None else memoryview(b"")
            cuts = np.flatnonzero((sec[1:] != sec[:-1]) | (fno[1:] != fno[:-1])) + 1
            for i, j in zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [n]))):
                i, j = int(i), int(j)
                key = (int(sec[i]), int(fno[i]))
                if key != current_key:
                    if current is not None:
                        finish(current_key, current, rel_path)
                    rel_path = paths[i].as_py()
                    final = join_path(root, rel_path)
                    name = posixpath.basename(rel_path)
                    tmp = join_path(staging_root, f"{name}.{attempt}.tmp")
                    current = _OpenFile(fs, staging_fs, tmp, final, bool(gz[i].as_py()), header)
                    current_key = key
                count = int(np.count_nonzero(valid[i:j]))
                if count:
                    if current.n_urls == 0:
                        current.write(current.header)
                    current.write(view[int(offsets[i]) : int(offsets[j])])
                    current.n_urls += count
        if current is not None:
            finish(current_key, current, rel_path)
        if done["section_no"]:
            yield pa.RecordBatch.from_pydict(done, schema=pa.schema([
                ("section_no", pa.int32()),
                ("file_no", pa.int32()),
                ("file_path", pa.string()),
                ("n_urls", pa.int64()),
                ("n_bytes", pa.int64()),
                ("gz_bytes", pa.int64()),
                ("sha256", pa.string()),
                ("xml_sha256", pa.string()),
            ]))

    return write_partition


def write_files(
    rows: DataFrame,
    out_dir: str,
    staging_dir: str,
    n_tasks: int,
    kind: str = "urlset",
    xml: Column | None = None,
) -> DataFrame:
    """Lazily write files from ``(section_no, file_no, pos, xml, file_path,
    gzip)`` rows; a row with a null ``xml`` only makes its file exist. An
    ``xml`` expression over other columns is evaluated after the shuffle.

    Returns one row per file written (section_no, file_no, file_path,
    n_urls, n_bytes uncompressed, gz_bytes on disk or null, sha256 of the
    bytes on disk, xml_sha256 of the uncompressed ones). Run it with exactly one action.
    """
    ordered = (
        rows.repartition(max(1, n_tasks), "section_no", "file_no")
        .sortWithinPartitions("section_no", "file_no", "pos")
        .select("section_no", "file_no", "pos", "xml" if xml is None else xml.alias("xml"), "file_path", "gzip")
    )
    return ordered.mapInArrow(_writer(out_dir, staging_dir, kind), WRITTEN_SCHEMA)
