"""Writing CSV lines out as files, for systems that load files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame


def write_csv_files(lines: DataFrame, root: str) -> None:
    """One file per ``file_name`` under ``root``, its lines in order and each ended by a newline.

    A file appears under its name when it is complete, so a repeated task does no harm."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem
        fs, base = FileSystem.from_uri(root)
        attempt, name, out = TaskContext.get().taskAttemptId(), None, None

        def finish() -> None:
            if out is not None:
                out.close()
                fs.move(f"{base}/{name}.{attempt}", f"{base}/{name}")

        for batch in batches:
            for file_name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if file_name != name:
                    finish()
                    name = file_name
                    fs.create_dir(f"{base}/{name}".rsplit("/", 1)[0], recursive=True)
                    out = fs.open_output_stream(f"{base}/{name}.{attempt}")
                out.write(f"{line}\n".encode())
        finish()
        yield from ()

    ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
    ordered.mapInArrow(write, "file_name string").count()
