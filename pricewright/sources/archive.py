"""Restore archived exports from table rows to files in storage."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from pricewright.sources.filesystem import Location
from pricewright.sources.scratch import create_scratch_folder


def restore_files(archive: DataFrame, folder: str | None = None) -> str:
    """Write each row's ``content`` to ``<file_id>.csv`` in a shared folder and return the folder URI.

    Writes run on the executors and are idempotent across task retries. A fully restored folder is left unchanged.
    """
    location = Location(
        archive.sparkSession,
        folder or create_scratch_folder(archive.sparkSession, "exports"),
    )
    folder = location.uri
    if location.is_complete():
        return folder
    # Hadoop and Arrow use different URI schemes for local and S3 storage.
    arrow_uri = re.sub(r"^s3[an]:", "s3:", folder.removeprefix("file:"))

    def write_files(batches):
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(arrow_uri)
        filesystem.create_dir(root)
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                with filesystem.open_output_stream(f"{root}/{file_id}.csv") as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch([batch["file_id"]], names=["file_id"])

    archive.select("file_id", "content").mapInArrow(
        write_files, "file_id long"
    ).write.format("noop").mode("append").save()
    (location / "_SUCCESS").write_text("")
    return folder


def restored_file_id() -> Column:
    """Extract the archive file ID from a restored file's ``file_path``."""
    return regexp_extract("file_path", r"/(-?\d+)\.csv\z", 1).cast("long")
