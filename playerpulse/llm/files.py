"""Whole binary files in the folder that driver and executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI (file, hdfs, s3, gs) or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def publish(folder: str, name: str, data: bytes) -> None:
    """Write one file under its final name only once it is complete.

    A task that is run again replaces the file of its first attempt.
    """
    store, path = open_folder(folder)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(data)
    store.move(draft, f"{path}/{name}")
