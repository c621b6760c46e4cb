"""Files that tasks write themselves, in formats that Spark has no writer for."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a URI such as ``hdfs://...``, ``s3://...`` or ``file:/...``."""
    if re.match(r"(file:)?/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


class NewFile:
    """A file that appears under its name only when it is complete.

    A lost or repeated task leaves at most a hidden temporary file behind: its next attempt writes the same
    bytes and takes the same name.
    """

    def __init__(self, folder: str, name: str):
        self.system, base = locate(folder)
        self.final, self.temporary = f"{base}/{name}", f"{base}/.{name}.{uuid.uuid4().hex}"
        self.system.create_dir(base, recursive=True)
        self.stream = self.system.open_output_stream(self.temporary)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def close(self) -> None:
        self.stream.close()
        self.system.move(self.temporary, self.final)
