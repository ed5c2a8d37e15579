"""Binary files in shared storage, read and written inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes them, and the path in it."""
    if re.match(r"file:/(?!//)", path):
        path = "file:///" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)
