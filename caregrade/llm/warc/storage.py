"""Access archive files through PyArrow in tasks, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs

STREAMABLE_SCHEMES = ("file", "gs", "hdfs", "s3", "s3a")


def can_stream(uri: str) -> bool:
    """Return whether tasks can open this URI directly."""
    return uri.partition(":")[0] in STREAMABLE_SCHEMES


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
