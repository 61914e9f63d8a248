"""Files that tasks write and read in the cluster's shared folder.

Spark has no writer for custom binary formats, so tasks open such files
themselves through Arrow's file systems (local or mounted folders, HDFS, S3,
GCS).  Every attempt of a task writes files under new names and reports them in
its rows; only the rows of attempts that Spark commits are ever read, so a
lost executor or a repeated task leaves unreferenced files but no wrong data.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_new(folder: str, suffix: str):
    """Create a file with a unique name in ``folder``; returns its path and an
    output stream."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{root.rstrip('/')}/{name}")


def open_stored(path: str):
    """Open a stored file for reads at any position."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)
