"""Connection settings for a data lake, and validation of crawl request tables."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.csv_text import LATIN_1, UTF_8
from lakegauge.functions.names import ancestor_folders, is_csv_path
from lakegauge.sources.transports import (
    FtpTransport,
    LocalTransport,
    ObjectStoreTransport,
    SftpTransport,
)
from lakegauge.sources.tree import FileTree
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.scratch import materialize

LOCAL_STORAGE = "LocalStorage"
REMOTE_TRANSPORTS = {"FTP": FtpTransport, "SFTP": SftpTransport}
CONNECTION_TYPES = (LOCAL_STORAGE, *REMOTE_TRANSPORTS)
MAX_PORT = 65535

_PORT_PATTERN = "0*([1-9][0-9]{0,4})"

# Maps the keys of a JSON crawl request to `Connection` attributes.
_REQUEST_KEY_TO_COLUMN = {
    "connectionType": "connection_type",
    "filePath": "folder",
    "metadataFilePath": "manifest_path",
    "host": "host",
    "port": "port",
    "username": "username",
    "password": "password",
}


@dataclass(frozen=True)
class Connection:
    """Connection settings for a folder of CSV files and an optional manifest on the same storage.

    Attributes:
        connection_type: `LocalStorage` (UTF-8 files), or `FTP` or `SFTP` (Latin-1 files).
        folder: The root folder to crawl. For `LocalStorage`, a path accessible to all executors,
            or a URI such as `s3://bucket/lake`.
        mount_point: The path where the remote host's files are mounted or mirrored. If set, files
            are read from this path and the host is not contacted.
        max_connections: The maximum number of tasks connected to a remote host concurrently.
    """

    connection_type: str
    folder: str
    manifest_path: str | None = None
    host: str | None = None
    port: int | str | None = None
    username: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    mount_point: str | None = None
    max_connections: int = 16

    def __post_init__(self) -> None:
        if self.connection_type not in CONNECTION_TYPES:
            raise ValueError("Invalid connection type")
        required = (
            ["folder", "host", "port", "username", "password"]
            if self.remote
            else ["folder"]
        )
        missing = [name for name in required if getattr(self, name) is None]
        if missing:
            raise ValueError(f"Incomplete connection: no {', '.join(missing)}")
        if self.remote and not _is_valid_port(str(self.port)):
            raise ValueError(f"Incomplete connection: the port must be 1 to {MAX_PORT}")

    @classmethod
    def local(cls, folder: str | os.PathLike) -> Connection:
        """Create a `LocalStorage` connection to a path or URI."""
        return cls(LOCAL_STORAGE, os.fspath(folder))

    @classmethod
    def from_request(cls, request: Mapping[str, object]) -> Connection:
        """Parse a JSON request's `connectionType`, `filePath`, `metadataFilePath` and login."""
        return cls(
            **{name: request.get(key) for key, name in _REQUEST_KEY_TO_COLUMN.items()}
        )

    @property
    def remote(self) -> bool:
        """Whether this is an FTP or SFTP connection."""
        return self.connection_type in REMOTE_TRANSPORTS

    @property
    def encoding(self) -> str:
        """The encoding of the data files. Manifests are always UTF-8."""
        return LATIN_1 if self.remote else UTF_8

    def tree(self, path: str | None = None) -> FileTree:
        """Return a `FileTree` on this connection's storage, rooted at `path` (default: `folder`)."""
        path = self.folder if path is None else path
        if not self.remote:
            return _build_storage_tree(path)
        if self.mount_point:
            return _build_storage_tree(
                f"{self.mount_point.rstrip('/')}/{path.lstrip('/')}"
            )
        transport_args = (self.host, int(self.port), self.username, self.password)
        transport_factory = partial(
            REMOTE_TRANSPORTS[self.connection_type], *transport_args
        )
        return FileTree(
            transport_factory, path or ".", self.max_connections, is_slow=True
        )


def resolve_requests(requests_df: DataFrame) -> DataFrame:
    """Validate crawl requests. Credentials are only checked for presence and are not returned.

    Returns `request_id` and `status` (ok, invalid_type or incomplete). `folder`, `source_uri`,
    `encoding_name` and `wants_manifest` are populated only for requests with status ok.
    """
    connection_type = F.col("connection_type")
    is_remote = connection_type.isin(*REMOTE_TRANSPORTS)
    port = F.regexp_extract("port_text", rf"\A{_PORT_PATTERN}\z", 1).try_cast("int")
    has_login = F.concat("host_name", "login_name", "login_password").isNotNull()
    is_valid_connection = (connection_type == LOCAL_STORAGE) | (
        is_remote & has_login & (port <= MAX_PORT)
    )
    status = (
        F.when(is_valid_connection & F.col("file_path").isNotNull(), "ok")
        .when(connection_type.isin(*CONNECTION_TYPES), "incomplete")
        .otherwise("invalid_type")
    )
    folder = F.rtrim("file_path", F.lit("/"))
    remote_uri = F.format_string(
        "%s://%s:%d/%s", F.lower(connection_type), "host_name", port, folder
    )
    resolved_columns = {
        "folder": folder,
        "source_uri": F.when(is_remote, remote_uri).otherwise(folder),
        "encoding_name": F.when(is_remote, LATIN_1).otherwise(UTF_8),
        "wants_manifest": F.coalesce("metadata_file_path", F.lit("")) != "",
    }
    return requests_df.withColumn("status", status).select(
        "request_id",
        "status",
        *(
            F.when(F.col("status") == "ok", value).alias(name)
            for name, value in resolved_columns.items()
        ),
    )


def compute_request_coverage(requests_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Resolve each request and compute the count and total size of CSV files under its folder.

    `files_df` must have `file_path` and `size_bytes`. Each file is counted under all its ancestor
    folders, which turns a prefix match into an equi-join.
    """
    folder_totals_df = (
        files_df.filter(is_csv_path(F.col("file_path")))
        .select(
            F.explode(ancestor_folders(F.col("file_path"))).alias("folder"),
            "size_bytes",
        )
        .groupBy("folder")
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )
    coverage_df = join_lookup(
        resolve_requests(requests_df),
        materialize(folder_totals_df, "folders"),
        keys=["folder"],
        salt_by=["request_id"],
        how="left",
    )
    totals = (
        F.when(F.col("status") == "ok", F.zeroifnull(name)).alias(name)
        for name in ("file_count", "total_bytes")
    )
    return coverage_df.select(
        "request_id", "status", "source_uri", "encoding_name", *totals
    )


def _is_valid_port(text: str) -> bool:
    port_match = re.fullmatch(_PORT_PATTERN, text)
    return port_match is not None and int(port_match[1]) <= MAX_PORT


def _build_storage_tree(location: str) -> FileTree:
    path = re.sub(r"\Afile:(//)?", "", location)
    if not re.match(r"[a-z][a-z0-9]*://", path):
        return FileTree(LocalTransport, os.path.abspath(path))
    file_system, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))
    return FileTree(partial(ObjectStoreTransport, file_system), root)
