"""Clients that tasks use to list folders and read byte ranges, one per storage backend.

They raise `PermissionError` and `FileNotFoundError` for paths that a crawl should report and skip.
Any other error, such as a dropped connection, fails the task so that Spark retries it.
"""

import ftplib
import os
import posixpath
import stat
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyarrow import fs

TIMEOUT_SECONDS = 120

DirectoryEntry = tuple[str, int | None]


class Transport(AbstractContextManager, ABC):
    """Base class for an open connection to a storage backend."""

    @abstractmethod
    def entries(self, folder: str) -> Iterator[DirectoryEntry]:
        """Yield `(name, size)` for each file in `folder` and `(name, None)` for each subfolder."""

    @abstractmethod
    def file_size(self, path: str) -> int | None:
        """Return the size of `path` in bytes, or None if it is not a file."""

    @abstractmethod
    def read(self, path: str, start: int, length: int) -> bytes:
        """Read `length` bytes from offset `start`, returning fewer only at EOF."""

    def __exit__(self, *exc_info) -> None:
        """Do nothing by default, since most transports have no resources to close."""


class LocalTransport(Transport):
    """Transport for a file system mounted on every executor. Folder symlinks are not followed."""

    def entries(self, folder: str) -> Iterator[DirectoryEntry]:
        with os.scandir(folder) as dir_entries:
            for entry in dir_entries:
                if entry.is_dir(follow_symlinks=False):
                    yield entry.name, None
                elif entry.is_file():
                    yield entry.name, entry.stat().st_size

    def file_size(self, path: str) -> int | None:
        return os.path.getsize(path) if os.path.isfile(path) else None

    def read(self, path: str, start: int, length: int) -> bytes:
        with open(path, "rb") as file:
            file.seek(start)
            return file.read(length)


class ObjectStoreTransport(Transport):
    """Transport for S3, GCS, Azure or HDFS via Arrow, using the executors' credentials."""

    def __init__(self, store: fs.FileSystem):
        self._store = store

    def entries(self, folder: str) -> Iterator[DirectoryEntry]:
        for info in self._store.get_file_info(fs.FileSelector(folder)):
            yield info.base_name, info.size if info.is_file else None

    def file_size(self, path: str) -> int | None:
        info = self._store.get_file_info(path)
        return info.size if info.is_file else None

    def read(self, path: str, start: int, length: int) -> bytes:
        with self._store.open_input_file(path) as file:
            return file.read_at(length, start)


class FtpTransport(Transport):
    """FTP transport using passive mode and binary transfers."""

    def __init__(self, host: str, port: int, username: str, password: str):
        self._ftp = ftplib.FTP(timeout=TIMEOUT_SECONDS)
        self._ftp.connect(host, port)
        self._ftp.login(username, password)

    def entries(self, folder: str) -> Iterator[DirectoryEntry]:
        try:
            listing = list(self._ftp.mlsd(folder))
        except ftplib.error_perm:
            yield from self._entries_by_name(folder)
            return
        for name, facts in listing:
            entry_type = facts.get("type", "").lower()
            if entry_type == "dir":
                yield name, None
            elif entry_type == "file" and "size" in facts:
                yield name, int(facts["size"])
            elif entry_type == "file":
                yield name, self.file_size(posixpath.join(folder, name))

    def file_size(self, path: str) -> int | None:
        self._ftp.voidcmd("TYPE I")
        try:
            return self._ftp.size(path)
        except ftplib.error_perm:
            return None

    def read(self, path: str, start: int, length: int) -> bytes:
        self._ftp.voidcmd("TYPE I")
        with _translate_ftp_permission_error(path):
            data_socket = self._ftp.transfercmd(f"RETR {path}", rest=start or None)
        with data_socket, data_socket.makefile("rb") as stream:
            content = stream.read(length)
        try:
            self._ftp.voidresp()
        except (ftplib.error_temp, ftplib.error_perm):
            # A "transfer aborted" reply (4xx or 5xx) is expected when the range ends before EOF.
            # If the read reached neither the end of the range nor EOF, data was lost.
            if len(content) < length and start + len(content) != self.file_size(path):
                raise
        return content

    def __exit__(self, *exc_info) -> None:
        self._ftp.close()

    def _entries_by_name(self, folder: str) -> Iterator[DirectoryEntry]:
        """Fall back to NLST on servers without MLSD, treating entries with no size as folders."""
        with _translate_ftp_permission_error(folder):
            names = {posixpath.basename(path) for path in self._ftp.nlst(folder)}
        for name in sorted(names - {".", ".."}):
            yield name, self.file_size(posixpath.join(folder, name))


class SftpTransport(Transport):
    """SFTP transport. Requires the `sftp` extra and the host key in the executors' known_hosts."""

    def __init__(self, host: str, port: int, username: str, password: str):
        try:
            import paramiko
        except ImportError as error:
            raise ImportError(
                "SFTP needs paramiko on the executors: lakegauge[sftp]"
            ) from error
        self._ssh = paramiko.SSHClient()
        self._ssh.load_system_host_keys()
        self._ssh.connect(host, port, username, password, timeout=TIMEOUT_SECONDS)
        self._sftp = self._ssh.open_sftp()

    def entries(self, folder: str) -> Iterator[DirectoryEntry]:
        for entry in self._sftp.listdir_iter(folder):
            entry_type = stat.S_IFMT(entry.st_mode)
            if entry_type in (stat.S_IFREG, stat.S_IFDIR):
                yield entry.filename, (
                    entry.st_size if entry_type == stat.S_IFREG else None
                )

    def file_size(self, path: str) -> int | None:
        file_stat = self._sftp.stat(path)
        return file_stat.st_size if stat.S_ISREG(file_stat.st_mode) else None

    def read(self, path: str, start: int, length: int) -> bytes:
        with self._sftp.open(path, "rb") as file:
            length = min(length, file.stat().st_size - start)
            # readv pipelines its requests, whereas read waits for a round trip every 32 KB.
            return b"".join(file.readv([(start, length)])) if length > 0 else b""

    def __exit__(self, *exc_info) -> None:
        self._ssh.close()


@contextmanager
def _translate_ftp_permission_error(path: str) -> Iterator[None]:
    try:
        yield
    except ftplib.error_perm as error:
        raise PermissionError(path) from error
