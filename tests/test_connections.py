"""Tests for connections and transports, using fake clients instead of real servers.

All hosts and credentials are dummy values.
"""

import ftplib
import io
import os
import sys
from contextlib import AbstractContextManager
from functools import partial
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyarrow import fs
from pyspark import cloudpickle

from lakegauge import Connection
from lakegauge.plans.profile_crawl import crawl_profiles
from lakegauge.sources import tasks
from lakegauge.sources.connection import REMOTE_TRANSPORTS
from lakegauge.sources.transports import ObjectStoreTransport
from lakegauge.sources.tree import FileTree
from tests.brute_force import raw
from tests.helpers import assert_same_rows, read_documents, write_tree

LOGIN = {
    "host": "files.invalid",
    "port": "021",
    "username": "crawler",
    "password": "made-up-secret",
}
FILES = {"s/t/a.csv": "a,b\n1,2\n", "top.txt": "", "s/locked/b.csv": "x\n"}


def raise_if_locked(folder, error):
    if folder.endswith("locked"):
        raise error


class FakeChannel(AbstractContextManager):
    def __init__(self, content):
        self.makefile = lambda mode: io.BytesIO(content)

    def __exit__(self, *exc_info):
        pass


class FakeLegacyFtp:
    """Fake FTP client backed by local files, with no support for MLSD or ending transfers early."""

    def __init__(self, timeout):
        self.voidcmd = self.close = lambda *args: None

    def connect(self, host, port):
        assert (host, port) == ("files.invalid", 21)

    def login(self, username, password):
        assert (username, password) == ("crawler", "made-up-secret")

    def mlsd(self, folder):
        raise ftplib.error_perm("500 Unknown command")

    def nlst(self, folder):
        raise_if_locked(folder, ftplib.error_perm("550 Permission denied"))
        return [".", *(f"{folder}/{name}" for name in os.listdir(folder))]

    def size(self, path):
        if not os.path.isfile(path):
            raise ftplib.error_perm("550 Not a file")
        return os.path.getsize(path)

    def transfercmd(self, command, rest):
        with open(command.removeprefix("RETR "), "rb") as file:
            return FakeChannel(file.read()[rest:])

    def voidresp(self):
        raise ftplib.error_temp("426 Transfer aborted")


class FakeMlsdFtp(FakeLegacyFtp):
    def mlsd(self, folder):
        raise_if_locked(folder, ftplib.error_perm("550 Permission denied"))
        yield ".", {"type": "cdir"}
        for entry in os.scandir(folder):
            entry_type = "dir" if entry.is_dir() else "file"
            yield entry.name, {"type": entry_type, "size": str(entry.stat().st_size)}


class FakeSizelessFtp(FakeMlsdFtp):
    """Fake FTP client that omits MLSD sizes and raises a permanent error on aborted transfers."""

    def mlsd(self, folder):
        return [(name, {"type": facts["type"]}) for name, facts in super().mlsd(folder)]

    def voidresp(self):
        raise ftplib.error_perm("550 Connection closed")


class FakeSftpFile(io.FileIO):
    def stat(self):
        return os.stat(self.name)

    def readv(self, ranges):
        return (os.pread(self.fileno(), length, start) for start, length in ranges)


class FakeSshClient:
    def __init__(self):
        self.load_system_host_keys = self.close = lambda: None

    def connect(self, *args, timeout):
        assert args == ("files.invalid", 21, "crawler", "made-up-secret")

    def open_sftp(self):
        return SimpleNamespace(
            listdir_iter=self.entries, stat=os.stat, open=FakeSftpFile
        )

    def entries(self, folder):
        raise_if_locked(folder, PermissionError(folder))
        for entry in os.scandir(folder):
            stat = entry.stat()
            yield SimpleNamespace(
                filename=entry.name, st_mode=stat.st_mode, st_size=stat.st_size
            )


def list_and_read_files(tree):
    with tree.connect() as transport:
        listing = tasks.walk(transport, tree.root, [{"file_path": ""}], budget=99)
        results_by_path = {
            row["file_path"]: row.get("problem") or row["size_bytes"] for row in listing
        }
        return results_by_path, transport.read(f"{tree.root}/s/t/a.csv", 2, 3)


@pytest.mark.parametrize(
    ("kind", "ftp"),
    [
        ("FTP", FakeLegacyFtp),
        ("FTP", FakeMlsdFtp),
        ("FTP", FakeSizelessFtp),
        ("SFTP", None),
    ],
)
def test_remote_transports_list_and_read_ranges(monkeypatch, tmp_path, kind, ftp):
    monkeypatch.setattr(ftplib, "FTP", ftp)
    monkeypatch.setitem(
        sys.modules, "paramiko", SimpleNamespace(SSHClient=FakeSshClient)
    )
    tree = Connection(kind, write_tree(tmp_path, FILES), **LOGIN).tree()
    assert list_and_read_files(tree) == (
        {"s/t/a.csv": 8, "top.txt": 0, "s/locked": "denied"},
        b"b\n1",
    )


def test_truncated_transfer_raises(monkeypatch, tmp_path):
    monkeypatch.setattr(
        FakeLegacyFtp, "transfercmd", lambda *_, rest: FakeChannel(b"a")
    )
    monkeypatch.setattr(ftplib, "FTP", FakeLegacyFtp)
    with pytest.raises(ftplib.error_temp):
        list_and_read_files(
            Connection("FTP", write_tree(tmp_path, FILES), **LOGIN).tree()
        )


@pytest.mark.parametrize("kind", ["FTP", "SFTP"])
def test_remote_crawl_fetches_each_block_once(
    spark, monkeypatch, tmp_path, output, kind
):
    log_path = tmp_path / "reads"

    class LoggingTransport(REMOTE_TRANSPORTS[kind]):
        def __init__(self, *args):
            paramiko = SimpleNamespace(SSHClient=FakeSshClient)
            with patch("ftplib.FTP", FakeSizelessFtp), patch.dict(
                sys.modules, paramiko=paramiko
            ):
                super().__init__(*args)

        def read(self, path, start, length):
            with open(log_path, "a") as log_file:
                log_file.write(f"{os.path.basename(path)} {start}\n")
            return super().read(path, start, length)

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    monkeypatch.setitem(REMOTE_TRANSPORTS, kind, LoggingTransport)
    csv_body = "".join(f'{i},"José\nline {i % 7}"\n' for i in range(40_000))
    files = {
        "s/t/a.csv": b"a,b\n1,2\n",
        "s/t/long.csv": f"id,note\n{csv_body}".encode("latin-1"),
    }
    root = write_tree(tmp_path / "lake", files | {"s/locked/b.csv": "x\n"})
    profiles = crawl_profiles(spark, Connection(kind, root, **LOGIN), output)

    assert_same_rows(profiles, raw.profile_rows(files, "latin-1"))
    assert read_documents(f"{output}/rejects") == [
        {"file_path": "s/locked", "status": "denied"}
    ]
    reads = log_path.read_text().splitlines()
    assert len(reads) == len(set(reads)) == 5


def test_object_stores_list_and_read_ranges(tmp_path):
    tree = FileTree(
        partial(ObjectStoreTransport, fs.LocalFileSystem()), write_tree(tmp_path, FILES)
    )
    assert list_and_read_files(tree) == (
        {path: len(FILES[path]) for path in FILES},
        b"b\n1",
    )


@pytest.mark.parametrize("kind", ["ftp", "S3", "", None])
def test_rejects_unknown_connection_types(kind):
    with pytest.raises(ValueError, match="^Invalid connection type$"):
        Connection(kind, "/lake", **LOGIN)


@pytest.mark.parametrize(
    "fault",
    [
        {"host": None},
        {"password": None},
        {"port": 0},
        {"port": "65536"},
        {"port": "２1"},
    ],
)
def test_remote_connection_rejects_missing_or_invalid_settings(fault):
    with pytest.raises(ValueError, match="Incomplete connection"):
        Connection("FTP", "/lake", **LOGIN | fault)


def test_connection_from_request_omits_credentials_from_repr():
    request = {
        "connectionType": "SFTP",
        "filePath": "/lake",
        "metadataFilePath": "/m.csv",
        **LOGIN,
    }
    connection = Connection.from_request(request)
    assert connection == Connection("SFTP", "/lake", "/m.csv", **LOGIN)
    repr_text = repr(connection) + repr(connection.tree())
    assert "made-up-secret" not in repr_text and "crawler" not in repr_text


def test_task_count_is_capped_by_max_connections(spark):
    tree = Connection("FTP", "/lake", **LOGIN, max_connections=3).tree()
    assert tree.tasks_for(spark, total_bytes=10**12) == 3
