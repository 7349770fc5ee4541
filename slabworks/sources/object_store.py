"""Object storage backed by a bucket or shared directory, with writes run on the executors."""

import os
import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slabworks.operators.rowwise import derive_columns
from slabworks.schemas import BYTES, INT, TEXT, struct_of

MAX_ATTEMPTS = 3

_OBJECT_STORE_TYPES = ("s3", "gcs", "abfs")
_REQUESTS_PER_TASK = 16


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and a path within it."""
    match = re.match(r"([a-z][a-z0-9+.-]*):(?=/)(?://([^/]*))?(.*)", uri, re.S)
    if match is None:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    scheme, authority, path = match.groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return filesystem, root.rstrip("/") + path


def _escape_path_segment(segment: str) -> str:
    is_unsafe = segment in ("", ".", "..") or segment.startswith("%") or "\0" in segment
    return f"%{quote(segment)}" if is_unsafe else segment


@dataclass(frozen=True)
class ObjectStore:
    """An object store whose objects are served under the public URL prefix ``link_base``."""

    system: fs.FileSystem
    root: str
    link_base: str

    @classmethod
    def at(cls, uri: str, link_base: str | None = None) -> "ObjectStore":
        """Create a store for a shared directory, or a bucket using each node's default credentials.

        A path without a scheme is treated as local, so pass user-supplied paths through
        ``runtime.resolve_shared_path`` first.
        """
        uri = uri.rstrip("/")
        return cls(*resolve_filesystem(uri), link_base or f"{uri}/")

    @classmethod
    def s3(
        cls,
        endpoint: str,
        bucket: str,
        access_key: str | None = None,
        secret_key: str | None = None,
        link_base: str | None = None,
    ) -> "ObjectStore":
        """Create an S3-compatible store. Links default to ``{endpoint}/{bucket}/{key}``.

        If no access keys are given, each executor uses its node's default AWS credentials.
        """
        endpoint = endpoint.rstrip("/")
        filesystem = fs.S3FileSystem(
            endpoint_override=endpoint, access_key=access_key, secret_key=secret_key
        )
        return cls(filesystem, bucket, link_base or f"{endpoint}/{bucket}/")

    @property
    def is_bucket(self) -> bool:
        """Whether this is a bucket, which unlike a directory allows any key and writes atomically."""
        return self.system.type_name in _OBJECT_STORE_TYPES

    @property
    def threads(self) -> int:
        """The number of concurrent requests per task."""
        return _REQUESTS_PER_TASK if self.is_bucket else 1

    def path(self, key: str) -> str:
        """Return the object's path. Keys are untrusted and are escaped to prevent path traversal."""
        return "/".join([self.root, *map(_escape_path_segment, key.split("/"))])

    def put(self, key: str, data: bytes) -> None:
        """Write an object atomically, overwriting any existing object with the same key."""
        path = self.path(key)
        if self.is_bucket:
            self._write(path, data)
            return
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
        self.system.create_dir(parent_dir)
        try:
            self._write(temp_path, data)
            self.system.move(temp_path, path)
        except OSError:
            if self.system.get_file_info(temp_path).is_file:
                self.system.delete_file(temp_path)
            raise

    def has(self, key: str) -> bool:
        """Return whether an object with this key exists."""
        return self.system.get_file_info(self.path(key)).is_file

    def get(self, key: str) -> bytes | None:
        """Return the object's bytes, or ``None`` if it does not exist."""
        try:
            with self.system.open_input_file(self.path(key)) as source:
                return source.read()
        except FileNotFoundError:
            return None

    def _write(self, path: str, data: bytes) -> None:
        with self.system.open_output_stream(path, compression=None) as sink:
            sink.write(data)


def put_objects(
    objects: DataFrame,
    store: ObjectStore,
    max_attempts: int = MAX_ATTEMPTS,
    overwrite: bool = True,
) -> DataFrame:
    """Write each row's ``content`` under its ``object_key``; add ``attempts`` and ``error_text``.

    Rows that fail every attempt are kept, with the last error. A row passes through with zero
    attempts if its content is null, or if its key exists and ``overwrite`` is false. The optional
    ``refusals`` column maps attempt numbers to injected errors, which fail without a write request.

    Writes run each time the result is evaluated, so materialize it before use. Task retries are
    idempotent: they write the same bytes to the same keys.
    """

    def put_with_retries(
        key: str, content: bytes | None, injected_errors: list[tuple[int, str]] | None
    ):
        if content is None:
            return 0, None
        errors_by_attempt = dict(injected_errors or ())
        last_error = None
        for attempt in range(1, max_attempts + 1):
            try:
                if not overwrite and store.has(key):
                    return 0, None
                if attempt in errors_by_attempt:
                    raise OSError(errors_by_attempt[attempt] or "")
                store.put(key, content)
                return attempt, None
            except OSError as exc:
                last_error = str(exc)
        return max_attempts, last_error

    if max_attempts < 1:
        raise ValueError("at least one try is needed")
    if "refusals" not in objects.columns:
        objects = objects.withColumn("refusals", lit(None).cast("map<int, string>"))
    return derive_columns(
        objects,
        put_with_retries,
        ["object_key", "content", "refusals"],
        struct_of(attempts=INT, error_text=TEXT),
        drop=["content", "refusals"],
        threads=store.threads,
    )


def get_objects(keys: DataFrame, store: ObjectStore) -> DataFrame:
    """Read the object for each ``object_key`` into a ``content`` column, null if it is missing."""
    return derive_columns(
        keys,
        lambda key: (store.get(key),),
        ["object_key"],
        struct_of(content=BYTES),
        threads=store.threads,
    )


def put_objects_or_raise(objects: DataFrame, store: ObjectStore) -> None:
    """Write all objects eagerly, and raise if any write fails after all retries."""
    error = put_objects(objects, store).agg(F.min("error_text")).first()[0]
    if error is not None:
        raise OSError(f"could not write to {store.root}: {error}")
