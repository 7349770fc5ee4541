"""Output tables with atomic commits.

Spark's overwrite mode deletes existing files before writing, so an interrupted write loses the
table. Here each write goes to a new subdirectory and becomes visible only once a commit marker in
``_commits`` references it. Files are never deleted, so concurrent readers are unaffected; obsolete
directories are listed by :meth:`Table.superseded`. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from slabworks.operators.joins import skew_aware_join
from slabworks.operators.keyed import last_per_key
from slabworks.runtime import estimated_bytes
from slabworks.sources import files

TOMBSTONE_COLUMN = "_deleted"

_NUM_BUCKETS = 1024
_MARKERS_PER_FOLDER = 256


class _Commit(NamedTuple):
    folder: str
    kind: str
    label: str

    @property
    def number(self) -> int:
        return int(self.folder.partition("-")[0])


class Table:
    """A Parquet table stored under ``path``. If ``key`` is set, appends act as upserts.

    If ``looked_up_by`` is set, rows in each file are sorted by a hash bucket of that column.
    Selective lookups on it can then skip nearly all pages using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        looked_up_by: str = "",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._bucket = (
            f"int(pmod(xxhash64({looked_up_by}), {_NUM_BUCKETS}))"
            if looked_up_by
            else ""
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._newest_first())

    def has(self, label: str) -> bool:
        """Return whether any of the last ``_MARKERS_PER_FOLDER`` commits has this label."""
        return bool(self._labelled(label))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._commit(df, "whole", "")

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` and return the written rows. The cost is independent of the table's size.

        The write is skipped if the table already :meth:`has` the label, making replays idempotent.
        In a keyed table, a row with ``_deleted`` set to true is a tombstone that deletes its key.
        """
        if self.key and TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        existing_commits = label and self._labelled(label)
        written = (
            self._load_commits(existing_commits)
            if existing_commits
            else self._commit(df, "added", label)
        )
        return written.drop(TOMBSTONE_COLUMN)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching`` on its (key) columns."""
        active_commits = self._live()
        key = self._marker(active_commits[-1])["key"]
        predicate = "true"
        if matching is not None and self._bucket:
            (buckets,) = matching.selectExpr(f"collect_set({self._bucket})").first()
            predicate = f"_bucket IN ({', '.join(map(str, buckets or [-1]))})"

        def load_matching(commits: list[_Commit], *extra_columns) -> DataFrame:
            df = self._load_commits(commits, predicate, *extra_columns)
            if matching is None:
                return df
            spread_by = key or df.columns
            return skew_aware_join(
                df, matching, matching.columns, "left_semi", spread_by=spread_by
            )

        appends = [commit for commit in active_commits if commit.kind == "added"]
        if not key or not appends:
            return load_matching(active_commits)
        # Directory names start with the commit number, so file paths sort in commit order.
        changes = load_matching(appends, col("_metadata.file_path").alias("_file"))
        upserts = (
            last_per_key(changes, key, ["_file"])
            .filter(~col(TOMBSTONE_COLUMN))
            .drop("_file", TOMBSTONE_COLUMN)
        )
        if len(appends) == len(active_commits):
            return upserts
        base = load_matching(active_commits[:1])
        changed_keys = self._load_commits(appends, predicate).select(*key)
        join_condition = [base[name].eqNullSafe(changed_keys[name]) for name in key]
        return base.join(changed_keys, join_condition, "left_anti").unionByName(upserts)

    def compact(self) -> None:
        """Rewrite the table as a single directory of plain data files."""
        self.replace(self.read())

    def compact_if_due(self, after: int = 1) -> None:
        """Compact once at least ``after`` appends have grown the table by 25% or more.

        This threshold keeps the total rewrite cost proportional to the amount of data appended.
        """
        base_commit, *appends = self._live()
        if len(appends) >= after:
            appended_bytes, base_bytes = (
                estimated_bytes(self._load_commits(commits))
                for commits in (appends, [base_commit])
            )
            if 4 * appended_bytes >= base_bytes:
                self.compact()

    def folders(self) -> list[str]:
        """List the active data directories. Compact a keyed table before other tools read them."""
        return [f"{self.path}/{commit.folder}" for commit in self._live()]

    def superseded(self) -> list[str]:
        """List directories from replaced or abandoned writes, which the table's owner may delete."""
        active_dirs = [commit.folder for commit in self._live()]
        names = files.names_in(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name < active_dirs[-1] and name not in active_dirs
        ]

    def _save(self, df: DataFrame, data_dir: str) -> None:
        if self._bucket:
            df = df.withColumn("_bucket", expr(self._bucket)).sortWithinPartitions(
                "_bucket"
            )
            df.write.option("parquet.page.row.count.limit", 2_000).parquet(data_dir)
        else:
            df.write.parquet(data_dir)

    def _load(self, data_dirs: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*data_dirs)

    def _commit(self, df: DataFrame, kind: str, label: str) -> DataFrame:
        commit_number = next((commit.number + 1 for commit in self._newest_first()), 0)
        commit = _Commit(f"{commit_number:08d}-{uuid.uuid4().hex[:8]}", kind, label)
        data_dir = f"{self.path}/{commit.folder}"
        self._save(df, data_dir)
        marker = {"key": self.key, "schema": df.schema.jsonValue()}
        files.write_json(self.spark, self._marker_path(commit), marker)
        return self._load([data_dir], df.schema)

    def _newest_first(self) -> Iterator[_Commit]:
        """Yield commits newest first. Markers are sharded by number to avoid listing old ones."""
        for shard in reversed(files.names_in(self.spark, f"{self.path}/_commits")):
            for name in reversed(
                files.names_in(self.spark, f"{self.path}/_commits/{shard}")
            ):
                yield _Commit(*name.removesuffix(".json").split(".", 2))

    def _labelled(self, label: str) -> list[_Commit]:
        return [
            c
            for c in islice(self._newest_first(), _MARKERS_PER_FOLDER)
            if c.label == label
        ]

    def _live(self) -> list[_Commit]:
        active_commits = []
        for commit in self._newest_first():
            active_commits.append(commit)
            if commit.kind == "whole":
                break
        if not active_commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return active_commits[::-1]

    def _marker_path(self, commit: _Commit) -> str:
        shard = commit.number // _MARKERS_PER_FOLDER
        return f"{self.path}/_commits/part{shard:06d}/{'.'.join(commit)}.json"

    def _marker(self, commit: _Commit) -> dict:
        return files.read_json(self.spark, self._marker_path(commit))

    def _load_commits(
        self, commits: list[_Commit], predicate: str = "true", *extra_columns
    ) -> DataFrame:
        schema = StructType.fromJson(self._marker(commits[-1])["schema"])
        data_dirs = [f"{self.path}/{commit.folder}" for commit in commits]
        df = self._load(
            data_dirs, schema.add("_bucket", "integer") if self._bucket else schema
        )
        return df.filter(predicate).select("*", *extra_columns).drop("_bucket")
