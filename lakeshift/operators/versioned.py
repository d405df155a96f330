"""Versioned tables with snapshots, branches and tags, kept as ordinary Parquet folders.

Each write of a table is a snapshot.  A snapshot stores only what it adds
(``rows``: the user columns plus the row identity ``_origin, _row``) and the
identities it removes (``removed``); a full snapshot (the first one, a
compaction, an expiry rewrite) stores the whole state.  Reading a snapshot
unions the ``rows`` of its lineage (the parent chain back to the nearest full
snapshot) and anti-joins the lineage's removals on the row identity, so only
the folders of that lineage are ever listed.

Two small metadata tables record the history, one Parquet file per commit:

* ``snapshots``: table, snapshot_id, parent_id, committed_at, operation,
  is_full, rows_path, removed_path, added_rows, removed_rows, total_rows,
  expired, version (a later version of a snapshot's record supersedes it),
* ``refs``: seq, ref, kind ('branch' or 'tag'), table, snapshot_id,
  made_current_at: every move of a ref, in order.

Data is written first, then the snapshot record, then the ref move, so a
failed write is on no ref and is never read.  Only metadata (a row per commit)
reaches the driver; table data stays in Spark.  One writer at a time.
"""

from __future__ import annotations

import contextlib
import datetime
import json
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

MAIN = "main"
ROW_ID = ["_origin", "_row"]
UTC = datetime.timezone.utc


def as_utc(ts: datetime.datetime) -> datetime.datetime:
    """An aware UTC time; a naive one is taken as UTC."""
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def _collected(ts: datetime.datetime | None) -> datetime.datetime | None:
    """A collected timestamp (naive, in the driver's local time) as aware UTC."""
    return None if ts is None else ts.astimezone(UTC)


SNAPSHOT_SCHEMA = (
    "table string, snapshot_id bigint, parent_id bigint, committed_at timestamp, operation string, "
    "is_full boolean, rows_path string, removed_path string, added_rows bigint, removed_rows bigint, "
    "total_rows bigint, expired boolean, version bigint"
)
REF_SCHEMA = "seq bigint, ref string, kind string, table string, snapshot_id bigint, made_current_at timestamp"
TABLE_SCHEMA = "table string, schema string"


class VersionError(Exception):
    """An unknown ref, table or snapshot, or a refused write."""


class MergeConflict(VersionError):
    """Both refs changed the same table since their common ancestor."""


@dataclass
class Snapshot:
    table: str
    snapshot_id: int
    parent_id: int | None
    committed_at: datetime.datetime
    operation: str
    is_full: bool
    rows_path: str | None
    removed_path: str | None
    added_rows: int
    removed_rows: int
    total_rows: int
    expired: bool
    version: int


class VersionedCatalog:
    """Tables, snapshots and refs under one root folder (any path Spark can write)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._snapshots: list[Snapshot] | None = None
        self._refs: list[dict] | None = None
        self._tables: dict[str, StructType] | None = None
        self._pending: dict[str, list] | None = None

    @contextlib.contextmanager
    def transaction(self):
        """Group commits: their snapshot records and ref moves are written as one
        file each when the block ends, so readers see all or none of them."""
        self._load()
        if self._pending is not None:
            yield self
            return
        self._pending = {"snapshots": [], "refs": []}
        try:
            yield self
            pending, self._pending = self._pending, None
            self._append_meta("snapshots", SNAPSHOT_SCHEMA, pending["snapshots"])
            self._append_meta("refs", REF_SCHEMA, pending["refs"])
        except BaseException:
            self._pending = None
            self._snapshots = None
            self._load()
            raise

    # -- metadata -----------------------------------------------------------

    def _meta_path(self, name: str) -> str:
        return f"{self.root}/_meta/{name}"

    def _read_meta(self, name: str, schema: str) -> list:
        try:
            return self.spark.read.schema(schema).parquet(self._meta_path(name)).collect()
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return []
            raise

    def _load(self) -> None:
        if self._snapshots is not None:
            return
        latest: dict[tuple[str, int], Snapshot] = {}
        for r in self._read_meta("snapshots", SNAPSHOT_SCHEMA):
            s = Snapshot(**{**r.asDict(), "committed_at": _collected(r.committed_at)})
            k = (s.table, s.snapshot_id)
            if k not in latest or latest[k].version < s.version:
                latest[k] = s
        self._snapshots = list(latest.values())
        self._refs = sorted(
            ({**r.asDict(), "made_current_at": _collected(r.made_current_at)} for r in self._read_meta("refs", REF_SCHEMA)),
            key=lambda r: r["seq"],
        )
        self._tables = {
            r.table: StructType.fromJson(json.loads(r.schema))
            for r in self._read_meta("tables", TABLE_SCHEMA)
        }

    def _append_meta(self, name: str, schema: str, rows: list[dict]) -> None:
        if self._pending is not None and name in self._pending:
            self._pending[name].extend(rows)
            return
        if rows:
            df = self.spark.createDataFrame([tuple(r.values()) for r in rows], schema)
            df.coalesce(1).write.mode("append").parquet(self._meta_path(name))

    def _commit_snapshot(self, s: Snapshot) -> None:
        self._append_meta("snapshots", SNAPSHOT_SCHEMA, [s.__dict__])
        self._snapshots = [x for x in self._snapshots if (x.table, x.snapshot_id) != (s.table, s.snapshot_id)] + [s]

    def _move_refs(self, moves: list[tuple[str, str, str, int | None]], at: datetime.datetime) -> None:
        """Record ref moves (ref, kind, table, snapshot) as one commit."""
        at = as_utc(at)
        seq = max((r["seq"] for r in self._refs), default=0)
        rows = []
        for i, (ref, kind, table, sid) in enumerate(moves, start=1):
            rows.append(
                {"seq": seq + i, "ref": ref, "kind": kind, "table": table, "snapshot_id": sid, "made_current_at": at}
            )
        self._append_meta("refs", REF_SCHEMA, rows)
        self._refs.extend(rows)

    def snapshot(self, table: str, snapshot_id: int) -> Snapshot:
        self._load()
        for s in self._snapshots:
            if s.table == table and s.snapshot_id == snapshot_id:
                return s
        raise VersionError(f"table {table} has no snapshot {snapshot_id}")

    def ref_kind(self, ref: str) -> str | None:
        self._load()
        kinds = {r["kind"] for r in self._refs if r["ref"] == ref}
        return kinds.pop() if kinds else None

    def head(self, table: str, ref: str = MAIN) -> int | None:
        """The snapshot a ref points at for a table (None: empty table on that ref)."""
        self._load()
        if table not in self._tables:
            raise VersionError(f"no table {table}")
        if ref != MAIN and self.ref_kind(ref) is None:
            raise VersionError(f"no ref {ref}")
        moves = [r for r in self._refs if r["ref"] == ref and r["table"] == table]
        return moves[-1]["snapshot_id"] if moves else None

    def parent_chain(self, table: str, snapshot_id: int | None) -> list[int]:
        """The snapshot and its ancestors, nearest first."""
        self._load()
        parents = {s.snapshot_id: s.parent_id for s in self._snapshots if s.table == table}
        chain = []
        while snapshot_id is not None:
            chain.append(snapshot_id)
            snapshot_id = parents.get(snapshot_id)
        return chain

    def _lineage(self, table: str, snapshot_id: int) -> list[Snapshot]:
        out = []
        for sid in self.parent_chain(table, snapshot_id):
            s = self.snapshot(table, sid)
            out.append(s)
            if s.is_full:
                break
        return out

    # -- tables and reads ---------------------------------------------------

    def create_table(self, table: str, schema: StructType | str, if_not_exists: bool = True) -> None:
        self._load()
        if table in self._tables:
            if if_not_exists:
                return
            raise VersionError(f"table {table} exists")
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        self._append_meta("tables", TABLE_SCHEMA, [{"table": table, "schema": schema.json()}])
        self._tables[table] = schema

    def tables(self) -> list[str]:
        self._load()
        return sorted(self._tables)

    def schema(self, table: str) -> StructType:
        self._load()
        return self._tables[table]

    def _stored_schema(self, table: str) -> StructType:
        return StructType(list(self.schema(table).fields)).add("_origin", LongType()).add("_row", LongType())

    def _read_with_ids(self, table: str, snapshot_id: int | None) -> DataFrame:
        if snapshot_id is None:
            return self.spark.createDataFrame([], self._stored_schema(table))
        s = self.snapshot(table, snapshot_id)
        if s.expired:
            raise VersionError(f"snapshot {snapshot_id} of {table} has expired")
        lineage = self._lineage(table, snapshot_id)
        rows = self.spark.read.schema(self._stored_schema(table)).parquet(*[x.rows_path for x in lineage if x.rows_path])
        removed = [x.removed_path for x in lineage if x.removed_path]
        if removed:
            gone = self.spark.read.schema("_origin bigint, _row bigint").parquet(*removed)
            rows = rows.join(gone, ROW_ID, "left_anti")
        return rows

    def read(self, table: str, ref: str = MAIN, snapshot_id: int | None = None) -> DataFrame:
        """A table on a ref, or exactly as of one snapshot."""
        sid = snapshot_id if snapshot_id is not None else self.head(table, ref)
        return self._read_with_ids(table, sid).select(*self.schema(table).fieldNames())

    def snapshot_as_of(self, table: str, ts: datetime.datetime, ref: str = MAIN) -> int:
        """The snapshot last made current on ``ref`` at or before ``ts``."""
        self.head(table, ref)
        ts = as_utc(ts)
        moves = [r for r in self._refs if r["ref"] == ref and r["table"] == table and r["made_current_at"] <= ts]
        if not moves or moves[-1]["snapshot_id"] is None:
            raise VersionError(f"{table} on {ref} has no snapshot at or before {ts}")
        return moves[-1]["snapshot_id"]

    def read_as_of(self, table: str, ts: datetime.datetime, ref: str = MAIN) -> DataFrame:
        return self.read(table, snapshot_id=self.snapshot_as_of(table, ts, ref))

    # -- writes -------------------------------------------------------------

    def _writable(self, ref: str) -> None:
        if self.ref_kind(ref) == "tag":
            raise VersionError(f"{ref} is a tag; tags are read-only")
        if ref != MAIN and self.ref_kind(ref) is None:
            raise VersionError(f"no ref {ref}")

    def _new_id(self, table: str) -> int:
        return max((s.snapshot_id for s in self._snapshots if s.table == table), default=0) + 1

    def _data_path(self, table: str, kind: str, sid: int) -> str:
        return f"{self.root}/{table}/{kind}/s{sid}-{uuid.uuid4().hex[:8]}"

    def _write_rows(self, df: DataFrame, path: str, origin: int, count: bool = True) -> int | None:
        df.select("*", F.lit(origin).cast("bigint").alias("_origin"), F.monotonically_increasing_id().alias("_row")).write.parquet(path)
        return self.spark.read.parquet(path).count() if count else None

    def _commit(
        self, table: str, ref: str, at: datetime.datetime, op: str, sid: int, rows_path, removed_path,
        added: int, removed: int, is_full: bool,
    ) -> int:
        parent = self.head(table, ref)
        total = added if is_full else (self.snapshot(table, parent).total_rows if parent else 0) + added - removed
        s = Snapshot(table, sid, parent, as_utc(at), op, is_full or parent is None, rows_path, removed_path, added, removed, total, False, 1)
        self._commit_snapshot(s)
        self._move_refs([(ref, "branch", table, sid)], at)
        return sid

    def append(self, table: str, df: DataFrame, at: datetime.datetime, ref: str = MAIN) -> int:
        """Append rows, cast to the table schema by position, as one new snapshot."""
        self._load()
        self._writable(ref)
        schema = self.schema(table)
        if len(df.columns) != len(schema.fields):
            raise VersionError(f"{table} has {len(schema.fields)} columns, not {len(df.columns)}")
        cast = df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
        sid = self._new_id(table)
        path = self._data_path(table, "rows", sid)
        added = self._write_rows(cast, path, sid)
        return self._commit(table, ref, at, "append", sid, path, None, added, 0, False)

    def commit_changes(
        self, table: str, added: DataFrame, removed_ids: DataFrame, at: datetime.datetime, ref: str = MAIN,
        operation: str = "overwrite", counts: tuple[int, int] | None = None,
    ) -> int:
        """One snapshot that removes rows by identity and adds new rows.

        ``removed_ids`` holds ``_origin, _row`` of current rows (from
        ``read_with_ids``); ``added`` has the table's columns.  ``counts``
        (added, removed), when the caller knows them, saves counting the
        written files.
        """
        self._load()
        self._writable(ref)
        sid = self._new_id(table)
        removed_path = self._data_path(table, "removed", sid)
        removed_ids.select(*ROW_ID).write.parquet(removed_path)
        rows_path = self._data_path(table, "rows", sid)
        fields = self.schema(table).fieldNames()
        if counts is None:
            n_removed = self.spark.read.parquet(removed_path).count()
            n_added = self._write_rows(added.select(*fields), rows_path, sid)
        else:
            n_added, n_removed = counts
            self._write_rows(added.select(*fields), rows_path, sid, count=False)
        return self._commit(table, ref, at, operation, sid, rows_path, removed_path, n_added, n_removed, False)

    def read_with_ids(self, table: str, ref: str = MAIN) -> DataFrame:
        """The ref's current rows with their identities ``_origin, _row``."""
        return self._read_with_ids(table, self.head(table, ref))

    def update(self, table: str, assignments: dict[str, Column], where: Column, at: datetime.datetime, ref: str = MAIN) -> int:
        """``UPDATE table SET ... WHERE ...`` as a new snapshot; a NULL predicate matches nothing."""
        self._load()
        self._writable(ref)
        hit = self._read_with_ids(table, self.head(table, ref)).filter(F.coalesce(where, F.lit(False)))
        staged = self._data_path(table, "staged", self._new_id(table))
        hit.write.parquet(staged)
        hit = self.spark.read.parquet(staged)
        types = {f.name: f.dataType for f in self.schema(table).fields}
        if unknown := set(assignments) - set(types):
            raise VersionError(f"{table} has no column {', '.join(sorted(unknown))}")
        changed = hit.drop(*ROW_ID).withColumns({c: value.cast(types[c]) for c, value in assignments.items()})
        sid = self.commit_changes(table, changed, hit, at, ref)
        self._delete(staged)
        return sid

    def replace(self, table: str, df: DataFrame, at: datetime.datetime, ref: str = MAIN) -> int:
        """A new full snapshot holding exactly ``df``."""
        self._load()
        self._writable(ref)
        sid = self._new_id(table)
        path = self._data_path(table, "rows", sid)
        added = self._write_rows(df.select(*self.schema(table).fieldNames()), path, sid)
        return self._commit(table, ref, at, "replace", sid, path, None, added, 0, True)

    def compact(self, table: str, at: datetime.datetime, ref: str = MAIN, target_file_bytes: int = 128 << 20) -> int:
        """Rewrite the ref's current state as few large files, a new full snapshot.

        Row identities are kept, so later removals still match.  The file
        count is the input size over ``target_file_bytes``.
        """
        self._load()
        self._writable(ref)
        head = self.head(table, ref)
        current = self._read_with_ids(table, head)
        size = sum(self._bytes(x.rows_path) for x in self._lineage(table, head) if x.rows_path) if head else 0
        files = max(1, math.ceil(size / target_file_bytes))
        sid = self._new_id(table)
        path = self._data_path(table, "rows", sid)
        current.repartition(files).write.parquet(path)
        added = self.spark.read.parquet(path).count()
        return self._commit(table, ref, at, "replace", sid, path, None, added, 0, True)

    # -- refs ---------------------------------------------------------------

    def _fork(self, name: str, kind: str, source: str, at: datetime.datetime) -> None:
        self._load()
        if self.ref_kind(name) is not None or name == MAIN:
            raise VersionError(f"ref {name} exists")
        self._move_refs([(name, kind, t, self.head(t, source)) for t in self.tables()], at)

    def create_branch(self, name: str, at: datetime.datetime, source: str = MAIN) -> None:
        """Fork every table at the source ref's heads; no data is copied."""
        self._fork(name, "branch", source, at)

    def create_tag(self, name: str, at: datetime.datetime, source: str = MAIN) -> None:
        """Name the source ref's current state of every table; writes to it are refused."""
        self._fork(name, "tag", source, at)

    def merge_base(self, table: str, a: str, b: str) -> int | None:
        """Nearest common ancestor of two refs' heads (heads included)."""
        on_b = set(self.parent_chain(table, self.head(table, b)))
        for sid in self.parent_chain(table, self.head(table, a)):
            if sid in on_b:
                return sid
        return None

    def merge(self, source: str, at: datetime.datetime, target: str = MAIN) -> list[str]:
        """Bring ``source``'s changes into ``target``; returns the tables that moved.

        Per table: if only the source moved since the base, the target takes
        the source's head; if only the target moved, it stays; if both moved,
        the whole merge fails and nothing changes.  All moves are one commit,
        and a repeated merge finds nothing to move.
        """
        self._load()
        self._writable(target)
        moves = []
        for t in self.tables():
            src, tgt = self.head(t, source), self.head(t, target)
            if src == tgt:
                continue
            base = self.merge_base(t, source, target)
            if tgt == base:
                moves.append((target, "branch", t, src))
            elif src != base:
                raise MergeConflict(f"{t} changed on both {source} and {target}")
        if moves:
            self._move_refs(moves, at)
        return [m[2] for m in moves]

    # -- inspection ---------------------------------------------------------

    def _stored_meta(self, name: str, schema: str) -> DataFrame:
        """A metadata table as stored, empty before the first commit."""
        self._load()
        if not (self._snapshots if name == "snapshots" else self._refs):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._meta_path(name))

    def snapshots(self, table: str) -> DataFrame:
        records = self._stored_meta("snapshots", SNAPSHOT_SCHEMA).where(F.col("table") == table)
        latest = records.groupBy("snapshot_id").agg(F.max_by(F.struct(*records.columns), "version").alias("s"))
        return latest.select("s.snapshot_id", "s.parent_id", "s.committed_at", "s.operation", "s.total_rows")

    def history(self, table: str, ref: str = MAIN) -> DataFrame:
        moves = self._stored_meta("refs", REF_SCHEMA).where((F.col("table") == table) & (F.col("ref") == ref))
        current = F.coalesce(F.col("snapshot_id").isin(self.parent_chain(table, self.head(table, ref))), F.lit(False))
        return moves.select("made_current_at", "snapshot_id", current.alias("is_current_ancestor"))

    def _changes(self, table: str, snapshot_id: int | None, base: int | None) -> tuple[DataFrame, DataFrame] | None:
        """(rows added, identities removed) since an ancestor; None if the state was rewritten as a whole in between."""
        chain = self.parent_chain(table, snapshot_id)
        since = [self.snapshot(table, s) for s in (chain[: chain.index(base)] if base is not None else chain)]
        if any(s.is_full and s.parent_id is not None for s in since):
            return None
        removed_paths = [s.removed_path for s in since if s.removed_path]
        removed = self.spark.createDataFrame([], "_origin bigint, _row bigint")
        if removed_paths:
            removed = self.spark.read.schema("_origin bigint, _row bigint").parquet(*removed_paths)
        added_paths = [s.rows_path for s in since if s.rows_path]
        added = self.spark.createDataFrame([], self._stored_schema(table))
        if added_paths:
            added = self.spark.read.schema(self._stored_schema(table)).parquet(*added_paths).join(removed, ROW_ID, "left_anti")
        return added, removed

    def _rows_at(self, table: str, base: int | None, ids: DataFrame) -> DataFrame:
        """Rows of a snapshot by identity; only folders that can hold them are read."""
        origins = {r[0] for r in ids.select("_origin").distinct().collect()}
        lineage = self._lineage(table, base) if base is not None and origins else []
        paths = [s.rows_path for s in lineage if s.rows_path and (s.is_full or s.snapshot_id in origins)]
        if not paths:
            return self.spark.createDataFrame([], self._stored_schema(table))
        return self.spark.read.schema(self._stored_schema(table)).parquet(*paths).join(ids, ROW_ID, "left_semi")

    def diff(self, table: str, a: str, b: str) -> DataFrame:
        """How two refs differ, row by row, as in ``diff`` below; rows that neither changed since they parted are not read."""
        base = self.merge_base(table, a, b)
        changed = [self._changes(table, self.head(table, ref), base) for ref in (a, b)]
        if None in changed:
            return diff(self.read(table, a), self.read(table, b), a, b)
        (added_a, removed_a), (added_b, removed_b) = changed
        # What only one side removed is still on the other side.
        on_a = added_a.unionByName(self._rows_at(table, base, removed_b.join(removed_a, ROW_ID, "left_anti")))
        on_b = added_b.unionByName(self._rows_at(table, base, removed_a.join(removed_b, ROW_ID, "left_anti")))
        return diff(on_a.drop(*ROW_ID), on_b.drop(*ROW_ID), a, b)

    def lineage(self, table: str) -> DataFrame:
        self._load()
        rows = [
            (s.snapshot_id, a, d)
            for s in self._snapshots
            if s.table == table
            for d, a in enumerate(self.parent_chain(table, s.snapshot_id))
        ]
        return self.spark.createDataFrame(rows, "snapshot_id bigint, ancestor_id bigint, depth int")

    def ref_heads(self) -> dict[tuple[str, str], int | None]:
        """(ref, table) -> head snapshot, for every ref."""
        self._load()
        heads = {}
        for r in self._refs:
            heads[(r["ref"], r["table"])] = r["snapshot_id"]
        return heads

    # -- maintenance --------------------------------------------------------

    def expire_snapshots(self, table: str, older_than: datetime.datetime, retain_last: int = 1) -> list[int]:
        """Expire snapshots committed before ``older_than``, keeping the newest
        ``retain_last`` and every ref head; returns the expired ids.

        The oldest survivor above an expired snapshot is first rewritten as a
        full state, with row identities kept, into a new folder, and its record
        swapped to that folder; later survivors build on it.  Only then are the
        folders that no surviving snapshot needs deleted.
        Parent links stay, so merge bases are still found.
        """
        self._load()
        older_than = as_utc(older_than)
        mine = sorted((s for s in self._snapshots if s.table == table), key=lambda s: (s.committed_at, s.snapshot_id))
        keep = {s.snapshot_id for s in mine[-retain_last:]} if retain_last > 0 else set()
        keep |= {sid for (ref, t), sid in self.ref_heads().items() if t == table and sid is not None}
        doomed = [s for s in mine if s.committed_at < older_than and s.snapshot_id not in keep and not s.expired]
        doomed_ids = {s.snapshot_id for s in doomed}
        if not doomed:
            return []
        rewrites = []
        for s in mine:
            if s.expired or s.snapshot_id in doomed_ids:
                continue
            if any(x.snapshot_id in doomed_ids for x in self._lineage(table, s.snapshot_id)[1:]):
                path = self._data_path(table, "rows", s.snapshot_id)
                self._read_with_ids(table, s.snapshot_id).write.parquet(path)
                rewrites.append(s)
                self._commit_snapshot(
                    Snapshot(**{**s.__dict__, "is_full": True, "rows_path": path, "removed_path": None, "version": s.version + 1})
                )
        still_needed = set()
        for s in doomed:
            self._commit_snapshot(Snapshot(**{**s.__dict__, "expired": True, "version": s.version + 1}))
        for s in self._snapshots:
            if s.table == table and not s.expired:
                still_needed.update(p for p in (s.rows_path, s.removed_path) if p)
        old_paths = {p for s in rewrites for p in (s.rows_path, s.removed_path) if p}
        old_paths |= {p for s in doomed for p in (s.rows_path, s.removed_path) if p}
        for p in old_paths - still_needed:
            self._delete(p)
        return sorted(doomed_ids)

    def staging_root(self) -> str:
        """A folder for intermediate results of one write; removed by ``clear_staging``."""
        return f"{self.root}/_staging"

    def clear_staging(self) -> None:
        self._delete(self.staging_root())

    def _fs(self, path: str):
        hpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _bytes(self, path: str) -> int:
        """Stored bytes under a data folder, from the file system's listing alone."""
        hpath, fs = self._fs(path)
        return fs.getContentSummary(hpath).getLength()

    def _delete(self, path: str) -> None:
        """Delete a data folder this catalog wrote (never anything outside its root)."""
        if not path.startswith(self.root + "/"):
            raise VersionError(f"refusing to delete {path} outside {self.root}")
        hpath, fs = self._fs(path)
        fs.delete(hpath, True)


def diff(a: DataFrame, b: DataFrame, a_name: str, b_name: str) -> DataFrame:
    """Rows of ``a`` beyond their count in ``b`` (side ``only_<a_name>``) and the reverse.

    Columns compare null-safely and repeats count, as in ``EXCEPT ALL``.
    """
    return (
        a.exceptAll(b)
        .select(F.lit(f"only_{a_name}").alias("side"), "*")
        .unionByName(b.exceptAll(a).select(F.lit(f"only_{b_name}").alias("side"), "*"))
    )

