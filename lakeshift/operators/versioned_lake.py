"""Partitioned lake tables of a change feed that keep every past state.

Each delivery of changes adds one folder to every table, partitioned like the
table, and never touches a file written before.  A folder holds, for each id
whose state the delivery changed, the new row with the position of its last
change (``lsn``, ``offset``, ``timestamp``) and its ``op``: a deleted id stays
as an 'd' row in the partition where it was, and an id that moves to another
partition leaves an 'm' row behind.  So the newest row of an id within a
partition tells whether the id lives there, and a read of one year needs that
year's folders only.

The history is an ordinary Parquet table, ``versions``, with one row for each
commit: the branch or tag it belongs to, the folders that make up every table,
oldest first, and the deliveries applied so far.  One row covers all tables, so
a delivery, a fork, a merge or a rollback shows in all of them or in none.  A
rollback is a new row with an earlier row's folders and deliveries.  A row can be
revised (expiry, erasure); its greatest ``revision`` counts.

One writer at a time.  Folders of a write that failed are on no version and
are never read.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.operators import cdc, layout
from lakeshift.session import remove_folder

MAIN = "main"
QUARANTINE = "quarantine"
MOVED = "m"
WRITE = f"{layout.PREFIX}write"
POSITION = ["lsn", "offset", "timestamp"]
TASKS_PER_CORE = 4
VERSIONS = (
    "version bigint, revision int, ref string, kind string, operation string, committed_at timestamp, "
    "applied array<string>, tables map<string, array<string>>, expired boolean"
)
QUARANTINED = "delivery string, topic string, partition int, offset bigint, key string, reason string, value string"


class LakeError(Exception):
    """An unknown or expired version, or a refused write."""


@dataclass
class LakeTable:
    """A table of the lake: its columns and the partitions it is stored by."""

    spec: cdc.TableSpec
    parts: list[tuple[str, Column]]
    part_types: list[tuple[str, str]]


class VersionedLake:
    """Lake tables under ``root``, any path that Spark can write; missing ones are created empty."""

    def __init__(self, spark: SparkSession, root: str, tables: list[LakeTable]):
        self.spark, self.root = spark, root.rstrip("/")
        self.tables = {t.spec.table: t for t in tables}
        self._written: set[str] = set()
        try:
            self.versions()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            self._commit(MAIN, "create", [], {name: [] for name in [*self.tables, QUARANTINE]})

    # -- history ------------------------------------------------------------

    def versions(self) -> DataFrame:
        """Every commit in its last revision."""
        stored = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions")
        return stored.groupBy("version").agg(F.max_by(F.struct(*stored.columns), "revision").alias("v")).select("v.*")

    def head(self, ref: str = MAIN) -> Row:
        """The last commit of a branch or tag."""
        found = self.versions().where(F.col("ref") == ref).orderBy(F.desc("version")).first()
        if found is None:
            raise LakeError(f"no branch or tag {ref}")
        return found

    def version(self, number: int) -> Row:
        found = self.versions().where(F.col("version") == number).first()
        if found is None or found.expired:
            raise LakeError(f"version {number} is unknown or expired")
        return found

    def _save(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def _next(self) -> int:
        return self.versions().agg(F.max("version")).first()[0] + 1

    def _commit(self, ref: str, operation: str, applied: list[str], tables: dict, kind: str = "branch", number: int | None = None) -> int:
        number = number if number is not None else 1 if operation == "create" else self._next()
        now = datetime.datetime.now(datetime.timezone.utc)
        self._save([(number, 1, ref, kind, operation, now, applied, tables, False)])
        return number

    def _branch(self, ref: str) -> Row:
        head = self.head(ref)
        if head.kind != "branch":
            raise LakeError(f"{ref} is a tag and never changes")
        return head

    def _new_folder(self, table: str, number: int) -> str:
        """A folder whose name sorts by the commit that writes it."""
        path = f"{self.root}/{table}/{WRITE}={number:012d}-{uuid.uuid4().hex[:8]}"
        self._written.add(path)
        return path

    # -- reading ------------------------------------------------------------

    def _row_type(self, name: str) -> str:
        if name == QUARANTINE:
            return QUARANTINED
        return f"{self.tables[name].spec.ddl()}, op string, lsn bigint, offset bigint, timestamp timestamp"

    def _stored(self, name: str, folders: list[str]) -> DataFrame:
        """All rows of some folders with their partitions and the write they came from."""
        types = [] if name == QUARANTINE else self.tables[name].part_types
        ddl = ", ".join([self._row_type(name), f"{WRITE} string", *[f"{n} {t}" for n, t in types]])
        if not folders:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).option("basePath", f"{self.root}/{name}").parquet(*folders)

    def _state(self, name: str, folders: list[str], where: Column | None = None) -> DataFrame:
        """The newest row of each id, deleted ids included; ``where`` picks partitions."""
        table = self.tables[name]
        keys = [table.spec.key, *[n for n, _ in table.parts]]

        def rows(some: list[str]) -> DataFrame:
            found = self._stored(name, some)
            return found if where is None else found.where(where)

        newest = rows(folders)
        if len(folders) > 1:
            # The first folder replaces nothing, and only keys of the others are read.
            later = rows(folders[1:]).select(*[F.col(k).alias(f"later_{k}") for k in [*keys, WRITE]])
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"later_{k}")) for k in keys[1:]], F.col(keys[0]) == F.col(f"later_{keys[0]}"))
            newest = newest.join(later, same & (F.col(WRITE) < F.col(f"later_{WRITE}")), "left_anti")
        return newest.where(F.col("op") != MOVED)

    def read(self, name: str, ref: str = MAIN, version: int | None = None, year: int | None = None) -> DataFrame:
        """A table as of a ref or of one version; with ``year``, only rows and folders of that UTC year."""
        at = self.head(ref) if version is None else self.version(version)
        where = None if year is None else F.col(f"{layout.PREFIX}year") == year
        return self._state(name, at.tables[name], where).where("op != 'd'").select(*self.tables[name].spec.names)

    def quarantined(self, ref: str = MAIN) -> DataFrame:
        """The malformed records that the deliveries of a ref brought, with their reason."""
        return self._stored(QUARANTINE, self.head(ref).tables[QUARANTINE]).drop(WRITE)

    def use(self, ref: str = MAIN) -> None:
        """Let the table names in the session's SQL mean the tables of this branch or tag."""
        for name in self.tables:
            self.read(name, ref).createOrReplaceTempView(name)

    # -- writing ------------------------------------------------------------

    def _newer(self, table: LakeTable, changes: DataFrame, folders: list[str]) -> DataFrame:
        """What a delivery adds to a table: rows newer than the stored ones, and marks where ids moved away.

        Stored positions and new changes of an id meet in one aggregate, so a
        very busy id is combined before the shuffle.
        """
        spec, names = table.spec, [n for n, _ in table.parts]
        stored = self._stored(spec.table, folders).where(F.col("op") != MOVED).join(changes.select(spec.key), spec.key, "left_semi")
        old = stored.select(spec.key, F.struct(*POSITION, *names).alias("old"))
        new = changes.select(spec.key, F.struct(*POSITION, "op", *spec.names[1:]).alias("new"))
        last = new.unionByName(old, allowMissingColumns=True).groupBy(spec.key).agg(F.max("new").alias("new"), F.max("old").alias("old"))
        position = {side: F.struct(*[F.col(f"{side}.{c}") for c in POSITION]) for side in ("new", "old")}
        newer = last.where(F.col("old").isNull() | (position["new"] > position["old"])).select(spec.key, "new.*", "old")
        stays = F.col("old").isNotNull() & (F.col("op") == "d")
        routed = newer.withColumns({n: F.when(stays, F.col(f"old.{n}")).otherwise(value) for n, value in table.parts})
        moved = F.col("old").isNotNull() & ~reduce(and_, [F.col(n).eqNullSafe(F.col(f"old.{n}")) for n in names])
        types = dict(spec.columns)
        here = F.struct(*spec.names, "op", *POSITION, *names)
        left = F.struct(
            spec.key, *[F.lit(None).cast(types[c]).alias(c) for c in spec.names[1:]], F.lit(MOVED).alias("op"), *POSITION,
            *[F.col(f"old.{n}").alias(n) for n in names],
        )
        return routed.select(F.inline(F.array_compact(F.array(here, F.when(moved, left)))))

    def apply(self, records: DataFrame, delivery: str, ref: str = MAIN) -> int | None:
        """Apply one delivery of change records to all tables as one version.

        Only changes newer than an id's last one count, whatever the order of
        deliveries.  A delivery that the branch already has changes nothing and
        gives None.  Malformed records go to the quarantine.
        """
        head = self._branch(ref)
        if delivery in head.applied:
            return None
        number = self._next()
        decoded = f"{self.root}/_decoded/{uuid.uuid4().hex}"
        # A log lies in order of time, so a few files hold a whole delivery: without this, few tasks would decode it.
        # Several tasks a core, since one task each leaves most cores waiting for the slowest.
        tasks = TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        records = records.repartition(tasks, "topic", "partition", "offset")

        def add(name: str) -> tuple[str, DataFrame]:
            """Write one table's folder; gives it with the table's malformed records."""
            table = self.tables[name]
            # Decoded once; the quarantine and the table both read the result.
            cdc.decode_with_reason(records, table.spec, keep_malformed=True).write.parquet(f"{decoded}/{name}")
            rows = self.spark.read.parquet(f"{decoded}/{name}")
            folder = self._new_folder(name, number)
            changed = self._newer(table, rows.where("reason IS NULL"), head.tables[name])
            layout.write_partitioned(changed, folder, [(n, F.col(n)) for n, _ in table.parts])
            bad = rows.where("reason IS NOT NULL").select("topic", "partition", "offset", "key", "reason", "value")
            return folder, bad.select(F.lit(delivery).alias("delivery"), "*")

        # The tables don't depend on each other, so their jobs share the cluster.
        with ThreadPoolExecutor(len(self.tables)) as pool:
            added = dict(zip(self.tables, pool.map(add, self.tables)))
        folder = self._new_folder(QUARANTINE, number)
        reduce(DataFrame.unionByName, [bad for _, bad in added.values()]).write.parquet(folder)
        remove_folder(self.spark, decoded)
        new = {name: folder for name, (folder, _) in added.items()} | {QUARANTINE: folder}
        after = {name: [*folders, new[name]] for name, folders in head.tables.items()}
        return self._commit(ref, "apply", [*head.applied, delivery], after, number=number)

    def fork(self, name: str, kind: str = "branch", source: str = MAIN) -> int:
        """Name the present state of all tables: a branch takes writes of its own, a tag never changes."""
        if not self.versions().where(F.col("ref") == name).isEmpty():
            raise LakeError(f"{name} exists")
        head = self.head(source)
        return self._commit(name, "fork", head.applied, head.tables, kind)

    def restore(self, to: str, ref: str = MAIN) -> int:
        """Take a branch back to the state of another ref, all tables in one step.

        Deliveries that came after that state count as not applied again.
        Versions in between stay readable.
        """
        self._branch(ref)
        target = self.head(to)
        return self._commit(ref, "restore", target.applied, target.tables)

    def compact(self, ref: str = MAIN) -> int:
        """Rewrite each table's present state, deleted ids included, as one folder of few files."""
        head, number = self._branch(ref), self._next()
        after = dict(head.tables)
        for name, table in self.tables.items():
            after[name] = [self._new_folder(name, number)]
            state = self._state(name, head.tables[name]).drop(WRITE)
            layout.write_partitioned(state, after[name][0], [(n, F.col(n)) for n, _ in table.parts])
        return self._commit(ref, "compact", head.applied, after, number=number)

    def expire(self) -> list[str]:
        """Give up all versions but the last one of each branch and tag.

        Folders that no version needs any more are deleted if this object wrote
        them; the others are returned, for the storage's own clean-up.
        """
        versions = self.versions()
        kept = versions.groupBy("ref").agg(F.max("version").alias("version"))
        return self._revise([{**r.asDict(), "expired": True} for r in versions.join(kept, "version", "left_anti").where("NOT expired").collect()])

    def deleted_ids(self, name: str, ref: str = MAIN) -> DataFrame:
        """Ids of a table whose last change is a delete."""
        return self._state(name, self.head(ref).tables[name]).where("op = 'd'").select(self.tables[name].spec.key)

    def erase(self, name: str, ids: DataFrame) -> list[str]:
        """Take every row of some ids out of all versions of a table, and their records out of the quarantine.

        Only folders that hold such rows are written anew, without them, and the
        history then names the new ones.  The old ones are deleted if this object
        wrote them; the others are returned, for the storage's own clean-up.
        Deliveries still count as applied, so none can bring the ids back.
        """
        spec = self.tables[name].spec
        staged = f"{self.root}/_erased/{uuid.uuid4().hex}"
        ids.select(F.col(spec.key).alias("erased")).distinct().write.parquet(staged)
        ids = self.spark.read.parquet(staged)
        held = {name: F.col(spec.key), QUARANTINE: F.when(F.col("topic") == spec.topic, F.get_json_object("key", "$.id").try_cast("bigint"))}
        versions = [r.asDict() for r in self.versions().where("NOT expired").collect()]
        anew = {}
        for table, key in held.items():
            folders = {f"{WRITE}={f.rsplit('=', 1)[1]}": f for v in versions for f in v["tables"][table]}
            rows = self._stored(table, sorted(folders.values())).withColumn("_held", key)
            found = rows.join(ids, F.col("_held") == F.col("erased"), "left_semi").select(WRITE).distinct().collect()
            for write in (r[0] for r in found):
                old = folders[f"{WRITE}={write}"]
                new = anew[old] = self._new_folder(table, int(write.split("-")[0]))
                left = self._stored(table, [old]).withColumn("_held", key).join(ids, F.col("_held") == F.col("erased"), "left_anti").drop("_held", WRITE)
                if table == QUARANTINE:
                    left.write.parquet(new)
                else:
                    layout.write_partitioned(left, new, [(n, F.col(n)) for n, _ in self.tables[table].parts])
        remove_folder(self.spark, staged)
        changed = []
        for v in versions:
            tables = {t: [anew.get(f, f) for f in folders] for t, folders in v["tables"].items()}
            if tables != v["tables"]:
                changed.append({**v, "tables": tables})
        return self._revise(changed)

    def _revise(self, changed: list[dict]) -> list[str]:
        """Save changed history rows as one step, then clear the folders that fell out of use."""
        before = self._folders()
        if changed:
            self._save([tuple({**v, "revision": v["revision"] + 1}.values()) for v in changed])
        unused = before - self._folders()
        for folder in unused & self._written:
            remove_folder(self.spark, folder)
        return sorted(unused - self._written)

    def _folders(self) -> set[str]:
        """The folders that versions not expired need."""
        names = self.versions().where("NOT expired").select(F.explode(F.flatten(F.map_values("tables"))).alias("folder"))
        return {r.folder for r in names.distinct().collect()}

    # -- inspection ---------------------------------------------------------

    def snapshots(self) -> DataFrame:
        """Each table's distinct states: table_name, snapshot_no, version, folders, expired.

        ``snapshot_no`` counts from 1 in the order of commits, expired ones
        included; ``version`` is the first one with that state.
        """
        each = self.versions().select("version", "expired", F.explode("tables").alias("table_name", "folders"))
        states = each.where(F.size("folders") > 0).groupBy("table_name", "folders")
        found = states.agg(F.min("version").alias("version"), F.min("expired").alias("expired"))
        return found.selectExpr("*", "int(row_number() OVER (PARTITION BY table_name ORDER BY version)) AS snapshot_no")

    def stored_sizes(self) -> DataFrame:
        """Rows, data files and bytes of every readable snapshot: table_name, snapshot_no, rows, files, bytes.

        Sizes are those of the stored files; a file that several snapshots use counts in each.
        """
        states = [s for s in self.snapshots().where("NOT expired").collect() if s.table_name in self.tables]
        if not states:
            return self.spark.createDataFrame([], "table_name string, snapshot_no int, rows bigint, files bigint, bytes bigint")
        folders = sorted({f for s in states for f in s.folders})
        # Only paths and lengths are asked for, so no file is opened.
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folders)
        write = F.concat_ws("/", F.regexp_extract("path", rf"/([^/]+)/{WRITE}=", 1), F.regexp_extract("path", rf"/({WRITE}=[^/]+)", 1))
        stored = files.groupBy(write.alias("write")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        used = self.spark.createDataFrame(
            [(s.table_name, s.snapshot_no, "/".join(f.split("/")[-2:])) for s in states for f in s.folders],
            "table_name string, snapshot_no int, write string",
        )
        sizes = used.join(stored, "write", "left").groupBy("table_name", "snapshot_no").agg(
            F.coalesce(F.sum("files"), F.lit(0)).alias("files"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")
        )
        counts = [
            self._state(s.table_name, s.folders).where("op != 'd'").agg(F.count("*").alias("rows"))
            .select(F.lit(s.table_name).alias("table_name"), F.lit(s.snapshot_no).alias("snapshot_no"), "rows")
            for s in states
        ]
        return reduce(DataFrame.union, counts).join(sizes, ["table_name", "snapshot_no"]).select("table_name", "snapshot_no", "rows", "files", "bytes")
