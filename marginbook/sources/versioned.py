"""Versioned Parquet tables with atomic commits, so an interrupted write cannot corrupt them.

Every write goes to a new folder under `data/` and then commits a small numbered manifest under
`versions/` that lists the table's folders. Until that manifest exists, readers see the previous
version. Files are never overwritten or deleted, and only the affected rows are written:
closing a month does not copy historical data.

Writers use optimistic concurrency, building on the version they last read. If another writer has committed
since, the version number is taken and the write fails with `FileExistsError`, preventing a lost update.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marginbook.functions.columns import all_of
from marginbook.functions.periods import OTHER_PERIODS, in_periods, period_or_other
from marginbook.sources.files import SharedPath, generate_unique_name

_WRITE_VERSION_COLUMN = "_written_in"
_PARTITION_COLUMN = "period_folder"

# Part roles: base rows, upserts that supersede older rows with the same key, or tombstones for deleted keys.
_ROWS = "rows"
_CHANGES = "changes"
_REMOVALS = "removals"


@dataclass(frozen=True)
class Part:
    """Metadata for one of a table's data folders.

    Attributes:
        path: Location of the Parquet files.
        role: Whether the part contains base rows, upserts or tombstones.
        period: The period partition value, or None if the part is unpartitioned.
        replaced: Periods that have since been overwritten and are filtered out on read.
        merges: Compaction level, i.e. how many times the rows have been merged into a larger part.
    """

    path: str
    role: str
    period: str | None = None
    replaced: Sequence[str] = ()
    merges: int = 0


@dataclass(frozen=True)
class Draft:
    """Staged data that has been written but not yet committed."""

    schema: dict[str, Any]
    parts: Sequence[Part]

    @classmethod
    def from_json(cls, record: Mapping[str, Any]) -> "Draft":
        """Deserialize a draft from the output of `dataclasses.asdict`."""
        return cls(record["schema"], [Part(**part) for part in record["parts"]])

    def without(self, name: str) -> "Draft":
        """Return a draft with the named column dropped from its schema, without rewriting files."""
        remaining_fields = [
            column for column in self.schema["fields"] if column["name"] != name
        ]
        return replace(self, schema={**self.schema, "fields": remaining_fields})


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. `notes` holds job metadata committed atomically with the data."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=lambda: StructType().jsonValue())
    key: Sequence[str] = ()
    by_period: bool = False
    parts: Sequence[Part] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A versioned Parquet table. Existing tables default to their stored `key` and `by_period`.

    Args:
        folder: Root folder of the new or existing table.
        key: Primary key columns; required for `upsert` and `delete`.
        by_period: Partition by accounting period, so periods can be read and overwritten independently.
    """

    def __init__(
        self, folder: SharedPath, key: Sequence[str] = (), by_period: bool = False
    ):
        self.folder = folder.absolute()
        self._latest = Version()
        snapshot = self.latest()
        self._key = list(key or snapshot.key)
        self._by_period = by_period or snapshot.by_period

    def side_table(self, name: str, key: Sequence[str] = ()) -> "VersionedTable":
        """Open an auxiliary table for rejected rows or other side outputs."""
        return VersionedTable(self.folder / "side" / name, key)

    def latest(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        version = self._latest.number
        while self._record(version + 1).exists():
            version += 1
        if version > self._latest.number:
            self._latest = self._load(version)
        return self._latest

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest().number > 0

    def read(
        self,
        periods: Collection[str] | None = None,
        version: int | None = None,
        sieve: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the latest or a given version, optionally filtered to `periods`.

        `sieve` must filter on key columns only. It is applied before merging changes, which may require a shuffle.
        """
        snapshot = self.latest() if version is None else self._load(version)
        if not snapshot.number:
            raise FileNotFoundError(f"no table at {self.folder.uri}")
        parts_to_scan = [
            part
            for part in snapshot.parts
            if part.role != _REMOVALS
            and (periods is None or part.period is None or part.period in periods)
        ]
        rows = sieve(self._scan(snapshot.schema, parts_to_scan))
        if periods is not None:
            rows = rows.filter(in_periods(periods))
        change_parts = [
            replace(part, replaced=()) for part in snapshot.parts if part.role != _ROWS
        ]
        if change_parts:
            rows = _drop_superseded_rows(
                rows, sieve(self._scan(snapshot.schema, change_parts)), snapshot.key
            )
        return rows.drop(_WRITE_VERSION_COLUMN)

    def periods_changed_since(self, version: int) -> list[str] | None:
        """Return the periods that may have changed since `version`, or None if any period could be affected."""
        old, new = (
            {part.path: part for part in snapshot.parts}
            for snapshot in (self._load(version), self.latest())
        )
        periods = {(old | new)[path].period for path in old.keys() ^ new.keys()}
        periods.update(
            *(
                set(new[path].replaced) - set(old[path].replaced)
                for path in old.keys() & new.keys()
            )
        )
        return None if None in periods else sorted(periods)

    def adopt(self, path: str, schema: StructType) -> None:
        """Initialise the table from existing Parquet files, which are referenced in place and never modified."""
        self._publish(
            schema.jsonValue(),
            [Part(SharedPath(self.folder.spark, path).absolute().uri, _ROWS)],
        )

    def overwrite(self, rows: DataFrame, **notes: Any) -> None:
        """Commit a version containing only `rows`."""
        self.replace_all(self.draft(rows), **notes)

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append `rows` and return a DataFrame backed by the written files."""
        return self._extend(self.draft(rows), notes)

    def upsert(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and return a DataFrame backed by the written files."""
        return self._extend(self._write(rows, _CHANGES), notes)

    def delete(self, rows: DataFrame, **notes: Any) -> None:
        """Delete the records whose keys appear in `rows`."""
        self._extend(self._write(rows.select(*self._key), _REMOVALS), notes)

    def replace_all(self, draft: Draft, **notes: Any) -> None:
        """Commit a version containing only the draft's rows."""
        self._publish(draft.schema, draft.parts, **notes)

    def replace_periods(
        self, draft: Draft, periods: Collection[str], **notes: Any
    ) -> None:
        """Overwrite `periods` with the draft's matching partitions, emptying any that the draft has no rows for."""
        snapshot = self._latest
        new_parts = [part for part in draft.parts if part.period in periods]
        retained_parts = [
            (
                part
                if part.period
                else replace(part, replaced=sorted({*part.replaced, *periods}))
            )
            for part in snapshot.parts
            if part.period not in periods
        ]
        self._publish(
            _merge_schemas(snapshot.schema, draft.schema),
            [*retained_parts, *new_parts],
            **notes,
        )

    def rewrite(
        self,
        stale_by_period: Mapping[str, bool],
        transform: Callable[[DataFrame], DataFrame],
        grouped: bool = False,
    ) -> None:
        """Apply `transform` to the stale periods and commit the result.

        `stale_by_period` must cover every period in the table. `grouped` describes the transformed rows; see `draft`.
        """
        periods = [period for period, is_stale in stale_by_period.items() if is_stale]
        if len(periods) == len(stale_by_period):
            self.replace_all(
                self.draft(transform(self.read(version=self._latest.number)), grouped)
            )
        else:
            self.replace_periods(
                self.draft(transform(self.read(periods, self._latest.number)), grouped),
                periods,
            )

    def annotate(self, **notes: Any) -> None:
        """Commit a metadata-only version with the given notes."""
        self._publish(self._latest.schema, self._latest.parts, **notes)

    def compact(self) -> None:
        """Rewrite the full table so that changes no longer need to be merged on read."""
        self.overwrite(self.read())

    def merge_small_parts(self, at_count: int = 8, sort_by: Sequence[str] = ()) -> None:
        """Compact each tier of at least `at_count` compatible parts into one part, sorted by `sort_by` or the key.

        When called after every small commit, this keeps both the part count and write amplification
        logarithmic in the number of commits. Period partitions and adopted files are skipped.
        """
        snapshot, tiers = self.latest(), defaultdict(list)
        for part in snapshot.parts:
            if part.period is None and part.path.startswith((self.folder / "data").uri):
                tiers[part.role, tuple(part.replaced), part.merges].append(part)
        tier = next((parts for parts in tiers.values() if len(parts) >= at_count), None)
        if not tier:
            return
        rows = self._scan(
            snapshot.schema, [replace(part, replaced=()) for part in tier]
        )
        sort_columns = sort_by or snapshot.key
        if tier[0].role != _ROWS:
            rows = _drop_superseded_rows(rows, rows, snapshot.key)
        _, target = self._next_folder()
        (rows.orderBy(*sort_columns) if sort_columns else rows).write.parquet(
            target.uri
        )
        merged_part = replace(tier[0], path=target.uri, merges=tier[0].merges + 1)
        self._publish(
            snapshot.schema,
            [*(part for part in snapshot.parts if part not in tier), merged_part],
        )
        self.merge_small_parts(at_count, sort_by)

    def draft(self, rows: DataFrame, grouped: bool = False) -> Draft:
        """Stage `rows` without committing them.

        For tables partitioned by period, rows are rebalanced first to avoid small files and to split
        skewed periods across tasks. Set `grouped` to skip this shuffle when the rows are already
        distributed that way.
        """
        if not self._by_period:
            return self._write(rows, _ROWS)
        rows = _with_partition_column(rows)
        return self._write_periods(
            rows if grouped else rows.hint("rebalance", _PARTITION_COLUMN)
        )

    def read_draft(self, draft: Draft) -> DataFrame:
        """Read the rows staged in a draft."""
        return self._scan(draft.schema, draft.parts).drop(_WRITE_VERSION_COLUMN)

    def cluster(
        self, sort_by: Sequence[str], bloom_filters: Sequence[str] = ()
    ) -> None:
        """Rewrite a period-partitioned table to enable data skipping on the given columns.

        Each file covers a narrow range of `sort_by` and has Parquet bloom filters for point lookups.
        """
        sort_columns = [_PARTITION_COLUMN, *sort_by]
        rows = _with_partition_column(self.read()).repartitionByRange(
            *sort_columns, *self._key
        )
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in bloom_filters
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        self.replace_all(
            self._write_periods(rows.sortWithinPartitions(*sort_columns), **options)
        )

    def _write(self, rows: DataFrame, role: str) -> Draft:
        if role != _ROWS and not self._key:
            raise ValueError("a table needs a key to change or remove single rows")
        version, target = self._next_folder()
        rows.withColumn(_WRITE_VERSION_COLUMN, F.lit(version)).write.parquet(target.uri)
        return Draft(rows.schema.jsonValue(), [Part(target.uri, role)])

    def _write_periods(self, rows: DataFrame, **options: str) -> Draft:
        version, target = self._next_folder()
        writer = rows.withColumn(_WRITE_VERSION_COLUMN, F.lit(version)).write.options(
            **options
        )
        writer.partitionBy(_PARTITION_COLUMN).parquet(target.uri)
        prefix = f"{_PARTITION_COLUMN}="
        parts = [
            Part((target / name).uri, _ROWS, period=name.removeprefix(prefix))
            for name in target.names()
            if name.startswith(prefix)
        ]
        return Draft(rows.drop(_PARTITION_COLUMN).schema.jsonValue(), parts)

    def _next_folder(self) -> tuple[int, SharedPath]:
        version = self._latest.number + 1
        return version, self.folder / "data" / generate_unique_name(f"{version:08d}")

    def _extend(self, draft: Draft, notes: Mapping[str, Any]) -> DataFrame:
        snapshot = self._latest
        written_rows = self.read_draft(draft)
        new_parts = [] if written_rows.isEmpty() else draft.parts
        schema = _merge_schemas(snapshot.schema, draft.schema)
        if new_parts or notes or schema != snapshot.schema:
            self._publish(schema, [*snapshot.parts, *new_parts], **notes)
        return written_rows

    def _publish(
        self, schema: dict[str, Any], parts: Sequence[Part], **notes: Any
    ) -> None:
        previous = self._latest
        snapshot = Version(
            previous.number + 1,
            schema,
            self._key,
            self._by_period,
            parts,
            {**previous.notes, **notes},
        )
        self._record(snapshot.number).publish_json(asdict(snapshot))
        self._latest = snapshot

    def _record(self, version: int) -> SharedPath:
        return self.folder / "versions" / f"{version:08d}.json"

    def _load(self, version: int) -> Version:
        manifest = self._record(version).read_json()
        return Version(
            **{**manifest, "parts": [Part(**part) for part in manifest["parts"]]}
        )

    def _scan(self, schema: dict[str, Any], parts: Sequence[Part]) -> DataFrame:
        spark = self.folder.spark
        file_schema = StructType(
            [
                *StructType.fromJson(schema),
                StructField(_WRITE_VERSION_COLUMN, IntegerType()),
            ]
        )
        mixed_period_paths = defaultdict(list)
        period_paths = defaultdict(list)
        for part in parts:
            if part.period in (None, OTHER_PERIODS):
                mixed_period_paths[tuple(part.replaced)].append(part.path)
            else:
                period_paths[part.path.rpartition("/")[0]].append(part.path)
        scans = [
            _scan_period_partitions(spark, file_schema, base, paths)
            for base, paths in period_paths.items()
        ]
        for replaced_periods, paths in mixed_period_paths.items():
            rows = spark.read.schema(file_schema).parquet(*paths)
            scans.append(
                rows.filter(~in_periods(replaced_periods)) if replaced_periods else rows
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else spark.createDataFrame([], file_schema).limit(0)
        )


def _with_partition_column(rows: DataFrame) -> DataFrame:
    """Add the partition column, leaving `period` unchanged. Malformed and null periods share one partition."""
    return rows.withColumn(_PARTITION_COLUMN, period_or_other())


def _scan_period_partitions(
    spark: SparkSession, schema: StructType, base_path: str, paths: Sequence[str]
) -> DataFrame:
    """Read valid period partitions, deriving `period` from the path so downstream filters get partition pruning."""
    reader = spark.read.schema(
        StructType([*schema, StructField(_PARTITION_COLUMN, StringType())])
    )
    rows = reader.option("basePath", base_path).parquet(*paths)
    return rows.withColumn("period", F.col(_PARTITION_COLUMN)).drop(_PARTITION_COLUMN)


def _drop_superseded_rows(
    rows: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    latest_changes = changes.groupBy(*key).agg(
        F.max(_WRITE_VERSION_COLUMN).alias("changed_in")
    )
    keys_match = all_of(
        F.col(f"stored.{name}").eqNullSafe(F.col(f"newest.{name}")) for name in key
    )
    is_superseded = F.coalesce(_WRITE_VERSION_COLUMN, F.lit(0)) < F.col(
        "newest.changed_in"
    )
    return rows.alias("stored").join(
        latest_changes.alias("newest"), keys_match & is_superseded, "left_anti"
    )


def _merge_schemas(schema: dict[str, Any], incoming: dict[str, Any]) -> dict[str, Any]:
    """Return `schema` with the new columns from `incoming` appended. These are read as null from older files."""
    existing_types = {column["name"]: column["type"] for column in schema["fields"]}
    type_conflicts = [
        c["name"]
        for c in incoming["fields"]
        if existing_types.get(c["name"], c["type"]) != c["type"]
    ]
    if type_conflicts:
        raise TypeError(
            f"{type_conflicts} differ in type from the stored columns; overwrite the table to retype"
        )
    return {
        **schema,
        "fields": schema["fields"]
        + [c for c in incoming["fields"] if c["name"] not in existing_types],
    }
