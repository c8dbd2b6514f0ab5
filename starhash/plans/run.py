"""Context shared by the jobs of a run: inputs, output folder, settings and cached results."""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from starhash.config import Settings
from starhash.functions.privacy import HashKey
from starhash.operators import cleaning
from starhash.session import (
    configure_compression,
    run_concurrently,
    prepare,
    configure_partition_sizes,
)
from starhash.sources.inputs import Inputs
from starhash.sources.serving import ServingTable
from starhash.sources.storage import HadoopPath, new_scratch_path
from starhash.sources.tables import Table, VersionedStore
from starhash.vocabulary import RAW_FIELDS

T = TypeVar("T")

logger = logging.getLogger("starhash")

_defaults: ContextVar[tuple[Settings, DataFrame | None]] = ContextVar(
    "defaults", default=(Settings(), None)
)


@contextmanager
def run_defaults(
    settings: Settings, clean_events: DataFrame | None = None
) -> Iterator[None]:
    """Set the default settings and events for runs started in this context, such as query runs."""
    token = _defaults.set((settings, clean_events))
    try:
        yield
    finally:
        _defaults.reset(token)


@dataclass(frozen=True)
class Run:
    """Execution context for one run over a folder of input tables.

    Jobs read their input through ``events``, which abstracts the source. By default, events are
    derived from the raw records, which suits one-off queries. ``over`` switches to a persisted
    clean table. If ``only`` is set, just those tables are written; all others are read as stored.
    """

    spark: SparkSession
    inputs: Inputs
    output: str
    settings: Settings = Settings()
    key: HashKey | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    write_every_stage: bool = False
    only: Collection[str] | None = None
    reports: dict[str, object] = field(default_factory=dict)
    _events: DataFrame | None = None
    _shared: set[str] = field(default_factory=set)
    _observer: Callable[[DataFrame], DataFrame] | None = None
    _results: dict[str, object] = field(default_factory=dict)
    _locks: dict[str, threading.Lock] = field(default_factory=dict)

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        input_folder: str,
        output_folder: str | None = None,
        settings: Settings | None = None,
        key: HashKey | None = None,
    ) -> Run:
        """Configure the Spark session and create a run. Output defaults to a scratch folder."""
        inputs = Inputs(prepare(spark), input_folder)
        configure_partition_sizes(
            spark, HadoopPath(spark, inputs.path("cdr_records")).size()
        )
        configure_compression(spark)
        default_settings, events = _defaults.get()
        output = output_folder or new_scratch_path(spark)
        return cls(
            spark, inputs, output, settings or default_settings, key, _events=events
        )

    def require_hash_key(self) -> HashKey:
        """Return the run's hash key, falling back to the environment. Raise if neither is set."""
        return self.key or HashKey.from_environment()

    def require_same_hash_key(self) -> HashKey:
        """Return the hash key, raising if earlier runs wrote this output with a different one.

        Appending with a different key would give every client a second pseudonym.
        """
        key = self.require_hash_key()
        key_store = VersionedStore(self.spark, f"{self.output}/key")
        if not key_store.exists():
            key_store.commit(key_store.next_version(), fingerprint=key.fingerprint())
        if key_store.manifest()["fingerprint"] != key.fingerprint():
            raise ValueError(
                f"The tables in {self.output} were started with another hash key."
            )
        return key

    def over(self, clean_events: DataFrame) -> Run:
        """Return a copy of this run whose jobs read ``clean_events`` instead of raw records."""
        return replace(self, _events=clean_events)

    def observing(self, observer: Callable[[DataFrame], DataFrame]) -> Run:
        """Return a copy of this run that applies ``observer`` to the events its jobs read."""
        return replace(self, _observer=observer)

    def events(self, *columns: str, only: Collection[str] | None = None) -> DataFrame:
        """Return the ``event_time``, ``event_type`` and ``columns`` of the events.

        ``only`` filters by event type. ``subscriber`` identifies clients but may be in plaintext,
        so any DataFrame that retains it must go through ``protected`` before it is written.
        """
        if self._events is not None:
            events = cleaning.filter_events_by_type(self._events, only)
        else:
            events = self._derive_events(columns, only)
        events = events.select("event_time", "event_type", *columns)
        return self._observer(events) if self._observer else events

    def protected(self, per_client: DataFrame) -> DataFrame:
        """Pseudonymise ``subscriber`` if needed. Hashing after aggregation runs once per client."""
        if self._events is not None:
            return per_client
        return cleaning.pseudonymise(per_client, self.require_hash_key())

    def side_by_side(self, *jobs: Callable[[Run], T]) -> list[T]:
        """Run independent jobs concurrently."""
        return run_concurrently(self.spark, [partial(job, self) for job in jobs])

    def share(self, *table_names: str) -> None:
        """Make stages roll up these persisted aggregates instead of each scanning the events.

        Call this before starting the stages, so that query plans do not depend on execution order.
        """
        self._shared.update(table_names)

    def shares(self, table_name: str) -> bool:
        return table_name in self._shared

    def may_write(self, name: str) -> bool:
        return self.only is None or name in self.only

    def serving_table(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> ServingTable:
        paths = f"{self.output}/{name}", f"{self.output}/history/{name}"
        return ServingTable(self.spark, *paths, schema, file_format, self.run_id)

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.output}/{name}", self.run_id)

    def has_finished(self, name: str) -> bool:
        return name in self._results

    def once(self, name: str, compute: Callable[[], T]) -> T:
        """Call ``compute`` once per ``name`` and cache the result for all jobs. Thread-safe."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._results:
                self._results[name] = compute()
            return self._results[name]

    def write_once(
        self,
        name: str,
        write: Callable[..., DataFrame],
        table: ServingTable | None = None,
    ) -> DataFrame:
        """Populate a table with ``write``, unless this run already did, even before a restart."""

        def read_or_write() -> DataFrame:
            target = table or self.table(name)
            should_write = self.may_write(name) and not target.written_by_this_run()
            return write(target) if should_write else target.read()

        return self.once(name, read_or_write)

    def report(self, name: str, metrics: dict | DataFrame) -> None:
        """Record and log a job's summary metrics, given as a dictionary or a small DataFrame."""
        if isinstance(metrics, DataFrame):
            metrics = [row.asDict() for row in metrics.collect()]
        self.reports[name] = metrics
        logger.info(
            "%s: %s", name, json.dumps(metrics, default=str, ensure_ascii=False)
        )

    def _derive_events(
        self, columns: Sequence[str], only: Collection[str] | None
    ) -> DataFrame:
        fields = [name for name in columns if name in RAW_FIELDS]
        records = cleaning.filter_records_by_type(self.inputs.records(), only)
        if "error_description" not in columns:
            return cleaning.deduplicate_events(records, fields)
        events = cleaning.deduplicate_events(records, [*fields, "result_code", "msg"])
        return cleaning.with_error_description(events, self.inputs.error_codes())
