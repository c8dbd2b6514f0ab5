"""Pipeline stages: functions that build a DataFrame from a run, saved to a table of the same name.

A stage declares its upstream stages by calling them, so they run first and their errors propagate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhash.plans.run import Run
from starhash.sources.tables import Table
from starhash.vocabulary import FAILURE_EVENT, SUCCESS_EVENT


class CheckFailed(RuntimeError):
    """Raised when a data quality check fails. The target table is left unchanged."""


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. Calling it writes its table once per run and returns the stored data.

    ``schema`` declares the table's columns. ``figures`` returns aggregate metrics that are
    observed during the write and then reported. With ``reconcile``, the table is published only
    if its success and failure totals match those of the events, or those of the reconciled
    ``tallies`` stage if the run shares it.
    """

    build: Callable[[Run], DataFrame]
    schema: str
    order_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    figures: Callable[[], list[Column]] | None = None
    reconcile: bool = False
    tallies: Stage | None = None

    @property
    def name(self) -> str:
        return self.build.__name__

    def __call__(self, run: Run) -> DataFrame:
        return run.write_once(self.name, partial(self._write, run))

    def rows(self, run: Run) -> DataFrame:
        """Return the stage output for a job that reads it only once.

        Uses the stored table if the stage has finished or the run writes every stage. Otherwise
        returns the lazy plan without writing it.
        """
        use_stored = run.write_every_stage or run.has_finished(self.name)
        return self(run) if use_stored else self._plan(run)

    def _plan(self, run: Run) -> DataFrame:
        return enforce_schema(self.build(run), self.schema)

    def _write(self, run: Run, table: Table) -> DataFrame:
        df, check = self._reconciled(run) if self.reconcile else (self._plan(run), None)
        if self.order_by:
            df = df.orderBy(*self.order_by)
        observation = Observation()
        if self.figures:
            df = df.observe(observation, *self.figures())
        stored_df = table.replace(df, partition_by=self.partition_by, check=check)
        if self.figures:
            run.report(self.name, observation.get)
        return stored_df

    def _reconciled(self, run: Run) -> tuple[DataFrame, Callable[[DataFrame], None]]:
        """Return the stage plan and a check that reconciles its totals with the events.

        Input and output totals are observed during the write to avoid a second scan. Tasks retried
        after executor loss are counted twice, so a mismatch is confirmed by a full recount before
        it fails the stage.
        """
        event_types = {"successes": SUCCESS_EVENT, "failures": FAILURE_EVENT}
        counts = [
            F.count_if(F.col("event_type") == t).alias(name)
            for name, t in event_types.items()
        ]
        sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in event_types]
        input_metrics, output_metrics = [], Observation()

        def observe_events(events: DataFrame) -> DataFrame:
            input_metrics.append(Observation())
            return events.observe(input_metrics[-1], *counts)

        def check_totals(stored_df: DataFrame) -> None:
            if any(output_metrics.get.values()) and any(
                m.get == output_metrics.get for m in input_metrics
            ):
                return
            is_shared = self.tallies and run.shares(self.tallies.name)
            source_df = (
                self.tallies(run).agg(*sums) if is_shared else run.events().agg(*counts)
            )
            expected = source_df.first()
            actual = stored_df.agg(*sums).first()
            if actual != expected:
                raise CheckFailed(
                    f"{self.name} holds {actual}, but the events give {expected}."
                )

        return (
            self._plan(run.observing(observe_events)).observe(output_metrics, *sums),
            check_totals,
        )


def stage(
    schema: str, **options: object
) -> Callable[[Callable[[Run], DataFrame]], Stage]:
    """Return a decorator that wraps a function in a ``Stage``."""
    return partial(Stage, schema=schema, **options)


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order, raising if any is missing or has the wrong type."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if mismatched := expected.items() - set(df.dtypes):
        raise CheckFailed(f"The rows lack the declared columns {sorted(mismatched)}")
    return df.select(*expected)
