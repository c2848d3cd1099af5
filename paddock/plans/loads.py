"""The eight feed loads, as declarative specs.

Each spec says how a raw feed becomes a processed table: output columns in
order (renames, derived columns, lineage columns), an optional
de-duplication, and how the table is written (whole-table overwrite,
partitioned overwrite, or keyed upsert into a race-partitioned table).
:func:`prepare` applies the column part; :mod:`paddock.plans.store` writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.racing import full_name, start_timestamp
from paddock.operators.dedup import keep_lowest

DEFAULT_SOURCE = "ergast"
#: Races with neighbouring ids that share a folder of a table partitioned by race.
RACES_TOGETHER = 64

# A column source: a raw column name, or a function of (tag, now) giving a Column.
Source = str | Callable[[str, dt.datetime], Column]


def _tag(tag: str, now: dt.datetime) -> Column:
    return F.lit(tag)


def _now(tag: str, now: dt.datetime) -> Column:
    return F.lit(now).cast("timestamp")


@dataclass(frozen=True)
class LoadSpec:
    """How one raw feed becomes one processed table."""

    table: str
    raw: str
    columns: tuple[tuple[str, Source], ...]
    write: str  # "overwrite", "overwrite_partitioned" or "upsert"
    partition_by: str | None = None
    together: int = 1  # partition values to a folder
    folders: int = 64  # the most folders, if values share them
    merge_keys: tuple[str, ...] = ()
    dedup_keys: tuple[str, ...] = ()
    dedup_order: str | None = None
    dedup_ties: bool = True  # False where rows equal in dedup_order are copies
    notes: str = field(default="", compare=False)

    @property
    def output_columns(self) -> list[str]:
        return [name for name, _ in self.columns]


def prepare(spec: LoadSpec, raw: DataFrame, tag: str = DEFAULT_SOURCE,
            now: dt.datetime | None = None) -> DataFrame:
    """Apply a spec's columns (and de-duplication) to a raw feed frame.

    ``now`` is the load time written to ``ingestion_date``; it is one value
    for the whole run, fixed on the driver so that every re-evaluation of
    the plan sees the same value.
    """
    now = now or dt.datetime.now()
    # Feed columns first; lineage columns (constant for the run) are added
    # after the de-duplication so they never take part in choosing a row.
    feed = [(name, source) for name, source in spec.columns if isinstance(source, str)]
    derived = [(name, source) for name, source in spec.columns if not isinstance(source, str)]
    out = raw.select(*[F.col(source).alias(name) for name, source in feed],
                     *[source(tag, now).alias(name) for name, source in derived
                       if source not in (_tag, _now)])
    if spec.dedup_keys:
        out = keep_lowest(out, spec.dedup_keys, spec.dedup_order, spec.dedup_ties)
    lineage = {name: source(tag, now) for name, source in derived if source in (_tag, _now)}
    return out.select(*[lineage.get(name, F.col(name)).alias(name) for name in spec.output_columns])


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, n) for n in names)


CIRCUITS = LoadSpec(
    table="circuits", raw="circuits", write="overwrite",
    columns=(
        ("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"),
        *_same("name", "location", "country"),
        ("latitude", "lat"), ("longtitude", "lng"), ("altitude", "alt"),
        ("data_source", _tag), ("ingestion_date", _now),
    ),
    notes="url dropped; the longtitude spelling is part of the stored schema",
)

RACES = LoadSpec(
    table="races", raw="races", write="overwrite_partitioned", partition_by="race_year",
    columns=(
        ("race_id", "raceId"), ("race_year", "year"), ("round", "round"),
        ("circuit_id", "circuitId"), ("name", "name"),
        ("race_timestamp", lambda tag, now: start_timestamp("date", "time")),
        ("ingestion_date", _now), ("data_source", _tag),
    ),
    notes="url and the ten session columns dropped; seasons absent from the input disappear",
)

CONSTRUCTORS = LoadSpec(
    table="constructors", raw="constructors", write="overwrite",
    columns=(
        ("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
        *_same("name", "nationality"),
        ("ingestion_date", _now), ("data_source", _tag),
    ),
)

DRIVERS = LoadSpec(
    table="drivers", raw="drivers", write="overwrite",
    columns=(
        ("driver_id", "driverId"), ("driver_ref", "driverRef"),
        *_same("number", "code", "forename", "surname", "dob", "nationality"),
        ("ingestion_date", _now),
        ("name", lambda tag, now: full_name("forename", "surname")),
        ("data_source", _tag),
    ),
)

_RESULT_COLUMNS = (
    ("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
    ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
    ("position", "position"), ("position_text", "positionText"),
    ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
    ("time", "time"), ("milliseconds", "milliseconds"), ("fastest_lap", "fastestLap"),
    ("rank", "rank"), ("fastest_lap_time", "fastestLaptime"),
    ("fastest_lap_speed", "fastestLapSpeed"),
    ("ingestion_date", _now), ("data_source", _tag),
)

RESULTS = LoadSpec(
    table="results", raw="results", write="upsert", partition_by="race_id", together=RACES_TOGETHER,
    columns=_RESULT_COLUMNS,
    merge_keys=("result_id", "race_id"),
    dedup_keys=("race_id", "driver_id"), dedup_order="result_id", dedup_ties=False,
    notes="statusId dropped; one row per race and driver, the lowest result_id kept",
)

# The later results delivery is prepared like the results feed; its rows may lack a result id, so other columns decide ties.
RESULT_UPDATES = LoadSpec(
    table="results", raw="result_updates", write="upsert", partition_by="race_id", together=RACES_TOGETHER,
    columns=_RESULT_COLUMNS,
    merge_keys=("result_id", "race_id"),
    dedup_keys=("race_id", "driver_id"), dedup_order="result_id",
)

PIT_STOPS = LoadSpec(
    table="pit_stops", raw="pit_stops", write="upsert", partition_by="race_id", together=RACES_TOGETHER,
    columns=(
        ("race_id", "raceId"), ("driver_id", "driverId"),
        *_same("stop", "lap", "time", "duration", "milliseconds"),
        ("ingestion_date", _now), ("data_source", _tag),
    ),
    merge_keys=("race_id", "driver_id", "stop"),
)

LAP_TIMES = LoadSpec(
    table="lap_times", raw="lap_times", write="upsert", partition_by="race_id", together=RACES_TOGETHER, folders=256,
    columns=(
        ("race_id", "raceId"), ("driver_id", "driverId"),
        *_same("lap", "position", "time", "milliseconds"),
        ("ingestion_date", _now), ("data_source", _tag),
    ),
    merge_keys=("race_id", "driver_id", "lap"),
)

QUALIFYING = LoadSpec(
    table="qualifying", raw="qualifying", write="upsert", partition_by="race_id", together=RACES_TOGETHER,
    columns=(
        ("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        *_same("number", "position", "q1", "q2", "q3"),
        ("ingestion_date", _now), ("data_source", _tag),
    ),
    merge_keys=("race_id", "qualify_id"),
)

# The eight loads in run order: dimensions first, then facts.
LOADS: tuple[LoadSpec, ...] = (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING,
)

SPECS: dict[str, LoadSpec] = {spec.table: spec for spec in LOADS}
