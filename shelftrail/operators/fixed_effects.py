"""Two-way fixed effects regression for panels with many units and few periods.

Demeaning within each unit removes the unit effects, leaving periods-by-periods normal equations
whose entries are sums over units. Each task computes partial sums, and the combined system is
solved directly. No iteration is needed, and the system's size is independent of the number of units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    struct,
    unix_date,
)

from shelftrail.session import register_module_by_value

register_module_by_value(__name__)

_SYSTEM_SCHEMA = "group string, period int, other int, overlap double, excess double"
_EFFECTS_SCHEMA = "group string, period int, units bigint, effect double"


def period_effects(
    df: DataFrame, group: str, unit: str, period: str, value: str
) -> DataFrame:
    """Fit ``value`` within each group and return each period's ``effect`` and number of ``units``.

    ``df`` must have one row per ``group`` (string), ``unit`` and ``period`` (date), with no nulls. Each group's
    first period is the baseline, with effect 0. Periods not connected to it through shared units get a null effect.
    """
    observation = struct(
        unix_date(period).alias("period"), col(value).cast("double").alias("value")
    )
    units = df.groupBy(group, unit).agg(collect_list(observation).alias("readings"))
    system = (
        units.select(col(group).alias("group"), "readings")
        .mapInArrow(_accumulate_normal_equations, _SYSTEM_SCHEMA)
        .groupBy("group", "period", "other")
        .agg(F.sum("overlap").alias("overlap"), F.sum("excess").alias("excess"))
    )
    effects = system.groupBy("group").applyInArrow(
        _solve_normal_equations, _EFFECTS_SCHEMA
    )
    return effects.select(
        col("group").alias(group),
        date_from_unix_date("period").alias(period),
        "units",
        "effect",
    )


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in batch["group"].unique():
            yield _build_normal_equations(
                group, batch["readings"].filter(pc.equal(batch["group"], group))
            )


def _build_normal_equations(
    group: pa.Scalar, observations: pa.ListArray
) -> pa.RecordBatch:
    """Compute the partial sums of the normal equations for a batch of units.

    ``overlap`` sums 1 / (the unit's period count) over units observed in both periods. ``excess``,
    stored on the diagonal, sums each period's deviations from the unit means.
    """
    unit_idx = observations.value_parent_indices().to_numpy()
    period, value = (field.to_numpy() for field in observations.flatten().flatten())
    periods, period_idx = np.unique(period, return_inverse=True)
    periods_per_unit = np.bincount(unit_idx)
    unit_means = np.bincount(unit_idx, value) / periods_per_unit

    incidence = np.zeros((len(periods_per_unit), len(periods)))
    incidence[unit_idx, period_idx] = 1
    overlap = incidence.T @ (incidence / periods_per_unit[:, None])
    demeaned_sums = np.diag(np.bincount(period_idx, value - unit_means[unit_idx]))

    rows, columns = np.nonzero(overlap)
    return pa.record_batch(
        {
            "group": pa.repeat(group, len(rows)),
            "period": periods[rows],
            "other": periods[columns],
            "overlap": overlap[rows, columns],
            "excess": demeaned_sums[rows, columns],
        }
    )


def _solve_normal_equations(system: pa.Table) -> pa.Table:
    periods, period_idx = np.unique(system["period"].to_numpy(), return_inverse=True)
    overlap = np.zeros((len(periods), len(periods)))
    overlap[period_idx, np.searchsorted(periods, system["other"].to_numpy())] = system[
        "overlap"
    ].to_numpy()
    demeaned_sums = np.bincount(period_idx, system["excess"].to_numpy())
    unit_counts = overlap.sum(axis=1)

    connected = np.arange(len(periods)) == 0
    while (reachable := overlap[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    free_idx = np.flatnonzero(connected)[1:]

    effects = np.zeros(len(periods))
    effects[free_idx] = np.linalg.solve(
        (np.diag(unit_counts) - overlap)[np.ix_(free_idx, free_idx)],
        demeaned_sums[free_idx],
    )
    return pa.table(
        {
            "group": pa.repeat(system["group"][0], len(periods)),
            "period": periods,
            "units": np.rint(unit_counts).astype(np.int64),
            "effect": pa.array(effects, mask=~connected),
        }
    )
