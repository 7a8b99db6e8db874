"""Trace goods and their costs through chains of transfers.

Each transfer depends on earlier transfers of the same product, to arbitrary depth, which window functions
cannot express. Spark sorts each product's transfers and a small Arrow function scans them in a single pass.

A hot product is split into slices (see ``slicing``) and processed by tree reduction. Slices are reduced in
parallel to the summaries that later slices may need, then adjacent summaries are merged and reduced again.
The number of passes is therefore logarithmic in the slice count and independent of chain length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.numbers import calculate_value
from tallyhouse.model import STOCK_KEY
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.layers import (
    costing_entries,
    allocate_issues_to_layers,
    build_layer_queue,
)
from tallyhouse.operators.ledger import filter_valid_movements
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.slicing import SLICE, repartition_by_keys
from tallyhouse.session import materialize, ship_library

# The number of adjacent summaries merged into one slice for the next pass.
FAN_IN = 32

# A cost that depends on more transfers than this is referenced by id instead of being inlined into later costs.
_MAX_TERMS = 128

_STEP_COLUMNS = ["reached_by", "warehouse_id", "via_warehouse_id", "hops"]
# A transfer's unit cost is the sum of its terms: weight times the source's unit cost, or just weight if the source is null.
_TERM_COLUMNS = ["movement_id", "source_id", "weight"]
_TRANSFER_COLUMNS = [
    "movement_id",
    "product_id",
    "from_warehouse_id",
    "to_warehouse_id",
    "quantity",
]

_Rows = Iterator[tuple]


def receipt_trace(movements: DataFrame) -> DataFrame:
    """Return the warehouses that each product's first receipt could have reached, e.g. for a recall.

    A transfer reaches its destination if its source was reached earlier. Each warehouse is listed
    with the first movement that reached it, that movement's source warehouse, and the hop count.
    """
    receipts = (
        filter_valid_movements(movements, "IN")
        .groupBy("product_id")
        .agg(
            F.min_by("to_warehouse_id", "movement_id").alias("warehouse_id"),
            F.min("movement_id").alias("reached_by"),
            F.lit(0).alias("hops"),
        )
    )
    transfers = filter_valid_movements(movements, "TRANSFER").selectExpr(
        "product_id",
        "to_warehouse_id AS warehouse_id",
        "movement_id AS reached_by",
        "from_warehouse_id AS via_warehouse_id",
    )
    all_steps = materialize(union_by_name([transfers, receipts]))
    steps = OrderedGroups.of(
        all_steps, ["product_id"], ["reached_by"], drop_copies=True
    )
    remaining = steps.whole
    n_steps = all_steps.count()
    if steps.sliced is not None:
        hot = steps.sliced
        n_slices = steps.slicing.n_slices
        while n_slices > 1:
            hot = _merge_adjacent_slices(
                _scan(
                    hot,
                    ["product_id", SLICE],
                    n_steps,
                    _STEP_COLUMNS,
                    _find_earliest_arrivals,
                )
            )
            n_slices = -(-n_slices // FAN_IN)
        remaining = remaining.unionByName(hot.drop(SLICE))
    reached = _scan(
        remaining, ["product_id"], n_steps, _STEP_COLUMNS, _trace_from_receipt
    )
    return reached.select(*STOCK_KEY, "reached_by", "via_warehouse_id", "hops")


def carried_transfer_costs(batches: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute the value that each transfer carries from its source's cost layers to the layer it creates."""
    queue = build_layer_queue(
        batches,
        costing_entries(
            movements, "movement_type = 'TRANSFER' AS moved", "to_warehouse_id"
        ),
    )
    allocations = allocate_issues_to_layers(
        queue,
        ["movement_id", "moved", "unit_cost"],
        ["movement_id", "moved", "to_warehouse_id", "change"],
    )
    # Each transfer gets one term for all layers of known cost, plus one per earlier transfer that it consumed from.
    cost_terms = materialize(
        allocations.where("issue.moved")
        .aggregate(
            F.sum("units").alias("units"),
            F.sum(calculate_value(F.col("units"), "layer.unit_cost")).alias("value"),
            movement_id=F.col("issue.movement_id"),
            to_warehouse_id=F.col("issue.to_warehouse_id"),
            quantity=-F.col("issue.change"),
            source_id=F.expr("if(layer.moved AND units > 0, layer.movement_id, NULL)"),
        )
        .withColumnRenamed("warehouse_id", "from_warehouse_id")
        .withColumn(
            "weight",
            F.expr(
                "if(source_id IS NULL, double(value), double(units)) / double(quantity)"
            ),
        )
    )
    n_terms = cost_terms.count()
    ordered_terms = OrderedGroups.of(
        cost_terms.select("product_id", *_TERM_COLUMNS), ["product_id"], ["movement_id"]
    )
    costs = _scan(
        ordered_terms.whole, ["product_id"], n_terms, _TERM_COLUMNS, _resolve_unit_costs
    )
    if ordered_terms.sliced is not None:
        costs = costs.unionByName(
            _costs_by_slice(
                materialize(ordered_terms.sliced), ordered_terms.slicing.n_slices
            )
        )
    # Size the partitions for both join inputs, since each task holds its share of both.
    join_inputs = cost_terms.select(*_TRANSFER_COLUMNS), costs.select(
        "movement_id", "weight"
    )
    transfers, unit_costs = (
        repartition_by_keys(df, ["movement_id"], 2 * n_terms) for df in join_inputs
    )
    costed = transfers.distinct().join(unit_costs, "movement_id")
    return costed.selectExpr(
        *_TRANSFER_COLUMNS, "weight * quantity AS carried_value", "weight AS unit_cost"
    )


def _costs_by_slice(terms: DataFrame, n_slices: int) -> DataFrame:
    """Apply ``_resolve_unit_costs`` to hot products: resolve cross-slice costs first, then all slices in parallel."""
    n_terms = terms.count()
    slice_keys = ["product_id", SLICE]
    if n_slices <= 1:
        return _scan(terms, ["product_id"], n_terms, _TERM_COLUMNS, _resolve_unit_costs)
    uses = terms.where("source_id IS NOT NULL").groupBy(
        F.col("source_id").alias("used_id")
    )
    last_uses = uses.agg(F.max("movement_id"), F.max(SLICE)).toDF(
        "movement_id", "last_use", "last_slice"
    )
    flagged = lookup_join(terms, last_uses, ["movement_id"], "inner").withColumn(
        "leaves", F.col("last_slice") > F.col(SLICE)
    )
    summaries = _scan(
        flagged,
        slice_keys,
        n_terms,
        _TERM_COLUMNS,
        _resolve_outgoing_costs,
        ["last_use", "leaves"],
    )
    cross_slice_costs = _costs_by_slice(
        _merge_adjacent_slices(summaries), -(-n_slices // FAN_IN)
    )
    source_costs = cross_slice_costs.selectExpr(
        "movement_id AS source_id", "weight AS cost"
    )
    substituted_terms = lookup_join(terms, source_costs, ["source_id"]).withColumns(
        {
            "weight": F.expr("weight * coalesce(cost, 1)"),
            "source_id": F.expr("if(cost IS NULL, source_id, NULL)"),
        }
    )
    return _scan(
        substituted_terms, slice_keys, n_terms, _TERM_COLUMNS, _resolve_unit_costs
    ).drop(SLICE)


def _merge_adjacent_slices(summaries: DataFrame) -> DataFrame:
    return materialize(summaries.withColumn(SLICE, F.expr(f"{SLICE} DIV {FAN_IN}")))


def _scan(
    rows: DataFrame,
    group: list[str],
    n_rows: int,
    columns: list[str],
    step: Callable[[_Rows], _Rows],
    also: Sequence[str] = (),
) -> DataFrame:
    """Stream each group through ``step``, sorted by the first of ``columns``.

    ``step`` receives ``columns`` followed by the extra columns in ``also``, and yields only ``columns``.
    """
    ship_library(rows.sparkSession)
    schema = rows.select(*group, *columns).schema.toNullable()
    n_keys = len(group)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        groups = groupby(input_rows, lambda row: row[:n_keys])
        output_rows = (
            key + result
            for key, group_rows in groups
            for result in step(row[n_keys:] for row in group_rows)
        )
        for chunk in batched(output_rows, 10_000):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    sorted_df = repartition_by_keys(
        rows.select(*group, *columns, *also), group, n_rows
    ).sortWithinPartitions(*group, columns[0])
    return sorted_df.mapInArrow(scan_partition, schema)


def _trace_from_receipt(steps: _Rows) -> _Rows:
    """Yield the first step to reach each warehouse from the receipt, which is the step with a null source."""
    hops_to = {None: -1}
    for movement_id, target, source, _ in steps:
        if source in hops_to and target not in hops_to:
            hops_to[target] = hops_to[source] + 1
            yield movement_id, target, source, hops_to[target]


def _find_earliest_arrivals(steps: _Rows) -> _Rows:
    """Yield the steps that first make one warehouse reachable from another, at most one per pair."""
    origin_masks: dict[int | None, int] = defaultdict(lambda: 1 << len(origin_masks))
    for step in steps:
        _, target, source, _ = step
        if origin_masks[source] & ~origin_masks[target]:
            origin_masks[target] |= origin_masks[source]
            yield step


def _resolve_unit_costs(terms: _Rows) -> _Rows:
    """Yield each transfer's unit cost as a single term. Every source must be among the input transfers."""
    costs = {None: 1.0}
    for transfer_id, transfer_terms in groupby(terms, itemgetter(0)):
        costs[transfer_id] = sum(
            weight * costs[source_id] for _, source_id, weight in transfer_terms
        )
        yield transfer_id, None, costs[transfer_id]


def _resolve_outgoing_costs(terms: _Rows) -> _Rows:
    """Yield the costs that later slices depend on, expressed in terms of costs from earlier slices."""
    expanded_costs: dict[int, tuple[dict, int]] = {}
    for (transfer_id, last_use, is_outgoing), transfer_terms in groupby(
        terms, itemgetter(0, 3, 4)
    ):
        cost: dict[int | None, float] = defaultdict(float)
        for _, source_id, weight, *_ in transfer_terms:
            source_terms, source_last_use = expanded_costs.get(
                source_id, ({source_id: 1.0}, None)
            )
            for origin_id, coefficient in source_terms.items():
                cost[origin_id] += weight * coefficient
            if source_last_use == transfer_id:
                del expanded_costs[source_id]
        if len(cost) <= _MAX_TERMS:
            expanded_costs[transfer_id] = cost, last_use
        if is_outgoing or len(cost) > _MAX_TERMS:
            yield from ((transfer_id, *term) for term in cost.items())
