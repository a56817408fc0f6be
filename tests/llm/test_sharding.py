from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from leadtrail.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    write_shards,
)
from tests.compare import create_df, collect_sorted
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns


def assert_balanced_shards(rows: list, num_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assignments = sorted((row.shard, row.slot, row.curve_index) for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert [assignment[:2] for assignment in assignments] == expected_slots
    assert all(a[2] <= b[2] for a, b in pairwise(assignments))


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    columns = [f"x{axis}" for axis in range(axes)]
    grid = list(product(range(2**bits), repeat=axes))
    points_df = create_df(spark, ", ".join(f"{name} int" for name in columns), grid)
    curve = collect_sorted(
        points_df.select(hilbert_index(list(map(col, columns)), bits), *columns)
    )
    assert [point[0] for point in curve] == list(range(len(grid)))
    assert all(
        sum(abs(p - q) for p, q in zip(a[1:], b[1:])) == 1 for a, b in pairwise(curve)
    )
    # Unlike a serpentine row scan, the Hilbert curve fills a corner subgrid before leaving it.
    assert all(
        max(point[1:]) < 2 ** (bits - 1) for point in curve[: len(grid) // 2**axes]
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(1)
    sizes = [int(rng.expovariate(1) ** 4 * 1e6) for _ in range(4001)]
    rows = [
        (doc_id, f"s{rng.randrange(200):03}", size) for doc_id, size in enumerate(sizes)
    ]
    docs_df = create_df(spark, "doc_id long, source string, size long", rows)
    sharded_df = assign_hilbert_shards(docs_df, ["source", "size"], 16)
    assert_balanced_shards(sharded_df.collect(), 16)
    assert collect_sorted(
        assign_hilbert_shards(docs_df.repartition(5), ["source", "size"], 16)
    ) == collect_sorted(sharded_df)

    bounds = compute_shard_bounds(sharded_df, ["source", "size"]).collect()
    for axis, name in enumerate(["source", "size"], 1):
        shards_scanned = sum(
            b[name].low <= row[axis] <= b[name].high for b in bounds for row in rows
        )
        assert shards_scanned / len(rows) < 6

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    slots_per_file = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in files]
    assert sum(map(len, slots_per_file)) == len(rows)
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


@pytest.mark.parametrize("copies", [0, 1, 50])
def test_handles_nulls_ties_and_small_inputs(spark, copies):
    day = date(2024, 1, 1)
    rows = [
        (1, "a", day, 1.0),
        (None, None, None, None),
        (2, "", day, float("nan")),
    ] * copies
    docs_df = create_df(
        spark, "doc_id long, source string, day date, score double", rows
    )
    docs_df = with_conflicting_columns(docs_df, "shard", "value", "tie_break")
    sharded_rows = assign_hilbert_shards(
        docs_df, ["source", "day", "score"], 7, bits=3
    ).collect()
    assert len(sharded_rows) == len(rows)
    assert_balanced_shards(sharded_rows, 7)
    if rows:
        assert_columns_preserved(sharded_rows)


def test_rejects_hilbert_index_that_overflows_long(spark):
    with pytest.raises(ValueError):
        assign_hilbert_shards(spark.range(1), ["id"] * 8, 4)
