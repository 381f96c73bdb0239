"""Tests that sketches stay within their error bounds and sampling is unbiased and reproducible."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from coverledger.plans.estimates import audit_sample, sketches
from coverledger.sources.tables import scan_table
from tests.support import plain
from tests.support.builders import collect_sorted, write_table


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write enough distinct agents and postal codes to force the sketches into estimation mode."""
    rng = random.Random(0)
    input_dir = tmp_path_factory.mktemp("crowded")
    rows = [
        {
            "ref_pos_code": str(rng.randrange(1, 80_000)),
            "segment": rng.choice(["Life", "Motor"]),
            "pincode": str(
                100_000 + rng.randrange(rng.choice([60, 100, 800_000, 800_000]))
            ),
            "gross_premium": rng.randrange(-1000, 100_000),
        }
        for _ in range(90_000)
    ]
    write_table(f"{input_dir}/policy_facts.parquet", "policy_facts", rows)
    return str(input_dir)


@pytest.fixture(scope="module", params=["data_dir", "odd_data_dir", "crowded_dir"])
def source(request):
    """Return an input directory and its policy rows, with segments uppercased."""
    input_dir = request.getfixturevalue(request.param)
    rows = plain.read_table(input_dir, "policy_facts")
    return input_dir, [
        {**row, "segment": row["segment"] and row["segment"].upper()} for row in rows
    ]


def filter_sales_not_null(rows, column):
    return [
        row for row in rows if row["biz_type"] in ("N", "R") and row[column] is not None
    ]


def test_approx_active_agents_within_error_bounds(spark, source):
    input_dir, rows = source
    agent_codes = defaultdict(list)
    for sale in filter_sales_not_null(rows, "ref_pos_code"):
        region = sale["d_region"]
        month = sale["month_period"]
        levels = {
            "region_month": (region, month),
            "region": (region, None),
            "month": (None, month),
        }
        for level, group_key in {**levels, "total": (None, None)}.items():
            agent_codes[level, *group_key].append(sale["ref_pos_code"])

    estimates = sketches.approx_active_pos(spark, input_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(list(agent_codes))
    for row in estimates:
        exact_count = len(set(agent_codes[row[:3]]))
        assert row.row_count == len(agent_codes[row[:3]])
        assert abs(row.active_pos - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_premium_quantiles_within_error_bounds(spark, source):
    input_dir, rows = source
    premiums = defaultdict(list)
    for sale in sorted(
        filter_sales_not_null(rows, "gross_premium"),
        key=lambda row: row["gross_premium"],
    ):
        premiums[sale["segment"], sale["month_period"]].append(sale["gross_premium"])

    estimates = sketches.approx_premium_quantiles(spark, input_dir).collect()
    assert len(estimates) == 5 * len(premiums)
    for row in estimates:
        values = premiums[row[:2]]
        min_rank = bisect_left(values, row.premium) + 1
        max_rank = bisect_right(values, row.premium)
        tolerance = 0.005 * len(values) + 1
        assert row.row_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(values) * row.pct / 100 <= max_rank + tolerance
        )


def test_approx_frequent_pincodes_within_error_bounds(spark, source):
    input_dir, rows = source
    segment_pins = [(row["segment"], (row["pincode"] or "").strip(" ")) for row in rows]
    counts = Counter(
        (s, pin) for s, pin in segment_pins if re.fullmatch("[1-9][0-9]{5}", pin)
    )
    sizes = Counter(segment for segment, _ in counts.elements())

    estimates = {
        row[:2]: row
        for row in sketches.approx_frequent_pincodes(spark, input_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count > 0.005 * sizes[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.segment_rows == sizes[row.segment]
        assert counts[key] >= 0.004 * row.segment_rows
        assert abs(row.estimated_rows - counts[key]) <= 0.001 * row.segment_rows


def test_approx_segment_overlap_within_error_bounds(spark, source):
    input_dir, rows = source
    segments = ["HEALTH", "LIFE", "MOTOR", "SME"]
    agents = defaultdict(set)
    for sale in filter_sales_not_null(rows, "ref_pos_code"):
        if sale["segment"] in segments and sale["ref_pos_code"].lower() not in (
            "",
            "0",
            "direct",
        ):
            agents[sale["d_region"], sale["segment"]].add(sale["ref_pos_code"])

    expected = {
        (region, *pair) for region, _ in agents for pair in combinations(segments, 2)
    }
    estimates = sketches.approx_pos_segment_overlap(spark, input_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(expected)
    for region, segment_a, segment_b, union_size, overlap in estimates:
        agents_a = agents[region, segment_a]
        agents_b = agents[region, segment_b]
        tolerance = 0.05 * len(agents_a | agents_b) + 2
        assert abs(union_size - len(agents_a | agents_b)) <= tolerance
        assert (
            abs(overlap - len(agents_a & agents_b)) <= tolerance
            and 0 <= overlap <= union_size
        )


def test_sample_has_exact_stratum_sizes_and_no_load_order_bias(
    spark, source, as_on_a_cluster
):
    input_dir, rows = source
    load_ids = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["load_id"]):
        load_ids[row["d_branch"]].append(row["load_id"])

    sample = audit_sample.policy_audit_sample(spark, input_dir).collect()
    assert len({row.load_id for row in sample}) == len(sample)
    assert Counter(row.d_branch for row in sample) == {
        branch: math.ceil(len(ids) / 100) for branch, ids in load_ids.items()
    }
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(rows))
    early_count = sum(
        load_ids[row.d_branch].index(row.load_id) < row.branch_rows // 2
        for row in sample
    )
    expected = sum(row.branch_rows // 2 / row.branch_rows for row in sample)
    assert abs(early_count - expected) <= 2 * math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_data_dir):
    policies_df = scan_table(spark, odd_data_dir, "policy_facts")
    sample = collect_sorted(
        audit_sample.sample_branches(policies_df, one_in=10, seed=7)
    )
    shuffled_df = policies_df.repartition(5, "c_no").sortWithinPartitions(
        "gross_premium"
    )
    assert (
        collect_sorted(audit_sample.sample_branches(shuffled_df, one_in=10, seed=7))
        == sample
    )
    assert (
        collect_sorted(audit_sample.sample_branches(policies_df, one_in=10, seed=8))
        != sample
    )
