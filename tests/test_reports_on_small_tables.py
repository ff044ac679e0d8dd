"""Reports over tables small enough to count by hand, empty ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.plans import gates, gold_jobs, placement, reports
from tillroll.schemas import GOLD_FIELDS, struct_from_fields


def test_measure_checks_of_an_empty_fact_count_zero(spark):
    fact = spark.createDataFrame([], struct_from_fields(GOLD_FIELDS["fact_order_items"]))
    found = gold_jobs.measure_checks(fact).collect()
    assert len(found) == 6 and all((r.element_count, r.unexpected_count) == (0, 0) for r in found)


def test_types_are_named_as_in_sql(spark, sf_small):
    found = {(r.table_name, r.column_name): r for r in gates.dq_types(spark, sf_small).collect()}
    assert found["orders", "order_id"].declared_type == found["orders", "order_id"].actual_type == "BIGINT"
    assert all(r.success for r in found.values())


@pytest.mark.parametrize("count", [0, 1, 12, 20_000])
def test_nearest_centre_equals_brute_force(spark, count):
    rng = np.random.default_rng(count)
    # most centres lie in one region, so that many places are far from all but a few
    centres = np.stack([np.clip(rng.normal(40, 15, count), -90, 90), rng.normal(10, 20, count)], 1)
    centres[::50] = np.stack([rng.uniform(-90, 90, len(centres[::50])), rng.uniform(-180, 180, len(centres[::50]))], 1)
    places = np.stack([rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300)], 1)
    places[:6] = [(90, 0), (-90, 77), (0, 180), (0, -180), (65.5, 179.99), (-16.5, -179.99)]
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(places)] + [(900, None, 1.0), (901, 91.0, 0.0)]
    found = reports.nearest_centers(
        spark.createDataFrame(rows, "user_id long, latitude double, longitude double"),
        spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(centres)] + [(-1, 95.0, 0.0)],
                              "distribution_center_id long, latitude double, longitude double")).collect()
    assert len(found) == (300 if count else 0)
    (lat, lon), (other_lat, other_lon) = np.radians(places).T, np.radians(centres).T
    for r in found:
        half = (np.sin((other_lat - lat[r.user_id]) / 2) ** 2
                + np.cos(lat[r.user_id]) * np.cos(other_lat) * np.sin((other_lon - lon[r.user_id]) / 2) ** 2)
        exact = 2 * 6371.0 * np.arcsin(np.sqrt(half))
        assert abs(r.distance_km - exact.min()) < 1e-6 and abs(exact[r.distribution_center_id] - exact.min()) < 1e-6


@pytest.mark.parametrize("count", [0, 3, 1500])
def test_product_placement_equals_brute_force(spark, count):
    rng = np.random.default_rng(count)
    centres = np.stack([np.clip(rng.normal(40, 15, count), -90, 90), rng.normal(10, 20, count)], 1)
    centres[1:2] = centres[0:1]  # two centres at one place: the smaller id wins
    homes = {p: p * 7 for p in range(40)} | {1: None, 2: 99_999}
    middles = rng.uniform(-60, 60, (40, 2))
    lines = [(p, float(a), float(b), int(rng.integers(1, 4)))
             for p, middle in enumerate(middles) for a, b in np.clip(rng.normal(middle, 1 + p % 20, (5, 2)), -90, 90)]
    invalid = [(0, None, 1.0, 5), (0, 91.0, 1.0, 5), (50, 0.0, 181.0, 5)]
    found = placement.closest_centers(
        spark.createDataFrame(lines + invalid, "product_id long, latitude double, longitude double, units int"),
        spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(centres)] + [(-1, 95.0, 0.0)],
                              "distribution_center_id long, latitude double, longitude double"),
        spark.createDataFrame(list(homes.items()), "product_id long, distribution_center_id long")).collect()
    assert len(found) == (40 if count else 0)
    lat, lon = np.radians(centres).T
    for r in found:
        sold = np.array([x[1:] for x in lines if x[0] == r.product_id])
        a, b = np.radians(sold[:, :2]).T[:, :, None]
        half = np.sin((lat - a) / 2) ** 2 + np.cos(a) * np.cos(lat) * np.sin((lon - b) / 2) ** 2
        km = np.average(2 * 6371.0 * np.arcsin(np.sqrt(half)), 0, sold[:, 2])
        assert (r.units, r.best_center_id, r.current_center_id) == (sold[:, 2].sum(), km.argmin(), homes[r.product_id])
        assert abs(r.best_km - km.min()) < 1e-6
        home = homes[r.product_id]
        if home is None or home >= count:
            assert r.current_km is None and r.saved_km is None
        else:
            assert abs(r.current_km - km[home]) < 1e-6 and r.saved_km >= 0
