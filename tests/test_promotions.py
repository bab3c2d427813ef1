"""Promotion lift against hand-worked cases and a day-by-day replay."""

import datetime as dt

from claimlens.operators import promotions
from claimlens.plans import jobs
from claimlens.schemas import PROMOTIONS
from tests.rows import frame, shipments

PROMOTION = dict(promo_id="P1", retailer_id="R1", sku_id="SKU1", promo_type="TPR", promo_start_date=dt.date(2024, 1, 3),
                 promo_end_date=dt.date(2024, 1, 4), agreed_allowance_pct=0.1)


def day(d, **more):
    return dict(shipment_id=f"S{d}{len(more)}", appointment_dt=dt.datetime(2024, 1, d, 23, 30), cases_received=10 * d, invoice_amount=d + 0.1, **more)


def lift(spark, rows, *promos):
    got = promotions.promotion_lift(shipments(spark, *rows), frame(spark, PROMOTIONS, PROMOTION, promos)).collect()
    return {r.promo_id: tuple(None if v is None else round(v, 6) for v in r[4:]) for r in got}


def test_hand_worked_lift(spark):
    # Ten days; cases on days 1, 3, 4, 5 and 10.
    rows = [day(d) for d in (1, 3, 4, 5, 10)] + [day(4)]
    got = lift(spark, rows, {}, {}, dict(promo_id="P2", promo_start_date=dt.date(2024, 1, 4), promo_end_date=dt.date(2024, 2, 1), agreed_allowance_pct=None),
               dict(promo_id="P3", promo_start_date=dt.date(2025, 1, 1), promo_end_date=dt.date(2025, 1, 9)),
               dict(promo_id="P4", promo_start_date=dt.date(2024, 1, 9)), dict(promo_id="P5", sku_id="SKU2", promo_end_date=dt.date(2024, 1, 3)))
    # Days 1 and 2 are free of promotions: 10 cases in two days.
    assert got == {"P1": (2, 70, 7.2, 10.0, 60.0, 0.72), "P2": (7, 190, 19.3, 35.0, 155.0, None), "P3": (0, 0, 0.0, 0.0, 0.0, 0.0),
                   "P5": (1, 0, 0.0, 0.0, 0.0, 0.0)}


def test_no_free_day_and_no_shipments(spark):
    always = dict(promo_start_date=dt.date(2023, 1, 1), promo_end_date=dt.date(2025, 1, 1))
    assert lift(spark, [day(1), day(2)], always) == {"P1": (2, 30, 3.2, None, None, 0.32)}
    assert lift(spark, [], always) == {"P1": (0, 0, 0.0, None, None, 0.0)}
    assert lift(spark, [day(1)]) == {}


def test_no_row_per_day(spark, capsys):
    """A year-long promotion of a busy retailer and SKU is answered from its ends."""
    rows = [dict(shipment_id=f"S{i}", appointment_dt=dt.datetime(2024, 1, 1) + dt.timedelta(days=i % 366)) for i in range(800)]
    promotions.promotion_lift(shipments(spark, *rows), frame(spark, PROMOTIONS, PROMOTION, [{}])).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_tables_equal_a_daily_replay(spark):
    from tests.conftest import data_dir
    from tests.oracle import assert_same
    for sf in ("odd", "sf0.001", "sf0.01"):
        assert_same(jobs.promotion_lift(spark, data_dir(sf)), promotions.PROMOTION_LIFT_SQL, data_dir(sf))
