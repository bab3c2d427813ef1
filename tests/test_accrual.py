"""Accruals against the same definition in plain Python."""

from collections import defaultdict

import pytest

from claimlens.operators.accrual import deduction_accrual
from claimlens.plans.inputs import Inputs
from tests.conftest import data_dir


def brute(rows, as_of):
    first, newest = {}, {}
    for r in rows:
        first[r.deduction_id] = min(first.get(r.deduction_id, r.extracted_at), r.extracted_at)
        newest[r.deduction_id] = max(newest.get(r.deduction_id, ()), (r.extracted_at, r.fiscal_quarter, r.deduction_amount))
    last = lambda q: int(q[2:6]) * 12 + int(q[7]) * 3 - 1
    as_of = max(last(q) for _, q, _ in newest.values()) if as_of is None else int(as_of[:4]) * 12 + int(as_of[5:]) - 1
    claims = defaultdict(list)
    for i, (_, q, amount) in newest.items():
        if last(q) <= as_of:
            claims[q].append((first[i].year * 12 + first[i].month - 1, amount))
    known = lambda q, a: sum(x for seen, x in claims[q] if seen <= as_of and max(0, seen - last(q)) <= a)
    quarters = [q for q in claims if any(seen <= as_of for seen, _ in claims[q])]
    age = {q: as_of - last(q) for q in quarters}
    out = {}
    for q in quarters:
        rest = 1.0
        for a in range(age[q], max(age.values())):
            older = [o for o in quarters if age[o] > a]
            before = sum(known(o, a) for o in older)
            rest *= sum(known(o, a + 1) for o in older) / before if before else 1.0
        out[q] = (known(q, age[q]), known(q, age[q]) * (rest - 1), sum(x for seen, x in claims[q] if seen > as_of))
    return out


@pytest.mark.parametrize("as_of", [None, "2024-08", "2022-12"])
def test_same_as_definition(spark, as_of):
    staged = Inputs(spark, data_dir("sf0.001")).deductions
    want = brute(staged.select("deduction_id", "extracted_at", "fiscal_quarter", "deduction_amount").collect(), as_of)
    got = {r.fiscal_quarter: r[1:] for r in deduction_accrual(staged, as_of).collect()}
    assert got.keys() == want.keys()
    for q, values in want.items():
        assert got[q] == pytest.approx(values, rel=1e-9, abs=1e-6)
