"""Figures that follow exports one by one equal those counted from all rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from tidewater.operators import ledger as ledgers
from tidewater.operators.ledger import Ledger, compact, group_figures, record, recorded_steps

D = dt.date


def _expected(exports):
    groups = {}
    for rows in exports.values():
        for group, order, amount in rows:
            groups.setdefault(group, []).append((order, amount))
    return {group: (len(rows), len({o for o, _ in rows if o is not None}), sum(a or 0 for _, a in rows))
            for group, rows in groups.items()}


def _frame(spark, group_type, exports):
    return spark.createDataFrame([(name, *row) for name, rows in exports.items() for row in rows],
                                 f"export_id string, place {group_type}, order_id string, amount int")


@pytest.mark.parametrize("group_type, groups", [
    ("string", ["", None, "SP", "a/b=c"]),
    ("date", [D(2024, 1, 1), None, D(2024, 2, 1), D(1, 1, 1)])])
def test_figures_follow_new_corrected_and_emptied_exports(spark, monkeypatch, group_type, groups):
    monkeypatch.setattr(ledgers, "MAX_STEPS", 3)
    pick = random.Random(7)
    rows = lambda n: [(pick.choice(groups), pick.choice(["o1", "o2", "o3", "o4", "o5", None]), pick.choice([1, 2, None]))
                      for _ in range(n)]
    stored = Ledger(tempfile.mkdtemp(), "place", group_type, {"orders": "order_id"}, {"amount": "sum(amount)"},
                    foldered=group_type == "date")
    figures = lambda: {row["place"]: (row["row_count"], row["orders"], row["amount"])
                       for row in group_figures(spark, stored).collect()}
    exports = {"007": rows(9), "7": rows(4)}
    record(spark, stored, _frame(spark, group_type, exports))
    assert figures() == _expected(exports)
    repeated = rows(6)
    for name, part in (("new", repeated), ("new", repeated), ("007", rows(3)), ("7", [])):
        exports[name] = part
        record(spark, stored, _frame(spark, group_type, {name: part}), name)
        assert figures() == _expected(exports)
    assert len(recorded_steps(spark, stored)) < 5
    compact(spark, stored)
    assert len(recorded_steps(spark, stored)) == 1 and figures() == _expected(exports)


def test_a_step_that_broke_off_does_not_count(spark, monkeypatch):
    stored = Ledger(tempfile.mkdtemp(), "place", "string", {"orders": "order_id"}, {"amount": "sum(amount)"})
    record(spark, stored, _frame(spark, "string", {"a": [("SP", "o1", 1)]}))
    more = _frame(spark, "string", {"b": [("SP", "o1", 1), ("SP", "o2", 1)]})

    def lost(*_):
        raise OSError("lost while writing")

    monkeypatch.setattr(ledgers, "_write_totals", lost)
    with pytest.raises(OSError):
        record(spark, stored, more, "b")
    monkeypatch.undo()
    assert [tuple(row) for row in group_figures(spark, stored).collect()] == [("SP", 1, 1, 1)]
    record(spark, stored, more, "b")
    assert [tuple(row) for row in group_figures(spark, stored).collect()] == [("SP", 3, 2, 3)]
