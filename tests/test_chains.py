"""Payment chains and director moves against plain enumeration. All firms and people are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from bidscope.operators import chains, directors

EVENTS = "event_id string, contract_id string, event_type string, event_date date, counterparty_inn string"


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _enumerated(events, contracts, entries):
    """Every chain without a repeated firm, one transfer after the other."""
    supplier = {c: s for c, _, s in contracts}
    transfers = [(c, supplier[c], to, day) for _, c, kind, day, to in events if kind != "penalty" and supplier.get(c) not in (None, to)]
    found = {}

    def follow(contract, rivals, firms, day, length):
        if length >= 2 and (firms[-1] == firms[0] or firms[-1] in rivals):
            best = found.setdefault((contract, firms[-1]), [length, day])
            best[:] = min(best[0], length), min(best[1], day)
        if firms[-1] != firms[0]:
            for _, payer, payee, later in transfers:
                if payer == firms[-1] and later >= day and payee not in firms[1:]:
                    follow(contract, rivals, [*firms, payee], later, length + 1)

    for contract, procedure, firm in contracts:
        rivals = {inn for p, inn in entries if p == procedure and procedure is not None} - {firm}
        for c, _, payee, day in transfers:
            if c == contract:
                follow(contract, rivals, [firm, payee], day, 1)
    return {(c, end, "round trip" if end == supplier[c] else "rival", n, day) for (c, end), (n, day) in found.items()}


def test_chains_equal_enumeration(spark):
    rng = random.Random(11)
    firms = "abcdefghij"
    contracts = [(f"C{i}", f"P{i % 6}" if i % 7 else None, rng.choice(firms) if i else None) for i in range(16)]
    entries = sorted({(f"P{rng.randrange(6)}", rng.choice(firms)) for _ in range(25)})
    events = [(str(i), f"C{rng.randrange(16)}", rng.choice(["payment", "Subcontract", "penalty"]), _day(rng.randrange(20)), rng.choice(firms)) for i in range(45)]
    table = spark.createDataFrame(events + events[:5] + [("x", "C1", "payment", _day(0), None)], EVENTS)
    got = chains.payment_chains(table, spark.createDataFrame(contracts, "contract_id string, procurement_id string, supplier_inn string"),
                                spark.createDataFrame(entries, "procurement_id string, participant_inn string")).collect()
    want = _enumerated(events, contracts, entries)
    assert {n for *_, n, _ in want} >= {2, 3}
    assert {(r.contract_id, r.end_inn, r.kind, r.transfers, r.arrival_date) for r in got} == want and len(got) == len(want)


def test_firm_in_the_middle_of_everything(spark):
    """Thirty firms pay one that pays thirty others, of which one leads to a rival of each payer."""
    steps = spark.createDataFrame([(f"s{i}", "hub", _day(i)) for i in range(30)] + [("hub", f"t{i}", _day(i + 5)) for i in range(30)] + [
        (f"t{i}", f"r{i}", _day(i + 6)) for i in range(30)], "payer string, payee string, paid date")
    openings = steps.filter("payee = 'hub'").selectExpr("payer AS supplier", "payee AS opened", "paid AS day")
    ends = openings.selectExpr("*", "replace(supplier, 's', 'r') AS firm")
    got = chains._arrivals_at(ends, openings, steps).collect()
    assert {(r.supplier, r.firm, r.transfers, r.arrival) for r in got if r.firm[0] == "r"} == {(f"s{i}", f"r{i}", 3, _day(i + 6)) for i in range(30)}
    assert len(got) == 60  # not 30 * 30 and more


def test_moves_of_directors(spark):
    rows = [("A", 1, "Ann  Lee", "ok"), ("A ", 5, "ann lee", "недобросовестный поставщик"), ("A", 9, "Bob", None), ("A", 9, "Bob", None),
            ("B", 5, "Ann Lee", None), ("C", 7, "ANN LEE", None), ("D", 7, "Ann Lee ", None), ("E", 8, "Ann Lee", None),
            ("F", 1, "Cid", None), ("F", 3, None, None), ("G", 4, "Cid", None),  # F names nobody else later
            ("H", 1, "Dan", None), ("H", 2, "Eve", None), ("H", 3, "Dan", None)]
    extracts = spark.createDataFrame([(inn, _day(n), name, status) for inn, n, name, status in rows], "inn string, extract_date date, director_name string, status string")
    entries = spark.createDataFrame([("1", "A"), ("1", "C"), ("2", "A"), ("2", "C"), ("2", "D"), ("3", "D")], "procurement_id string, participant_inn string")
    got = sorted(tuple(r) for r in directors.director_moves(extracts, entries).collect())
    assert got == [("ann lee", "A", "C", _day(5), _day(7), True, 2), ("ann lee", "A", "D", _day(5), _day(7), True, 1)]
