"""Reports that jobs leave behind: header CSV, UTF-8 JSON with parameters and caveat, no overwrite."""

from __future__ import annotations

import glob
import json

import pytest

from bidscope.plans import auctions, markets, reports


def _runs(spark, base, name):
    return sorted(glob.glob(reports.report_dir(spark, base, name).removeprefix("file:") + "/*"))


def _lines(folder):
    return [line for part in glob.glob(f"{folder}/part-*") for line in open(part, encoding="utf-8")]


def test_price_report_files(spark, sf0001):
    ranked = markets.price_reduction_ranking(spark, sf0001)
    out = _runs(spark, sf0001, "price_reduction")[-1]
    table = _lines(f"{out}/ranked_reductions")
    header = "rank,procurement_id,participant_inn,region,year,nmck,final_price,reduction_pct,winner_flag"
    assert table[0].strip() == header
    assert sum(line.strip() != header for line in table) == ranked.count()
    summary = _lines(f"{out}/summary")
    rows = [json.loads(line) for line in summary]
    assert any(r["summary"]["scope"] == "all" for r in rows)
    assert all(r["caveat"].startswith("Screening indicators") for r in rows)
    assert "победитель" in "".join(summary)  # non-ASCII kept as text, not escaped
    with pytest.raises(Exception, match="(?i)exist"):
        reports.write_price_report(ranked, ranked, out)


def test_synchrony_report_names_its_parameters(spark, sf0001, monkeypatch):
    monkeypatch.setattr(auctions, "PERMUTATIONS", 100)
    tests = auctions.bid_synchrony_permutation_test(spark, sf0001)
    rows = [json.loads(line) for line in _lines(_runs(spark, sf0001, "bid_synchrony")[-1])]
    assert len(rows) == tests.count()
    assert {r["parameters"]["permutations"] for r in rows} == {100}
