"""Companies over the years and across departments, against SQL or plain versions of the same rules."""

from __future__ import annotations

import csv
import glob
from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest
from oracle import assert_same_rows
from test_codec import _python_repair

from feedline.plans import companies as C


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_periods_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(C.company_approval_periods(spark, data_dir), data_dir, C.COMPANY_APPROVAL_PERIODS_SQL)


def test_periods_join_through_other_rows(spark):
    rows = [
        (1, "CIR", 2010, 2012), (1, " cir", 2013, 2014), (1, "CIR ", 2011, 2020), (1, "CIR", 2022, 0), (1, "CIR", 2050, 2051),
        (1, None, 2010, 2010), (1, "CII", 2015, 2014), (0, "CIR", 2010, 2011), (2, "CIR", 0, 2011), (2, "CIR", 2001, 2001),
    ]
    table = spark.createDataFrame(rows * 3, "numero_siren int, dispositif string, debut_agrement int, fin_agrement int")
    got = {tuple(row) for row in C.approval_periods(table).collect()}
    assert got == {(1, "CIR", 2010, 2020, 9), (1, "CIR", 2022, None, 6), (1, None, 2010, 2010, 3), (2, "CIR", 2001, 2001, 3)}


def _approvals(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/approvals.parquet")


def test_network_matches_plain_version(spark, odd_dir, scratch_dir):
    table = _approvals(odd_dir)
    table = table[(table.pays == "France") & (table.numero_siren != 0) & table.departement.notna()]
    found = defaultdict(set)
    for name, siren in zip(table.departement.map(lambda s: _python_repair(s).strip(" ")), table.numero_siren, strict=True):
        if name:
            found[name].add(siren)
    pairs = {(a, b): len(found[a] & found[b]) for a, b in combinations(sorted(found), 2)}
    want = {pair: n for pair, n in pairs.items() if n}
    approvals = spark.read.parquet(f"{odd_dir}/approvals.parquet")
    edges, nodes = C.export_company_network(approvals.union(approvals), scratch_dir + "/graph")
    assert {(r.source, r.target): r.weight for r in edges.collect()} == want
    assert {r.department: r.companies for r in nodes.collect()} == {name: len(ids) for name, ids in found.items()}
    for name, rows in (("edges", len(want)), ("nodes", len(found))):
        read = []
        for part in glob.glob(f"{scratch_dir}/graph/{name}.csv/part-*.csv"):
            with open(part, encoding="utf-8", newline="") as lines:
                read += csv.DictReader(lines)
        assert len(read) == rows


def test_cohorts_match_plain_version(spark, odd_dir):
    table = _approvals(odd_dir)
    named = pd.concat([table.debut_agrement, table.fin_agrement])
    last = int(named[named.between(1000, 9999)].max())
    years = defaultdict(set)
    for activity, siren, start, end in zip(
        table.activite, table.numero_siren, table.debut_agrement, table.fin_agrement, strict=True
    ):
        if siren and 1000 <= start <= 9999 and (end == 0 or end >= start):
            key = None if activity is None else _python_repair(activity)
            years[key, siren].update(range(start, min(end or last, last) + 1))
    cohorts = defaultdict(list)
    for (activity, _), covered in years.items():
        cohorts[activity, min(covered)].append(covered)
    want = {
        (activity, first, year, len(members), sum(year in covered for covered in members))
        for (activity, first), members in cohorts.items()
        for year in range(first, last + 1)
    }
    assert {tuple(row) for row in C.approval_renewal_cohorts(spark, odd_dir).collect()} == want
