"""Successors, revenue by month and indication categories on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from taxrisk.operators import neighbours
from taxrisk.operators.components import connected_groups
from taxrisk.plans import crosscheck, drift, indications, precedents, successors, trade
from taxrisk.sources.schemas import SOURCE_SCHEMAS


def _key(n: int) -> str:
    return f"{n:014d}"


@pytest.mark.parametrize("slice_", [1000, 7])
def test_successors_equal_all_pairs_with_a_partner_of_most_companies(spark, monkeypatch, slice_):
    monkeypatch.setattr(successors, "_SLICE", slice_)
    rng, day = random.Random(8), date(2022, 1, 1)
    companies = {_key(n): (rng.choice([1, 1, 4]), day + timedelta(rng.randrange(2200)), rng.choice([None, 10, 20]), rng.choice([None, 5])) for n in range(120)}
    cancelled = {_key(n): (n % 3 and 1, day + timedelta(rng.randrange(1500))) for n in range(0, 150, 2)}
    # One person is a partner of most companies; some links are repeated or are no partnerships.
    links = [(k, "everywhere", "SOCIO") for k in companies if rng.random() < 0.8]
    links += [(_key(rng.randrange(150)), rng.choice("abcdefgh"), rng.choice(["SOCIO", "SÓCIO", "CONTABILISTA", None])) for _ in range(300)]
    links += links[:50] + [(_key(3), None, "SOCIO")]
    got = successors.successor_companies(
        spark.createDataFrame([(k, *v) for k, v in cancelled.items()], "cnpj string, flag_atualmente_cancelada int, data_ultimo_cancelamento date"),
        spark.createDataFrame([(k, *v) for k, v in companies.items()], "cnpj string, cd_sit_cadastral int, dt_inicio_icms date, cd_cnae int, cd_munic int"),
        spark.createDataFrame([(k, None, p, r) for k, p, r in links], "nu_cnpj_princ string, nu_cnpj_secund string, nu_cpf_secund string, nm_relacao string"),
    )
    partners = {k: {p for c, p, r in links if c == k and p and r in ("SOCIO", "SÓCIO")} for k in [*companies, *cancelled]}
    expected = set()
    for old, (flag, closed) in cancelled.items():
        for new, (status, opened, activity, town) in companies.items():
            shared, gap = len(partners[old] & partners[new]), (opened - closed).days
            if flag == 1 and status == 1 and old != new and shared and 1 <= gap <= 730:
                _, _, old_activity, old_town = companies.get(old, (None,) * 4)
                same = lambda x, y: int(x is not None and x == y)
                expected.add((old, new, shared, gap, same(activity, old_activity), same(town, old_town)))
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected and len(expected) > 100


def test_months_of_every_single_feed_and_repeated_rows(spark):
    a, b, c = _key(1), _key(2), _key(3)
    at = lambda month, day=1: datetime(2024, month, day)
    table = lambda name, rows: spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
    normal = [(1, a, 202401, "ORIGINAL", None, Decimal(10), None, None, None, None, None, at(2)),
              (2, a, 202401, "RETIFICADORA", None, Decimal(70), None, None, None, None, None, at(3)),
              (3, a, 202402, "ORIGINAL", None, None, None, None, None, None, None, at(3)),
              (4, a, 202212, "ORIGINAL", None, Decimal(1), None, None, None, None, None, at(3))]
    simple = [(1, "1", 202401, Decimal(5), at(2))]
    invoice = lambda key, issuer, month, value, kind=1: (key, 2024, month, (((((kind, at(month)), (issuer, None), (None, None), ((value, None),))),),), at(month))
    sales = [invoice("k1", a, 1, Decimal(80)), invoice("k1", a, 1, Decimal(80)), invoice("k2", b, 5, Decimal(9)), invoice("k3", b, 6, Decimal(9), 0), invoice("k4", b, 7, None)]
    cards = [(f" {c}", 202403, "x", Decimal(1), None, Decimal(2)), (f" {c}", 202403, "x", Decimal(1), None, Decimal(2)), ("12345678901", 202403, "x", Decimal(1), None, None)]
    got = crosscheck.monthly_revenue_crosscheck(table("normal_returns", normal), table("simplified_returns", simple), table("invoices", sales), table("card_totals", cards))
    assert {(r.cnpj, r.periodo, r.receita_declarada, r.valor_nfe, r.valor_cartao, r.diferenca, r.situacao) for r in got.collect()} == {
        (a, 202401, 75, 80, 0, 5, "SUBDECLARADA"), (a, 202402, 0, 0, 0, 0, "COERENTE"), (b, 202405, None, 9, 0, 9, "SEM_DECLARACAO"),
        (b, 202407, None, 0, 0, 0, "COERENTE"), (c, 202403, None, 0, 6, 6, "SEM_DECLARACAO"),
    }


def test_codes_outside_the_categories_count_nowhere(spark):
    rows = [(k, _key(1), code, "x", 10.0, current, date(2024, 1, 1)) for k, (code, current) in enumerate([(1, 1), (1, 1), (2, 1), (99, 1), (1, 0)])]
    found = spark.createDataFrame(rows, SOURCE_SCHEMAS["indications"])
    summary = indications.indication_summary(found, spark.createDataFrame([(_key(1),), (_key(2),)], "cnpj string"))
    got = indications.indication_categories(found, summary, {"um": [1], "dois": [2, 3]})
    assert {tuple(r) for r in got.collect()} == {(_key(1), "BAIXO", 4, 2, 1), (_key(2), "SEM_INDICIOS", 0, 0, 0)}
    assert {tuple(r) for r in indications.categories_by_tier(got).collect()} == {("BAIXO", 2, 1), ("SEM_INDICIOS", 0, 0)}


def test_circles_equal_all_trios_with_a_company_that_trades_with_everybody(spark):
    rng = random.Random(5)
    trades = {(2024, _key(0), _key(n)): Decimal(n) for n in range(1, 60)} | {(2024, _key(n), _key(0)): Decimal(2 * n) for n in range(1, 60, 2)}
    while len(trades) < 600:
        a, b = rng.sample(range(1, 60), 2)
        trades[rng.choice([2023, 2024]), _key(a), _key(b)] = Decimal(rng.randrange(1, 99))
    got = trade.circular_trade(spark.createDataFrame([(*k, v) for k, v in trades.items()], "ano int, vendedor string, comprador string, valor decimal(18,2)"))
    expected = set()
    for (year, a, b), ab in trades.items():
        for n in range(60):
            bc, ca = trades.get((year, b, _key(n))), trades.get((year, _key(n), a))
            if bc and ca and a < min(b, _key(n)):
                expected.add((year, a, b, _key(n), ab, bc, ca, min(ab, bc, ca)))
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected and len(expected) > 100


def test_overlapping_cases_make_one_cancelled_period(spark):
    day = lambda n: date(2024, 1, 1) + timedelta(n)
    cases = [("1", day(0), day(10), 1), ("1", day(0), day(10), 1), ("1", day(5), day(20), 0), ("1", day(6), day(7), 1), ("1", day(20), day(21), 1),
             ("1", day(30), None, 0), ("2", day(0), None, 1), ("2", day(0), None, None), ("2", day(3), day(3), 1), (None, day(0), None, 0), ("3", None, None, 0)]
    rows = trade.cancelled_periods(spark.createDataFrame(cases, "cnpj string, data_inicio_protocolo date, data_reativacao date, flag_reativada int"))
    assert {tuple(r) for r in rows.collect()} == {(_key(1), day(0), day(21)), (_key(1), day(30), date(9999, 12, 31))}


def test_groups_of_long_chains_stars_and_loops(spark):
    chain = [(f"a{n:03d}", f"a{(n + 1):03d}") for n in range(150)]
    random.Random(1).shuffle(chain)
    star = [("b500", f"b{n:03d}") for n in range(400)]
    got = connected_groups(spark.createDataFrame(chain + star + star[:9] + [("c2", "c1"), ("c1", "c2"), ("d", "d")], "a string, b string"))
    rows = list(map(tuple, got.collect()))
    expected = {(f"a{n:03d}", "a000") for n in range(151)} | {(f"b{n:03d}", "b000") for n in [*range(400), 500]} | {("c1", "c1"), ("c2", "c1")}
    assert len(rows) == len(expected) and set(rows) == expected
    assert connected_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_drift_equals_a_plain_count_of_the_decile_classes(spark):
    rng = random.Random(4)
    pick = lambda: (rng.choice([0, 0, 1]), rng.choice([0, 1]), rng.choice([None, float("nan"), 0.0, -0.0, rng.gauss(0, 1000)]), rng.randrange(5), 7)
    rows = [pick() for _ in range(900)]
    got = drift.feature_drift(spark.createDataFrame(rows, "treino int, atual int, x double, y int, z int"), ["x", "y", "z"])
    found = {r.feature: r for r in got.collect()}
    for i, name in enumerate("xyz"):
        value = lambda row: 0.0 if row[i + 2] is None or row[i + 2] != row[i + 2] else float(row[i + 2])
        old, new = sorted(value(r) for r in rows if r[0]), [value(r) for r in rows if r[1]]
        cuts = sorted({old[math.ceil(k * len(old) / 10) - 1] for k in range(1, 10)})
        psi = 0.0
        for low, high in zip([-math.inf, *cuts], [*cuts, math.inf]):
            p, q = (max(sum(low < v <= high for v in side) / len(side), 0.0001) for side in (old, new))
            psi += (q - p) * math.log(q / p)
        assert found[name].psi == pytest.approx(psi)
        assert (found[name].media_treino, found[name].media_atual) == pytest.approx((sum(old) / len(old), sum(new) / len(new)))
    same = drift.feature_drift(spark.createDataFrame([(1, 1, n) for n in range(40)], "treino int, atual int, y int"), ["y"])
    assert "Generate" not in same._jdf.queryExecution().executedPlan().toString()  # values are spread out and counted once, not per use
    assert same.first().psi == 0
    assert drift.feature_drift(spark.createDataFrame([], "treino int, atual int, y int"), ["y"]).count() == 0


@pytest.mark.parametrize("block, cells", [(500, 2000), (9, 6)])
def test_nearest_points_equal_a_search_through_all(spark, monkeypatch, block, cells):
    monkeypatch.setattr(neighbours, "_BLOCK", block)
    monkeypatch.setattr(neighbours, "_CELLS", cells)
    rng = random.Random(6)
    vector = lambda: [0.0 if rng.random() < 0.4 else rng.gauss(0, 3) for _ in range(3)]
    points = [(str(n), [0.0] * 3 if n % 3 == 0 else vector()) for n in range(400)]
    askers = [(vector(),) for _ in range(150)] + [([0.0] * 3,)] * 50 + [([99.0] * 3,)]
    schema = "id string, v array<double>"
    got = {tuple(r.v): r.near for r in neighbours.nearest(spark.createDataFrame(askers, "v array<double>"), spark.createDataFrame(points, schema), 6).collect()}
    assert got.keys() == {tuple(v) for v, in askers}
    place = dict(points)
    for v, near in got.items():
        assert [d for d, _ in near] == pytest.approx(sorted(math.dist(v, p) for p in place.values())[:6])
        assert [d for d, _ in near] == pytest.approx([math.dist(v, place[i]) for _, i in near]) and len({i for _, i in near}) == 6
    few = neighbours.nearest(spark.createDataFrame(askers[:2], "v array<double>"), spark.createDataFrame(points[1:3], schema), 6)
    assert [len(r.near) for r in few.collect()] == [2, 2]
    none = neighbours.nearest(spark.createDataFrame(askers[:2], "v array<double>"), spark.createDataFrame([], schema), 6)
    assert [len(r.near) for r in none.collect()] == [0, 0]


def test_points_are_not_sent_along_with_every_block_of_askers(spark):
    rows = spark.createDataFrame([(str(n), [float(n), float(n % 7)]) for n in range(300)], "id string, v array<double>")
    plan = neighbours.nearest(rows, rows, 6)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "REPARTITION_BY_COL" not in plan


def test_precedents_are_other_companies_also_without_any_data(spark):
    keys = lambda numbers: spark.createDataFrame([(_key(n),) for n in numbers], "cnpj string")
    values = [(_key(n), *[None if n == 3 else float(10 ** n * (k != 1)) for k in range(8)]) for n in range(1, 7)]
    features = spark.createDataFrame(values, "cnpj string, " + ", ".join(f"{name} double" for name in precedents.MEASURES))
    got = precedents.similar_cancelled_companies(keys([1, 2, 3, 99]), keys([2, 3, 4, 5]), features, 2).collect()
    assert {(r.cnpj, r.posicao): r.cnpj_cancelada for r in got} == {
        (_key(1), 1): _key(2), (_key(1), 2): _key(3), (_key(2), 1): _key(4), (_key(2), 2): _key(3),
        (_key(3), 1): _key(2), (_key(3), 2): _key(4), (_key(99), 1): _key(3), (_key(99), 2): _key(2),
    }
