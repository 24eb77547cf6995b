"""Nearest cases, docket steps and monthly closings against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.operators import closing, docket_flow, spelling
from pleito.operators.comparables import nearest
from pleito.operators.ordering import counted_before, numbered, with_previous
from pleito.operators.snapshot import latest_by_key
from pleito.plans import layers, reports
from pleito.sources import storage
from pleito.sources.tables import read_extracts


def test_places_counts_and_previous_rows_cross_range_borders(spark):
    values = [random.Random(k).randrange(60) for k in range(400)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v int").repartition(7)
    want = sorted((v, k) for k, v in enumerate(values))
    found = numbered(df, ["v", "id"]).collect()
    assert {r.lugar: (r.v, r.id) for r in found} == {n + 1: w for n, w in enumerate(want)}
    even = {r.id: r.n for r in counted_before(df, ["v", "id"], F.col("id") % 2 == 0, "n").collect()}
    assert even == {k: sum(i % 2 == 0 for _, i in want[:n]) for n, (_, k) in enumerate(want)}
    before = {r.id: r.anterior and r.anterior.id for r in with_previous(df, ["v", "id"]).collect()}
    assert before == {k: want[n - 1][1] if n else None for n, (_, k) in enumerate(want)}


def test_nearest_equal_all_pairs_with_ties_nulls_and_a_dominant_group(spark):
    source = random.Random(4)
    group = lambda: source.choice(["a", "a", "a", "a", None, "b", "c"])
    closed = [(group(), source.choice([10, 10, 10, 500, source.randrange(900)]), f"c{k:03d}", k) for k in range(400)]
    opened = [(group(), source.choice([10, 300, source.randrange(900)]), f"o{k:03d}") for k in range(150)] + [("only open", 5, "x")]
    found = nearest(spark.createDataFrame(opened, "g string, v long, id string"),
                    spark.createDataFrame(closed, "g string, v long, id string, extra int"), ["g"], "v", "id", ["extra"], 6)
    want = {i: [(abs(v - w), c, e) for g2, w, c, e in closed if g2 == g] for g, v, i in opened}
    assert {r.id: [tuple(x) for x in r.proximos] for r in found.collect()} == {i: sorted(x)[:6] for i, x in want.items()}


def test_nearest_across_blocks_with_long_runs_of_one_value_and_repeated_rows(spark):
    source = random.Random(5)
    closed = [("a", source.choice([50, 51, 400, source.randrange(1000)]), f"c{k:04d}", k % 3 or None) for k in range(1500)]
    closed += [("b", 7, "c0001", 1), ("b", 7, "c0001", 1)]
    opened = [(g, v, f"o{g}{v}") for g in "abc" for v in (0, 49, 50, 52, 399, 401, *range(100, 1000, 9))]
    columns = "g string, v long, id string"
    candidates = spark.createDataFrame(closed, f"{columns}, extra int")
    found = nearest(spark.createDataFrame(opened, columns), candidates, ["g"], "v", "id", ["extra"], 20)
    want = {i: sorted((abs(v - w), c, e) for g2, w, c, e in closed if g2 == g)[:20] for g, v, i in opened}
    assert {r.id: [tuple(x) for x in r.proximos] for r in found.collect()} == want
    none = nearest(spark.createDataFrame(opened, columns), candidates.limit(0), ["g"], "v", "id", ["extra"], 20).collect()
    assert len(none) == len(opened) and not any(r.proximos for r in none)


def test_comparable_cases_work_out_the_portfolio_once(spark, small_dir):
    found = reports.comparable_cases(spark, small_dir)
    assert found.count() and not any("processos.parquet" in f for f in found.inputFiles())


def test_the_latest_row_per_key_with_null_keys_repeats_and_no_rows(spark):
    source = random.Random(6)
    rows = [(source.choice(["a", "b", "c", None]), source.choice([None, *range(40)]), n, source.choice(["x", None])) for n in range(200)]
    df = spark.createDataFrame(rows + rows[::3], "k string, day int, n int, text string").repartition(5)
    place = lambda r: (r[1] is not None, r[1] or 0, r[2])
    want = {k: max((r for r in rows if r[0] == k), key=place) for k in ("a", "b", "c", None)}
    found = latest_by_key(df, "k", ["day"], "key", ["n"])
    assert found.columns == ["key", "k", "day", "n", "text"]
    assert {r.key: tuple(r)[1:] for r in found.collect()} == want and found.count() == 4
    assert latest_by_key(df.limit(0), "k", ["day"], "key").count() == 0
    plan = found.select("key", "day")._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange hashpartitioning(key"):]
    assert "WindowGroupLimit" in before_shuffle and "text" not in before_shuffle.partition("LogicalRDD")[0].partition("Scan")[0]


def test_alike_texts_are_found_in_one_pass_over_the_cases(spark):
    cases = spark.createDataFrame([("São Paulo",), ("SAO  PAULO",), ("são paulo ",), ("São Paulo",), ("",), (" ",), (None,)], "comarca string")
    listed = spark.createDataFrame([("status", "Ativo")], "coluna string, texto string")
    found = spelling.standard_texts(cases, listed, {})
    assert {r.texto: r.padrao for r in found.collect()} == {
        "São Paulo": "São Paulo", "SAO  PAULO": "São Paulo", "são paulo ": "São Paulo", "": "", " ": ""}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1


def test_docket_flow_counts_every_movement_and_case(spark, small_dir):
    moves = spark.read.parquet(f"{small_dir}/andamentos.parquet")
    flow = docket_flow.docket_flow(moves).collect()
    cases = moves.select(F.regexp_replace("id_processo", "[^0-9]", "")).distinct().count()
    assert sum(r.transicoes for r in flow) == moves.select("id_andamento").distinct().count() + cases
    kinds = {r.de for r in flow} | {r.para for r in flow}
    assert all(sum(r.transicoes for r in flow if r.de == k) == sum(r.transicoes for r in flow if r.para == k) for k in kinds)


def test_closings_add_up_and_a_rerun_replaces_only_its_own(spark, small_dir, tmp_path):
    extracts = read_extracts(spark, small_dir)
    table, root = "fecho_db.carteira_fechada", str(tmp_path)
    full = layers.monthly_close(spark, small_dir, root=root, database="fecho_db").collect()
    assert all(abs(r.saldo_inicial + r.entradas - r.saidas + r.reavaliacao - r.saldo_final) < 0.005 for r in full)
    stored = {r.fechamento: r["count"] for r in spark.table(table).groupBy("fechamento").count().collect()}
    assert set(stored) == {r.fechamento for r in full}
    march = dt.date(2024, 3, 31)
    known = extracts.filter(F.col("carregado_em") < "2024-04-01").select(F.regexp_replace("id_processo", "[^0-9]", "")).distinct().count()
    assert stored[march] == known
    one = layers.monthly_close(spark, small_dir, "2024-03-31", root, "fecho_db").collect()
    assert sorted(one) == sorted(r for r in full if r.fechamento == march)
    assert {r.fechamento: r["count"] for r in spark.table(table).groupBy("fechamento").count().collect()} == stored
    with pytest.raises(ValueError):
        layers.monthly_close(spark, small_dir, "2024-03-30", root, "fecho_db")


def test_closings_of_repeated_and_incomplete_extracts_equal_a_plain_count(spark):
    source, day = random.Random(8), dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    when = lambda most: day + dt.timedelta(days=source.randrange(most))
    rows = [dict(id_processo=source.choice([f"{n:03d}", f"{n // 10:02d}-{n % 10}"]), tipo_processo=source.choice(["Cível", "Penal", None]),
                 status=source.choice(["Ativo", "Ativo", "Finalizado", None]), valor_causa=source.choice([10.25, 99.5, None, float("nan")]),
                 extraido_em=when(90), carregado_em=when(150)) for n in range(60) for _ in range(n % 6)]
    rows += rows[::5]
    extracts = spark.createDataFrame([tuple(r.get(c) for c in S.BRONZE_COLUMNS) for r in rows], S.BRONZE_SCHEMA)
    known, then, want = [], {}, {}
    for (end,) in sorted(closing.month_ends(extracts).collect()):
        landed = [r for r in rows if r["carregado_em"].date() <= end]
        now = {r["id_processo"].replace("-", ""): r for r in sorted(landed, key=lambda r: (r["extraido_em"], r["carregado_em"], r["id_processo"]))}
        known += [(end, k, r["extraido_em"].date(), r["status"]) for k, r in now.items()]
        opened = {(r["tipo_processo"], k): r["valor_causa"] if (r["valor_causa"] or 0) > 0 else 0 for k, r in now.items() if r["status"] == "Ativo"}
        for kind in {kind for kind, _ in [*opened, *then]}:
            new, old = ({k: v for k, v in x.items() if k[0] == kind} for x in (opened, then))
            want[end, kind] = (len(new), sum(old.values()), sum(v for k, v in new.items() if k not in old), sum(v for k, v in old.items() if k not in new),
                               sum(v - old[k] for k, v in new.items() if k in old), sum(new.values()))
        then = opened
    found = closing.monthly_close(extracts).collect()
    assert {(r.fechamento, r.tipo_processo): tuple(r)[2:] for r in found} == want and len(found) == len(want)
    stored = closing.closed_portfolios(extracts).select("fechamento", "chave", F.to_date("extraido_em"), "status").collect()
    assert sorted(map(str, map(tuple, stored))) == sorted(map(str, known))
    assert closing.monthly_close(extracts.limit(0)).count() == closing.closed_portfolios(extracts.limit(0)).count() == 0


def test_closing_sums_move_only_the_columns_they_use(spark, small_dir):
    plan = closing.monthly_close(read_extracts(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "valor_causa" in plan and "honorarios_advogado" not in plan


def test_a_month_without_landings_is_closed_too(spark, small_dir):
    late = dt.date(2024, 9, 30)
    months = closing.month_ends(read_extracts(spark, small_dir), late).collect()
    assert max(months)[0] == late and len(months) == 9


def test_partitioned_layers_read_back_by_name_also_after_a_second_publish(spark, tmp_path):
    rows = spark.range(100).withColumn("ano", F.col("id") % 4)
    for n in (100, 60):
        storage.publish(spark, rows.limit(n), "partes_db.t", f"{tmp_path}/t", partition_by=["ano"])
        assert spark.table("partes_db.t").count() == n


def test_plain_tables_are_read_and_wrong_types_refused(spark, small_dir, tmp_path):
    from pleito.sources.tables import ColumnTypeError, conform

    spark.range(5).write.parquet(f"{tmp_path}/plain")
    assert storage.load_layer(spark, "sem_base.t", f"{tmp_path}/plain").count() == 5
    wrong = read_extracts(spark, small_dir).withColumn("valor_causa", F.lit("12,5"))
    with pytest.raises(ColumnTypeError):
        conform(wrong, S.BRONZE_SCHEMA)


def test_csv_files_with_swapped_columns_are_refused(spark, small_dir, tmp_path):
    from pleito.plans import pipeline

    columns = ["tipo_processo", "id_processo", *read_extracts(spark, small_dir).columns[2:]]
    path = storage.export_csv(read_extracts(spark, small_dir).select(*columns), f"{tmp_path}/csv")
    with pytest.raises(Exception, match="(?i)header"):
        pipeline.ingest_csv(spark, path, pipeline.Store(f"{tmp_path}/store", "csv_db"))
