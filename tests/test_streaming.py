"""Streaming jobs stopped and restarted over files landing in several deliveries."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from pleito.operators import movements as mv
from pleito.sources.tables import read_extracts, read_movements
from pleito.streaming import jobs, sketch
from pleito.streaming.jobs import StreamPaths
from tests.rows import assert_same_rows


def _deliveries(df, order_col: str, parts: int):
    """Split rows into ``parts`` deliveries by arrival order (made up for the test)."""
    ranked = df.withColumn("_d", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    return [ranked.filter(F.col("_d") == i + 1).drop("_d") for i in range(parts)]


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="landing-")


def _paths():
    base = tempfile.mkdtemp(prefix="stream-")
    return StreamPaths(f"{base}/table", f"{base}/checkpoint")


def test_movement_ingest_survives_restarts(spark, small_dir, landing):
    moves = read_movements(spark, small_dir)
    parts = _deliveries(moves, "registrado_em", 3)
    paths = _paths()
    for i, part in enumerate(parts):
        part.write.parquet(f"{landing}/entrega-{i}")
        out = jobs.run_movement_ingest(spark, landing, paths)
    # Running again with nothing new changes nothing.
    out = jobs.run_movement_ingest(spark, landing, paths)
    assert out.count() == moves.select("id_andamento").distinct().count()
    assert out.select("id_andamento").distinct().count() == out.count()


def test_movements_survive_any_arrival_order(spark, small_dir, landing):
    moves = read_movements(spark, small_dir).withColumn("_order", F.xxhash64("id_andamento", "descricao"))
    ingest, late, daily, busiest = _paths(), _paths(), _paths(), _paths()
    for i, part in enumerate(_deliveries(moves, "_order", 3)):
        part.drop("_order").write.parquet(f"{landing}/entrega-{i}")
        out = jobs.run_movement_ingest(spark, landing, ingest)
        side = jobs.run_late_movements(spark, landing, late)
        counts = jobs.run_daily_counts(spark, landing, daily)
        sketch.run_heavy_hitters(spark, landing, busiest)
    distinct = moves.select("id_andamento").distinct().count()
    assert out.count() == out.select("id_andamento").distinct().count() == distinct
    assert side.count() + counts.agg(F.sum("n_andamentos")).first()[0] == distinct


def test_bronze_stream_keeps_repeats_once_per_occurrence(spark, small_dir, landing):
    rows = read_extracts(spark, small_dir)
    paths = _paths()
    for i, part in enumerate(_deliveries(rows, "carregado_em", 2)):
        part.write.parquet(f"{landing}/entrega-{i}")
        jobs.run_bronze_ingest(spark, landing, paths)
    out = jobs.run_bronze_ingest(spark, landing, paths)
    assert_same_rows(out.collect(), rows.collect())


def test_current_status_ignores_arrival_order(spark, landing):
    # Made-up movements: the older one arrives last and must not win.
    schema = ("id_andamento long, id_processo string, ocorrido_em timestamp, "
              "registrado_em timestamp, tipo_andamento string, descricao string, "
              "instancia string, status_apos string, resultado string, valor double")
    first = spark.createDataFrame([
        (2, "C1", _ts("2024-03-01"), _ts("2024-03-02"), "Sentença", None, None, "Finalizado",
         "Ganho", None)], schema)
    late = spark.createDataFrame([
        (1, "C1", _ts("2024-01-01"), _ts("2024-04-20"), "Distribuição", None, None, "Ativo",
         None, None),
        (1, "C1", _ts("2024-01-01"), _ts("2024-04-20"), "Distribuição", None, None, "Ativo",
         None, None)], schema)
    paths = _paths()
    first.write.parquet(f"{landing}/a")
    jobs.run_current_status(spark, landing, paths)
    late.write.parquet(f"{landing}/b")
    out = jobs.run_current_status(spark, landing, paths).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.status_atual, r.resultado_atual, r.n_andamentos) == ("Finalizado", "Ganho", 2)


def _ts(day: str):
    import datetime as dt
    return dt.datetime.fromisoformat(day + "T12:00:00+00:00")


def test_daily_counts_and_late_side_output_partition_the_movements(spark, small_dir, landing):
    moves = read_movements(spark, small_dir)
    for i, part in enumerate(_deliveries(moves, "registrado_em", 2)):
        part.write.parquet(f"{landing}/entrega-{i}")
    counts = jobs.run_daily_counts(spark, landing, _paths())
    late = jobs.run_late_movements(spark, landing, _paths())
    distinct = moves.dropDuplicates(["id_andamento"])
    assert_same_rows(counts.collect(), mv.daily_counts(distinct).collect())
    total = counts.agg(F.sum("n_andamentos")).first()[0] + late.count()
    assert total == distinct.count()


def test_sessions_merge_when_late_movements_bridge_them(spark, small_dir, landing):
    moves = read_movements(spark, small_dir)
    parts = _deliveries(moves, "registrado_em", 3)
    paths = _paths()
    for i, part in enumerate(parts):
        part.write.parquet(f"{landing}/entrega-{i}")
        out = jobs.run_movement_sessions(spark, landing, paths)
    assert_same_rows(out.collect(), mv.movement_sessions(moves).collect())


def test_heavy_hitters_bounds_over_many_batches(spark, small_dir, landing):
    moves = read_movements(spark, small_dir)
    paths = _paths()
    for i, part in enumerate(_deliveries(moves, "registrado_em", 4)):
        part.write.parquet(f"{landing}/entrega-{i}")
        jobs_out = sketch.run_heavy_hitters(spark, landing, paths, phi=0.01, eps=0.005)
    got = {r.id_processo: r.n_estimado for r in jobs_out.collect()}
    distinct = moves.dropDuplicates(["id_andamento"])
    n = distinct.count()
    true = {r.id_processo: r["count"] for r in distinct.groupBy("id_processo").count().collect()}
    for case, f in true.items():
        if f > 0.01 * n:
            assert case in got
    for case, est in got.items():
        assert true[case] <= est <= true[case] + 0.005 * n
        assert true[case] >= 0.01 * n - 0.005 * n


def test_firm_ledger_stream_matches_batch(spark, small_dir, landing):
    from pleito.operators import ledger
    from pleito.sources.tables import read_ledger

    rows = read_ledger(spark, small_dir)
    for i, part in enumerate(_deliveries(rows, "id_lancamento", 2)):
        part.write.parquet(f"{landing}/entrega-{i}")
    out = jobs.run_firm_ledger_spend(spark, landing, _paths())
    counted = rows.filter(ledger.counted(rows) & F.col("id_escritorio").isNotNull())
    want = counted.groupBy("id_escritorio").agg(
        F.sum(F.col("valor").cast("decimal(28,2)")).cast("double").alias("total"),
        F.count(F.lit(1)).alias("n"), F.max("data_lancamento").alias("u"))
    assert_same_rows(out.collect(), want.collect())


@pytest.mark.parametrize("incremental", [False, True])
def test_outcome_rates_count_each_case_once_at_its_latest_extract(spark, small_dir, landing,
                                                                  incremental):
    from pleito.operators import kpis
    from pleito.operators.snapshot import portfolio

    rows = read_extracts(spark, small_dir)
    paths = _paths()
    # Deliver newest landings first, so older snapshots arrive after newer ones.
    parts = _deliveries(rows, "carregado_em", 3)[::-1]
    for i, part in enumerate(parts):
        part.write.parquet(f"{landing}/entrega-{i}")
        out = jobs.run_streaming_outcome_rates(spark, landing, paths, incremental=incremental)
    want = kpis.outcome_rates(portfolio(rows))
    assert_same_rows(out.collect(), want.collect())
