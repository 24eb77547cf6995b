"""Stored layers, catalog tables and flat-file exports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.plans import layers
from pleito.sources import storage
from pleito.sources.tables import read_extracts
from tests.rows import assert_same_rows


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="layer-")


def test_rerun_replaces_and_failed_write_keeps_previous(spark, small_dir, root):
    rows = read_extracts(spark, small_dir)
    storage.write_layer(rows, f"{root}/t")
    storage.write_layer(rows, f"{root}/t")
    assert storage.read_layer(spark, f"{root}/t").count() == rows.count()
    manual = rows.filter(F.col("origem") == "planilha_manual")
    # A write that fails midway: one row raises while the job runs.
    failing = rows.repartition(4).withColumn(
        "origem", F.when(F.col("id_processo") == rows.first().id_processo,
                         F.raise_error(F.lit("boom"))).otherwise(F.col("origem")))
    with pytest.raises(Exception):
        storage.write_layer(failing, f"{root}/t")
    assert storage.read_layer(spark, f"{root}/t").count() == rows.count()
    storage.write_layer(manual, f"{root}/t")
    assert_same_rows(storage.read_layer(spark, f"{root}/t").collect(), manual.collect())


def test_fallback_only_for_missing_names(spark, small_dir, root):
    rows = read_extracts(spark, small_dir)
    storage.write_layer(rows, f"{root}/p")
    assert storage.load_layer(spark, "sem_base.tabela", f"{root}/p").count() == rows.count()
    storage.ensure_database(spark, "fallback_db")
    assert storage.load_layer(spark, "fallback_db.ausente", f"{root}/p").count() == rows.count()
    other = rows.limit(7)
    storage.publish(spark, other, "fallback_db.registrada", f"{root}/q")
    assert storage.load_layer(spark, "fallback_db.registrada", f"{root}/p").count() == 7
    # A path with no readable layer is an error, not an empty result.
    with pytest.raises(storage.LayerNotFoundError):
        storage.load_layer(spark, "sem_base.tabela", f"{root}/nada")
    # Unreadable files surface as errors too.
    bad = f"{root}/corrupt/v0000000000000001-00000000"
    os.makedirs(bad)
    open(f"{bad}/_SUCCESS", "w").close()
    with open(f"{bad}/part-0.parquet", "wb") as fh:
        fh.write(b"not parquet")
    with pytest.raises(Exception):
        storage.load_layer(spark, "sem_base.tabela", f"{root}/corrupt").collect()


def test_repoint_sees_new_columns_and_rows(spark, small_dir, root):
    out = layers.catalog_repoint(spark, small_dir, database="repoint_db", root=root)
    src = read_extracts(spark, small_dir).filter(F.col("origem") == "sistema_b")
    assert out.columns == S.CASE_COLUMNS + ["extraido_em"]
    assert_same_rows(out.collect(), src.select(*S.CASE_COLUMNS, "extraido_em").collect())
    again = layers.catalog_repoint(spark, small_dir, database="repoint_db",
                                   root=tempfile.mkdtemp())
    assert again.count() == src.count()


def test_publish_twice_is_idempotent(spark, small_dir):
    a = layers.catalog_publish(spark, small_dir, database="pub_db", table="t")
    b = layers.catalog_publish(spark, small_dir, database="pub_db", table="t")
    assert a.count() == b.count() == read_extracts(spark, small_dir).count()
    assert spark.catalog.databaseExists("pub_db")


def test_csv_round_trip_keeps_text(spark, root):
    # Made-up names exercising quotes, commas, line breaks, accents and spaces.
    rows = [
        ("P1", 'Escritório "A", Filial', "linha um\nlinha dois", "São Paulo ", 10_000_000.0),
        ("P2", "  espaços  ", "", "São Paulo", float("nan")),
        ("P3", None, "ç,á;é", "x", None),
    ]
    df = spark.createDataFrame(rows, "id string, a string, b string, c string, v double")
    df = storage.money_as_text(df, ["v"])
    path = storage.export_csv(df, f"{root}/csv")
    text_schema = "id string, a string, b string, c string, v string"
    from pyspark.sql import types as T
    back = storage.read_csv(spark, path, T._parse_datatype_string(text_schema)).collect()
    want = [
        ("P1", 'Escritório "A", Filial', "linha um\nlinha dois", "São Paulo ", "10000000.00"),
        ("P2", "  espaços  ", None, "São Paulo", None),
        ("P3", None, "ç,á;é", "x", None),
    ]
    assert_same_rows(back, want)


def test_unknown_export_format_writes_nothing(spark, small_dir, root):
    with pytest.raises(ValueError):
        layers.capped_export(spark, small_dir, fmt="xlsx", root=f"{root}/x")
    assert not os.path.exists(f"{root}/x")


def test_capped_export_takes_first_rows_by_landing(spark, small_dir, root):
    out = layers.capped_export(spark, small_dir, fmt="Parquet", max_rows=25, root=root)
    src = read_extracts(spark, small_dir).orderBy("carregado_em", "id_processo", "extraido_em")
    assert out.count() == 25
    want = src.limit(25).select("carregado_em", "id_processo").collect()
    assert_same_rows(out.select("carregado_em", "id_processo").collect(), want)


def test_partitioned_write_prunes_by_year(spark, small_dir, root):
    counts = layers.partitioned_silver_write(spark, small_dir, root=root)
    total = read_extracts(spark, small_dir).count()
    assert sum(r.linhas for r in counts.collect()) == total
    one = storage.read_layer(spark, root).filter(F.col("ano") == 2021)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan


def test_insights_reads_published_layers(spark, small_dir, root):
    from pleito.plans import pipeline

    store = pipeline.Store(root, "insights_db")
    pipeline.medallion(spark, read_extracts(spark, small_dir), store).collect()
    out = pipeline.insights(spark, store)
    assert set(out) >= {"gold_kpi_sucesso_area", "risk_outcome_matrix", "claim_cost_density"}
    from pleito.plans import reports
    assert_same_rows(out["gold_kpi_sucesso_area"].collect(),
                     reports.kpi_outcome_rates(spark, small_dir).collect())
    assert_same_rows(out["slowest_districts"].collect(),
                     reports.slowest_districts(spark, small_dir).collect())
