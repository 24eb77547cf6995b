"""The medallion run: reruns are idempotent and a failed layer keeps later layers intact."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.plans import pipeline
from pleito.sources.tables import read_extracts
from tests.rows import assert_same_rows


def test_rerun_gives_the_same_tables(spark, small_dir):
    store = pipeline.Store(tempfile.mkdtemp(prefix="medallion-"), "medallion_rerun")
    raw = read_extracts(spark, small_dir)
    first = pipeline.medallion(spark, raw, store).collect()
    second = pipeline.medallion(spark, raw, store).collect()
    assert_same_rows(first, second)
    counts = {r.tabela: r.linhas for r in first}
    assert counts[S.BRONZE_TABLE] == counts[S.SILVER_TABLE] == raw.count()


def test_failed_layer_keeps_published_tables(spark, small_dir):
    store = pipeline.Store(tempfile.mkdtemp(prefix="medallion-"), "medallion_failure")
    raw = read_extracts(spark, small_dir)
    pipeline.medallion(spark, raw, store).collect()
    gold_before = spark.table(store.name(S.GOLD_OUTCOME_RATES)).collect()
    silver_before = spark.table(store.name(S.SILVER_TABLE)).count()
    # A delivery that breaks while bronze is being written (made up for the test).
    broken = raw.withColumn("origem", F.raise_error(F.lit("extract unreadable")))
    with pytest.raises(Exception):
        pipeline.medallion(spark, broken, store)
    assert spark.table(store.name(S.SILVER_TABLE)).count() == silver_before
    assert_same_rows(spark.table(store.name(S.GOLD_OUTCOME_RATES)).collect(), gold_before)
    assert spark.table(store.name(S.BRONZE_TABLE)).count() == raw.count()
