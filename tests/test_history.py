"""Status history and current-state upserts from successive extracts."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from pleito.functions.columns import utc_date
from pleito.operators import history
from pleito.operators.snapshot import portfolio
from pleito.plans import history_jobs
from pleito.sources.tables import read_extracts
from tests.rows import assert_same_rows


def test_versions_tile_time_and_differ(spark, small_dir):
    v = history.status_versions(read_extracts(spark, small_dir)).cache()
    w = Window.partitionBy("chave").orderBy("valido_de")
    chk = v.select("*", F.lead("valido_de").over(w).alias("nxt"),
                   F.lead("status").over(w).alias("ns"),
                   F.lead("resultado_final").over(w).alias("nr"))
    assert chk.filter(~F.col("valido_ate").eqNullSafe(F.col("nxt"))).count() == 0
    same = chk.filter(F.col("nxt").isNotNull() & F.col("status").eqNullSafe(F.col("ns"))
                      & F.col("resultado_final").eqNullSafe(F.col("nr")))
    assert same.count() == 0
    assert v.filter("atual").count() == v.select("chave").distinct().count()


def test_merge_recomputes_touched_cases_only(spark, small_dir):
    rows = read_extracts(spark, small_dir)
    cut = rows.agg(F.expr("percentile_approx(carregado_em, 0.5)")).first()[0]
    old, new = rows.filter(F.col("carregado_em") <= cut), rows.filter(F.col("carregado_em") > cut)
    merged = history.merge_status_history(history.status_versions(old), rows, new)
    assert_same_rows(merged.collect(),
                     history.status_versions(rows).select(*history.HISTORY_COLUMNS).collect())


def test_upsert_converges_in_any_order_and_on_reapply(spark, small_dir):
    rows = read_extracts(spark, small_dir)
    days = sorted(r[0] for r in rows.select(utc_date("carregado_em")).distinct().collect())
    root = tempfile.mkdtemp(prefix="upsert-")
    # Apply days newest first, then reapply two of them.
    order = list(enumerate(days))[::-1] + [(0, days[0]), (5, days[5])]
    for batch_id, day in order:
        history_jobs.apply_batch(spark, root, rows.filter(utc_date("carregado_em") == F.lit(day)),
                                 batch_id, compact_every=7)
    got = history_jobs.current_table(spark, root)
    want = portfolio(read_extracts(spark, small_dir))
    assert_same_rows(got.drop("extraido_em").collect(), want.collect())
    assert got.select("chave").distinct().count() == got.count()


def test_replay_resumes_after_a_stop(spark, small_dir):
    rows = read_extracts(spark, small_dir)
    root = tempfile.mkdtemp(prefix="replay-")
    history_jobs.replay_by_day(spark, rows, root, incremental_days=5)
    # A second run finds every day applied and adds nothing.
    history_jobs.replay_by_day(spark, rows, root, incremental_days=5)
    got = history_jobs.current_table(spark, root).drop("extraido_em")
    assert_same_rows(got.collect(), portfolio(rows).collect())
