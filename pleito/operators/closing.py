"""Month-end closings of the portfolio, each as it was known on its day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import case_key, fill_money, money, utc_date

CLOSING = "fechamento"


def known_rows(extracts: DataFrame, columns: list[str] = S.BRONZE_COLUMNS) -> DataFrame:
    """Each case's latest extract at every month end at which a new one had landed.

    Returns (chave, fechamento, registro): the row that was current at that
    closing, and stays so until the case's next one, as a struct that has
    ``columns`` at least; other columns are not read.  Extracts are reduced to
    one row per case and month before they meet, so a case never brings more
    rows to a task than it has months.
    """
    order = ["extraido_em", "carregado_em", "id_processo"]
    landed = F.last_day(utc_date("carregado_em"))
    in_month = Window.partitionBy("chave", CLOSING).orderBy(*[F.desc(c) for c in order])
    monthly = extracts.withColumns({"chave": case_key(), CLOSING: landed}).withColumn("_n", F.row_number().over(in_month)).filter("_n = 1")
    # The order comes first in the struct, so the greatest row is the latest.
    row = F.struct(*order, *[c for c in columns if c not in order])
    so_far = Window.partitionBy("chave").orderBy(CLOSING)
    return monthly.select("chave", CLOSING, F.max(row).over(so_far).alias("registro"))


def month_ends(extracts: DataFrame, last: dt.date | None = None) -> DataFrame:
    """All month ends from the first landing's month to that of the last one, or of ``last`` if given."""
    day = utc_date("carregado_em")
    end = F.lit(last) if last else F.max(day)
    months = extracts.agg(F.trunc(F.min(day), "month").alias("a"), F.trunc(end, "month").alias("b")).filter("a is not null")
    return months.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("m")).select(F.last_day("m").alias(CLOSING))


def until_next(rows: DataFrame, key: str, closings: DataFrame) -> DataFrame:
    """Repeat each row at every month end until its key's next row, or up to the last of ``closings``.

    ``desde`` is the row's own closing.
    """
    following = F.lead(F.trunc(CLOSING, "month")).over(Window.partitionBy(key).orderBy(CLOSING))
    newest = closings.agg(F.max(CLOSING).alias("m"))
    end = F.coalesce(F.add_months(following, -1), F.trunc(newest.scalar(), "month"))
    months = F.sequence(F.trunc(CLOSING, "month"), end, F.expr("interval 1 month"))
    repeated = rows.withColumn("_meses", months).withColumnRenamed(CLOSING, "desde").withColumn("_mes", F.explode("_meses"))
    return repeated.withColumn(CLOSING, F.last_day("_mes")).drop("_meses", "_mes")


def closed_portfolios(extracts: DataFrame, last: dt.date | None = None) -> DataFrame:
    """Every case at every closing since it was first known: the closing, the case key and its raw columns."""
    held = until_next(known_rows(extracts), "chave", month_ends(extracts, last))
    return held.select(CLOSING, "chave", *[F.col(f"registro.{c}") for c in S.BRONZE_COLUMNS])


def monthly_close(extracts: DataFrame, last: dt.date | None = None) -> DataFrame:
    """Open cases and claims per closing and case type, and what changed since the closing before.

    Built from changes: a case adds to a closing's sums only if a new extract
    of it had landed since the last.  A case whose type changed leaves one type
    and enters the other.
    """
    r = F.col("registro")
    state = F.struct(
        r["tipo_processo"].alias("tipo"), F.coalesce(r["status"] == S.STATUS_OPEN, F.lit(False)).alias("aberto"),
        money(fill_money(r["valor_causa"])).alias("valor"))
    known = known_rows(extracts, ["tipo_processo", "status", "valor_causa"])
    states = known.select("chave", CLOSING, state.alias("novo")).withColumn(
        "velho", F.lag("novo").over(Window.partitionBy("chave").orderBy(CLOSING)))
    was, is_ = F.coalesce(F.col("velho.aberto"), F.lit(False)), F.col("novo.aberto")
    stays = was & is_ & F.col("velho.tipo").eqNullSafe(F.col("novo.tipo"))
    none = F.lit(0).cast("decimal(28,2)")

    def change(applies, kind, cases, entered=none, left=none, revalued=none):
        return F.when(applies, F.struct(
            F.col(kind).alias("tipo_processo"), F.lit(cases).alias("casos"), entered.alias("entradas"),
            left.alias("saidas"), revalued.cast("decimal(28,2)").alias("reavaliacao")))

    changes = states.select(CLOSING, F.explode(F.array_compact(F.array(
        change(was & ~stays, "velho.tipo", -1, left=F.col("velho.valor")),
        change(is_ & ~stays, "novo.tipo", 1, entered=F.col("novo.valor")),
        change(stays, "novo.tipo", 0, revalued=F.col("novo.valor") - F.col("velho.valor"))))).alias("c")).select(CLOSING, "c.*")
    amounts = ["casos", "entradas", "saidas", "reavaliacao"]
    sums = changes.groupBy(CLOSING, "tipo_processo").agg(*[F.sum(c).alias(c) for c in amounts])
    # One row per type and closing from here on; months without a change add nothing.
    changed = F.col(CLOSING) == F.col("desde")
    grid = until_next(sums, "tipo_processo", month_ends(extracts, last)).select(
        CLOSING, "tipo_processo", *[F.coalesce(F.when(changed, F.col(c)), F.lit(0)).alias(c) for c in amounts])
    so_far = Window.partitionBy("tipo_processo").orderBy(CLOSING)
    net = F.col("entradas") - F.col("saidas") + F.col("reavaliacao")
    closed = grid.select("*", F.sum("casos").over(so_far).alias("casos_abertos"), F.sum(net).over(so_far).alias("saldo_final"), net.alias("_net"))
    before = F.col("casos_abertos") - F.col("casos")
    return closed.filter((F.col("casos_abertos") > 0) | (before > 0)).select(
        CLOSING, "tipo_processo", F.col("casos_abertos").cast("long").alias("casos_abertos"),
        (F.col("saldo_final") - F.col("_net")).cast("double").alias("saldo_inicial"),
        *[F.col(c).cast("double").alias(c) for c in ("entradas", "saidas", "reavaliacao", "saldo_final")])


MONTHLY_CLOSE_SQL = """
WITH mes AS (
  SELECT last_day(unnest(generate_series(date_trunc('month', min(carregado_em)::TIMESTAMP),
                                         date_trunc('month', max(carregado_em)::TIMESTAMP), INTERVAL 1 MONTH)))::DATE AS f
  FROM processos
),
conhecido AS (
  SELECT m.f, regexp_replace(p.id_processo, '[^0-9]', '', 'g') AS chave, p.tipo_processo, p.status,
         CASE WHEN valor_causa IS NULL OR isnan(valor_causa) THEN 0 ELSE valor_causa END::VARCHAR::DECIMAL(28,2) AS valor,
         row_number() OVER (PARTITION BY m.f, regexp_replace(p.id_processo, '[^0-9]', '', 'g')
                            ORDER BY extraido_em DESC, carregado_em DESC) AS n
  FROM mes m JOIN processos p ON p.carregado_em::TIMESTAMP::DATE <= m.f
),
aberto AS (SELECT f, chave, tipo_processo AS tipo, valor FROM conhecido WHERE n = 1 AND status = 'Ativo'),
par AS (
  SELECT coalesce(a.f, last_day(v.f + INTERVAL 1 DAY)) AS f, coalesce(a.tipo, v.tipo) AS tipo, a.valor AS novo, v.valor AS velho
  FROM aberto a FULL JOIN aberto v ON a.chave = v.chave AND a.tipo = v.tipo AND v.f = last_day(a.f - INTERVAL 1 MONTH)
)
SELECT f::DATE, tipo, count(novo), coalesce(sum(velho), 0)::DOUBLE, coalesce(sum(novo) FILTER (velho IS NULL), 0)::DOUBLE,
       coalesce(sum(velho) FILTER (novo IS NULL), 0)::DOUBLE,
       coalesce(sum(novo - velho), 0)::DOUBLE, coalesce(sum(novo), 0)::DOUBLE
FROM par WHERE f <= (SELECT max(f) FROM mes) GROUP BY ALL
"""
