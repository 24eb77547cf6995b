"""Reports over the legal cost ledger (``despesas``).

A counted posting is in ``BRL``, not cancelled and has an amount; reversals
count with their negative value.  Money is summed as decimals, so totals are
exact to the cent whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import fill_money, money, month_start
from pleito.operators.sql_reference import msum


def counted(ledger: DataFrame) -> Column:
    """Predicate of a counted posting."""
    return ((F.col("moeda") == S.LEDGER_CURRENCY) & (F.col("situacao") != S.LEDGER_CANCELLED)
            & F.col("valor").isNotNull())


def case_totals(ledger: DataFrame, key: Column | None = None, key_name: str = "id_processo") -> DataFrame:
    """Net spend per case split into court costs, fees and other expenses.

    ``key`` defaults to the case number as stored; pass the case key to merge
    number formats.  Sums are exact decimals returned as double.
    """
    key = F.col("id_processo") if key is None else key
    kind = F.col("tipo_despesa")
    is_cost = kind.isin(*S.COURT_COSTS)
    is_fee = kind.isin(*S.FEES)
    zero = F.lit(0).cast("decimal(38,2)")
    agg = (
        ledger.filter(counted(ledger))
        .groupBy(key.alias(key_name))
        .agg(
            F.coalesce(F.sum(F.when(is_cost, money("valor"))), zero).alias("_c"),
            F.coalesce(F.sum(F.when(is_fee, money("valor"))), zero).alias("_h"),
            F.coalesce(F.sum(F.when(~is_cost & ~is_fee, money("valor"))), zero).alias("_o"),
            F.count(F.lit(1)).alias("n_lancamentos"),
        )
    )
    return agg.select(
        key_name,
        F.col("_c").cast("double").alias("custas"),
        F.col("_h").cast("double").alias("honorarios"),
        F.col("_o").cast("double").alias("outras"),
        (F.col("_c") + F.col("_h") + F.col("_o")).cast("double").alias("total"),
        "n_lancamentos",
    )


def reconcile(snapshot: DataFrame, totals: DataFrame) -> DataFrame:
    """Costs and fees on each case's latest extract against what the ledger posted.

    ``snapshot`` is keyed by ``chave`` (see ``current_snapshot``); ``totals``
    are ledger totals keyed by ``chave``.  One row per key present on either
    side; ``lado`` tells which.
    """
    case_side = snapshot.select(
        "chave",
        fill_money("custos_legais").alias("custas_caso"),
        fill_money("honorarios_advogado").alias("honorarios_caso"),
        F.lit(True).alias("_in_case"),
    )
    ledger_side = totals.select(
        "chave",
        F.col("custas").alias("custas_razao"),
        F.col("honorarios").alias("honorarios_razao"),
        F.lit(True).alias("_in_ledger"),
    )
    j = case_side.join(ledger_side, "chave", "full_outer")
    zero = F.lit(0.0)
    cc = F.coalesce(F.col("custas_caso"), zero)
    cr = F.coalesce(F.col("custas_razao"), zero)
    hc = F.coalesce(F.col("honorarios_caso"), zero)
    hr = F.coalesce(F.col("honorarios_razao"), zero)
    lado = (F.when(F.col("_in_case") & F.col("_in_ledger"), "ambos")
            .when(F.col("_in_case"), "so_caso").otherwise("so_razao"))
    return j.select(
        "chave", lado.alias("lado"),
        cc.alias("custas_caso"), cr.alias("custas_razao"), (cc - cr).alias("dif_custas"),
        hc.alias("honorarios_caso"), hr.alias("honorarios_razao"), (hc - hr).alias("dif_honorarios"),
    )


def firm_monthly_spend(ledger: DataFrame, firms: DataFrame) -> DataFrame:
    """Monthly net spend billed per firm, with the firm's registered name.

    The ledger is aggregated before the join, so the join sees one row per
    (firm, month) instead of one per posting.
    """
    spend = (
        ledger.filter(counted(ledger) & F.col("id_escritorio").isNotNull())
        .groupBy("id_escritorio", month_start("data_lancamento").alias("mes"))
        .agg(F.sum(money("valor")).cast("double").alias("total"),
             F.count(F.lit(1)).alias("n_lancamentos"))
    )
    names = firms.select("id_escritorio", "nome")
    return spend.join(names, "id_escritorio", "left").select(
        "id_escritorio", "mes", "nome", "total", "n_lancamentos")


def reversal_anomalies(ledger: DataFrame) -> DataFrame:
    """Reversals pointing at no posting, at another case, or not cancelling their original.

    ``problema`` is the first that applies: ``sem_original``,
    ``outro_processo``, ``valor`` (a null amount, or not the exact negation),
    ``repetido`` (several reversals of one original; all are listed).
    """
    rev = ledger.filter(F.col("id_lancamento_estornado").isNotNull()).select(
        "id_lancamento", "id_lancamento_estornado", "id_processo", "valor")
    per_original = rev.groupBy(F.col("id_lancamento_estornado").alias("_orig")).agg(
        F.count(F.lit(1)).alias("_n"))
    originals = ledger.select(F.col("id_lancamento").alias("_orig"),
                              F.col("id_processo").alias("_orig_processo"),
                              F.col("valor").alias("_orig_valor"),
                              F.lit(True).alias("_found"))
    j = (rev.join(originals, rev["id_lancamento_estornado"] == originals["_orig"], "left")
         .drop("_orig")
         .join(per_original, F.col("id_lancamento_estornado") == per_original["_orig"], "left"))
    problem = (
        F.when(F.col("_found").isNull(), "sem_original")
        .when(~F.col("id_processo").eqNullSafe(F.col("_orig_processo")), "outro_processo")
        .when(F.col("valor").isNull() | F.col("_orig_valor").isNull()
              | (F.col("valor") != -F.col("_orig_valor")), "valor")
        .when(F.col("_n") > 1, "repetido")
    )
    return j.select("id_lancamento", "id_lancamento_estornado", problem.alias("problema")).filter(
        F.col("problema").isNotNull())


AGING_BANDS = [(30, "0-30"), (90, "31-90"), (180, "91-180")]
LAST_BAND = "181+"


def payables_aging(ledger: DataFrame, as_of: dt.date | str = S.DEFAULT_AS_OF) -> DataFrame:
    """Pending amounts per firm by age band at ``as_of`` (null firm is a group)."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    idade = F.datediff(F.lit(as_of), F.col("data_lancamento"))
    band = None
    for limit, label in AGING_BANDS:
        band = F.when(idade <= limit, label) if band is None else band.when(idade <= limit, label)
    band = band.otherwise(LAST_BAND)
    pending = ledger.filter(
        (F.col("situacao") == S.LEDGER_PENDING) & (F.col("moeda") == S.LEDGER_CURRENCY)
        & F.col("valor").isNotNull() & (F.col("data_lancamento") <= F.lit(as_of)))
    return pending.groupBy("id_escritorio", band.alias("faixa")).agg(
        F.sum(money("valor")).cast("double").alias("total"),
        F.count(F.lit(1)).alias("n_lancamentos"))


_COUNTED_SQL = "moeda = 'BRL' AND situacao <> 'cancelado' AND valor IS NOT NULL"

CASE_LEDGER_TOTALS_SQL = f"""
SELECT id_processo,
       coalesce({msum("CASE WHEN tipo_despesa = 'Custas Judiciais' THEN valor END")}, 0.0) AS custas,
       coalesce({msum("CASE WHEN tipo_despesa IN ('Honorários Mensais', 'Honorários de Êxito') THEN valor END")}, 0.0) AS honorarios,
       coalesce({msum("CASE WHEN tipo_despesa NOT IN ('Custas Judiciais', 'Honorários Mensais', 'Honorários de Êxito') THEN valor END")}, 0.0) AS outras,
       {msum("valor")} AS total,
       count(*)::BIGINT AS n_lancamentos
FROM despesas WHERE {_COUNTED_SQL}
GROUP BY id_processo
"""

FIRM_MONTHLY_SPEND_SQL = f"""
SELECT d.id_escritorio, date_trunc('month', d.data_lancamento)::DATE AS mes, e.nome,
       {msum("d.valor")} AS total, count(*)::BIGINT AS n_lancamentos
FROM despesas d LEFT JOIN escritorios e ON d.id_escritorio = e.id_escritorio
WHERE d.moeda = 'BRL' AND d.situacao <> 'cancelado' AND d.valor IS NOT NULL
  AND d.id_escritorio IS NOT NULL
GROUP BY d.id_escritorio, mes, e.nome
"""

REVERSAL_ANOMALIES_SQL = """
WITH r AS (SELECT * FROM despesas WHERE id_lancamento_estornado IS NOT NULL),
n AS (SELECT id_lancamento_estornado, count(*) AS n FROM r GROUP BY 1)
SELECT r.id_lancamento, r.id_lancamento_estornado,
       CASE WHEN o.id_lancamento IS NULL THEN 'sem_original'
            WHEN r.id_processo IS DISTINCT FROM o.id_processo THEN 'outro_processo'
            WHEN r.valor IS NULL OR o.valor IS NULL OR r.valor <> -o.valor THEN 'valor'
            WHEN n.n > 1 THEN 'repetido' END AS problema
FROM r LEFT JOIN despesas o ON o.id_lancamento = r.id_lancamento_estornado
JOIN n ON n.id_lancamento_estornado = r.id_lancamento_estornado
WHERE problema IS NOT NULL
"""

PAYABLES_AGING_SQL = f"""
SELECT id_escritorio,
       CASE WHEN idade <= 30 THEN '0-30' WHEN idade <= 90 THEN '31-90'
            WHEN idade <= 180 THEN '91-180' ELSE '181+' END AS faixa,
       {msum("valor")} AS total, count(*)::BIGINT AS n_lancamentos
FROM (SELECT *, datediff('day', data_lancamento, DATE '2024-06-30') AS idade FROM despesas
      WHERE situacao = 'pendente' AND moeda = 'BRL' AND valor IS NOT NULL
        AND data_lancamento <= DATE '2024-06-30')
GROUP BY ALL
"""

LEDGER_RECONCILIATION_SQL = f"""
WITH snap AS (
  SELECT * FROM (
    SELECT regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave, custos_legais, honorarios_advogado,
           row_number() OVER (PARTITION BY regexp_replace(id_processo, '[^0-9]', '', 'g')
                              ORDER BY extraido_em DESC, carregado_em DESC) AS rn
    FROM processos) WHERE rn = 1
), led AS (
  SELECT regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave,
         coalesce({msum("CASE WHEN tipo_despesa = 'Custas Judiciais' THEN valor END")}, 0.0) AS custas,
         coalesce({msum("CASE WHEN tipo_despesa IN ('Honorários Mensais', 'Honorários de Êxito') THEN valor END")}, 0.0) AS honorarios
  FROM despesas WHERE {_COUNTED_SQL} GROUP BY 1
)
SELECT coalesce(s.chave, l.chave) AS chave,
       CASE WHEN s.chave IS NOT NULL AND l.chave IS NOT NULL THEN 'ambos'
            WHEN s.chave IS NOT NULL THEN 'so_caso' ELSE 'so_razao' END AS lado,
       coalesce(CASE WHEN isnan(s.custos_legais) THEN 0.0 ELSE s.custos_legais END, 0.0) AS custas_caso,
       coalesce(l.custas, 0.0) AS custas_razao,
       coalesce(CASE WHEN isnan(s.custos_legais) THEN 0.0 ELSE s.custos_legais END, 0.0) - coalesce(l.custas, 0.0) AS dif_custas,
       coalesce(CASE WHEN isnan(s.honorarios_advogado) THEN 0.0 ELSE s.honorarios_advogado END, 0.0) AS honorarios_caso,
       coalesce(l.honorarios, 0.0) AS honorarios_razao,
       coalesce(CASE WHEN isnan(s.honorarios_advogado) THEN 0.0 ELSE s.honorarios_advogado END, 0.0) - coalesce(l.honorarios, 0.0) AS dif_honorarios
FROM snap s FULL OUTER JOIN led l ON s.chave = l.chave
"""


def contract_breaches(ledger: DataFrame, firms: DataFrame) -> DataFrame:
    """Counted postings billed by a firm outside its contract period.

    ``motivo`` is ``antes_do_contrato`` (posted before ``contratado_em``) or
    ``apos_encerramento`` (after ``encerrado_em``).  The ledger side is
    filtered to firm postings before the join; the register side is a small
    dimension that adaptive execution broadcasts.
    """
    billed = ledger.filter(counted(ledger) & F.col("id_escritorio").isNotNull()).select(
        "id_lancamento", "id_escritorio", "data_lancamento", "valor")
    reg = firms.select("id_escritorio", "nome", "contratado_em", "encerrado_em")
    j = billed.join(reg, "id_escritorio")
    motivo = (F.when(F.col("data_lancamento") < F.col("contratado_em"), "antes_do_contrato")
              .when(F.col("data_lancamento") > F.col("encerrado_em"), "apos_encerramento"))
    return j.select("id_lancamento", "id_escritorio", "nome", "data_lancamento", "contratado_em",
                    "encerrado_em", "valor", motivo.alias("motivo")).filter(
        F.col("motivo").isNotNull())


CONTRACT_BREACHES_SQL = f"""
SELECT d.id_lancamento, d.id_escritorio, e.nome, d.data_lancamento, e.contratado_em,
       e.encerrado_em, d.valor,
       CASE WHEN d.data_lancamento < e.contratado_em THEN 'antes_do_contrato'
            WHEN d.data_lancamento > e.encerrado_em THEN 'apos_encerramento' END AS motivo
FROM despesas d JOIN escritorios e ON d.id_escritorio = e.id_escritorio
WHERE {_COUNTED_SQL.replace("moeda", "d.moeda").replace("situacao", "d.situacao").replace("valor IS", "d.valor IS")}
  AND (d.data_lancamento < e.contratado_em OR d.data_lancamento > e.encerrado_em)
"""
