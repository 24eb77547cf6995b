"""One row per case from the extracts, the docket, the ledger and the firm register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pleito.functions.columns import case_key
from pleito.operators.ledger import case_totals
from pleito.operators.movements import distinct_movements
from pleito.operators.quality import match_firm_names

CASE_COLUMNS = ["tipo_processo", "area_juridica", "status", "resultado_final", "responsavel_interno", "valor_causa", "duracao_dias"]


def case_dossier(portfolio: DataFrame, movements: DataFrame, ledger: DataFrame, firms: DataFrame) -> DataFrame:
    """Every case that any source knows, with its state, last movement and net spend.

    Each source is reduced to one row per case before they meet, so the case
    with most movements weighs no more in the joins than any other.
    """
    names = match_firm_names(portfolio, firms).select("escritorio_externo", "id_escritorio")
    cases = portfolio.join(names, "escritorio_externo", "left").select("chave", F.lit(True).alias("_known"), *CASE_COLUMNS, "id_escritorio")
    moves = distinct_movements(movements, ["id_processo", "ocorrido_em", "status_apos"])
    set_at = F.when(F.col("status_apos").isNotNull(), F.struct("ocorrido_em", "id_andamento"))
    docket = moves.groupBy(case_key().alias("chave")).agg(
        F.count(F.lit(1)).alias("andamentos"), F.max("ocorrido_em").alias("ultimo_andamento"), F.max_by("status_apos", set_at).alias("status_autos"))
    spend = case_totals(ledger, case_key(), "chave").select("chave", F.col("total").alias("gasto_razao"))
    # A case whose postings all don't count is still one that the ledger knows.
    billed = ledger.select(case_key().alias("chave")).distinct().join(spend, "chave", "left")
    found = cases.join(docket, "chave", "full").join(billed, "chave", "full")
    return found.select(
        "chave", F.coalesce("_known", F.lit(False)).alias("no_cadastro"), *CASE_COLUMNS, "id_escritorio",
        F.coalesce("andamentos", F.lit(0)).alias("andamentos"), "ultimo_andamento", "status_autos",
        F.coalesce("gasto_razao", F.lit(0.0)).alias("gasto_razao"))


def _sql() -> str:
    from pleito.operators.sql_reference import PORTFOLIO_CTE, msum

    key = "regexp_replace(id_processo, '[^0-9]', '', 'g')"
    name = r"lower(trim(regexp_replace(nfc_normalize({}), '\s+', ' ', 'g')))"
    return PORTFOLIO_CTE + f""",
firma AS (SELECT {name.format('nome')} AS k, min(id_escritorio) AS id FROM escritorios GROUP BY 1),
m AS (SELECT DISTINCT id_andamento, {key} AS chave, ocorrido_em, status_apos FROM andamentos),
autos AS (SELECT chave, count(*) AS n, max(ocorrido_em) AS ultimo,
                 max_by(status_apos, (ocorrido_em, id_andamento)) FILTER (status_apos IS NOT NULL) AS s FROM m GROUP BY 1),
gasto AS (SELECT {key} AS chave, {msum("CASE WHEN moeda = 'BRL' AND situacao <> 'cancelado' THEN valor END")} AS total FROM despesas GROUP BY 1),
todos AS (SELECT chave FROM portfolio UNION SELECT chave FROM autos UNION SELECT chave FROM gasto)
SELECT t.chave, p.chave IS NOT NULL, {', '.join('p.' + c for c in CASE_COLUMNS)}, firma.id, coalesce(n, 0), ultimo, s, coalesce(total, 0)
FROM todos t LEFT JOIN portfolio p ON t.chave = p.chave LEFT JOIN autos a ON t.chave = a.chave
LEFT JOIN gasto g ON t.chave = g.chave LEFT JOIN firma ON k = {name.format('p.escritorio_externo')}
"""


CASE_DOSSIER_SQL = _sql()
