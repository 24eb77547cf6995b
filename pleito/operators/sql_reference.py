"""Building blocks of the DuckDB reference SQL used to test the operators.

The reference queries state what an operator returns in plain SQL over the
source tables, registered as views under their table names.  They are kept
beside the operators they check (as ``*_SQL`` constants) and tests compare
both engines' rows.  Two details keep the engines in step:

* rounding goes through the shortest decimal text of the double, which is
  how Spark's half-up ``round`` sees the value;
* money is summed as decimals, as the operators do.
"""

from __future__ import annotations


def rnd(expr: str, scale: int = 2) -> str:
    """Half-up rounding of a double as Spark rounds it."""
    return f"round(({expr})::DOUBLE::VARCHAR::DECIMAL(38,18), {scale})::DOUBLE"


def msum(expr: str) -> str:
    """Exact money sum to the cent, as double."""
    return f"sum(({expr})::DOUBLE::VARCHAR::DECIMAL(38,2))::DOUBLE"


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END")


def _fill(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END"


_CASE_TEXT = ["tipo_processo", "area_juridica"]
_TAIL_TEXT = ["responsavel_interno", "escritorio_externo", "tribunal", "comarca",
              "instancia", "risco_inicial"]


def silver_select(source: str, as_of: str = "2024-06-30", keep: str = "") -> str:
    """SELECT producing silver rows from a bronze-shaped relation ``source``."""
    keep_sql = f"{keep}, " if keep else ""
    return f"""
SELECT {keep_sql}id_processo, tipo_processo, area_juridica,
       data_distribuicao, data_sentenca, data_transito_julgado, status,
       valor_causa, resultado_final, custos_legais, honorarios_advogado,
       responsavel_interno, escritorio_externo, tribunal, comarca, instancia, risco_inicial,
       data_fim_processo,
       datediff('day', data_distribuicao, data_fim_processo)::INTEGER AS duracao_dias,
       custos_legais + honorarios_advogado AS custo_total_processo
FROM (
  SELECT *, CASE WHEN status = 'Ativo' THEN DATE '{as_of}'
                 ELSE coalesce(data_transito_julgado, data_sentenca) END AS data_fim_processo
  FROM (
    SELECT {keep_sql}id_processo, tipo_processo, area_juridica,
           {_date('data_distribuicao')} AS data_distribuicao,
           {_date('data_sentenca')} AS data_sentenca,
           {_date('data_transito_julgado')} AS data_transito_julgado,
           status,
           {_fill('valor_causa')} AS valor_causa,
           resultado_final,
           {_fill('custos_legais')} AS custos_legais,
           {_fill('honorarios_advogado')} AS honorarios_advogado,
           responsavel_interno, escritorio_externo, tribunal, comarca, instancia, risco_inicial
    FROM {source}
  ) typed
) ended
"""


# Silver over every processos row (repeats kept).
SILVER_CTE = f"WITH silver AS ({silver_select('processos')})\n"

# The current portfolio: each case key's latest snapshot, then silver.
SNAPSHOT_SELECT = """
SELECT * FROM (
  SELECT regexp_replace(id_processo, '[^0-9]', '', 'g') AS chave, *,
         row_number() OVER (PARTITION BY regexp_replace(id_processo, '[^0-9]', '', 'g')
                            ORDER BY extraido_em DESC, carregado_em DESC) AS rn
  FROM processos
) WHERE rn = 1
"""

PORTFOLIO_CTE = (
    f"WITH snap AS ({SNAPSHOT_SELECT}),\n"
    f"portfolio AS ({silver_select('snap', keep='chave')})\n"
)
