"""Data-quality operators: rule checks with quarantine, and firm-name resolution."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pleito import schema as S
from pleito.functions.columns import strict_date

# Rule codes in reporting order.
RULES = ["data_distribuicao", "status", "resultado", "valor_causa", "datas", "area"]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def rule_checks(bronze: DataFrame, areas: DataFrame) -> DataFrame:
    """Bronze rows with ``motivos``: the codes of the rules each row breaks, in order.

    * ``data_distribuicao``: not an exact ``yyyy-MM-dd`` real date;
    * ``status``: not exactly ``Ativo`` or ``Finalizado``;
    * ``resultado``: a closed case without Ganho, Perdido or Acordo, or an
      open case with anything but ``Em Andamento``;
    * ``valor_causa``: null, NaN or not above zero;
    * ``datas``: a judgment or final date that is given but not a real date,
      a judgment before filing, or a final date before the judgment;
    * ``area``: the (area, type) pair is not in the taxonomy (null area too).

    The taxonomy is joined on the exact pair; it has one row per area, so the
    join never multiplies rows, and adaptive execution broadcasts it when
    small.
    """
    pairs = areas.select(F.col("area_juridica").alias("_a"), F.col("tipo_processo").alias("_t"),
                         F.lit(True).alias("_known"))
    j = bronze.join(pairs, (bronze["area_juridica"] == pairs["_a"])
                    & (bronze["tipo_processo"] == pairs["_t"]), "left")
    status = F.col("status")
    outcome = F.col("resultado_final")
    filed = strict_date("data_distribuicao")
    judged = strict_date("data_sentenca")
    final = strict_date("data_transito_julgado")
    valor = F.col("valor_causa")
    checks = [
        filed.isNull(),
        ~F.coalesce(status.isin(S.STATUS_OPEN, S.STATUS_CLOSED), F.lit(False)),
        F.coalesce(
            ((status == S.STATUS_CLOSED) & ~F.coalesce(outcome.isin(*S.CLOSED_OUTCOMES), F.lit(False)))
            | ((status == S.STATUS_OPEN) & ~F.coalesce(outcome == S.OUTCOME_PENDING, F.lit(False))),
            F.lit(False)),
        valor.isNull() | F.isnan(valor) | (valor <= 0),
        (~_blank(F.col("data_sentenca")) & judged.isNull())
        | (~_blank(F.col("data_transito_julgado")) & final.isNull())
        | F.coalesce(judged < filed, F.lit(False))
        | F.coalesce(final < judged, F.lit(False)),
        F.col("_known").isNull(),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(code)) for c, code in zip(checks, RULES)]),
                       lambda x: x.isNotNull())
    return j.withColumn("motivos", reasons).drop("_a", "_t", "_known")


def quarantine(checked: DataFrame) -> DataFrame:
    """Rows breaking at least one rule: case number, extraction time and reasons."""
    return checked.filter(F.size("motivos") > 0).select("id_processo", "extraido_em", "motivos")


def clean_rows(checked: DataFrame) -> DataFrame:
    """Rows breaking no rule, in the bronze layout."""
    return checked.filter(F.size("motivos") == 0).drop("motivos")


def reason_counts(checked: DataFrame) -> DataFrame:
    """Number of rows breaking each rule."""
    return (checked.select(F.explode("motivos").alias("motivo"))
            .groupBy("motivo").agg(F.count(F.lit(1)).alias("linhas")))


def normalise_name(name: str | None) -> str | None:
    """NFC form, trimmed, inner white space collapsed to one space, lower case."""
    if name is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).strip()).lower()


def name_key_udf():
    """Vectorised :func:`normalise_name` as a pandas UDF (no SQL built-in does NFC).

    Built here, self-contained, so it ships to Python workers by value.
    """
    import re as _re
    import unicodedata as _ud

    def norm(name):
        if name is None:
            return None
        return _re.sub(r"\s+", " ", _ud.normalize("NFC", name).strip()).lower()

    @F.pandas_udf(T.StringType())
    def name_key(names: pd.Series) -> pd.Series:
        return names.map(norm)

    return name_key


def match_firm_names(cases: DataFrame, firms: DataFrame,
                     name_col: str = "escritorio_externo") -> DataFrame:
    """Resolve each distinct firm text typed in case records to the firm register.

    Texts are first counted per exact value in the JVM, so the Python
    normalisation runs once per distinct text, not once per row.  One row per
    distinct non-null text: the matched ``id_escritorio`` and ``nome`` (null
    when nothing matches) and ``casos``, the rows carrying that exact text.
    """
    texts = (cases.filter(F.col(name_col).isNotNull()).groupBy(name_col)
             .agg(F.count(F.lit(1)).alias("casos")))
    name_key = name_key_udf()
    keyed = texts.withColumn("_k", name_key(F.col(name_col)))
    register = (firms.select("id_escritorio", "nome", name_key(F.col("nome")).alias("_k"))
                .groupBy("_k").agg(F.min_by(F.struct("id_escritorio", "nome"), F.col("id_escritorio"))
                                   .alias("_f")))
    return keyed.join(register, "_k", "left").select(
        name_col, F.col("_f.id_escritorio").alias("id_escritorio"), F.col("_f.nome").alias("nome"),
        "casos")


BRONZE_VALIDATION_QUARANTINE_SQL = """
WITH b AS (
  SELECT p.*, a.area_juridica IS NOT NULL AS known,
    CASE WHEN regexp_full_match(p.data_distribuicao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(p.data_distribuicao, '%Y-%m-%d')::DATE END AS f,
    CASE WHEN regexp_full_match(p.data_sentenca, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(p.data_sentenca, '%Y-%m-%d')::DATE END AS s,
    CASE WHEN regexp_full_match(p.data_transito_julgado, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(p.data_transito_julgado, '%Y-%m-%d')::DATE END AS t
  FROM processos p LEFT JOIN areas a
    ON p.area_juridica = a.area_juridica AND p.tipo_processo = a.tipo_processo
), r AS (
  SELECT id_processo, extraido_em, list_filter([
    CASE WHEN f IS NULL THEN 'data_distribuicao' END,
    CASE WHEN status IS NULL OR status NOT IN ('Ativo', 'Finalizado') THEN 'status' END,
    CASE WHEN (status = 'Finalizado' AND (resultado_final IS NULL OR resultado_final NOT IN ('Ganho', 'Perdido', 'Acordo')))
           OR (status = 'Ativo' AND (resultado_final IS NULL OR resultado_final <> 'Em Andamento'))
         THEN 'resultado' END,
    CASE WHEN valor_causa IS NULL OR isnan(valor_causa) OR valor_causa <= 0 THEN 'valor_causa' END,
    CASE WHEN (coalesce(data_sentenca, '') <> '' AND s IS NULL)
           OR (coalesce(data_transito_julgado, '') <> '' AND t IS NULL)
           OR coalesce(s < f, false) OR coalesce(t < s, false) THEN 'datas' END,
    CASE WHEN NOT known THEN 'area' END
  ], lambda x: x IS NOT NULL) AS motivos
  FROM b
)
SELECT id_processo, extraido_em, motivos FROM r WHERE len(motivos) > 0
"""

FIRM_NAME_MATCH_SQL = r"""
WITH t AS (
  SELECT escritorio_externo, count(*) AS casos FROM processos
  WHERE escritorio_externo IS NOT NULL GROUP BY 1
), k AS (
  SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(escritorio_externo),
                                                '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k
  FROM t
), r AS (
  SELECT id_escritorio, nome,
         lower(regexp_replace(regexp_replace(nfc_normalize(nome), '^\s+|\s+$', '', 'g'),
                              '\s+', ' ', 'g')) AS k
  FROM escritorios
)
SELECT k.escritorio_externo, r.id_escritorio, r.nome, k.casos::BIGINT AS casos
FROM k LEFT JOIN r ON k.k = r.k
"""
