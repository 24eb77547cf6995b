"""Texts that differ only in accents, case or white space.

Spark has no function that decomposes accents, so texts are folded in Python,
once per distinct text, and joined back.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pleito.functions.columns import strict_date
from pleito.operators.ordering import stored


def fold_udf(inner_spaces: bool = False):
    """Text without accents, case and outer white space, as a pandas UDF.

    With ``inner_spaces``, runs of white space inside become one space too.
    """
    import re
    import unicodedata

    def fold(text: str | None) -> str | None:
        if text is None:
            return None
        plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c)).strip()
        return re.sub(r"\s+", " ", plain) if inner_spaces else plain

    @F.pandas_udf("string")
    def folded(texts: pd.Series) -> pd.Series:
        return texts.map(fold)

    return folded


def with_folded(df: DataFrame, column: str, name: str, inner_spaces: bool = False) -> DataFrame:
    """Add ``name``, the folded text of ``column``."""
    texts = df.select(column).distinct()
    known = texts.select(F.col(column).alias("_text"), fold_udf(inner_spaces)(column).alias(name))
    return df.join(known, F.col(column).eqNullSafe(F.col("_text")), "left").drop("_text")


#: Labels that reports expect, by column.
LABELS = {
    "status": ["Ativo", "Finalizado", "Suspenso"],
    "resultado_final": ["Ganho", "Perdido", "Acordo", "Em Andamento"],
    "risco_inicial": ["Baixo", "Médio", "Alto", "Muito Alto"],
}
#: Columns whose texts are only made uniform among themselves.
FREE = ["responsavel_interno", "comarca"]


def standard_texts(cases: DataFrame, listed: DataFrame, fallback: dict[str, str]) -> DataFrame:
    """The standard spelling of every distinct text: (coluna, texto, padrao).

    ``cases`` has the text columns, ``listed`` (coluna, texto) the right
    spellings.  A text takes the listed spelling that it is alike to, else its
    column's ``fallback``, else the commonest spelling among alike texts.  Ties
    go to the first in code-point order.
    """
    texts = cases.select(F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("texto")) for c in cases.columns])).alias("t"))
    counted = texts.select("t.*").filter("texto is not null").groupBy("coluna", "texto").agg(F.count(F.lit(1)).alias("n"))
    fold = fold_udf(inner_spaces=True)
    known = listed.select("coluna", fold("texto").alias("igual"), "texto").groupBy("coluna", "igual").agg(F.min("texto").alias("certo"))
    common = F.min(F.struct((-F.col("n")).alias("n"), "texto")).over(Window.partitionBy("coluna", "igual"))
    folded = counted.select("*", fold("texto").alias("igual")).withColumn("comum", common)
    other = F.lit(None).cast("string")
    for column, text in fallback.items():
        other = F.when(F.col("coluna") == column, F.lit(text)).otherwise(other)
    return folded.join(known, ["coluna", "igual"], "left").select(
        "coluna", "texto", F.coalesce("certo", other, "comum.texto").alias("padrao"))


def standard_cases(snapshot: DataFrame, areas: DataFrame, firms: DataFrame) -> DataFrame:
    """Labels, names and filing dates of each current case in one spelling each.

    Texts that differ in accents, case or white space count as the same.  They
    are folded once per distinct text.  Filing dates are read in either of the
    two layouts that sources use.
    """
    columns = ["tipo_processo", "area_juridica", "status", "resultado_final", "risco_inicial", *FREE[:1], "escritorio_externo", *FREE[1:]]
    cases = stored(snapshot.select("chave", "data_distribuicao", *columns), "carteira")
    listed = areas.select(F.lit("tipo_processo").alias("coluna"), F.col("tipo_processo").alias("texto")).union(
        areas.select(F.lit("area_juridica"), "area_juridica")).union(firms.select(F.lit("escritorio_externo"), "nome")).union(
        cases.sparkSession.createDataFrame([(c, t) for c, ts in LABELS.items() for t in ts], "coluna string, texto string"))
    standard = stored(standard_texts(cases.select(*columns), listed, {"area_juridica": "Outros"}), "grafias")
    for column in columns:
        own = standard.filter(F.col("coluna") == column).select(F.col("texto").alias(column), F.col("padrao").alias(f"_{column}"))
        cases = cases.join(own, column, "left")
    filed = F.coalesce(strict_date("data_distribuicao"), strict_date("data_distribuicao", "dd/MM/yyyy"))
    return cases.select("chave", *[F.col(f"_{c}").alias(c) for c in columns[:2]], filed.alias("data_distribuicao"),
                        *[F.col(f"_{c}").alias(c) for c in columns[2:]])


_FOLD = r"trim(regexp_replace(lower(strip_accents({})), '\s+', ' ', 'g'))"


def _sql() -> str:
    from pleito.operators.sql_reference import SNAPSHOT_SELECT, _date

    columns = ["tipo_processo", "area_juridica", *LABELS, *FREE[:1], "escritorio_externo", *FREE[1:]]
    lists = " UNION ALL ".join([
        "SELECT 'tipo_processo' AS c, tipo_processo AS t FROM areas", "SELECT 'area_juridica', area_juridica FROM areas",
        "SELECT 'escritorio_externo', nome FROM escritorios",
        *[f"SELECT '{c}', '{t}'" for c, ts in LABELS.items() for t in ts]])
    texts = " UNION ALL ".join(f"SELECT '{c}' AS c, {c} AS t FROM snap" for c in columns)
    value = "(SELECT p FROM padrao WHERE c = '{0}' AND padrao.t = snap.{0})"
    picked = {c: value.format(c) for c in columns}
    day = "CASE WHEN regexp_full_match(data_distribuicao, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(data_distribuicao, '%d/%m/%Y')::DATE END"
    return f"""
WITH snap AS ({SNAPSHOT_SELECT}),
lista AS (SELECT c, {_FOLD.format('t')} AS k, min(t) AS t FROM ({lists}) GROUP BY 1, 2),
texto AS (SELECT c, t, {_FOLD.format('t')} AS k, count(*) AS n FROM ({texts}) WHERE t IS NOT NULL GROUP BY 1, 2),
padrao AS (
  SELECT x.c, x.t, coalesce(l.t, CASE WHEN x.c = 'area_juridica' THEN 'Outros' END,
                            first_value(x.t) OVER (PARTITION BY x.c, x.k ORDER BY n DESC, x.t)) AS p
  FROM texto x LEFT JOIN lista l ON x.c = l.c AND x.k = l.k
)
SELECT chave, {picked['tipo_processo']}, {picked['area_juridica']}, coalesce({_date('data_distribuicao')}, {day}),
       {', '.join(picked[c] for c in columns[2:])}
FROM snap
"""


STANDARD_CASES_SQL = _sql()
