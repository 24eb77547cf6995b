"""What every column of a table holds: gaps, distinct values, the commonest one and the range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pleito import schema as S
from pleito.functions.columns import count_if
from pleito.operators.movements import DAY_MICROS

_NUMBERS = ("double", "float")


def _measure(name: str, kind: str) -> Column:
    """The number by which a column's values are ranged: a text by its length, a time in days since 1970."""
    c = F.col(f"`{name}`")
    if kind == "string":
        return F.length(c).cast("double")
    if kind == "date":
        return F.unix_date(c).cast("double")
    if kind == "timestamp":
        return F.unix_micros(c) / F.lit(float(DAY_MICROS))
    return F.when(~F.isnan(c), c).cast("double") if kind in _NUMBERS else c.cast("double")


def _identity(name: str, kind: str) -> Column:
    """A short text that equal values share; long texts are told apart by their SHA-256."""
    c = F.col(f"`{name}`")
    if kind == "string":
        return F.when(F.length(c) > 64, F.concat(F.lit("#"), F.sha2(c, 256))).otherwise(c)
    if kind == "timestamp":
        return F.unix_micros(c).cast("string")
    return (c + F.lit(0.0)).cast("string") if kind in _NUMBERS else c.cast("string")


def _empty(name: str, kind: str) -> Column:
    c = F.col(f"`{name}`")
    return c.rlike(r"(?U)^\s*$") if kind == "string" else F.isnan(c) if kind in _NUMBERS else F.lit(False)


def profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``, also if it has no rows.

    Gaps and ranges take one pass.  Values are counted together for all
    columns, so a value that fills a column is summed up before it moves.
    """
    kinds = dict(df.dtypes)
    facts = df.agg(F.count(F.lit(1)).alias("linhas"), *[
        F.struct(count_if(F.col(f"`{c}`").isNull()).alias("nulos"), count_if(_empty(c, k)).alias("vazios"),
                 F.min(_measure(c, k)).alias("minimo"), F.max(_measure(c, k)).alias("maximo")).alias(f"_{n}")
        for n, (c, k) in enumerate(kinds.items())])
    facts = facts.select("linhas", F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"_{n}").alias("f")) for n, c in enumerate(kinds)])).alias("x")).select(
        "linhas", "x.coluna", "x.f.*")
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), _identity(c, k).alias("v")) for c, k in kinds.items()])).alias("x"))
    counts = values.select("x.*").filter("v is not null").groupBy("coluna", "v").agg(F.count(F.lit(1)).alias("n")).groupBy("coluna").agg(
        F.count(F.lit(1)).alias("distintos"), F.max("n").alias("mais_comum"))
    return facts.join(counts, "coluna", "left").select(
        F.lit(table).alias("tabela"), "coluna", "linhas", "nulos", "vazios", F.coalesce("distintos", F.lit(0)).alias("distintos"),
        F.coalesce("mais_comum", F.lit(0)).alias("mais_comum"), "minimo", "maximo")


def _sql() -> str:
    tables = {
        "processos": {n: t.simpleString() for n, t in S.CASE_FIELDS + S.LOAD_FIELDS},
        "andamentos": {f.name: f.dataType.simpleString() for f in S.MOVEMENT_SCHEMA},
        "despesas": {f.name: f.dataType.simpleString() for f in S.LEDGER_SCHEMA},
        "escritorios": dict(id_escritorio="bigint", nome="string", cnpj="string", uf="string", modalidade="string",
                            contratado_em="date", encerrado_em="date"),
        "areas": dict(area_juridica="string", tipo_processo="string", vigente="boolean"),
    }
    measures = {"string": "length({})", "date": "({} - DATE '1970-01-01')", "timestamp": "epoch_us({}) / 86400000000.0",
                "double": "CASE WHEN NOT isnan({0}) THEN {0} END", "bigint": "{}", "boolean": "{}::INT"}
    empty = {"string": r"regexp_full_match({}, '\s*')", "double": "isnan({})"}
    return "\nUNION ALL\n".join(f"""
SELECT '{t}', '{c}', count(*), count(*) - count({c}), count(*) FILTER ({empty.get(k, 'false').format(c)}), count(DISTINCT {c}),
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})), 0),
       min({measures[k].format(c)})::DOUBLE, max({measures[k].format(c)})::DOUBLE FROM {t}""" for t, columns in tables.items() for c, k in columns.items())


TABLE_PROFILE_SQL = _sql()
