"""Declared layouts and labels of the case data.

Column names and category labels are Portuguese because they are the data
contract of the case system that delivers the extracts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The 17 case columns in bronze order, with their bronze types.
CASE_FIELDS: list[tuple[str, T.DataType]] = [
    ("id_processo", T.StringType()),
    ("tipo_processo", T.StringType()),
    ("area_juridica", T.StringType()),
    ("data_distribuicao", T.StringType()),
    ("data_sentenca", T.StringType()),
    ("data_transito_julgado", T.StringType()),
    ("status", T.StringType()),
    ("valor_causa", T.DoubleType()),
    ("resultado_final", T.StringType()),
    ("custos_legais", T.DoubleType()),
    ("honorarios_advogado", T.DoubleType()),
    ("responsavel_interno", T.StringType()),
    ("escritorio_externo", T.StringType()),
    ("tribunal", T.StringType()),
    ("comarca", T.StringType()),
    ("instancia", T.StringType()),
    ("risco_inicial", T.StringType()),
]

# Columns added by the extraction and landing process.
LOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("extraido_em", T.TimestampType()),
    ("carregado_em", T.TimestampType()),
    ("origem", T.StringType()),
]

CASE_COLUMNS = [name for name, _ in CASE_FIELDS]
LOAD_COLUMNS = [name for name, _ in LOAD_FIELDS]
BRONZE_COLUMNS = CASE_COLUMNS + LOAD_COLUMNS

DATE_COLUMNS = ["data_distribuicao", "data_sentenca", "data_transito_julgado"]
MONEY_COLUMNS = ["valor_causa", "custos_legais", "honorarios_advogado"]
DERIVED_COLUMNS = ["data_fim_processo", "duracao_dias", "custo_total_processo"]
SILVER_COLUMNS = CASE_COLUMNS + DERIVED_COLUMNS

BRONZE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in CASE_FIELDS + LOAD_FIELDS]
)
CASE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CASE_FIELDS])

MOVEMENT_SCHEMA = T.StructType(
    [
        T.StructField("id_andamento", T.LongType(), True),
        T.StructField("id_processo", T.StringType(), True),
        T.StructField("ocorrido_em", T.TimestampType(), True),
        T.StructField("registrado_em", T.TimestampType(), True),
        T.StructField("tipo_andamento", T.StringType(), True),
        T.StructField("descricao", T.StringType(), True),
        T.StructField("instancia", T.StringType(), True),
        T.StructField("status_apos", T.StringType(), True),
        T.StructField("resultado", T.StringType(), True),
        T.StructField("valor", T.DoubleType(), True),
    ]
)
MOVEMENT_COLUMNS = [f.name for f in MOVEMENT_SCHEMA.fields]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id_lancamento", T.LongType(), True),
        T.StructField("id_processo", T.StringType(), True),
        T.StructField("id_escritorio", T.LongType(), True),
        T.StructField("tipo_despesa", T.StringType(), True),
        T.StructField("valor", T.DoubleType(), True),
        T.StructField("moeda", T.StringType(), True),
        T.StructField("data_lancamento", T.DateType(), True),
        T.StructField("situacao", T.StringType(), True),
        T.StructField("pago_em", T.TimestampType(), True),
        T.StructField("nota_fiscal", T.StringType(), True),
        T.StructField("id_lancamento_estornado", T.LongType(), True),
        T.StructField("historico", T.StringType(), True),
    ]
)

# Status and outcome labels, compared exactly (case-sensitive, untrimmed).
STATUS_OPEN = "Ativo"
STATUS_CLOSED = "Finalizado"
OUTCOME_WON = "Ganho"
OUTCOME_LOST = "Perdido"
OUTCOME_SETTLED = "Acordo"
OUTCOME_PENDING = "Em Andamento"
# Outcomes of a closed case, in the column order of the contingency matrix.
CLOSED_OUTCOMES = [OUTCOME_SETTLED, OUTCOME_WON, OUTCOME_LOST]
# Initial risk ratings counted as high risk.
HIGH_RISK = ["Alto", "Muito Alto"]

# Ledger labels.
LEDGER_CURRENCY = "BRL"
LEDGER_CANCELLED = "cancelado"
LEDGER_PENDING = "pendente"
COURT_COSTS = ["Custas Judiciais"]
FEES = ["Honorários Mensais", "Honorários de Êxito"]

# Reporting date used when the caller gives none.
DEFAULT_AS_OF = _dt.date(2024, 6, 30)

# Published table names of the medallion layers.
BRONZE_TABLE = "bronze_processos_juridicos"
SILVER_TABLE = "silver_processos_juridicos"
GOLD_OUTCOME_RATES = "gold_kpi_sucesso_area"
GOLD_RESOLUTION_TIME = "gold_kpi_tempo_resolucao"
GOLD_COST_BY_OUTCOME = "gold_kpi_custo_resultado"
GOLD_WORKLOAD = "gold_kpi_distribuicao_responsavel"
