"""Rule checks with quarantine, and firm-name resolution."""

from __future__ import annotations

import tempfile

from pleito import schema as S
from pleito.operators import quality
from pleito.plans import pipeline
from pleito.sources.tables import read_areas, read_extracts


def _rows(spark, rows):
    schema = ", ".join(f"{n} {'double' if n in S.MONEY_COLUMNS else 'string'}"
                       for n in S.CASE_COLUMNS) + ", extraido_em timestamp, carregado_em timestamp, origem string"
    return spark.createDataFrame(rows, schema)


def _case(**kw):
    base = dict(id_processo="X", tipo_processo="Cível", area_juridica="Contratos",
                data_distribuicao="2021-01-01", data_sentenca="2021-06-01",
                data_transito_julgado="2021-07-01", status="Finalizado", valor_causa=1000.0,
                resultado_final="Ganho", custos_legais=1.0, honorarios_advogado=1.0,
                responsavel_interno="R", escritorio_externo="F", tribunal="T", comarca="C",
                instancia="I", risco_inicial="Baixo", extraido_em=None, carregado_em=None,
                origem="sistema_a")
    base.update(kw)
    return tuple(base[c] for c in S.BRONZE_COLUMNS)


def test_each_rule_and_its_order(spark, small_dir):
    # Made-up rows, each breaking the rules named in its id.
    rows = [
        _case(id_processo="ok"),
        _case(id_processo="open-ok", status="Ativo", resultado_final="Em Andamento",
              data_sentenca="", data_transito_julgado=""),
        _case(id_processo="date", data_distribuicao="01/02/2021"),
        _case(id_processo="status", status="Finalizado "),
        _case(id_processo="status+resultado", status=None, resultado_final=None),
        _case(id_processo="resultado", resultado_final=None),
        _case(id_processo="resultado-open", status="Ativo", resultado_final="Acordo",
              data_sentenca="", data_transito_julgado=""),
        _case(id_processo="valor", valor_causa=float("nan")),
        _case(id_processo="valor0", valor_causa=0.0),
        _case(id_processo="datas-bad", data_sentenca="2021-02-30"),
        _case(id_processo="datas-order", data_sentenca="2020-12-01"),
        _case(id_processo="datas-final", data_transito_julgado="2021-05-01"),
        _case(id_processo="area", area_juridica="ICMS"),
        _case(id_processo="area-null+date", area_juridica=None, data_distribuicao=""),
    ]
    checked = quality.rule_checks(_rows(spark, rows), read_areas(spark, small_dir))
    got = {r.id_processo: list(r.motivos) for r in quality.quarantine(checked).collect()}
    assert got == {
        "date": ["data_distribuicao"],
        "status": ["status"],
        "status+resultado": ["status"],
        "resultado": ["resultado"],
        "resultado-open": ["resultado"],
        "valor": ["valor_causa"],
        "valor0": ["valor_causa"],
        "datas-bad": ["datas"],
        "datas-order": ["datas"],
        "datas-final": ["datas"],
        "area": ["area"],
        "area-null+date": ["data_distribuicao", "area"],
    }


def test_validating_load_splits_rows(spark, small_dir):
    store = pipeline.Store(tempfile.mkdtemp(prefix="quarantine-"), "quarentena_db")
    raw = read_extracts(spark, small_dir)
    counts = {r.motivo: r.linhas for r in
              pipeline.validate(spark, raw, read_areas(spark, small_dir), store).collect()}
    bad = spark.table(store.name(pipeline.QUARANTINE_TABLE)).count()
    silver = spark.table(store.name(S.SILVER_TABLE)).count()
    assert bad + silver == raw.count()
    assert sum(counts.values()) >= bad > 0


def test_firm_names_resolve_through_normalisation(spark):
    # Made-up register and typed names: case, spacing and accent-form variants.
    firms = spark.createDataFrame(
        [(1, "Uchôa & Rezende Advogados"), (2, "São Bento Advocacia")],
        "id_escritorio long, nome string")
    typed = ["Uchôa & Rezende Advogados", "UCHÔA & REZENDE ADVOGADOS ",
             "Uchôa  &  Rezende Advogados", "São Bento Advocacia", "Outro Escritório",
             "Uchôa & Rezende Advogados", None]
    cases = spark.createDataFrame([(t,) for t in typed], "escritorio_externo string")
    got = {r.escritorio_externo: (r.id_escritorio, r.casos)
           for r in quality.match_firm_names(cases, firms).collect()}
    assert got == {
        "Uchôa & Rezende Advogados": (1, 2),
        "UCHÔA & REZENDE ADVOGADOS ": (1, 1),
        "Uchôa  &  Rezende Advogados": (1, 1),
        "São Bento Advocacia": (2, 1),
        "Outro Escritório": (None, 1),
    }
