"""Bronze tables as they are landed: names and declared column types.

A table is read from ``<path>/<name>.parquet`` and projected onto its declared
schema, so types are never inferred and downstream column pruning reaches the
Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEC16_4 = "decimal(16,4)"


def _sheet(*cells: str) -> list[tuple[str, str]]:
    """Columns of landed sheet rows: file, position in it and text cells."""
    return [("source_file", "string"), ("row_no", "bigint"), *((c, "string") for c in cells)]


SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "flow_sheet_rows": [
        ("source_file", "string"), ("row_no", "bigint"), ("data", "string"),
        ("assessor", "string"), ("cod_do_cliente", "string"), ("tipo_de_captacao", "string"),
        ("aux", "string"), ("captacao", "string"),
    ],
    "account_snapshots": [
        ("data_ref", "date"), ("cod_xp", "string"), ("cod_aai", "string"), ("profissao", "string"),
        ("sexo", "string"), ("segmento", "string"), ("data_cadastro", "date"),
        ("data_nascimento", "date"), ("status_cliente", "boolean"),
        ("aplicacao_financeira_declarada", DEC16_4), ("net_em_m", DEC16_4),
        ("receita_mes", DEC16_4), ("captacao_liquida_em_m", DEC16_4),
        ("net_renda_fixa", DEC16_4), ("net_renda_variavel", DEC16_4), ("net_fundos", DEC16_4),
        ("net_previdencia", DEC16_4), ("net_fundos_imobiliarios", DEC16_4), ("data_carga", "date"),
    ],
    "transfer_requests": [
        ("cod_xp", "bigint"), ("cod_aai_origem", "string"), ("cod_aai_destino", "string"),
        ("data_solicitacao", "date"), ("data_transferencia", "date"), ("status", "string"),
        ("data_carga", "date"),
    ],
    "account_events": [
        ("data_ref", "date"), ("cod_xp", "string"), ("cod_aai", "string"), ("faixa_pl", "string"),
        ("tipo_movimentacao", "string"), ("data_carga", "date"),
    ],
    "cdi_daily": [("data_ref", "date"), ("taxa_cdi", "decimal(18,8)"), ("data_carga", "date")],
    "return_reports": [
        ("conta_xp_cliente", "bigint"), ("data_relatorio", "date"), ("ano", "int"), ("mes", "string"),
        ("mes_num", "int"), ("portfolio_rentabilidade", "decimal(18,4)"), ("data_carga", "date"),
    ],
    "survey_invites": [
        ("survey_id", "string"), ("cod_assessor", "string"), ("customer_id", "string"),
        ("data_entrega", "date"), ("data_resposta", "date"),
        ("invitation_opened_date", "timestamp_ntz"), ("survey_start_date", "timestamp_ntz"),
        ("survey_status", "string"), ("invitation_opened", "string"), ("data_carga", "date"),
    ],
    "survey_answers": [
        ("survey_id", "string"), ("customer_id", "string"), ("cod_assessor", "string"),
        ("data_resposta", "date"), ("xp_aniversario_nps_assessor", "double"),
        ("xp_aniversario_nps_xp", "double"), ("xp_aniversario_recomendaria_assessor", "string"),
        ("xp_aniversario_razao_nps_assessor", "string"),
        ("xp_aniversario_comentario_assessor", "string"), ("data_carga", "date"),
    ],
    "advisor_memberships": [
        ("crm_id", "string"), ("nome_pessoa", "string"), ("cod_aai", "string"),
        ("assessor_nivel", "string"), ("id_estrutura", "bigint"), ("nome_estrutura", "string"),
        ("estrutura_pai", "bigint"), ("data_entrada", "date"), ("data_saida", "date"),
    ],
    "goal_indicators": [
        ("indicator_code", "string"), ("indicator_name", "string"), ("category", "string"),
        ("subcategory", "string"), ("indicator_type", "string"), ("unit", "string"),
        ("aggregation", "string"), ("formula", "string"), ("is_inverted", "string"),
        ("is_active", "string"), ("description", "string"), ("notes", "string"),
        ("load_timestamp", "timestamp_ntz"), ("row_number", "int"),
    ],
    "goal_assignments": [
        ("codigo_assessor_crm", "string"), ("nome_assessor", "string"), ("indicator_code", "string"),
        ("indicator_type", "string"), ("weight", "string"), ("is_active", "string"),
        ("is_current", "string"), ("valid_from", "string"), ("valid_to", "string"),
        ("notes", "string"), ("created_by", "string"), ("approved_by", "string"),
        ("comments", "string"), ("load_timestamp", "timestamp_ntz"), ("row_number", "int"),
    ],
    "goal_targets": [
        ("codigo_assessor_crm", "string"), ("nome_assessor", "string"), ("indicator_code", "string"),
        ("period_type", "string"), ("period_start", "string"), ("period_end", "string"),
        ("target_value", "string"), ("stretch_value", "string"), ("minimum_value", "string"),
        ("target_year", "int"), ("target_quarter", "int"), ("load_timestamp", "timestamp_ntz"),
        ("row_number", "int"),
    ],
    "effort_sheet_rows": _sheet(
        "ano_mes", "cod_matriz", "matriz", "cod_assessor", "iea_final", "captacao_liquida",
        "captacao_de_novos_clientes_por_aai", "captacao_da_base", "esforco_prospeccao", "atingimento_lead_starts",
        "atingimento_habilitacoes", "atingimento_conversao", "atingimento_carteiras_simuladas_novos",
        "esforco_relacionamento", "atingimento_contas_aportarem", "atingimento_ordens_enviadas",
        "atingimento_contas_acessadas_hub"),
    "holdings_sheet_rows": _sheet(
        "data", "cliente", "assessor", "produto", "sub_produto", "produto_em_garantia", "cnpj_fundo", "ativo",
        "emissor", "data_de_vencimento", "quantidade", "net"),
    "client_sheet_rows": _sheet(
        "ano_mes", "data_permissao", "cod_conta", "tipo_pessoa", "cod_assessor", "status_termo",
        "instituicao_bancaria", "sow", "auc", "auc_atual", "grupo_clientes", "sugestao_estrategia", "segmento",
        "cod_matriz", "produtos", "sub_produtos", "ativo", "valor_bruto", "valor_liquido", "cod_xp", "nome_cliente",
        "cpf_cnpj", "patrimonio", "suitability", "tipo_investidor", "cod_aai"),
    "job_runs": [
        ("run_id", "bigint"), ("job", "string"), ("start_time", "timestamp_ntz"), ("end_time", "timestamp_ntz"),
        ("status", "string"), ("rows_read", "bigint"), ("rows_written", "bigint"), ("rows_rejected", "bigint"),
        ("error_message", "string"), ("logged_at", "timestamp_ntz"),
    ],
}


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Project onto declared columns and types; absent columns become typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in columns
    ])


def read_bronze(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed table under its declared schema."""
    return conform(spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet"), SCHEMAS[name])


class Bronze:
    """The landed tables of one folder, read lazily and at most once per object."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        return read_bronze(self.spark, self.path, name)

    @cached_property
    def flow_sheet_rows(self) -> DataFrame:
        return self.table("flow_sheet_rows")

    @cached_property
    def account_snapshots(self) -> DataFrame:
        return self.table("account_snapshots")

    @cached_property
    def transfer_requests(self) -> DataFrame:
        return self.table("transfer_requests")

    @cached_property
    def account_events(self) -> DataFrame:
        return self.table("account_events")

    @cached_property
    def cdi_daily(self) -> DataFrame:
        return self.table("cdi_daily")

    @cached_property
    def return_reports(self) -> DataFrame:
        return self.table("return_reports")

    @cached_property
    def survey_invites(self) -> DataFrame:
        return self.table("survey_invites")

    @cached_property
    def survey_answers(self) -> DataFrame:
        return self.table("survey_answers")

    @cached_property
    def advisor_memberships(self) -> DataFrame:
        return self.table("advisor_memberships")

    @cached_property
    def goal_indicators(self) -> DataFrame:
        return self.table("goal_indicators")

    @cached_property
    def goal_assignments(self) -> DataFrame:
        return self.table("goal_assignments")

    @cached_property
    def goal_targets(self) -> DataFrame:
        return self.table("goal_targets")

    @cached_property
    def effort_sheet_rows(self) -> DataFrame:
        return self.table("effort_sheet_rows")

    @cached_property
    def holdings_sheet_rows(self) -> DataFrame:
        return self.table("holdings_sheet_rows")

    @cached_property
    def client_sheet_rows(self) -> DataFrame:
        return self.table("client_sheet_rows")

    @cached_property
    def job_runs(self) -> DataFrame:
        return self.table("job_runs")
