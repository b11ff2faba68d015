"""Raw table contracts: column order, types, byte limits, upsert keys and error budgets."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(16, 2)

# The ride feed, in feed (CSV) order, as (column, Spark type, byte limit for text).
RIDE_COLUMNS: list[tuple[str, T.DataType, int | None]] = [
    ("base_origem", T.StringType(), 500),
    ("qru_corrida", T.LongType(), None),
    ("nome_orgao", T.StringType(), 500),
    ("status_corrida", T.StringType(), 500),
    ("motivo_corrida", T.StringType(), 500),
    ("km_total", MONEY, None),
    ("valor_corrida", MONEY, None),
    ("data_abertura", T.TimestampNTZType(), None),
    ("data_despacho", T.TimestampNTZType(), None),
    ("data_local_embarque", T.TimestampNTZType(), None),
    ("data_inicio", T.TimestampNTZType(), None),
    ("data_final", T.TimestampNTZType(), None),
    ("origem_endereco", T.StringType(), 500),
    ("origem_bairro", T.StringType(), 500),
    ("origem_cidade", T.StringType(), 500),
    ("origem_uf", T.StringType(), 500),
    ("destino_solicitado_endereco", T.StringType(), 500),
    ("destino_efetivo_endereco", T.StringType(), 500),
    ("origem_latitude", MONEY, None),
    ("origem_longitude", MONEY, None),
    ("destino_solicitado_latitude", MONEY, None),
    ("destino_solicitado_longitude", MONEY, None),
    ("destino_efetivo_latitude", MONEY, None),
    ("destino_efetivo_longitude", MONEY, None),
    ("ateste_setorial_data", T.TimestampNTZType(), None),
    ("conteste_info", T.StringType(), 2000),
]
RIDE_NAMES = [c for c, _, _ in RIDE_COLUMNS]
RIDE_KEY = ["base_origem", "qru_corrida"]
RIDE_MEMBER = "corridas.csv"
RIDE_BUDGET = 100
RIDE_TIMES = ["data_abertura", "data_despacho", "data_local_embarque", "data_inicio", "data_final"]

# The expense record, in table order.  Codes hold at most 20 bytes and names 500.
_CODE, _NAME = 20, 500
EXPENSE_COLUMNS: list[tuple[str, T.DataType, int | None]] = [
    ("co_siorg_n04", T.StringType(), _CODE),
    ("ds_siorg_n04", T.StringType(), _NAME),
    ("co_siorg_n05", T.StringType(), _CODE),
    ("ds_siorg_n05", T.StringType(), _NAME),
    ("co_siorg_n06", T.StringType(), _CODE),
    ("ds_siorg_n06", T.StringType(), _NAME),
    ("co_siorg_n07", T.StringType(), _CODE),
    ("ds_siorg_n07", T.StringType(), _NAME),
    ("me_referencia", T.IntegerType(), None),
    ("an_referencia", T.IntegerType(), None),
    ("sg_mes_completo", T.StringType(), _CODE),
    ("me_emissao", T.IntegerType(), None),
    ("an_emissao", T.IntegerType(), None),
    ("co_situacao_icc", T.StringType(), _CODE),
    ("no_situacao_icc", T.StringType(), _NAME),
    ("id_natureza_juridica_siorg", T.StringType(), _CODE),
    ("ds_natureza_juridica_siorg", T.StringType(), _NAME),
    ("id_categoria_economica_nade", T.StringType(), _CODE),
    ("id_grupo_despesa_nade", T.StringType(), _CODE),
    ("id_moap_nade", T.StringType(), _CODE),
    ("id_elemento_despesa_nade", T.StringType(), _CODE),
    ("id_subitem_nade", T.StringType(), _CODE),
    ("co_natureza_despesa_deta", T.StringType(), _CODE),
    ("no_natureza_despesa_deta", T.StringType(), _NAME),
    ("id_esfera_orcamentaria", T.StringType(), _CODE),
    ("no_esfera_orcamentaria", T.StringType(), _NAME),
    ("id_in_resultado_eof", T.StringType(), _CODE),
    ("no_in_resultado_eof", T.StringType(), _NAME),
    ("va_custo", MONEY, None),
]
EXPENSE_NAMES = [c for c, _, _ in EXPENSE_COLUMNS]
EXPENSE_KEY = ["co_situacao_icc", "co_natureza_despesa_deta", "me_referencia", "an_referencia"]
EXPENSE_NOT_NULL = ["me_referencia", "an_referencia"]
EXPENSE_BUDGET = 20
LOAD_KEY = ["organizacao", "ano", "mes"]
LEVEL_CODES = ["co_siorg_n04", "co_siorg_n05", "co_siorg_n06", "co_siorg_n07"]
LEVEL_NAMES = ["ds_siorg_n04", "ds_siorg_n05", "ds_siorg_n06", "ds_siorg_n07"]
ABSENT_LEVEL = "-9"


def schema_of(columns: list[tuple[str, T.DataType, int | None]]) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t, _ in columns])


RIDE_SCHEMA = schema_of(RIDE_COLUMNS)
EXPENSE_SCHEMA = schema_of(EXPENSE_COLUMNS)
