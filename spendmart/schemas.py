"""Schemas, load keys and error thresholds for the ride and expense feeds."""

from dataclasses import dataclass

AMOUNT = "decimal(16,2)"
TOTAL = "decimal(26,2)"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column in a feed. `width` is the maximum string length in UTF-8 bytes."""

    name: str
    type: str = "string"
    width: int = 500
    required: bool = False


@dataclass(frozen=True)
class Feed:
    """The schema and load rules for a feed.

    An incoming row replaces the stored rows with the same `load_key`. A load with `max_errors` or more invalid
    records is rejected entirely.
    """

    name: str
    fields: tuple[Field, ...]
    load_key: tuple[str, ...]
    max_errors: int

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def budget(self, override: int | None) -> int:
        return self.max_errors if override is None else override


# The columns of the ride CSV, in file order.
RIDES = Feed(
    name="rides",
    fields=(
        Field("base_origem", required=True),
        Field("qru_corrida", "bigint"),
        Field("nome_orgao"),
        Field("status_corrida"),
        Field("motivo_corrida"),
        Field("km_total", AMOUNT),
        Field("valor_corrida", AMOUNT),
        Field("data_abertura", TIMESTAMP),
        Field("data_despacho", TIMESTAMP),
        Field("data_local_embarque", TIMESTAMP),
        Field("data_inicio", TIMESTAMP),
        Field("data_final", TIMESTAMP),
        Field("origem_endereco"),
        Field("origem_bairro"),
        Field("origem_cidade"),
        Field("origem_uf"),
        Field("destino_solicitado_endereco"),
        Field("destino_efetivo_endereco"),
        Field("origem_latitude", AMOUNT),
        Field("origem_longitude", AMOUNT),
        Field("destino_solicitado_latitude", AMOUNT),
        Field("destino_solicitado_longitude", AMOUNT),
        Field("destino_efetivo_latitude", AMOUNT),
        Field("destino_efetivo_longitude", AMOUNT),
        Field("ateste_setorial_data", TIMESTAMP),
        Field("conteste_info", width=2000),
    ),
    load_key=("base_origem", "qru_corrida"),
    max_errors=100,
)

# The keys of an expense record, in stored order.
EXPENSES = Feed(
    name="expenses",
    fields=(
        Field("co_siorg_n04", width=20),
        Field("ds_siorg_n04"),
        Field("co_siorg_n05", width=20),
        Field("ds_siorg_n05"),
        Field("co_siorg_n06", width=20),
        Field("ds_siorg_n06"),
        Field("co_siorg_n07", width=20),
        Field("ds_siorg_n07"),
        Field("me_referencia", "int", required=True),
        Field("an_referencia", "int", required=True),
        Field("sg_mes_completo", width=20),
        Field("me_emissao", "int"),
        Field("an_emissao", "int"),
        Field("co_situacao_icc", width=20),
        Field("no_situacao_icc"),
        Field("id_natureza_juridica_siorg", width=20),
        Field("ds_natureza_juridica_siorg", width=200),
        Field("id_categoria_economica_nade", width=20),
        Field("id_grupo_despesa_nade", width=20),
        Field("id_moap_nade", width=20),
        Field("id_elemento_despesa_nade"),
        Field("id_subitem_nade"),
        Field("co_natureza_despesa_deta"),
        Field("no_natureza_despesa_deta"),
        Field("id_esfera_orcamentaria"),
        Field("no_esfera_orcamentaria"),
        Field("id_in_resultado_eof"),
        Field("no_in_resultado_eof"),
        Field("va_custo", AMOUNT),
    ),
    load_key=(
        "co_situacao_icc",
        "co_natureza_despesa_deta",
        "me_referencia",
        "an_referencia",
    ),
    max_errors=20,
)

# Ride lifecycle timestamps: requested, approved, car arrived, started, ended.
RIDE_LIFECYCLE = (
    "data_abertura",
    "data_despacho",
    "data_local_embarque",
    "data_inicio",
    "data_final",
)

# The organisational hierarchy from the top down, and the sentinel code for an absent level.
UNIT_CODES = ("co_siorg_n04", "co_siorg_n05", "co_siorg_n06", "co_siorg_n07")
UNIT_NAMES = ("ds_siorg_n04", "ds_siorg_n05", "ds_siorg_n06", "ds_siorg_n07")
ABSENT_LEVEL = "-9"
