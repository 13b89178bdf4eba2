"""Declared schemas of the four input tables, and their validation."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SPEED_EVENTS = _struct(
    ("id_excesso", L), ("cd_ano_mes", S), ("id_colaborador", L), ("nm_colaborador", S),
    ("cd_placa", S), ("id_rastreador", S), ("id_ibutton", S), ("dh_excesso_velocidade", TS),
    ("hr_duracao", S), ("fl_distancia", D), ("nu_velocidade", D), ("ds_endereco", S),
    ("nm_cidade", S), ("nm_uf", S), ("ds_categoria", S), ("ds_obra", S), ("cd_filial", S),
    ("centrodecusto", S), ("id_superior", L), ("nm_gestor", S), ("dh_carga", TS),
)

DRIVER_SESSIONS = _struct(
    ("cd_placa", S), ("nm_colaborador", S), ("cd_ibutton", S), ("dh_ini_mov", TS), ("dh_ult_mov", TS),
)

CATEGORY_HISTORY = _struct(
    ("cd_placa", S), ("ds_categoria", S), ("ds_obra", S), ("dt_inicio", DT), ("dt_fim", DT),
)

SITE_CONTACTS = _struct(
    ("contact_id", L), ("centro_de_custo", S), ("regional", S), ("email1", S), ("gerente", S),
    ("email2", S), ("transporte", S), ("email3", S),
)

TABLE_SCHEMAS = {
    "speed_events": SPEED_EVENTS,
    "driver_sessions": DRIVER_SESSIONS,
    "category_history": CATEGORY_HISTORY,
    "site_contacts": SITE_CONTACTS,
}

# The 14 columns of the weekly detail, in report order.
DETAIL_COLUMNS = (
    "nm_colaborador", "cd_placa", "ds_obra", "id_rastreador", "id_ibutton", "dh_excesso_velocidade",
    "hr_duracao", "fl_distancia", "nu_velocidade", "ds_endereco", "nm_cidade", "nm_uf",
    "ds_categoria", "Dia_da_semana",
)

DETAIL_SCHEMA = T.StructType([SPEED_EVENTS[c] if c in SPEED_EVENTS.names else T.StructField(c, S, True)
                              for c in DETAIL_COLUMNS])

# The ranking columns.
RANKING_COLUMNS = ("nm_colaborador", "ds_obra", "qtd_excesso_semana")

OUTBOX_SCHEMA = T.StructType([
    T.StructField("scope", S, True), T.StructField("obra", S, True), T.StructField("sender", S, True),
    T.StructField("recipients", T.ArrayType(S, True), True), T.StructField("subject", S, True),
    T.StructField("body_html", S, True), T.StructField("attachment_name", S, True),
    T.StructField("n_detail_rows", L, True), T.StructField("n_ranking_rows", L, True),
])


class SchemaMismatch(ValueError):
    """The input does not have the declared columns and types."""


def check_schema(actual: T.StructType, expected: T.StructType, name: str) -> None:
    """Fail unless ``actual`` has exactly the expected column names and types, in order."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        wrong = [n for n, t in got if n in dict(want) and dict(want)[n] != t]
        raise SchemaMismatch(
            f"{name}: columns or types differ from the declared schema "
            f"(missing={missing}, unexpected={extra}, wrong type={wrong})")
