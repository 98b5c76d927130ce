"""Declared schemas of the input tables and of the stored outputs.

Column names are the operating data's own (Spanish) names, since they are the
data contract shared with the people who upload GPS batches and plans.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GPS_PINGS = _struct(
    ("dataset_name", StringType()),
    ("servicio", StringType()),
    ("ppu", StringType()),
    ("gps_fecha_hora_chile", TimestampNTZType()),
    ("gps_longitud", DoubleType()),
    ("gps_latitud", DoubleType()),
)

# Pings that arrive after the upload, in numbered deliveries.
LATE_PINGS = StructType([*GPS_PINGS.fields, StructField("entrega", LongType())])

CHECKPOINTS = _struct(
    ("id_contrato", StringType()),
    ("id_pc", IntegerType()),
    ("id_servicio", StringType()),
    ("id_sentido", IntegerType()),
    ("n_pc", IntegerType()),
    ("radio", DoubleType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
)

WEEKDAYS = ("lun", "mar", "mie", "jue", "vie", "sab", "dom")

TIMETABLES = _struct(
    ("id_contrato", StringType()),
    ("id_it", IntegerType()),
    ("id_servicio", StringType()),
    ("id_sentido", IntegerType()),
    ("n_pc", IntegerType()),
    ("hh_control", StringType()),
    ("t_max", DoubleType()),
    ("adelanto", DoubleType()),
    ("atraso", DoubleType()),
    *[(day, IntegerType()) for day in WEEKDAYS],
)

ROSTERS = _struct(
    ("id_contrato", StringType()),
    ("id_ve", IntegerType()),
    ("id_servicio", StringType()),
    ("id_vehiculo", StringType()),
)

BASE_PLANS = _struct(
    ("id_contrato", StringType()),
    ("fecha_inicio", DateType()),
    ("fecha_fin", DateType()),
    ("id_po", IntegerType()),
    ("id_it", IntegerType()),
    ("id_pc", IntegerType()),
    ("id_ve", IntegerType()),
)

PLAN_EXCEPTIONS = _struct(
    ("id_contrato", StringType()),
    ("fecha", DateType()),
    ("id_po", IntegerType()),
    ("id_it", IntegerType()),
    ("id_pc", IntegerType()),
    ("id_ve", IntegerType()),
)

BATCH_MANIFEST = _struct(
    ("name", StringType()),
    ("table_name", StringType()),
    ("last_updated", TimestampType()),
)

RUN_HISTORY = _struct(
    ("dataset_name", StringType()),
    ("dataset_db_table", StringType()),
    ("query_type", StringType()),
    ("query_id", IntegerType()),
    ("status", StringType()),
    ("query_output_info", StringType()),
    ("dataset_last_updated", TimestampType()),
)

INPUT_SCHEMAS = {
    "gps_pings": GPS_PINGS,
    "checkpoints": CHECKPOINTS,
    "timetables": TIMETABLES,
    "rosters": ROSTERS,
    "base_plans": BASE_PLANS,
    "plan_exceptions": PLAN_EXCEPTIONS,
    "batch_manifest": BATCH_MANIFEST,
    "run_history": RUN_HISTORY,
}

BATCH_COLUMNS = ("dataset_name", "dataset_table_name", "id_contrato")

TRIP_COLUMNS = (
    *BATCH_COLUMNS,
    "id_expedicion",
    "id_pc",
    "id_vehiculo",
    "id_servicio",
    "id_sentido",
    "hh_inicio",
    "hh_fin",
    "kpi_cumplimiento_pc",
)

# Stored trips, read back without inferring types from batch names.
TRIPS = _struct(
    ("dataset_name", StringType()),
    ("dataset_table_name", StringType()),
    ("id_contrato", StringType()),
    ("id_expedicion", LongType()),
    ("id_pc", IntegerType()),
    ("id_vehiculo", StringType()),
    ("id_servicio", StringType()),
    ("id_sentido", IntegerType()),
    ("hh_inicio", TimestampNTZType()),
    ("hh_fin", TimestampNTZType()),
    ("kpi_cumplimiento_pc", DoubleType()),
)

PASSAGE_COLUMNS = (
    *BATCH_COLUMNS,
    "id_vehiculo",
    "id_expedicion",
    "id_pc",
    "id_servicio",
    "id_sentido",
    "hh_inicio",
    "n_pc",
    "evento_pasada",
    "hh_pasada",
)

INDICATOR_COLUMNS = (
    *BATCH_COLUMNS,
    "id_servicio",
    "id_sentido",
    "fe_fecha",
    "hh_control",
    "id_vehiculo",
    "hh_inicio",
    "hh_fin",
    "kpi_pc",
    "kpi_tv",
    "kpi_ve",
    "kpi_itd",
    "kpi_ith",
    "kpi_cumplimiento_mes",
    "rn_estado_mes",
    "kpi_cumplimiento_dia",
    "rn_estado_dia",
    "kpi_cumplimiento_horario",
    "rn_estado_horario",
)

_INDICATOR_TYPES = {
    "id_sentido": IntegerType(),
    "fe_fecha": DateType(),
    "kpi_pc": DoubleType(),
    "kpi_tv": DoubleType(),
    "kpi_ve": DoubleType(),
    "kpi_itd": IntegerType(),
    "kpi_ith": DoubleType(),
    "kpi_cumplimiento_mes": IntegerType(),
    "kpi_cumplimiento_dia": IntegerType(),
    "kpi_cumplimiento_horario": DoubleType(),
}
# Stored indicators; the columns not listed above are text.
INDICATORS = _struct(*((name, _INDICATOR_TYPES.get(name, StringType())) for name in INDICATOR_COLUMNS))

MONTHLY_REPORT = _struct(
    ("dataset_name", StringType()),
    ("id_contrato", StringType()),
    ("id_servicio", StringType()),
    ("id_sentido", IntegerType()),
    ("mes", DateType()),
    ("programadas", LongType()),
    ("servidas", LongType()),
    ("adicionales", LongType()),
    ("mean_mes", DoubleType()),
    ("mean_dia", DoubleType()),
    ("mean_horario", DoubleType()),
)

HISTORY_COLUMNS = tuple(f.name for f in RUN_HISTORY.fields)
