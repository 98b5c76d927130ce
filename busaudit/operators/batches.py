"""Per-batch profiling and validation of GPS uploads.

A batch (``dataset_name``) is meant to hold one contract and one month. These
operators derive, for every batch at once, its contract, vehicles, period and
data quality, and check that the contract has the plan rows the trip stage
needs. All of them are partial (map-side) aggregations keyed by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _contract_values(gps_pings: DataFrame) -> DataFrame:
    """Distinct (batch, contract value) pairs with the earliest ping of each.

    A hash aggregation with a map-side partial step, so each task sends a
    handful of rows whatever the size or skew of a batch; the string minimum
    and distinct count are then taken over this small table, never over the
    pings (a string minimum over the pings would sort every ping).
    """
    return gps_pings.groupBy("dataset_name", "servicio").agg(F.min("gps_fecha_hora_chile").alias("_first"))


def first_pings(gps_pings: DataFrame) -> DataFrame:
    """The earliest ping time of each (batch, contract value).

    ``batch_scope`` gives the same result for these rows as for all the pings.
    """
    return _contract_values(gps_pings).withColumnRenamed("_first", "gps_fecha_hora_chile")


def batch_contract(gps_pings: DataFrame) -> DataFrame:
    """Contract of each batch: smallest non-null ``servicio``, and the distinct count."""
    return _contract_values(gps_pings).groupBy("dataset_name").agg(
        F.min("servicio").alias("id_contrato"),
        F.count("servicio").alias("n_contratos"),
    )


def batch_vehicles(gps_pings: DataFrame) -> DataFrame:
    """Distinct plates of each batch, compared exactly, with their ping counts."""
    return gps_pings.groupBy("dataset_name", F.col("ppu").alias("id_vehiculo")).agg(
        F.count(F.lit(1)).alias("n_pings")
    )


def batch_period(gps_pings: DataFrame) -> DataFrame:
    """First and last day of the month of each batch's earliest ping."""
    first = F.to_date(F.min("gps_fecha_hora_chile"))
    return gps_pings.groupBy("dataset_name").agg(
        F.trunc(first, "month").alias("fe_ini"),
        F.last_day(first).alias("fe_fin"),
    )


def max_radius(checkpoints: DataFrame) -> DataFrame:
    """Largest fence radius of each contract over all its checkpoint sets."""
    return checkpoints.groupBy("id_contrato").agg(F.max("radio").alias("max_radius"))


def batch_scope(gps_pings: DataFrame, batch_manifest: DataFrame) -> DataFrame:
    """One row per batch: name, stored table, contract, contract count and period.

    This is the small driving table of every later step; it is joined, never
    collected, so any number of batches is processed in one job.
    """
    first = F.to_date(F.min("_first"))
    profile = _contract_values(gps_pings).groupBy("dataset_name").agg(
        F.min("servicio").alias("id_contrato"),
        F.count("servicio").alias("n_contratos"),
        F.trunc(first, "month").alias("fe_ini"),
        F.last_day(first).alias("fe_fin"),
    )
    tables = batch_manifest.select(
        F.col("name").alias("dataset_name"), F.col("table_name").alias("dataset_table_name")
    ).dropDuplicates(["dataset_name"])
    return profile.join(tables, "dataset_name", "left").select(
        "dataset_name", "dataset_table_name", "id_contrato", "n_contratos", "fe_ini", "fe_fin"
    )


def check_contracts(scope: DataFrame, base_plans: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Whether each batch's contract is missing from the base plans or checkpoints."""
    in_po = base_plans.select("id_contrato").distinct().withColumn("_po", F.lit(True))
    in_pc = checkpoints.select("id_contrato").distinct().withColumn("_pc", F.lit(True))
    return (
        scope.select("dataset_name", "id_contrato")
        .join(in_po, "id_contrato", "left")
        .join(in_pc, "id_contrato", "left")
        .select(
            "dataset_name",
            "id_contrato",
            F.col("_po").isNull().alias("falta_po"),
            F.col("_pc").isNull().alias("falta_pc"),
        )
    )


def valid_batches(scope: DataFrame, base_plans: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Batches whose contract has plans and checkpoints and a positive radius.

    Only these are run through the trip stage.
    """
    checks = check_contracts(scope, base_plans, checkpoints)
    radii = max_radius(checkpoints)
    return (
        scope.join(checks.select("dataset_name", "falta_po", "falta_pc"), "dataset_name")
        .join(radii, "id_contrato", "left")
        .where(~F.col("falta_po") & ~F.col("falta_pc") & (F.col("max_radius") > 0) & F.col("fe_ini").isNotNull())
        .select("dataset_name", "dataset_table_name", "id_contrato", "n_contratos", "fe_ini", "fe_fin")
    )


def pool_uploads(gps_pings: DataFrame, scope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Put all uploads of one contract and month together, as if they were one batch.

    Returns the pooled pings and a scope with one row per pool, which also counts its
    uploads (``n_cargas``). Pings that are equal but for their upload count once.
    Uploads without a contract value are left out.
    """
    named = scope.where(F.col("id_contrato").isNotNull()).withColumn("_pool", F.concat_ws(" ", "fe_ini", "id_contrato"))
    pools = named.groupBy(F.col("_pool").alias("dataset_name"), "id_contrato", "fe_ini", "fe_fin").agg(
        F.lit(None).cast("string").alias("dataset_table_name"),
        F.max("n_contratos").alias("n_contratos"),
        F.count(F.lit(1)).alias("n_cargas"),
    )
    columns = [c for c in gps_pings.columns if c != "dataset_name"]
    pooled = gps_pings.join(named.select("dataset_name", "_pool"), "dataset_name")
    return pooled.select(F.col("_pool").alias("dataset_name"), *columns).distinct(), pools


def gps_quality_profile(gps_pings: DataFrame) -> DataFrame:
    """Volume, repeats, missing and zero positions, out-of-period pings per batch."""
    distinct_rows = gps_pings.distinct().groupBy("dataset_name").agg(F.count(F.lit(1)).alias("_distinct"))
    # The period is applied to counts per day, so the pings are never joined.
    days = gps_pings.groupBy("dataset_name", F.to_date("gps_fecha_hora_chile").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    first = days.groupBy("dataset_name").agg(F.trunc(F.min("_day"), "month").alias("_month"))
    outside = (
        days.join(first, "dataset_name")
        .groupBy("dataset_name")
        .agg(F.sum(F.when(F.trunc("_day", "month") != F.col("_month"), F.col("_n")).otherwise(0)).alias("n_fuera_periodo"))
    )
    stats = (
        gps_pings.groupBy("dataset_name")
        .agg(
            F.count(F.lit(1)).alias("n_pings"),
            F.count_if(F.col("gps_longitud").isNull() | F.col("gps_latitud").isNull()).alias("n_sin_posicion"),
            F.count_if((F.col("gps_longitud") == 0) & (F.col("gps_latitud") == 0)).alias("n_posicion_cero"),
            F.count_distinct("ppu").alias("n_vehiculos"),
            F.count_distinct("servicio").alias("n_contratos"),
            F.min("gps_fecha_hora_chile").alias("primera"),
            F.max("gps_fecha_hora_chile").alias("ultima"),
        )
    )
    return stats.join(distinct_rows, "dataset_name").join(outside, "dataset_name").select(
        "dataset_name",
        "n_pings",
        (F.col("n_pings") - F.col("_distinct")).alias("n_repetidos"),
        "n_sin_posicion",
        "n_posicion_cero",
        "n_fuera_periodo",
        "n_vehiculos",
        "n_contratos",
        "primera",
        "ultima",
    )


def _plate_key(plate):
    return F.regexp_replace(F.upper(plate), "[ -]", "")


def unknown_vehicles(gps_pings: DataFrame, rosters: DataFrame) -> DataFrame:
    """Plates of a batch on no roster row of its contract, with a near-miss flag.

    ``parecido`` is true when a roster plate of the contract matches after
    upper-casing and removing spaces and hyphens.
    """
    contract = batch_contract(gps_pings).select("dataset_name", "id_contrato")
    plates = batch_vehicles(gps_pings).join(contract, "dataset_name")
    roster_plates = rosters.select("id_contrato", "id_vehiculo").distinct()
    unknown = plates.join(roster_plates, ["id_contrato", "id_vehiculo"], "left_anti")
    similar = roster_plates.select("id_contrato", _plate_key(F.col("id_vehiculo")).alias("_key")).distinct()
    return (
        unknown.withColumn("_key", _plate_key(F.col("id_vehiculo")))
        .join(similar.withColumn("parecido", F.lit(True)), ["id_contrato", "_key"], "left")
        .select("dataset_name", "id_vehiculo", "n_pings", F.coalesce("parecido", F.lit(False)).alias("parecido"))
    )


# DuckDB statements over tables registered under their own names, stating
# what the operators above return; tests compare the two.
BATCH_CONTRACT_SQL = """
SELECT dataset_name, min(servicio) AS id_contrato, count(DISTINCT servicio) AS n_contratos
FROM gps_pings GROUP BY dataset_name
"""

BATCH_VEHICLES_SQL = """
SELECT dataset_name, ppu AS id_vehiculo, count(*) AS n_pings FROM gps_pings GROUP BY dataset_name, ppu
"""

BATCH_PERIOD_SQL = """
SELECT dataset_name,
       CAST(date_trunc('month', min(gps_fecha_hora_chile)) AS DATE) AS fe_ini,
       last_day(CAST(min(gps_fecha_hora_chile) AS DATE)) AS fe_fin
FROM gps_pings GROUP BY dataset_name
"""

MAX_RADIUS_SQL = """
SELECT id_contrato, max(radio) AS max_radius FROM checkpoints GROUP BY id_contrato
"""

CHECK_CONTRACTS_SQL = """
WITH c AS (SELECT dataset_name, min(servicio) AS id_contrato FROM gps_pings GROUP BY dataset_name)
SELECT c.dataset_name, c.id_contrato,
       c.id_contrato IS NULL OR c.id_contrato NOT IN (SELECT id_contrato FROM base_plans WHERE id_contrato IS NOT NULL) AS falta_po,
       c.id_contrato IS NULL OR c.id_contrato NOT IN (SELECT id_contrato FROM checkpoints WHERE id_contrato IS NOT NULL) AS falta_pc
FROM c
"""

GPS_QUALITY_PROFILE_SQL = """
WITH p AS (
  SELECT dataset_name, CAST(date_trunc('month', min(gps_fecha_hora_chile)) AS DATE) AS fe_ini,
         last_day(CAST(min(gps_fecha_hora_chile) AS DATE)) AS fe_fin
  FROM gps_pings GROUP BY dataset_name),
u AS (SELECT dataset_name, count(*) AS n FROM (SELECT DISTINCT * FROM gps_pings) GROUP BY dataset_name)
SELECT g.dataset_name,
       count(*) AS n_pings,
       count(*) - any_value(u.n) AS n_repetidos,
       count(*) FILTER (WHERE gps_longitud IS NULL OR gps_latitud IS NULL) AS n_sin_posicion,
       count(*) FILTER (WHERE gps_longitud = 0 AND gps_latitud = 0) AS n_posicion_cero,
       count(*) FILTER (WHERE CAST(gps_fecha_hora_chile AS DATE) NOT BETWEEN p.fe_ini AND p.fe_fin) AS n_fuera_periodo,
       count(DISTINCT ppu) AS n_vehiculos,
       count(DISTINCT servicio) AS n_contratos,
       min(gps_fecha_hora_chile) AS primera,
       max(gps_fecha_hora_chile) AS ultima
FROM gps_pings g JOIN p USING (dataset_name) JOIN u USING (dataset_name)
GROUP BY g.dataset_name
"""

UNKNOWN_VEHICLES_SQL = """
WITH c AS (SELECT dataset_name, min(servicio) AS id_contrato FROM gps_pings GROUP BY dataset_name),
v AS (SELECT dataset_name, ppu AS id_vehiculo, count(*) AS n_pings FROM gps_pings GROUP BY dataset_name, ppu)
SELECT v.dataset_name, v.id_vehiculo, v.n_pings,
       EXISTS (SELECT 1 FROM rosters r WHERE r.id_contrato = c.id_contrato
               AND regexp_replace(upper(r.id_vehiculo), '[ -]', '', 'g') = regexp_replace(upper(v.id_vehiculo), '[ -]', '', 'g')) AS parecido
FROM v JOIN c USING (dataset_name)
WHERE NOT EXISTS (SELECT 1 FROM rosters r WHERE r.id_contrato = c.id_contrato AND r.id_vehiculo = v.id_vehiculo)
"""
