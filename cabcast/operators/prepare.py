"""Filling, dimension joins and unions.

Dimension joins broadcast the dimension only after checking it is small
(:func:`bounded_broadcast`); otherwise Spark plans a shuffle join.  Fact rows
are never shuffled for a dimension lookup.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.functions.calendar import day_key, parse_day_month_year
from cabcast.functions.numeric import nan_to_null
from cabcast.session import ensure_checkpoint_dir
from cabcast.sources.tables import require_columns

# Largest dimension (in rows) that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000

FLOATING = (T.FloatType, T.DoubleType)


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd[ HH:mm:ss]`` text (no zone shift)."""
    return F.lit(text).cast("timestamp_ntz")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      materialize: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Proving the bound takes a count.  With ``materialize`` (for small tables
    derived from large inputs) the table is checkpointed first, so the count
    and the join read the stored rows instead of deriving them twice.
    """
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def fill_missing(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Fill NULL (and NaN in floating columns) with a constant per column."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs = {}
    for c, value in fills.items():
        if c not in types:
            continue
        dtype = types[c]
        base = nan_to_null(c) if isinstance(dtype, FLOATING) else F.col(c)
        exprs[c] = F.coalesce(base, F.lit(value).cast(dtype))
    return df.withColumns(exprs)


def concat_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; absent columns are NULL."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def stack_points(df: DataFrame, id_col: str,
                 roles: Mapping[str, tuple[str, str]],
                 names: tuple[str, str] = ("longitude", "latitude")) -> DataFrame:
    """One row per (row, role) with that role's coordinate pair, in a single scan."""
    structs = [
        F.struct(F.lit(role).alias("role"), F.col(x).cast("double").alias(names[0]),
                 F.col(y).cast("double").alias(names[1]))
        for role, (x, y) in roles.items()
    ]
    return df.select(F.col(id_col), F.inline(F.array(*structs)))


def top_bottom_k(df: DataFrame, by: str, k: int, tie_breaker: str) -> DataFrame:
    """The ``k`` largest and ``k`` smallest rows by ``by``, tagged ``top``/``bottom``."""
    top = df.orderBy(F.col(by).desc(), F.col(tie_breaker).asc()).limit(k).withColumn("end", F.lit("top"))
    bottom = df.orderBy(F.col(by).asc(), F.col(tie_breaker).asc()).limit(k).withColumn("end", F.lit("bottom"))
    return top.unionByName(bottom)


# ---------------------------------------------------------------------------
# Weather stage and trip enrichment
# ---------------------------------------------------------------------------

WEATHER_COLUMNS = ["Date", "Maximum", "Minimum", "Average", "Departure", "HDD", "CDD",
                   "Precipitation", "NewSnow", "SnowDepth"]
WEATHER_RENAMES = {"NewSnow": "new_snow", "SnowDepth": "snow_depth"}
WEATHER_MEASURES = ["Maximum", "Minimum", "Average", "Precipitation", "new_snow", "snow_depth"]

# Fill values of the demand study's configuration: text columns get the
# 'NULL_VALUE' marker, fees and counts 0, temperatures 41 / 28 / 35 (°F) and
# weather text fields the text '0'.
TRIP_FILLS = {
    "store_and_fwd_flag": "NULL_VALUE",
    "Borough_PU": "NULL_VALUE", "Zone_PU": "NULL_VALUE", "service_zone_PU": "NULL_VALUE",
    "Borough_DO": "NULL_VALUE", "Zone_DO": "NULL_VALUE", "service_zone_DO": "NULL_VALUE",
    "passenger_count": 0.0, "RatecodeID": 0.0, "congestion_surcharge": 0.0, "Airport_fee": 0.0,
    "Maximum": 41.0, "Minimum": 28.0, "Average": 35.0,
    "Precipitation": "0", "new_snow": "0", "snow_depth": "0",
}


def weather_stage(weather: DataFrame) -> DataFrame:
    """The weather export with clean column names; nothing is cast or filled."""
    require_columns(weather, WEATHER_COLUMNS, "weather")
    return weather.select(*WEATHER_COLUMNS).withColumnsRenamed(WEATHER_RENAMES)


def enrich_by_day(facts: DataFrame, daily: DataFrame, ts: str, date_text: str,
                  columns: Sequence[str]) -> DataFrame:
    """Left join each fact to the daily row of its calendar day.

    Exactly repeated daily rows count once.  The daily key is day/month/year text.
    """
    days = (daily.select(date_text, *columns).dropDuplicates()
            .select(parse_day_month_year(date_text).alias("_daily_day"), *columns)
            .where(F.col("_daily_day").isNotNull()))
    joined = facts.withColumn("_fact_day", F.to_date(ts)).join(
        bounded_broadcast(days), F.col("_fact_day") == F.col("_daily_day"), "left")
    return joined.drop("_fact_day", "_daily_day")


def enrich_by_role(facts: DataFrame, dim: DataFrame, key: str,
                   roles: Mapping[str, str]) -> DataFrame:
    """Left join one dimension once per role; its columns get ``_{suffix}``.

    ``roles`` maps a foreign-key column of ``facts`` to a suffix.  Exactly
    repeated dimension rows count once; distinct rows sharing a key all match.
    """
    dim = dim.dropDuplicates()
    out = facts
    for fk, suffix in roles.items():
        side = dim.select(*[F.col(c).alias(f"{c}_{suffix}") for c in dim.columns])
        out = out.join(bounded_broadcast(side), F.col(fk) == F.col(f"{key}_{suffix}"), "left")
    return out


def enrich_trips(trips: DataFrame, weather_stage_df: DataFrame, zones: DataFrame | None,
                 fills: Mapping[str, object] = TRIP_FILLS,
                 ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips with their day key, the day's weather and pickup/drop-off zones, filled.

    ``zones=None`` skips the zone lookups, for jobs whose outputs use no zone
    column (a duplicated zone key would otherwise repeat trips).
    """
    out = trips.withColumn("year_month_day", day_key(ts))
    out = enrich_by_day(out, weather_stage_df, ts, "Date", WEATHER_MEASURES)
    if zones is not None:
        out = enrich_by_role(out, zones, "LocationID", {"PULocationID": "PU", "DOLocationID": "DO"})
    return fill_missing(out, fills)


def apply_stages(df: DataFrame, stages: Sequence) -> DataFrame:
    """Apply fitted transformers in order: objects with ``transform(df)`` or plain functions."""
    for stage in stages:
        df = stage.transform(df) if hasattr(stage, "transform") else stage(df)
    return df
