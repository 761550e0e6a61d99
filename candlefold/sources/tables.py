"""Typed scans of the raw input tables.

Every table is read with a declared schema so that a vendor file with a
drifting layout fails loudly instead of silently changing types.  Stock ids
are always text: leading zeros matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlefold.session import table_path

D = T.DoubleType()
S = T.StringType()
DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "us_daily": _schema(
        ("date", DT), ("permno", S), ("bidlo", D), ("askhi", D), ("prc", D), ("vol", D),
        ("shrout", D), ("openprc", D), ("ret", S), ("exchcd", D),
    ),
    "cn_daily": _schema(
        ("trddt", DT), ("stkcd", S), ("opnprc", D), ("hiprc", D), ("loprc", D), ("clsprc", D),
        ("dnshrtrd", D), ("dnvaltrd", D), ("dretwd", S), ("dsmvosd", D), ("markettype", D),
        ("adjprcwd", D), ("src_file", S), ("src_line", T.LongType()),
    ),
    "index_daily": _schema(("index_code", S), ("date", DT), ("ret", S)),
    "us_index_periods": _schema(("freq", S), ("date", DT), ("ewretx", D), ("vwretx", D)),
    "model_signals": _schema(
        ("date", S), ("stockid", S), ("market", S), ("marketcap", D),
        ("cnn5d5p", D), ("cnn5d20p", D), ("cnn5d60p", D), ("cnn20d5p", D), ("cnn20d20p", D),
        ("cnn20d60p", D), ("cnn60d5p", D), ("cnn60d20p", D), ("cnn60d60p", D),
    ),
    "stock_chars": _schema(
        ("date", DT), ("stockid", S), ("mom", D), ("str", D), ("lag_weekly_return", D),
        ("trend", D), ("beta", D), ("volatility", D), ("high_52w", D), ("bid_ask", D),
        ("dollar_volume", D), ("zero_trade", D), ("price_delay", D), ("size", D),
        ("illiquidity", D),
    ),
    "strategy_returns": _schema(("strategy_id", T.LongType()), ("date", DT), ("ret", D)),
    "country_counts": _schema(("country", S), *[(f"y{y}", D) for y in range(1993, 2026)]),
    "intl_hl_returns": _schema(
        ("country", S), ("model_kind", S), ("weighting", S), ("freq", S), ("date", DT), ("ret", D),
    ),
    "chart_network": _schema(
        ("member", T.LongType()), ("layer", S), ("unit", T.LongType()), ("bias", D), ("weights", T.ArrayType(D)),
    ),
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL: Spark orders NaN above every number."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet`` with its declared schema."""
    schema = SCHEMAS[name]
    return nan_to_null(spark.read.schema(schema).parquet(table_path(data_dir, name)))


def read_csv_table(spark: SparkSession, path: str, name: str, sep: str = ",") -> DataFrame:
    """Scan a vendor CSV (optionally gzip, picked by the .gz extension) with a declared schema.

    Values are read as text and cast by name, so a column order change in the
    file does not move values between columns.
    """
    schema = SCHEMAS[name]
    raw = (
        spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
        .option("enforceSchema", False).csv(path)
    )
    lower = {c.lower(): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        src = lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.try_to_date(F.trim(F.col(src))).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(src).alias(f.name))
        else:
            cols.append(F.col(src).try_cast(f.dataType).alias(f.name))
    return nan_to_null(raw.select(*cols))
