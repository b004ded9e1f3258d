"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps a job from silently changing meaning
when an upstream writer changes a type, and lets Spark skip schema inference
over thousands of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_COUNT = 38
SENSOR_NAMES = [f"s{i:03d}" for i in range(1, SENSOR_COUNT + 1)]
# The last sensor arrives as text from some recorders; the others are numeric.
TEXT_SENSORS = ("s038",)


def _fields(*specs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in specs])


_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS, _DT, _SH = T.TimestampNTZType(), T.DateType(), T.ShortType()

SCHEMAS: dict[str, T.StructType] = {
    "sensor_runs": _fields(
        ("file_path", _S),
        ("line_no", _L),
        ("time", _L),
        *[(n, _S if n in TEXT_SENSORS else _D) for n in SENSOR_NAMES],
    ),
    "unit_labels": _fields(("id", _L), ("label", _I)),
    "class_scores": _fields(("model", _S), ("id", _L), ("label", _I), ("prob", _D)),
    "validation_outcomes": _fields(("unit", _L), ("true_label", _I), ("pred", _D)),
    "policy_holders": _fields(
        ("customer_id", _L), ("birth_year", _I), ("sex", _S), ("region", _S),
        ("income_band", _S), ("joined", _DT),
    ),
    "insurance_claims": _fields(
        ("claim_id", _S), ("customer_id", _L), ("agent_id", _L), ("doctor_id", _L),
        ("hospital_id", _L), ("claim_ts", _TS), ("received_ts", _TS),
        ("diagnosis", _S), ("hospital_days", _I), ("amount", _D), ("fraud", _I),
    ),
    "loan_accounts": _fields(
        ("account_id", _L), ("snapshot_month", _DT), ("split", _S), ("age", _I),
        ("income", _D), ("debt_total", _D), ("credit_grade", _I),
        ("grade_6m_ago", _I), ("overdue_count", _I), ("overdue_days_max", _I),
        ("card_count", _I), ("loan_count", _I), ("card_utilization", _D),
        ("tenure_months", _I), ("phone_plan", _S), ("job_type", _S),
        ("delinquent", _I),
    ),
    "products": _fields(
        ("product_id", _L), ("product_name", _S), ("aisle_id", _I), ("department", _S)
    ),
    "shop_orders": _fields(
        ("order_id", _L), ("user_id", _L), ("order_number", _I), ("order_ts", _TS),
        ("loaded_ts", _TS), ("days_since_prior", _D), ("eval_set", _S),
    ),
    "cart_lines": _fields(("order_id", _L), ("product_id", _L), ("add_to_cart_order", _I)),
    "frames": _fields(
        ("image_id", _L), ("source", _S), ("title", _S), ("released", _DT),
        ("country", _S), ("continent", _S), ("frame_no", _I),
    ),
    "pixels": _fields(
        ("image_id", _L), ("x", _SH), ("y", _SH), ("r", _SH), ("g", _SH),
        ("b", _SH), ("a", _SH),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one input table as a stream of arriving files, same schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(root, name))
