"""Schemas and loaders for the feed, run history, settings and metrics tables at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.errors import SourceUnavailable
from tidemill.session import configure_session

_BOOKING_SCHEMA = """
    id bigint, data_date date, account_id bigint, region string, quantity bigint, revenue double, cost double,
    ship_date string, tax_amount string, note string, updated_at timestamp"""
_OVERRIDES_TYPE = "struct<host: string, login: string, port: int>"

SCHEMAS = {
    "etl_source": _BOOKING_SCHEMA,
    "source_changes": f"change_seq bigint, op string, {_BOOKING_SCHEMA}",
    "sync_source": """
        id bigint, date_column timestamp, numeric_col double, string_col string, date_col string,
        value_a double, value_b double, status string""",
    "bucket_objects": """
        object_name string, content_type string, size_bytes bigint, created_at timestamp, content string""",
    "dags": """
        dag_id string, is_paused boolean, is_active boolean, schedule_interval string, fileloc string,
        success_alerts boolean, tags array<string>,
        tasks array<struct<task_id: string, operator: string, upstream: array<string>>>,
        issues array<struct<severity: string, component: string, message: string>>""",
    "dag_runs": """
        id bigint, dag_id string, run_id string, execution_date timestamp, state string, run_type string,
        start_date timestamp, end_date timestamp, conf string""",
    "task_instances": """
        dag_id string, run_id string, task_id string, state string, try_number int, max_tries int, pool string,
        hostname string, queued_dttm timestamp, start_date timestamp, end_date timestamp, duration double""",
    "task_events": """
        event_id bigint, event_type string, environment string, dag_id string, run_id string, task_id string,
        event_time timestamp, logged_at timestamp, error_text string""",
    "variable_defs": "entry_id bigint, revision int, section string, var_key string, val string",
    "connection_defs": f"""
        entry_id bigint, revision int, conn_id string, conn_type string, host string, schema_name string,
        login string, password string, port int, extra string, environments array<string>,
        dev_config {_OVERRIDES_TYPE}, qa_config {_OVERRIDES_TYPE}, prod_config {_OVERRIDES_TYPE}""",
    "pools": "entry_id bigint, pool string, slots int, description string",
    "http_calls": """
        call_id bigint, request_id bigint, http_method string, url string, payload string, called_at timestamp,
        status_code int, content_type string, body string""",
    "metric_samples": """
        metric string, deployment string, environment string, instance string, component string, dag_id string,
        task_id string, ts timestamp, value double, received_at timestamp""",
}


def get_schema(table_name: str) -> StructType:
    """Return the schema of a platform table."""
    return StructType.fromDDL(SCHEMAS[table_name])


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a platform table from Parquet using its declared schema."""
    try:
        return (
            configure_session(spark)
            .read.schema(SCHEMAS[table_name])
            .parquet(f"{data_dir}/{table_name}.parquet")
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise SourceUnavailable(f"{data_dir} has no table {table_name}") from error
        raise


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read multiple platform tables into a dict keyed by table name."""
    return {name: load(spark, data_dir, name) for name in table_names}
