"""SparkSession creation and configuration helpers.

The library works with any caller-provided session. It computes dates in UTC regardless of the
session time zone and preserves the session's SQL configuration.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression would double the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return the Spark settings that point ``s3a://`` paths at an S3-compatible endpoint.

    TLS is enabled unless the endpoint uses ``http://``. Credentials come from Hadoop's default
    provider chain.
    """
    use_tls = urlparse(endpoint).scheme != "http"
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(use_tls).lower(),
    }


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for an unattended job, defaulting to UTC with the Spark UI off."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_JOB_SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark``, overridden by ``settings``.

    Spark plans input splits at execution time, using the configuration of the session that created
    the scan. Unlike ``session_settings``, these overrides still apply to a scan returned to a caller.
    """
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # A builder can leave application-level configs in a session, which Spark rejects at runtime.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from a ``clone_session`` session so later operations run in ``spark``."""
    return spark.createDataFrame([], df.schema).limit(0).union(df)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
