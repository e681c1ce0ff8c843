"""A Spark session tuned for these jobs. The library itself works with any session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Parsing text costs far more than opening a file, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "1048576",
    # A report runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, tasks fall back to sort-based aggregation beyond 128 groups. At this threshold,
    # distinct-count sketches use 32 MB, and a quantile sketch stays smaller than its input.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the recommended defaults."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
