"""Job that builds the URL queue for a restarted crawl."""

from pyspark.sql import DataFrame, SparkSession

from aulario.plans.fetches import get_addresses_to_refetch
from aulario.sources.folders import create_scratch_folder
from aulario.sources.outputs import publish
from aulario.sources.tables import read_table


def refetch_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace ``refetch_queue`` with requested URLs that were never tried or whose last fetch failed."""
    output_dir = output_dir or create_scratch_folder(spark, "refetch")
    requests = read_table(spark, data_dir, "teaching_requests")
    pending_urls = get_addresses_to_refetch(
        requests, read_table(spark, data_dir, "fetch_log")
    )
    return publish(pending_urls, f"{output_dir}/refetch_queue")
