"""Land downloaded files in the raw zone, byte for byte.

Spark has no whole-file writer, so tasks copy the files using Arrow's filesystem API.
"""

import hashlib
import shutil
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.text import path_basename
from trendlake.lake import Lake
from trendlake.operators.tuning import spread
from trendlake.schemas import CATEGORY_FOLDER, STATISTICS_FOLDER
from trendlake.session import pickle_module_by_value, limit_python_batch_size
from trendlake.sources.downloads import extract_csv_region
from trendlake.sources.inputs import read_input
from trendlake.sources.raw_statistics import CHARSET_MARKER, extract_partition_region
from trendlake.storage import Folder
from trendlake.task_files import new_file, open_file

pickle_module_by_value(__name__)

_COPY_BUFFER_BYTES = 8 * 2**20
_MAX_NAME_LENGTH = 200


def plan_landing(files: DataFrame) -> DataFrame:
    """Return the files to land in the raw zone, with their ``zone_folder`` and ``zone_path``.

    Target file names include a hash of the source path, so files with the same name never
    collide and reruns write to the same path.
    """
    file_name = path_basename("file_path")
    region = extract_csv_region()
    folder = F.when(
        region.isNotNull(),
        F.concat(F.lit(f"{STATISTICS_FOLDER}/region="), region, F.lit("/")),
    ).when(file_name.endswith(".json"), f"{CATEGORY_FOLDER}/")

    path_hash = F.sha2("file_path", 256).substr(1, 32)
    charset = F.regexp_replace("charset_name", r"[^\w-]", "_")
    charset_suffix = F.when(
        ~charset.rlike("(?i)^utf-?8$"), F.concat(F.lit(CHARSET_MARKER), charset)
    )
    # JSON documents keep their name, which identifies the country, and are hashed into 16 folders.
    sanitized_name = F.right(
        F.regexp_replace(file_name, r"[^\w.-]", "-"), F.lit(_MAX_NAME_LENGTH)
    )
    relative_path = F.when(
        region.isNotNull(), F.concat_ws("", path_hash, charset_suffix, F.lit(".csv"))
    ).otherwise(
        F.format_string("%s/%s.%s", path_hash.substr(1, 1), path_hash, sanitized_name)
    )
    plan_df = files.withColumns(
        {"zone_folder": folder, "zone_path": F.concat(folder, relative_path)}
    )
    return plan_df.filter(F.col("zone_folder").isNotNull())


def land_files(files: DataFrame, raw_zone: str) -> DataFrame:
    """Copy regional CSV files and category documents into the raw zone.

    ``files`` must have ``file_path``, ``charset_name`` and either ``source_uri`` or ``content``.
    The returned report is lazy: sizes and checksums of the copies are computed on evaluation.
    """
    zone = Folder(files.sparkSession, raw_zone)
    for folder in (STATISTICS_FOLDER, CATEGORY_FOLDER):
        zone.child(folder).create()
    zone_uri = F.lit(zone.escaped_uri)
    plan_df = plan_landing(files).withColumn(
        "target", F.concat_ws("/", zone_uri, "zone_path")
    )
    source_column = "source_uri" if "source_uri" in files.columns else "content"
    files_to_copy = spread(plan_df.select("target", source_column), "target")
    with limit_python_batch_size(files.sparkSession):
        files_to_copy.mapInArrow(_copy_files, "target string").count()

    file_stats_udf = F.arrow_udf(_measure_files, "size_bytes bigint, sha256 string")
    report_df = plan_df.select(
        "file_path", "zone_folder", file_stats_udf("target").alias("landed")
    )
    return report_df.select("file_path", "zone_folder", "landed.*")


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for target, source in zip(*batch.columns):
            with open_file(source.as_py() or b"") as src, new_file(
                target.as_py()
            ) as dst:
                shutil.copyfileobj(src, dst, _COPY_BUFFER_BYTES)
        yield batch.select(["target"])


def _measure_files(uris: pa.Array) -> pa.Array:
    sizes, digests = [], []
    for uri in uris.to_pylist():
        with open_file(uri) as landed_file:
            sizes.append(landed_file.size())
            digests.append(hashlib.file_digest(landed_file, "sha256").hexdigest())
    return pa.StructArray.from_arrays([sizes, digests], ["size_bytes", "sha256"])


def land_json_lines(lines: DataFrame, path: str) -> None:
    """Append a JSON Lines feed to ``path`` as text files, preserving its region partitions."""
    # Replacing newlines with tabs preserves validity: JSON allows both in the same positions.
    single_line = F.replace("json_text", F.lit("\n"), F.lit("\t"))
    output_df = lines.select(
        single_line.alias("value"), extract_partition_region().alias("region")
    )
    output_df.write.mode("append").partitionBy("region").text(path)


def land_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloads and report the size and SHA-256 of every landed file."""
    return land_files(
        read_input(spark, data_dir, "download_files"), Lake.scratch(spark).raw_zone
    )
