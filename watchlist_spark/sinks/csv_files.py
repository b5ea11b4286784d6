"""Writer for unified CSV: UTF-8 with a header, standard quoting and empty fields for missing values."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from watchlist_spark.storage import FileSystem, replacing

# By default, Spark escapes quotes with a backslash, trims whitespace and writes "" for empty strings.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

# Multiline CSV is not splittable, so each part file is read by a single task.
ROWS_PER_PART = 1_000_000


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    partition_by: tuple[str, ...] = (),
) -> int:
    """Atomically write CSV part files to ``path``, with a subdirectory per partition value.

    With ``single_file``, write one plain file at ``path``, or one part file per partition. Each file is
    written by a single task, so use this only for small outputs. Returns the number of rows written.
    """
    spark = df.sparkSession
    observation = Observation()
    if single_file:
        df = df.repartition(*partition_by) if partition_by else df.repartition(1)
    writer = df.observe(observation, expr("count(*) AS rows")).write.partitionBy(
        *partition_by
    )
    writer = writer.options(
        **WRITE_OPTIONS, maxRecordsPerFile=0 if single_file else ROWS_PER_PART
    )
    with replacing(spark, path) as staging_path:
        if single_file and not partition_by:
            fs = FileSystem(spark, staging_path)
            parts_dir = f"{staging_path}-parts"
            writer.csv(parts_dir)
            (part_file,) = (
                name for name in fs.names(parts_dir) if name.startswith("part-")
            )
            fs.rename(f"{parts_dir}/{part_file}", staging_path)
        else:
            writer.csv(staging_path)
    return observation.get.get("rows", 0)
