"""Schemas and readers for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank import files
from playrank.session import task_slots

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # Raw web pages.
    "pages": "page_id long, url string, html string",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id long, quality int, toxic int",
    # Evaluation items that must not leak into the training data. The files may lack the `answer` column.
    "benchmark": "item_id long, text string, answer string",
}

# Grades returned by `read_quality_grades`.
JUNK, SOUND, SOUND_AND_CLEAN = range(3)

# A table below this size, in fewer files than there are task slots, would leave most slots idle.
_SMALL_TABLE_BYTES = 64 * 2**20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it across all task slots if it is small."""
    df = read_table(spark, input_dir, name)
    n_slots = task_slots(spark)
    if (
        files.get_total_bytes(spark, f"{input_dir}/{name}.parquet") < _SMALL_TABLE_BYTES
        and len(df.inputFiles()) < n_slots
    ):
        return df.repartition(n_slots, df.columns[0])
    return df


def read_quality_grades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the labels as `doc_id, grade`. From worst to best: low quality, good but toxic, good and non-toxic."""
    toxicity_grade = F.when(F.col("toxic") > 0, SOUND).otherwise(SOUND_AND_CLEAN)
    grade = F.when(F.col("quality") <= 0, JUNK).when(
        F.col("quality") > 0, toxicity_grade
    )
    return read_table(spark, input_dir, "labels").select("doc_id", grade.alias("grade"))
