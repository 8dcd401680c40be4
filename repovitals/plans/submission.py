"""Export predictions as a CSV submission that follows a template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.sources.csv import read_csv, write_csv, write_csv_file
from repovitals.sources.schemas import EXPORT_SCHEMAS
from repovitals.sources.storage import recover_output

SUBMISSION_DIR = "submission"


def fill_template(template: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join predictions to the template on ``repo_id``; ``pred`` is null for unmatched ids."""
    joined_df = template.drop("pred").join(
        predictions.select("repo_id", "pred"), "repo_id", "left"
    )
    return joined_df.select(template.columns)


def write_submission(
    template: DataFrame, predictions: DataFrame, output: str, single_file: bool = False
) -> None:
    """Write the filled template to ``output/submission``, overwriting any existing submission.

    Each task writes its own file with a header. With ``single_file``, the part files are merged
    into one, preserving the template's row order if the template is also a single file.
    """
    if single_file:
        indexed_df = template.withColumn("_line", F.monotonically_increasing_id())
        write_csv_file(
            fill_template(indexed_df, predictions), output, SUBMISSION_DIR, ["_line"]
        )
    else:
        write_csv(fill_template(template, predictions), output, SUBMISSION_DIR)


def read_submission(spark: SparkSession, output: str) -> DataFrame:
    """Read the submission written by :func:`write_submission`."""
    submission_path = recover_output(spark, f"{output}/{SUBMISSION_DIR}")
    return read_csv(spark, submission_path, EXPORT_SCHEMAS["submission_template"])
