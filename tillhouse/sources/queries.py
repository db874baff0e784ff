"""Reports on landing files, built from the table of raw file lines."""

from pyspark.sql import DataFrame, SparkSession
from tillhouse.sources.inputs import LANDING_LINES, UPLOAD_LINES, read_input
