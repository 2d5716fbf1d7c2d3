"""Read the labelled parent and child CSV exports into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinseg.domain import CHILDREN, PARENTS, Population
from kinseg.operators.relational import union_all
from kinseg.sources.exports import read_csvs_by_name
from kinseg.sources.schemas import SCHEMAS

# Default base names of the exports.
PARENT_EXPORT = "parents_labelled.csv"
CHILD_EXPORT = "child_labelled.csv"


def read_training_sets(
    spark: SparkSession, folder: str, file_names: dict[Population, str]
) -> dict[Population, DataFrame]:
    """Read each population's labelled dataset, searching ``folder`` recursively for the given base name."""
    schemas = {
        name: SCHEMAS[population.labelled_table]
        for population, name in file_names.items()
    }
    exports = read_csvs_by_name(spark, folder, schemas)
    return {population: exports[name] for population, name in file_names.items()}


def labelled_exports(
    spark: SparkSession,
    source: str,
    parent_file: str = PARENT_EXPORT,
    child_file: str = CHILD_EXPORT,
) -> DataFrame:
    """Union the labelled parent and child exports under the ``source`` folder, tagging each row with its file name.

    Fails if an export is missing, matches more than one file, or lacks a column declared in its schema.
    """
    file_names = {PARENTS: parent_file, CHILDREN: child_file}
    records = union_all(
        df.withColumns(
            {
                "file_name": lit(file_names[population]),
                "customer_id": col(population.id_column),
            }
        )
        for population, df in read_training_sets(spark, source, file_names).items()
    )
    features = dict.fromkeys((*PARENTS.features, *CHILDREN.features))
    return records.select("file_name", "row_id", "customer_id", *features, "cluster")
