"""Loading an export that arrives as delimited text instead of Parquet.

Good records replace the landed tables; broken ones go to a reject table with the file
they came from, so that one bad line never stops a load or vanishes unseen.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hydromart.plans.warehouse import Warehouse

#: Name of the landed table that holds the broken records of the last load.
REJECTS = "rejected_record"
RECORD = "_record"
#: Stands for an unquoted empty field while records are parsed; no text holds this character.
NOTHING = "\uffff"


def read_text_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The records under ``folder``, and in column ``_record`` the text of the broken ones.

    Files begin with a header line.  Commas separate fields; texts stand in double quotes,
    with inner quotes doubled, and may hold commas and line breaks.  An empty field is
    null, a quoted empty one an empty text.  A record is broken if it has too few or too
    many fields, or a value that does not fit its column's type.
    """
    return (spark.read.schema(StructType([*schema.fields, StructField(RECORD, StringType())]))
            .options(header=True, multiLine=True, lineSep="\n", escape='"', mode="PERMISSIVE", columnPruning=False,
                     columnNameOfCorruptRecord=RECORD, nullValue=NOTHING, maxCharsPerColumn=-1)
            .csv(folder))


def load_text_export(warehouse: Warehouse, folders: Mapping[str, str], schemas: Mapping[str, StructType]) -> DataFrame:
    """Replace a landed table for each folder, all in one change; ``table_name, loaded_rows, rejected_rows``.

    Records are counted while they are written.  Only a table that has broken records is
    read again, to copy those to the landed table ``rejected_record`` (``table_name,
    file_name, parsed, record``), which each load replaces whole; ``parsed`` has the fields
    that could be read, as JSON.
    """
    spark = warehouse.spark
    broken = F.col(RECORD).isNotNull()
    read = {name: read_text_table(spark, folder, schemas[name]) for name, folder in folders.items()}
    seen = {name: Observation() for name in folders}
    paths = {name: warehouse.new_folder("landed", name) for name in [*folders, REJECTS]}
    for name, rows in read.items():
        (rows.observe(seen[name], F.count_if(~broken).alias("loaded"), F.count_if(broken).alias("rejected"))
         .where(~broken).drop(RECORD).write.parquet(paths[name]))
    counts = [(name, seen[name].get["loaded"], seen[name].get["rejected"]) for name in folders]
    none = spark.createDataFrame([], "table_name string, file_name string, parsed string, record string")
    rejects = [read[name].where(broken).select(
        F.lit(name).alias("table_name"), F.col("_metadata.file_path").alias("file_name"),
        # Spark checks the types of those columns only that are asked for, so all are
        F.to_json(F.struct(*schemas[name].names)).alias("parsed"), F.col(RECORD).alias("record"))
        for name, _, rejected in counts if rejected]
    reduce(DataFrame.unionByName, rejects, none).write.parquet(paths[REJECTS])
    warehouse.switch_landed(paths)
    return spark.createDataFrame(counts, "table_name string, loaded_rows long, rejected_rows long")
