"""Convert sets to MLlib vectors entirely within the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from twinprint.settings import FINGERPRINT_WIDTH
from twinprint.sources.scratch import materialize

# A sparse binary vector in the struct layout that MLlib uses for Parquet.
VECTOR_STRUCT_EXPR = f"""named_struct(
    'type', tinyint(0), 'size', {FINGERPRINT_WIDTH}, 'indices', bits, 'values', array_repeat(1D, size(bits))
)"""


def with_features(molecules: DataFrame) -> DataFrame:
    """Materialize the molecules to a scratch table, adding ``bits`` as a sparse ``features`` vector.

    The vectors are written as plain structs and read back as vectors, which avoids a UDF.
    """
    schema = StructType([*molecules.schema, StructField("features", VectorUDT())])
    return materialize(
        molecules.withColumn("features", expr(VECTOR_STRUCT_EXPR)), read_as=schema
    )
