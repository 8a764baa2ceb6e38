"""What the text operators share: words, per-text columns and kept intermediate tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from parity.sources.storage import checkpoint_root

# Lower-cases A-Z, keeps digits, letters and every byte beyond ASCII, blanks the rest.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return text.translate(_PLAIN).split()


_TYPES = {
    "long": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "binary": T.BinaryType(), "longs": T.ArrayType(T.LongType()),
    "strings": T.ArrayType(T.StringType()), "ints": T.ArrayType(T.IntegerType()), "words": T.ArrayType(T.BinaryType()),
}


def batch_column(make: Callable[[], Callable], schema: str, raw: bool = False) -> Callable[..., Column]:
    """A column function that gives each text a struct of ``schema``, worked out batch by batch.

    ``make`` runs once per batch and returns the function for a batch; it
    caches what is costly to build.  That function gets the list of texts
    (``str``, or UTF-8 ``bytes`` with ``raw``) and one list for each further
    column, and returns one tuple per text.  A NULL text counts as an empty
    one.  The column is declared non-deterministic so that the planner never
    evaluates it twice.
    """
    fields = [field.split() for field in schema.split(",")]
    returned = T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in fields])
    kind = to_arrow_type(returned)

    def evaluate(*columns: pa.Array) -> pa.Array:
        empty = b"" if raw else ""
        texts = (columns[0].cast(pa.binary()) if raw else columns[0]).to_pylist()
        rows = make()([t or empty for t in texts], *(c.to_pylist() for c in columns[1:]))
        return pa.array(rows, kind)

    return F.arrow_udf(evaluate, returned).asNondeterministic()


def text_column(make: Callable[[], Callable], schema: str, raw: bool = False) -> Callable[..., Column]:
    """As ``batch_column``, with a function for one text and the values beside it."""
    return batch_column(lambda: lambda *lists: list(map(make(), *lists)), schema, raw)


def unused(table: DataFrame, name: str) -> str:
    """A column name close to ``name`` that the table does not have."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name += "_"
    return name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def keep(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared checkpoint folder and read back.

    Cuts the lineage: later steps read files that every executor sees, so a
    lost executor costs a re-read, and values such as row numbers stay fixed.
    Each call writes to a folder of its own.
    """
    spark = table.sparkSession
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
