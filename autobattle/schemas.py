"""Spark types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

UNIT = T.StructType(
    [
        T.StructField("character_id", T.StringType()),
        T.StructField("rarity", T.IntegerType()),
        T.StructField("tier", T.IntegerType()),
    ]
)
UNITS = T.ArrayType(UNIT)

BOARD = T.StructType(
    [
        T.StructField("placement", T.IntegerType()),
        T.StructField("units", UNITS),
    ]
)
BOARDS = T.ArrayType(BOARD)

# Units with their items, which may hold values of any type.
UNITS_WITH_ITEMS = T.ArrayType(T.StructType([*UNIT.fields, T.StructField("items", T.ArrayType(T.VariantType()))]))


def wrapped_document(units: T.ArrayType) -> T.StructType:
    """The fields of a match document that the jobs read, with its units as ``units``.

    Everything else in a document is skipped by the JSON reader without being
    materialised.  The document is wrapped with a trailing marker field: the
    reader reaches the marker only when the whole document is syntactically
    complete, while a value of the wrong type inside it only nulls that value.
    """
    participant = T.StructType(
        [
            T.StructField("puuid", T.StringType()),
            T.StructField("placement", T.IntegerType()),
            T.StructField("level", T.IntegerType()),
            T.StructField("augments", T.ArrayType(T.StringType())),
            T.StructField("units", units),
        ]
    )
    metadata = T.StructType(
        [
            T.StructField("match_id", T.StringType()),
            T.StructField("participants", T.ArrayType(T.StringType())),
        ]
    )
    info = T.StructType(
        [
            T.StructField("game_datetime", T.LongType()),
            T.StructField("game_version", T.StringType()),
            T.StructField("set_number", T.IntegerType()),
            T.StructField("participants", T.ArrayType(participant)),
        ]
    )
    document = T.StructType([T.StructField("metadata", metadata), T.StructField("info", info)])
    return T.StructType([T.StructField("doc", document), T.StructField("complete", T.IntegerType())])


WRAPPED_DOCUMENT = wrapped_document(UNITS)
