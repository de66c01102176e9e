"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the columns returned by `row_key`.
ROW_KEY = ["id_hash", "text_hash"]


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    # Splitting on a single literal character is several times faster than matching each word.
    return F.array_remove(
        F.split(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r]", " "), " "), ""
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def row_key() -> list[Column]:
    """Return a composite key that identifies a document even if its id is null or duplicated.

    Only duplicate rows share a key. Hashing a 64-bit id is one-to-one, so distinct ids cannot collide.
    """
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_name, struct_column)
    return struct_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_by_row_key(
    docs: DataFrame, lookup_df: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left join `column` from `lookup_df` on `row_key`. Return the result and the added column's unique name."""
    output_name = unique_column_name(docs, column)
    keyed_df = docs.select(F.struct("*").alias("document"), *row_key())
    return (
        keyed_df.join(lookup_df, ROW_KEY, "left").select(
            "document.*", F.col(column).alias(output_name)
        ),
        output_name,
    )
