"""Join per-document results back to a corpus, regardless of its ids and other columns.

The join key combines `doc_id` with a hash of the text. Rows with null or duplicate ids therefore
still get the result for their own text, and the join never fans out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from tallyhouse.operators.joins import lookup_join


def document_key() -> Column:
    """Build the `document` join key. It is never null and sorts by `doc_id`, null ids last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("document")


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all columns of `df` in a `row` struct and add `columns` without name collisions."""
    return df.select(struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Undo `pack_rows`, appending `extra_columns` and dropping existing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected_docs` on the `document` key."""
    keyed_docs = pack_rows(docs, document_key())
    return unpack_rows(
        lookup_join(keyed_docs, rejected_docs.select("document"), ["document"], "anti")
    )
