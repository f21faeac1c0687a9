"""Encode text to token ids and decode it back, within the scan stage and without a shuffle."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.byte_pairs import ByteBpe
from tallyhouse.llm.rows import column, clean_text


def load_tokenizer(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> ByteBpe:
    """Load a tokenizer from ``directory`` or ``$TOKENIZER_DIR``; only the driver needs access."""
    return ByteBpe(Path(directory or os.environ["TOKENIZER_DIR"], name))


def with_tokens(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation; null or empty text yields no tokens.

    With ``round_trip``, also decode the ids into a ``decoded`` column in the same pass.
    All rows are preserved, and identical texts get identical ids.
    """
    text = clean_text(text_column)
    if not round_trip:
        return docs.withColumn(
            "token_ids", map_texts(text, tokenizer.encode, "array<int>")
        )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    result = map_texts(text, encode_and_decode, "ids array<int>, decoded string")
    return docs.withColumns({"token_ids": result["ids"], "decoded": result["decoded"]})


def with_decoded(
    df: DataFrame, tokenizer: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode an array of token ids into a ``decoded`` column, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and an incomplete
    UTF-8 sequence decodes to U+FFFD.
    """

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return df.withColumn("decoded", decode_ids(column(ids_column)))
