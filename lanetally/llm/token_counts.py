"""Count the tokens in each document."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetally.llm.encoding import TokenizerFile, encoder_for
from lanetally.llm.tasks import make_text_udf, sanitize_text_column


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for the full text, without a shuffle.

    ``tokenizer_path`` points to a .json or .model file. Texts are encoded in batches of similar
    byte size, with long texts split across batches, and only the counts are returned to Spark. No
    special tokens are added; special-token strings within a text are left to the tokenizer.

    Null text is treated as empty and has no tokens. Duplicate rows are counted independently.
    Existing columns with these names are overwritten, and empty input produces empty output.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder_for(tokenizer_file).lengths(texts))

    count_udf = make_text_udf(documents.sparkSession, count_batch_tokens, "long")
    return documents.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text_column()).cast("long"),
            "n_tokens": count_udf(sanitize_text_column()),
        }
    )
