"""Count tokens per document, to budget a training mix and to find documents that exceed a context window.

Counts match the tokenizers library with no added BOS or EOS tokens, truncation or padding. Each task counts its own
rows, so no shuffle is needed.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.llm import arrays
from matside.llm.byte_pairs import BytePairModel

# The context window, in tokens, of the models that use the standard vocabulary.
CONTEXT_TOKENS = 1_024

# BPE merges run once per distinct pre-token in a block, so larger blocks do less work but need more memory.
_BLOCK_BYTES = 4 * arrays.MIB


def _count_block_tokens(
    model: BytePairModel, texts: pa.Array, special_tokens: tuple[str, ...]
) -> np.ndarray:
    if not special_tokens:
        return model.count(texts)
    special_token_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    segments = pc.split_pattern_regex(texts.fill_null(""), special_token_pattern)
    sizes = arrays.list_sizes(segments)
    return (
        arrays.segment_sums(
            model.count(segments.flatten()), arrays.sizes_to_offsets(sizes)
        )
        + sizes
        - 1
    )


def token_count(
    text: Column, model: BytePairModel, match_special_tokens: bool = True
) -> Column:
    """Return the untruncated token count of each text as a bigint, or 0 for a null or empty text.

    Each special token string counts as one token, unless ``match_special_tokens`` is false. Invalid UTF-8 bytes are
    treated as U+FFFD.
    """
    special_tokens = model.special_tokens if match_special_tokens else ()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = arrays.block_slices(texts, _BLOCK_BYTES)
            yield pa.array(
                np.concatenate(
                    [
                        _count_block_tokens(model, texts[rows], special_tokens)
                        for rows in blocks
                    ]
                )
            )

    return count(F.make_valid_utf8(text))


def count_tokens(
    docs: DataFrame, model: BytePairModel, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag for every input row.

    A null text is treated as empty, and a text with exactly ``limit`` tokens is not flagged. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input returns an empty result. A very long text is counted
    in a single task, which needs about 10 bytes of memory per byte of prose, or 60 for a run of one repeated letter.
    """
    text = F.coalesce("text", F.lit(""))
    size_columns = F.octet_length(text).cast("long").alias("n_bytes"), token_count(
        text, model
    ).alias("n_tokens")
    return docs.select("doc_id", *size_columns).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
