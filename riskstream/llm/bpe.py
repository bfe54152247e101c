"""BPE encoding with a lookup table of distinct words, and decoding with a table of token pieces.

Spark splits the texts into words, and each distinct word of the corpus is encoded once. Token ids
are mapped back to word positions in two ways. Frequent words, which would be hot join keys, use a
broadcast table of bounded size. All other words use a shuffle join and are aggregated per document.
To join with those, a document is shuffled as frequent-word indices, at under two bytes per word.
Words are indexed in short passages, so Arrow batches stay small even for long texts.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    count,
    floor,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from riskstream.llm.arrays import (
    to_list_array,
    flatten_binary,
    get_value_lengths,
    lengths_to_offsets,
    encode_varints,
    iter_chunk_slices,
    decode_varints,
)
from riskstream.llm.columns import (
    document_key,
    document_text,
    temp_column_name,
    with_lookup,
)
from riskstream.llm.staging import checkpoint_result, staging
from riskstream.llm.vocabulary import PASSAGE_PATTERN, WORD_PATTERN, Vocabulary

# Maximum byte length, and so token count, of a frequent word. This bounds the broadcast size.
_FREQUENT_WORD_BYTES = 24
_PORTION_WORDS = 2**19
_PORTION_PIECES = 2**20


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, n_frequent: int = 2**18
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, matching the tokenizer's output for the whole text.

    No special tokens are added, those present in a text get their own ids, and nothing is truncated
    or padded. A null or empty text has no ids. At most ``n_frequent`` words are broadcast; this
    limit affects only performance.
    """
    spark = docs.sparkSession
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    passages = regexp_extract_all("text", lit(PASSAGE_PATTERN), 0)
    texts = docs.select(document_key().alias("key"), document_text().alias("text"))
    words_df = texts.select("key", posexplode(words).alias("position", "word"))
    with staging(spark, "bpe", compression="zstd") as stage:
        word_table = stage(_encode_words(words_df.groupBy("word").count(), vocabulary))
        is_frequent = _frequent_word_filter(word_table, n_frequent)
        frequent = (
            word_table.filter(is_frequent).toArrow().sort_by([("count", "descending")])
        )
        rare_ids_df = checkpoint_result(
            words_df.join(
                broadcast(word_table.filter(is_frequent).select("word")), "word", "anti"
            )
            .join(word_table.filter(~is_frequent).select("word", "ids"), "word")
            .transform(_concat_by_position, "ids")
        )
    broadcast_words = spark.sparkContext.broadcast(frequent["word"].combine_chunks())
    broadcast_ids = spark.sparkContext.broadcast(
        _unpack_word_ids(frequent["ids"].combine_chunks())
    )

    @arrow_udf("binary")
    def index_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch, 4 * _PORTION_WORDS):
                yield _number_words(batch[chunk], broadcast_words.value)

    @arrow_udf("array<int>")
    def assemble_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for packed, rare_ids in batches:
            for chunk in iter_chunk_slices(packed, _PORTION_WORDS):
                yield _assemble_token_ids(
                    packed[chunk], rare_ids[chunk], broadcast_ids.value
                )

    indexed_df = (
        texts.select("key", posexplode(passages).alias("position", "text"))
        .select("key", "position", index_words(words).alias("numbers"))
        .transform(_concat_by_position, "numbers")
    )
    join_key = temp_column_name()
    return with_lookup(
        docs.withColumn(join_key, document_key()).drop("text"),
        col(join_key),
        indexed_df.join(rare_ids_df, "key", "left"),
        lambda matched: {"token_ids": assemble_ids(matched.numbers, matched.ids)},
    ).drop(join_key)


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8
    becomes U+FFFD. The id-to-piece table, bounded by the vocabulary size, is broadcast and applied
    to whole Arrow batches of ids. This preserves token order without a shuffle.

    The UDF returns the ids alongside the text. That makes decoding their only consumer, so Spark
    runs it in the Python worker that just encoded them instead of starting a second one per task.
    """
    id_to_piece = vocabulary.pieces()
    broadcast_pieces = encoded.sparkSession.sparkContext.broadcast(
        pa.record_batch(
            {
                "id": pa.array(list(id_to_piece), pa.int32()),
                "piece": list(id_to_piece.values()),
            }
        )
    )

    @arrow_udf(StructType([*encoded.select("token_ids").schema]).add("text", "string"))
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch, _PORTION_PIECES):
                fields = [
                    batch[chunk],
                    _decode_id_lists(batch[chunk], broadcast_pieces.value),
                ]
                yield pa.StructArray.from_arrays(fields, ["token_ids", "text"])

    temp_col = temp_column_name()
    fields = {field: col(temp_col)[field] for field in ("token_ids", "text")}
    return (
        encoded.withColumn(temp_col, decode_ids("token_ids"))
        .withColumns(fields)
        .drop(temp_col)
    )


def _encode_words(word_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each word's varint-encoded token ``ids``, offset by 1 and terminated by a 0."""
    definition = word_counts.sparkSession.sparkContext.broadcast(vocabulary.definition)

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_word_tokenizer(definition.value)
        for words in batches:
            encodings = (
                tokenizer.encode(word, add_special_tokens=False)
                for word in words.to_pylist()
            )
            ids = pa.array(
                [[*encoding.ids, -1] for encoding in encodings], pa.list_(pa.int32())
            )
            yield encode_varints(ids.flatten().to_numpy() + 1, get_value_lengths(ids))

    return word_counts.withColumn("ids", encode("word"))


def _load_word_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the word cache. Distinct words gain little from it, and it outlives its tokenizer,
    # so a reused worker would leak one cache per task.
    tokenizer.model._resize_cache(0)
    return tokenizer


def _frequent_word_filter(table: DataFrame, limit: int) -> Column:
    """Build a predicate for up to ``limit`` of the most frequent short words, using a histogram."""
    bucket = floor(8 * log2("count"))
    is_short = octet_length("word") <= _FREQUENT_WORD_BYTES
    histogram = (
        table.filter(is_short).groupBy(bucket).agg(F.max("count"), count("*")).collect()
    )
    for _, max_count, n_words in sorted(histogram, reverse=True):
        limit -= n_words
        if limit < 0:
            return is_short & (col("count") > max_count)
    return is_short


def _concat_by_position(parts: DataFrame, name: str) -> DataFrame:
    """Deduplicate parts and concatenate binary column ``name`` per ``key``, by ``position``."""
    ordered = sort_array(collect_set(struct("position", name)))[name]
    concatenated = array_join(ordered.cast("array<string>"), "").cast("binary")
    return parts.groupBy("key").agg(concatenated.alias(name))


def _number_words(texts: pa.ListArray, frequent: pa.Array) -> pa.Array:
    """Encode each text as varints of its words' 1-based indices in ``frequent``, or 0 if rare."""
    indices = pc.index_in(texts.flatten(), frequent).fill_null(-1).to_numpy() + 1
    return encode_varints(indices, get_value_lengths(texts))


def _unpack_word_ids(packed_words: pa.Array) -> pa.ListArray:
    values, _ = decode_varints(packed_words)
    ends = np.flatnonzero(values == 0)
    return to_list_array(
        np.append(0, ends - np.arange(len(ends))), values[values > 0] - 1
    )


def _assemble_token_ids(
    packed: pa.Array, rare_ids: pa.Array, frequent_ids: pa.ListArray
) -> pa.Array:
    """Expand each text's word indices to token ids, filling zero placeholders from ``rare_ids``."""
    indices, word_offsets = decode_varints(packed)
    is_rare = indices == 0
    indices[is_rare] = len(frequent_ids) + 1 + np.arange(np.count_nonzero(is_rare))
    ids_per_word = pa.concat_arrays([frequent_ids, _unpack_word_ids(rare_ids)]).take(
        indices - 1
    )
    return to_list_array(
        ids_per_word.offsets.to_numpy()[word_offsets], ids_per_word.values
    )


def _decode_id_lists(id_lists: pa.ListArray, pieces: pa.RecordBatch) -> pa.Array:
    """Decode each list of token ids to a string by concatenating its pieces."""
    matching_rows = pc.index_in(id_lists.flatten(), pieces["id"])
    data, piece_offsets = flatten_binary(pieces["piece"].take(matching_rows))
    bounds = pairwise(piece_offsets[lengths_to_offsets(get_value_lengths(id_lists))])
    return pa.array(
        [str(data[start:end], errors="replace") for start, end in bounds], pa.string()
    )
