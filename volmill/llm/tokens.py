"""Tokenize whole documents using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructType
from tokenizers import AddedToken, Tokenizer

from volmill.llm.arrays import (
    binary_column,
    byte_view,
    lengths_to_offsets,
    slice_batches,
)

SLICE_BYTES = 8 << 20
MAX_CACHED_WORDS = 1 << 20
WORDS_PER_CALL = 512
PLAIN_WORD = (
    r"(?s)^(?:(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)|(?P<other>.*))$"
)
# Encodes differently word by word if the tokenizer is sensitive to whitespace, case or trailing punctuation.
PROBE_TEXT = " It's  a\tProbe,\r\n\nOF 12 words:\x0b\x0c" + " ".join(
    f"Ab{chr(code)}" for code in range(33, 256)
)


class TextEncoder:
    """Encoder that runs the tokenizer on each full text."""

    def __init__(self, definition: str, dtype: type):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into one binary value."""
        return pa.array(
            [np.array(self._ids(text.as_py()), self.dtype).tobytes() for text in texts],
            pa.binary(),
        )


class WordEncoder(TextEncoder):
    """Encoder that caches token ids per distinct word, for tokenizers that ignore case and whitespace.

    Produces the same ids as ``TextEncoder``, about ten times faster because words repeat so often.
    """

    def __init__(self, definition: str, dtype: type):
        super().__init__(definition, dtype)
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.binary())

    def _learn(self, words: pa.Array) -> None:
        """Encode new words in batches, using a newline token as the delimiter, and add them to the cache."""
        batch_texts = (
            "\n".join([*batch, ""])
            for batch in batched(words.to_pylist(), WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batch_texts)), np.uint32)
        is_delimiter = ids == self.tokenizer.token_to_id("\n")
        offsets = lengths_to_offsets(
            np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        )
        self.words = pa.concat_arrays([self.words, words])
        self.word_ids = pa.concat_arrays(
            [
                self.word_ids,
                binary_column(ids[~is_delimiter].astype(self.dtype), offsets),
            ]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to be cached first, so evict the newest entries.
        self.words, self.word_ids = (
            self.words[:MAX_CACHED_WORDS],
            self.word_ids[:MAX_CACHED_WORDS],
        )
        n_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        self._learn(encoded.dictionary[n_cached:])
        return self.word_ids.take(encoded.indices[n_cached:])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into one binary value."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        letters, punctuation, other = pc.extract_regex(
            words.dictionary, PLAIN_WORD
        ).flatten()
        part_ids = self._look_up(
            pa.concat_arrays(
                [
                    pc.utf8_lower(letters),
                    pc.binary_join_element_wise(punctuation, other, ""),
                ]
            )
        )
        word_ids = pc.binary_join_element_wise(
            part_ids[: len(letters)], part_ids[len(letters) :], b""
        )
        data, offsets = byte_view(word_ids.take(words.indices))
        return binary_column(data, offsets[word_lists.offsets.to_numpy()])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, its end-of-document token id, and the smallest dtype that fits all ids."""

    definition: str
    end_id: int
    dtype: type
    is_by_word: bool

    @classmethod
    def load(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer file. The file only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        probe = pa.array([PROBE_TEXT])
        text_encoder = TextEncoder(definition, np.uint32)
        word_encoder = WordEncoder(definition, np.uint32)
        max_id = max(end_id, *text_encoder.tokenizer.get_vocab().values())
        is_by_word = text_encoder.encode(probe).equals(word_encoder.encode(probe))
        return cls(
            definition, end_id, np.uint16 if max_id < 2**16 else np.uint32, is_by_word
        )


def tokenize(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``text`` column, which must be valid and non-null, with ``ids`` and ``n_tokens``.

    ``ids`` contains the token ids followed by the end-of-document id, packed in the vocabulary's dtype.
    """
    # Python workers keep broadcast values between tasks, so storing the encoder here preserves its word cache.
    worker_state = df.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    encoder_cls = WordEncoder if vocabulary.is_by_word else TextEncoder
    dtype = vocabulary.dtype
    end_id_bytes = dtype(vocabulary.end_id).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = encoder_cls(
                worker_state.value["definition"], dtype
            )
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids = pc.binary_join_element_wise(
                worker_state.value["encoder"].encode(batch["text"]), end_id_bytes, b""
            )
            n_tokens = pa.array(np.diff(byte_view(ids)[1]) // len(end_id_bytes))
            yield batch.drop_columns("text").append_column("ids", ids).append_column(
                "n_tokens", n_tokens
            )
        # Release hash table memory, which the worker would otherwise retain while idle during later stages.
        pa.default_memory_pool().release_unused()

    schema = StructType([field for field in df.schema if field.name != "text"])
    return df.mapInArrow(
        encode_batches, schema.add("ids", BinaryType()).add("n_tokens", LongType())
    )
