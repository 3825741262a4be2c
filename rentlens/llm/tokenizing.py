"""Tokenize whole texts into token ids using a ``tokenizers`` vocabulary file."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rentlens.llm import ragged, texts
from rentlens.llm.tasks import Batches, rebatch_by_text_bytes

# Token ids are serialized as bytes of this dtype and can be read with ``numpy.frombuffer``.
TOKEN_DTYPE = np.dtype("<u4")

# Maximum size of the broadcast vocabulary file.
MAX_VOCABULARY_BYTES = 2**26
# Per-worker memory budget for caching the token ids of words.
CACHE_BYTES = 48 * 2**20

_SHARD_BYTES = 2**22
_WORDS_PER_CALL = 2000
_PROBE_TEXT = (
    " It's  two\twords,\r\nor 3.14 (Été ΟΔΟΣ) a\vb\fc\rd\ne 漢字 \u0301x ... end. "
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-text token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Read and broadcast a ``tokenizer.json``. The file only needs to exist on the driver."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")), end_id)

    def largest_id(self) -> int:
        return max(self.end_id, _get_encoder(self.definition.value).largest_id)

    def encode(self, batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's ``doc_id`` and tokenized ``text`` in order, with ``end_id`` appended."""
        for shard in rebatch_by_text_bytes(batches, _SHARD_BYTES):
            ids, bounds = _get_encoder(self.definition.value).encode(shard["text"])
            terminated_ids = np.insert(ids, bounds[1:], self.end_id)
            split_indices = (bounds + np.arange(len(bounds)))[1:-1]
            yield from zip(
                shard["doc_id"].to_pylist(),
                np.split(terminated_ids, split_indices),
                strict=True,
            )


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    Many tokenizers discard whitespace and tokenize each word independently. For those, each word
    is encoded once and cached, which is several times faster. A probe text checks whether the
    tokenizer behaves this way; if not, every text is encoded as a whole.
    """

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self._forget()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT.join(["", *added_tokens, ""])])
        self.by_word = np.array_equal(
            self._word_by_word(probe)[0], self._text_by_text(probe)[0]
        )

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return self._word_by_word(batch) if self.by_word else self._text_by_text(batch)

    def _text_by_text(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
            )
            for text in batch.to_pylist()
        ]
        return np.concatenate(encoded), ragged.lengths_to_bounds(
            [len(ids) for ids in encoded]
        )

    def _word_by_word(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = texts.split(batch)
        word_codes, unique_words = texts.factorize(words)
        cache_indices = self._remember(unique_words)
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[word_codes]
        ids = self._ids[ragged.concat_ranges(starts[word_codes], lengths)]
        return ids, ragged.lengths_to_bounds(lengths)[bounds]

    def _remember(self, unique_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > self._memo_bytes
        ):
            self._forget()
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids = [self._ids]
        lengths = [np.diff(self._bounds)]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            words = (
                new_words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, TOKEN_DTYPE))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(words))
            )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._bounds = np.concatenate(ids), ragged.lengths_to_bounds(
            np.concatenate(lengths)
        )
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, TOKEN_DTYPE), np.zeros(1, np.int64)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return a cached encoder. Spark reuses Python workers, so tasks share its word cache."""
    return Encoder(definition)
