"""Text encoder that caches token ids per pre-tokenized piece and calls the tokenizers library only on cache misses."""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthlog.llm.pieces import BYTE_TO_UNICODE, TEXT_END, PreTokenizer

MAX_REMEMBERED_PIECES = 200_000

_PIECES_PER_WORD = 32


class Encoder:
    """Encodes each text to the same ids as the tokenizers library without added tokens, followed by `end_id`."""

    def __init__(self, tokenizer_json: str, end_id: int):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._splitter = PreTokenizer(list(special_tokens))
        self._model = tokenizer.model
        self._separator_id = tokenizer.token_to_id(_to_byte_level_string(TEXT_END))
        self._n_fixed = len(special_tokens) + 1
        self._pieces = pa.array(
            [TEXT_END, *map(str.encode, special_tokens)], pa.large_binary()
        )
        self._ids = pa.array(
            [[token_id] for token_id in (end_id, *special_tokens.values())],
            pa.large_list(pa.uint32()),
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        ids = []
        token_offsets = np.zeros(len(texts) + 1, np.int64)
        for pieces, piece_offsets in self._splitter.split(texts.to_pylist()):
            encoded = self._look_up(pieces.dictionary).take(pieces.indices)
            ids.append(encoded.values.to_numpy())
            token_offsets += encoded.offsets.to_numpy()[piece_offsets]
        return np.split(np.concatenate(ids), token_offsets[1:-1])

    def _look_up(self, distinct_pieces: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Return each piece's token ids and update the LRU cache. Special tokens and `TEXT_END` are never evicted."""
        cache_indices = (
            pc.index_in(distinct_pieces, self._pieces).fill_null(-1).to_numpy().copy()
        )
        cache_misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        pieces = pa.concat_arrays([self._pieces, cache_misses])
        ids = pa.concat_arrays([self._ids, self._merge(cache_misses)])
        is_evictable = np.arange(len(pieces)) >= self._n_fixed
        is_evictable[cache_indices] = False
        retained_indices = np.argsort(is_evictable, kind="stable")[
            : self._n_fixed + MAX_REMEMBERED_PIECES
        ]
        self._pieces, self._ids = pieces.take(retained_indices), ids.take(
            retained_indices
        )
        return ids.take(cache_indices)

    def _merge(self, pieces: pa.LargeBinaryArray) -> pa.LargeListArray:
        # `TEXT_END` never occurs in UTF-8, so no BPE merge includes it and pieces delimited by it can be passed as one word.
        batches = batched(pieces.to_numpy(zero_copy_only=False), _PIECES_PER_WORD)
        words = (
            _to_byte_level_string(TEXT_END.join(batch) + TEXT_END) for batch in batches
        )
        ids = np.array(
            [token.id for word in words for token in self._model.tokenize(word)],
            np.uint32,
        )
        separators = np.flatnonzero(ids == self._separator_id)
        if len(separators) != len(pieces):
            raise ValueError("the tokenizer merges bytes that are not UTF-8")
        offsets = np.append(0, separators - np.arange(len(separators)))
        return pa.LargeListArray.from_arrays(offsets, np.delete(ids, separators))


def _to_byte_level_string(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_TO_UNICODE)
