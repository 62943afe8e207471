"""Count greedy longest-match subword tokens in linear time, without materialising the tokens.

The vocabulary is stored as a trie. On a mismatch, a failure link gives the number of tokens completed so
far and the node from which to resume matching, so no byte is read twice. See Song et al., "Fast
WordPiece Tokenization", EMNLP 2021.

Tokens are byte strings. Word-initial tokens start with a space, so each word is matched with a leading space.
"""

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.errors import MissingDataError
from ridelake.llm import documents
from ridelake.llm.arrays import lengths_to_offsets, segment_sums, slice_batches

_ROOT, _NOWHERE = 0, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class PieceCounter:
    """Token counter backed by a trie with failure links. Empty and duplicate vocabulary entries are ignored."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self._children: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(token) for token in vocabulary}
        self._failure, self._popped = [_NOWHERE] * len(self._children), [0] * len(
            self._children
        )
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                queue.append(node)
                link = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._inherited_link(parent, byte)
                )
                self._failure[node], self._popped[node] = link

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word, or 0 if greedy matching cannot tokenize all of it."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, n_tokens = _ROOT, 0
        for byte in b" " + word:
            while (child := children[node].get(byte)) is None:
                node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _ROOT:
            node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
        return n_tokens if node == _ROOT else 0

    def _insert(self, token: bytes) -> int:
        node = _ROOT
        for byte in token:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _inherited_link(self, parent: int, byte: int) -> tuple[int, int]:
        node = self._failure[parent]
        n_tokens = self._popped[parent]
        while node != _NOWHERE and byte not in self._children[node]:
            node, n_tokens = self._failure[node], n_tokens + self._popped[node]
        return (
            (_NOWHERE, 0)
            if node == _NOWHERE
            else (self._children[node][byte], n_tokens)
        )


def read_pieces(filename: str, vocab_dir: str | None = None) -> list[bytes]:
    """Read the tokens from a local vocabulary file in ``vocab_dir``, which defaults to ``$TOKENIZER_DIR``.

    A ``.tiktoken`` file has a Base64-encoded token and its rank on each line. Any other file is read as a
    WordPiece vocabulary, with one token per line and a ``##`` prefix on continuation tokens.
    """
    path = Path(vocab_dir or os.environ.get("TOKENIZER_DIR", ""), filename)
    if not path.is_file():
        raise MissingDataError(
            f"no vocabulary at {path}; name its folder or set TOKENIZER_DIR"
        )
    lines = [line.split()[0] for line in path.read_bytes().splitlines() if line.strip()]
    if path.suffix == ".tiktoken":
        return [base64.b64decode(line) for line in lines]
    return [line[2:] if line.startswith(b"##") else b" " + line for line in lines]


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, computed over each document's full text.

    Words are split on ASCII whitespace, which adds no tokens. There is no limit on word length. A word that
    cannot be tokenized counts as one unknown token. All three counts are 0 for null or empty text.
    Duplicate rows are preserved, empty input gives empty output, and existing output columns are overwritten.
    """

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_count = lru_cache(1 << 18)(counter.count)

        def count_chunk(texts: pa.Array) -> pa.Array:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
            token_counts = np.fromiter(
                map(cached_count, words.dictionary.to_pylist()), np.int64
            )
            # Leading or trailing whitespace produces an empty word.
            non_empty = pc.binary_length(words.dictionary).to_numpy() > 0
            word_stats = np.column_stack(
                [
                    non_empty,
                    non_empty * np.maximum(token_counts, 1),
                    non_empty & (token_counts == 0),
                ]
            )
            sums = segment_sums(
                word_stats.take(words.indices, axis=0),
                lengths_to_offsets(word_lists.value_lengths()),
            )
            return pa.StructArray.from_arrays(list(sums.T), _COUNT_COLUMNS)

        for texts in batches:
            chunks = slice_batches([pa.record_batch({"text": texts})], 4 << 20)
            yield pa.concat_arrays([count_chunk(chunk["text"]) for chunk in chunks])

    counts = F.arrow_udf(
        count_batches, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    )(documents.text())
    return docs.withColumns({name: counts[name] for name in _COUNT_COLUMNS})
