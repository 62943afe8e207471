import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.errors import MissingDataError
from ridelake.llm import queries
from ridelake.llm.token_counts import PieceCounter, count_tokens, read_pieces
from tests.builders import collect_sorted
from tests.llm.corpus import (
    create_documents_df,
    read_stored_rows,
    with_conflicting_columns,
)


def count_tokens_greedy(vocabulary: set[bytes], word: bytes) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (n for n in range(len(remaining), 0, -1) if remaining[:n] in vocabulary), 0
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=400, deadline=None)
@given(
    *[st.sets(st.text("ab", min_size=1, max_size=5), max_size=12)] * 2,
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_count_matches_greedy_reference(
    initial_pieces, continuation_pieces, word
):
    vocabulary = {f" {piece}".encode() for piece in initial_pieces} | {
        piece.encode() for piece in continuation_pieces
    }
    assert PieceCounter(vocabulary).count(word.encode()) == count_tokens_greedy(
        vocabulary, word.encode()
    )


def test_counts_corpus_tokens_with_public_vocabulary(spark, small_data):
    vocabulary = set(read_pieces(queries.VOCABULARY))
    documents = [
        (doc_id, text.encode().split())
        for doc_id, text, *_ in read_stored_rows(small_data, "documents")
    ]
    expected = [
        (
            doc_id,
            len(words),
            sum(count_tokens_greedy(vocabulary, word) for word in words),
            0,
        )
        for doc_id, words in documents
    ]
    assert collect_sorted(queries.token_counts(spark, small_data)) == sorted(expected)


def test_handles_edge_case_rows_with_wordpiece_vocabulary(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "a\nabcdx\n##b\n##c\n##cdy\n##dz\n\né\na\n", encoding="utf-8"
    )
    counter = PieceCounter(read_pieces("vocab.txt", str(tmp_path)))
    cases = {
        None: (0, 0, 0),
        "": (0, 0, 0),
        " \n": (0, 0, 0),
        " abcdz\x0bé ": (2, 5, 0),
        "abcd b a\xa0a": (3, 3, 3),
        "a" + "b" * 1_000_000: (1, 1_000_001, 0),
    }
    df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in cases] * 2)
    )
    actual = collect_sorted(
        count_tokens(df, counter), "text", "n_words", "n_tokens", "n_unknown"
    )
    assert len(actual) == 12 and {row[0]: row[1:] for row in actual} == cases


def test_missing_vocabulary_error_includes_filename(tmp_path):
    with pytest.raises(MissingDataError, match="absent.txt"):
        read_pieces("absent.txt", str(tmp_path))
