import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from duewatch.llm.batches import hash_words


def test_word_hashes_are_independent_of_batch_size():
    text = " ".join("abcdefghijklmnopqrstuvwxyzé"[:length] for length in range(1, 28))
    small_batch_hashes, large_batch_hashes = (
        hash_words(pa.array([text] * batch_size)).hashes.tolist()
        for batch_size in (1, 20_000)
    )
    assert large_batch_hashes[: len(small_batch_hashes)] == small_batch_hashes


@given(st.lists(st.text("aAé\0 \t\n\x0b\x0c\r\x0e\x08", max_size=60), min_size=1))
def test_hashes_match_iff_words_are_equal(texts):
    expected = [text.encode().lower().split() for text in texts]
    result = hash_words(pa.array(texts))
    words = [word for doc_words in expected for word in doc_words]
    assert result.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(words, result.hashes, strict=True)))
        == len(set(words))
        == len(set(result.hashes))
    )
